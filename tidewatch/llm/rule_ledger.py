"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a new policy, or the question what a policy
would keep without one of its rules, needs no second look at the texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.text import count_characters, let, total, words
from tidewatch.sources.tables import read_table

WINDOW = 8

#: Rule name to the condition under which a document fails it, over the
#: measurements. The position of a rule is its bit; new rules go to the end.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "2 * n_capitals > word_chars",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 40 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version of the decision: a document is kept if it fails none of ``rules``."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


POLICIES = (
    Policy(1, ("too_few_words", "repeated_windows")),
    Policy(2, tuple(RULES)),
)


def repeated_window_words(tokens: Column, width: int = WINDOW) -> Column:
    """Words inside windows of ``width`` words that occur twice or more.

    Windows are compared by 64-bit hash. Most texts repeat no window and stop
    after one distinct count; the others sort their windows, so the cost stays
    close to linear for texts of any length.
    """

    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda p, j: F.least(F.lit(width), F.coalesce(F.get(starts, j + 1) - p, F.lit(width))).cast("long")))

    def repeated(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda e, j: e["h"].eqNullSafe(F.get(s, j - 1)["h"]) | e["h"].eqNullSafe(F.get(s, j + 1)["h"])
            return F.transform(F.filter(s, same), lambda e: e["i"])

        return let(F.sort_array(let(ordered, starts)), covered)

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - width), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(width))))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), repeated(w)).otherwise(F.lit(0).cast("long")))

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) > width, let(hashes, count)).otherwise(F.lit(0).cast("long"))


def quality_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add measurements and ``failures``, the bits of the failed rules.

    All columns of ``docs`` stay, except that a column named like a
    measurement is replaced. A null or empty text has no words and fails
    ``too_few_words``. Each row is judged alone, so repeated rows and repeated
    ids get equal results and an empty table gives an empty ledger.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = let(
        F.struct(words(text).alias("w"), lines.alias("l")),
        lambda v: F.struct(
            F.size(v["w"]).cast("long").alias("n_words"),
            F.length(F.array_join(v["w"], "")).cast("long").alias("word_chars"),
            F.size(v["l"]).cast("long").alias("n_lines"),
            (F.size(v["l"]) - F.size(F.array_distinct(v["l"]))).cast("long").alias("n_dup_lines"),
            repeated_window_words(v["w"]).alias("n_repeat_words"),
        ),
    )
    kept = [c for c in docs.columns if c not in MEASUREMENTS and c not in ("failures", "_m")]
    out = docs.select(
        *(F.col(f"`{c}`") for c in kept),
        measured.alias("_m"),
        count_characters(text, "#*$%&|<>").alias("n_symbols"),
        count_characters(text, "A-Z").alias("n_capitals"),
    ).select(*(F.col(f"`{c}`") for c in kept), "_m.*", "n_symbols", "n_capitals")
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, condition in enumerate(RULES.values())]
    return out.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


MEASUREMENTS = ("n_words", "word_chars", "n_lines", "n_dup_lines", "n_repeat_words", "n_symbols", "n_capitals")


def passes(policy: Policy) -> Column:
    """Whether a ledger row is kept under the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation_report(ledger: DataFrame, policies: tuple[Policy, ...] = POLICIES) -> DataFrame:
    """Per policy and rule, the documents that fail it and those that only it rejects.

    One pass over the ledger: the failure bits are counted by value first, so
    what is shuffled has at most one row per combination of failed rules.
    """
    combos = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    per_rule = F.explode(
        F.array(
            *(
                F.struct(F.lit(p.version).alias("version"), F.lit(r).alias("rule"), F.lit(p.mask).cast("long").alias("mask"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                for p in policies
                for r in p.rules
            )
        )
    )
    failed = F.col("failures").bitwiseAND(F.col("r.mask"))
    return (
        combos.select("failures", "n", per_rule.alias("r"))
        .groupBy("r.version", "r.rule")
        .agg(
            F.sum(F.when(failed.bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_fail"),
            F.sum(F.when(failed == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
        )
    )


def keep_good_documents(docs: DataFrame, policy: Policy = POLICIES[-1]) -> DataFrame:
    """The rows of ``docs`` that the policy keeps, with all their columns."""
    ledger = quality_ledger(docs.select(F.struct("*").alias("doc"), "text"))
    return ledger.where(passes(policy)).select("doc.*")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and the newest policy's verdict for every document."""
    ledger = quality_ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(POLICIES[0])).alias("base_failed"),
        passes(POLICIES[-1]).alias("kept"),
        "failures",
    )
