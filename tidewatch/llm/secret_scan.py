"""Find secrets with a trigram index in front of the regular expressions.

From each rule's pattern a Boolean trigram query is derived: the three-letter
pieces that any match must contain. Postings of those trigrams are intersected,
and the pattern runs only on documents that the query lets through. A pattern
without mandatory trigrams runs on every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as ops
from re import _parser as patterns

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.text import broadcast_if_small, find_matches, write_spans
from tidewatch.sources.tables import ensure_checkpoint_dir, read_table

#: Up to this many candidate documents are joined by broadcast.
BROADCAST_CANDIDATES = 500_000
#: Stands for text of unknown length and content within a derived literal.
GAP = "\0"


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` count if their ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False

    @property
    def regex(self) -> str:
        return f"(?i){self.pattern}" if self.any_case else self.pattern


BASE_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6, any_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
#: Formats that public services document for their keys.
SERVICE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    SecretRule("stripe", r"(sk|rk)_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + SERVICE_RULES


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of lower-case trigrams; a match contains all trigrams of at least one.

    None if some match need not contain any trigram.
    """
    runs = [text.lower().split(GAP) for text in _literals(patterns.parse(pattern))]
    found = {frozenset(r[i : i + 3] for r in run for i in range(len(r) - 2)) for run in runs}
    if not all(found):
        return None
    return sorted((a for a in found if not any(b < a for b in found)), key=sorted)


def _literals(parsed: patterns.SubPattern) -> set[str]:
    """Every way to match, as literal text with :data:`GAP` for what isn't literal."""
    texts = {""}
    for op, value in parsed:
        ways = {GAP}
        if op is ops.LITERAL:
            ways = {chr(value)}
        elif op is ops.SUBPATTERN:
            ways = _literals(value[-1])
        elif op is ops.BRANCH:
            ways = set().union(*map(_literals, value[1]))
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
            least, most, body = value
            if most == 1:
                ways = _literals(body) | ({""} if least == 0 else set())
            elif least:
                ways = {GAP + t + GAP for t in _literals(body)}
        texts = {a + b for a in texts for b in ways}
    return texts


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index: ``trigram, doc_id`` for each of ``trigrams`` that a text contains in any case."""
    lowered = docs.select(F.col(id_col).alias("doc_id"), F.lower(F.col(text_col)).alias("_lower"))
    held = F.array_compact(F.array(*(F.when(F.col("_lower").contains(t), F.lit(t)) for t in trigrams)))
    return lowered.select(F.explode(held).alias("trigram"), "doc_id")


def candidate_documents(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``doc_id, kinds``: the rules whose trigram query a document satisfies, for documents with any."""
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    has_all = lambda trigrams: F.size(F.array_except(F.lit(sorted(trigrams)), "held")) == 0
    kinds = [F.when(reduce(Column.__or__, map(has_all, query)), F.lit(kind)) for kind, query in queries.items()]
    return held.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, secrets``.

    ``secrets`` is an array of ``start, rule, kind, end, found``, ordered by start and
    then by the rule's place in ``rules``. Null and empty texts have none.
    Repeated rows are scanned separately; other columns are not used.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if queries:
        trigrams = sorted({t for query in queries.values() for alternative in query for t in alternative})
        candidates = candidate_documents(trigram_postings(rows, trigrams), queries).withColumnRenamed("doc_id", "_id").checkpoint()
        candidates = broadcast_if_small(candidates, BROADCAST_CANDIDATES)
        rows = rows.join(candidates, F.col("doc_id").eqNullSafe(F.col("_id")), "left")

    found = []
    for number, rule in enumerate(rules):
        matches = F.filter(find_matches(F.col("text"), rule.regex, rule.group), lambda m: F.length(m["part"]) >= rule.least)
        spans = F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"), m["end"].alias("end"), m["found"].alias("found")))
        if rule.kind in queries:
            none = F.array().cast("array<struct<start:long,rule:int,kind:string,end:long,found:string>>")
            spans = F.when(F.array_contains("kinds", rule.kind), spans).otherwise(none)
        found.append(spans)
    return rows.select("doc_id", F.array_sort(F.concat(*found)).alias("secrets"))


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts and a digest of the base kinds, and every span."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    base = F.filter("secrets", lambda s: s["rule"] < len(BASE_RULES))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(write_spans(base), 256).alias("base_sha256"), write_spans(F.col("secrets")).alias("spans"))
