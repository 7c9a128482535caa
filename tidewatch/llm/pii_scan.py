"""Find personal data: patterns propose, checksums confirm, nearby words adjust the score."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.text import find_matches, write_spans
from tidewatch.sources.tables import read_table

#: Characters on either side of a match in which context words count.
CONTEXT = 40
#: What a context word adds to a kind's score.
CONTEXT_SCORE = 0.4
#: Findings of the scored kinds count from this score on.
LEAST_SCORE = 0.6

#: Countries by the length of their IBANs.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def n_digits(found: Column) -> Column:
    return F.length(F.regexp_replace(found, "[^0-9]", ""))


def is_card(found: Column) -> Column:
    """12 to 19 digits that pass the Luhn check."""
    return n_digits(found).between(12, 19) & F.call_function("luhn_check", F.regexp_replace(found, "[^0-9]", ""))


def is_iban(found: Column) -> Column:
    """Remainder 1 modulo 97, with the first four characters last and letters as 10 to 35."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    values = F.transform(F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), ""), _character_value)
    remainder = F.aggregate(values, F.lit(0), lambda acc, v: (acc * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return remainder == 1


def _character_value(c: Column) -> Column:
    letter = F.instr(F.lit(LETTERS), c)
    return F.when(letter > 0, letter + 9).otherwise(F.coalesce(c.try_cast("int"), F.lit(0)))


def iban_pattern() -> str:
    """An IBAN ends where its country's length does, whatever follows. Other countries' may have any length."""
    fixed = [rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items()]
    other = rf"(?!{'|'.join(IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*fixed, other])})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class PiiKind:
    """``valid`` confirms a match. ``always`` keeps a confirmed match whatever its score."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    words: str
    always: bool = False


# A run of word characters can only start a match at its beginning or right after
# the match before, which spares the search from trying every place in a long run.
BASE_KINDS = (
    PiiKind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.8,
        "mail|contact|write",
        always=True,
    ),
    PiiKind(
        "ip",
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(r"^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"),
        0.5,
        r"\bip\b|address|server|host|login",
        always=True,
    ),
    PiiKind("card", r"[0-9](?:[\x20-]?[0-9])++", is_card, 0.7, "card|credit|visa|payment", always=True),
    PiiKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: n_digits(m).between(9, 15), 0.6, "phone|call|tel|mobile", always=True),
)
SCORED_KINDS = (
    PiiKind("iban", iban_pattern(), is_iban, 0.8, "iban|account|bank"),
    PiiKind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.3, r"\bssn\b|social security"),
)
KINDS = BASE_KINDS + SCORED_KINDS


def scan_pii(docs: DataFrame, kinds: tuple[PiiKind, ...] = KINDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, findings``.

    ``findings`` is an array of ``start, rule, kind, end, found, score``, ordered by
    start and then by the kind's place in ``kinds``. Null and empty texts have none.
    Every row is judged alone, in one pass without a shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = []
    for number, k in enumerate(kinds):
        near = lambda m: F.lower(F.concat(m["before"], F.lit(" "), m["after"])).rlike(k.words)
        scored = F.transform(
            F.filter(find_matches(F.col("text"), k.pattern, context=CONTEXT), lambda m: k.valid(m["found"])),
            lambda m: F.struct(
                m["start"].alias("start"),
                F.lit(number).alias("rule"),
                F.lit(k.kind).alias("kind"),
                m["end"].alias("end"),
                m["found"].alias("found"),
                F.least(F.lit(1.0), F.lit(k.score) + F.when(near(m), CONTEXT_SCORE).otherwise(0.0)).alias("score"),
            ),
        )
        found.append(scored if k.always else F.filter(scored, lambda s: s["score"] >= LEAST_SCORE))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select("doc_id", F.array_sort(F.concat(*found)).alias("findings"))


def run_pii_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the base kinds, and every span."""
    found = scan_pii(read_table(spark, tables_dir, "documents"))
    base = F.filter("findings", lambda s: s["rule"] < len(BASE_KINDS))
    counts = [F.size(F.filter("findings", lambda s: s["kind"] == k.kind)).cast("long").alias(f"n_{k.kind}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(write_spans(base), 256).alias("base_sha256"), write_spans(F.col("findings")).alias("spans"))
