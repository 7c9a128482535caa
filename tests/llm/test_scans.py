"""Secret and personal-data scans against a plain Python search."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tidewatch.llm import pii_scan, secret_scan
from tidewatch.llm.text import find_matches, running_totals

SCHEMA = "doc_id long, text string, kinds string, found string"


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRETS = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
}


def expected(text, kinds):
    spans = [(m.start(), i, k, m.end()) for i, (k, (p, ok)) in enumerate(kinds.items()) for m in re.finditer(p, text or "") if ok(m)]
    return [f"{k}:{s}:{e}" for s, _, k, e in sorted(spans)]


def random_texts(alphabet, n=400):
    rng = random.Random(5)
    return [None, "", " "] + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(40))) for _ in range(n)]


# Credentials and personal data below are made up for the test.
SECRET_PARTS = ["password", "Token", "api_key", "apikey", "secret", "=", ":", " ", '"', "'", "abc123", "deadbeefdeadbeefdeadbeef", "AKIA", "ABCDEFGH12345678", "é", "😀", "\n", "x", "AKIAAKIA"]
PERSONAL_PARTS = ["jo", "@", "ex-a", ".", "org", "192", "1", "255", "0007", "256", "-", " ", "+", "4111111111111111", "5500 0000 0000 0004", "(", ")", "_", "é", "😀", "\n", "%"]


@pytest.mark.parametrize(
    ("run", "column", "parts", "kinds"),
    [(secret_scan.scan_secrets, "secrets", SECRET_PARTS, SECRETS), (pii_scan.scan_pii, "findings", PERSONAL_PARTS, PERSONAL)],
)
def test_base_spans_match_a_plain_search(spark, run, column, parts, kinds):
    texts = random_texts(parts) + ["a@b.c_d@e.f-g@h.i", "1.2.3.4.5.6.7.8", "secret=token:abcdef", "AKIA" * 9, "x@" + "a." * 30000 + "b", "9" * 50000, "a" * 50000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    for doc_id, found in run(docs).collect():
        got = [f"{s.kind}:{s.start}:{s.end}" for s in found if s.kind in kinds]
        assert got == expected(texts[doc_id], kinds), texts[doc_id][:200]
        assert all((texts[doc_id] or "")[s.start : s.end] == s.found for s in found)


def test_trigram_queries():
    assert secret_scan.trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert secret_scan.trigram_query("(abcd|xyz)?q") is None
    assert secret_scan.trigram_query("[0-9a-f]{24,}") is None
    assert secret_scan.trigram_query("a_?bc(de)+") == [frozenset({"_bc", "a_b"}), frozenset({"abc"})]


def test_service_keys_are_found_and_indexed(spark):
    # Keys made up for the test.
    texts = ["x ghp_" + "a1B2" * 9, "-----BEGIN RSA PRIVATE KEY-----", "sk_live_" + "Zz9" * 6, "ghp_short", "xoxb-1234567890-abc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: [s.kind for s in r.secrets] for r in secret_scan.scan_secrets(docs).collect()}
    assert kinds == {0: ["github"], 1: ["private_key"], 2: ["stripe"], 3: [], 4: ["slack"]}


def test_checksums_and_context_decide_scored_kinds(spark):
    # Numbers made up for the test, or the usual published examples.
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "GB82WEST12345698765431", "SSN: 123-45-6789", "part 123-45-6789", "my card 4111 1111 1111 1111", "4111111111111111"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.score) for s in r.findings] for r in pii_scan.scan_pii(docs).collect()}
    assert [k for k, _ in found[0]] == ["iban"]
    assert [k for k, _ in found[2]] == ["ssn"]
    assert found[1] == found[3] == []
    assert found[4][0][1] > found[5][0][1]


def test_a_context_word_counts_for_a_whole_list(spark):
    # Numbers made up for the test.
    texts = ["SSN 123-45-6789, 234-56-7890", "123-45-6789, 234-56-7890 (SSN)", "SSN 123-45-6789" + " " * 40 + "234-56-7890"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.found for s in r.findings] for r in pii_scan.scan_pii(docs).collect()}
    assert found == {0: ["123-45-6789", "234-56-7890"], 1: ["123-45-6789", "234-56-7890"], 2: ["123-45-6789"]}


def test_context_is_the_text_around_each_match(spark):
    text = "é12 3 45, 6b7" * 30
    row = spark.createDataFrame([(text,)], "t string").select(find_matches(F.col("t"), "[0-9]+", context=9).alias("m")).first()
    assert [(m.before, m.after) for m in row.m] == [(text[max(0, m.start - 9) : m.start], text[m.end : m.end + 9]) for m in row.m]


def test_an_iban_ends_at_its_countrys_length(spark):
    # The usual published examples.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    texts = [f"IBAN: {german} BIC: COBADEFFXXX", f"{german} {british} EUR 100"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.found for s in r.findings if s.kind == "iban"] for r in pii_scan.scan_pii(docs).collect()}
    assert found == {0: [german], 1: [german, british]}


def test_repeated_ids_nulls_extra_columns_and_empty_tables(spark):
    # Credentials made up for the test.
    rows = [(1, "token=abcdef1", "a", "b"), (1, "plain", "a", "b"), (None, "token=abcdef1", "a", "b"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(len(r.secrets) for r in secret_scan.scan_secrets(docs).collect()) == [0, 0, 1, 1]
    assert len(pii_scan.scan_pii(docs).collect()) == 4
    assert secret_scan.scan_secrets(docs.limit(0)).collect() == pii_scan.scan_pii(docs.limit(0)).collect() == []


def test_digests_are_over_the_base_kinds(spark, tmp_path):
    # Credentials made up for the test.
    docs = spark.createDataFrame([(1, "token=abcdef1 ghp_" + "Z" * 36), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in secret_scan.run_secret_scan(spark, str(tmp_path)).collect()}
    assert rows[1].base_sha256 == hashlib.sha256(b"assign:0:13").hexdigest()
    assert rows[1].spans == "assign:0:13,github:14:54"
    assert rows[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert pii_scan.run_pii_scan(spark, str(tmp_path)).columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]


def test_many_matches_keep_their_positions(spark):
    text = "ab c " * 5000
    row = spark.createDataFrame([(text,)], "t string").select(find_matches(F.col("t"), "c").alias("m")).first()
    assert [m.start for m in row.m] == [i for i, ch in enumerate(text) if ch == "c"]
    assert spark.range(1).select(running_totals(F.array().cast("array<long>"))).first()[0] == []
