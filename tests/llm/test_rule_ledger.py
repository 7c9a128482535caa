"""Measurements against plain Python, and policies over the ledger."""

import random
import re
from collections import Counter

from tidewatch.llm.rule_ledger import POLICIES, ablation_report, keep_good_documents, passes, quality_ledger


def plain_measurements(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_ledger_matches_plain_measurements(spark):
    rng = random.Random(12)
    texts = [None, "", " \n\n", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 40000]
    texts += ["".join(rng.choice(["a", "bc", "é😀", "#", "|", "\xa0"]) + rng.choice([" ", "\n", " ", "\t\v"]) for _ in range(rng.randrange(120))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    ledger = quality_ledger(docs).collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in sorted(ledger)] == [plain_measurements(t) for t in texts]
    for r in ledger:
        n, repeated = r.n_words, r.n_repeat_words
        assert (r.failures & POLICIES[0].mask != 0) == (n < 20 or 100 * repeated > 30 * n)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in ledger if not r.failures & POLICIES[-1].mask}


def test_ablation_counts_documents_that_one_rule_rejects(spark):
    docs = spark.createDataFrame([(1, "few words"), (2, "FEW WORDS"), (3, " ".join(f"word{i}" for i in range(30)))], "doc_id long, text string")
    ledger = quality_ledger(docs)
    report = {(r.version, r.rule): (r.n_fail, r.n_only_this_rule) for r in ablation_report(ledger).collect()}
    assert report[1, "too_few_words"] == (2, 2)
    assert report[2, "too_few_words"] == (2, 1)
    assert report[2, "capitals"] == (1, 0)
    assert ledger.where(passes(POLICIES[-1])).count() == 1
