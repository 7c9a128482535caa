"""Repeated passages against a count of all stretches."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidewatch.llm import repeated_passages
from tidewatch.llm.repeated_passages import cut_repeated_passages, match_lengths


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((len(d), int(gone.sum()), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def corpus(length):
    rng = random.Random(11)
    text = lambda n: "".join(rng.choice("abcdé fgh\n") for _ in range(n))
    passages = [text(n) for n in (length - 40, length, length + 10, 2 * length)]
    texts = [None, "", "short", text(3 * length), "ab" * length, "x" * (length + 1), "x" * (length - 1)]
    texts += [text(rng.randrange(200)) + rng.choice(passages) + text(rng.randrange(200)) for _ in range(40)]
    copy = text(5 * length)
    texts += [copy, copy, copy[: 2 * length] + "Z" + copy[2 * length :], copy[100:]]
    return texts


@pytest.mark.parametrize("most_indexed", [repeated_passages.MOST_INDEXED, 3])
def test_matches_brute_force(spark, monkeypatch, most_indexed):
    monkeypatch.setattr(repeated_passages, "MOST_INDEXED", most_indexed)
    texts = corpus(300)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, data string")
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeated_passages(docs, 300).collect()}
    assert [rows[i] for i in range(len(texts))] == brute_force(texts, 300)


def test_match_lengths():
    rng = random.Random(2)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(1, 60))) for _ in range(12)] + [b"abcabcabc", b"abcabcabc"]
    places = [(i, j) for i, t in enumerate(texts) for j in range(len(t) + 1)]

    def common(a, b):
        n = 0
        while max(a[1], b[1]) + n < 10**6 and a[1] + n < len(texts[a[0]]) and b[1] + n < len(texts[b[0]]) and texts[a[0]][a[1] + n] == texts[b[0]][b[1] + n]:
            n += 1
        return n

    assert match_lengths(texts).tolist() == [max(common(a, b) for b in places if b != a) for a in places]


def test_repeated_rows_and_null_ids(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(500))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (1, "other")], "doc_id long, text string")
    assert sorted(r.n_removed for r in cut_repeated_passages(docs, 400).collect()) == [0, 500, 500, 500]
    assert cut_repeated_passages(docs.limit(0), 400).collect() == []


def test_a_passage_in_many_surroundings_is_compared_in_few_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MOST_INDEXED", 3)
    made, divide = spark.sparkContext.accumulator(0), repeated_passages._parts

    def counted(length, width):
        def run(batches):
            for batch in divide(length, width)(batches):
                made.add(len(batch))
                yield batch

        return run

    monkeypatch.setattr(repeated_passages, "_parts", counted)
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = text(700)
    texts = [text(300) + passage + text(300) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeated_passages(docs, 400).collect()}
    assert [rows[i] for i in range(len(texts))] == brute_force(texts, 400)
    # Two ends of the passage in each text, each in a run of up to 200 stretches.
    assert 0 < made.value < 60 * 60


def test_memory_does_not_follow_the_size_of_a_batch():
    text = np.random.default_rng(3).integers(97, 123, 20_000, np.uint8).tobytes()
    n_rows = 1000
    batch = pa.RecordBatch.from_arrays([pa.array(range(n_rows)), pa.array([0] * n_rows), pa.array([text] * n_rows)], names=["doc_id", "t", "data"])
    tracemalloc.start()
    try:
        rows = sum(len(out) for out in repeated_passages._runs(400)([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows > n_rows
    assert peak < 4 * n_rows * len(text)
