"""Token counts: equal to those of the tokenizer over whole texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidewatch.llm import token_counts
from tidewatch.llm.pre_tokens import PreTokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "b", " ", "  ", "\n", "\t", "é", "\xa0", "'s", "!", "1", "中", "\x1c", "\x85", " the", "<|endoftext|>", "don't ", "×", "ß", "'", "’", "\r\n", "re", "²", "_"]


def texts(n):
    rng = random.Random(1)
    return [None, "", " ", "a "] + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(n)]


def plain_counts(batch):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in batch]


@pytest.mark.parametrize("batch", [texts(5000), [None, ""], []])
def test_pre_tokens_alone_have_the_tokens_of_the_whole_text(batch):
    splitter = PreTokenizer(VOCABULARY)
    pieces, per_text = splitter.split(pa.array(batch, pa.string()))
    assert "".join(pieces.to_pylist()) == "".join(t or "" for t in batch)
    ends = np.r_[0, np.cumsum(splitter.count(pieces.to_pylist()))]
    assert np.diff(ends[np.r_[0, np.cumsum(per_text)].astype(int)]).tolist() == plain_counts(batch)


@pytest.mark.parametrize("common_bytes", [0, 300, 1 << 20])
def test_counts_equal_the_tokenizers_however_few_pre_tokens_are_common(spark, monkeypatch, common_bytes):
    monkeypatch.setattr(token_counts, "COMMON_BYTES", common_bytes)
    batch = [*texts(200), "word " * 50_000]
    docs = spark.createDataFrame(list(enumerate(batch)), "doc_id long, text string").repartition(5)
    rows = sorted(token_counts.count_tokens(docs, VOCABULARY, limit=12).collect())
    for i, (row, n) in enumerate(zip(rows, plain_counts(batch), strict=True)):
        assert tuple(row) == (i, len((batch[i] or "").encode()), n, n > 12)


def test_repeated_and_null_ids_other_columns_and_empty_tables(spark):
    rows = [(1, "a b", 0, "x"), (1, "a b", 0, "x"), (None, "c", 0, "x"), (None, None, 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_Tokens int, piece string")
    counted = token_counts.count_tokens(docs, VOCABULARY)
    assert counted.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert sorted((r.doc_id or 0, r.n_tokens) for r in counted.collect()) == [(0, 0), (0, 1), (1, 2), (1, 2)]
    assert token_counts.count_tokens(docs.limit(0), VOCABULARY).collect() == []


def test_a_vocabulary_with_another_split_is_refused():
    with pytest.raises(ValueError):
        PreTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
