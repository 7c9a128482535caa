"""Token blocks: exact round trips and the digest of what is read back."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidewatch.llm import token_blocks
from tidewatch.llm.piece_tokenizer import PieceTokenizer
from tidewatch.llm.range_coder import CHECKPOINT_STEPS, RangeCoder, scaled_frequencies

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "b", " ", "  ", "\n", "\t", "é", "\xa0", "'s", "!", "1", "中", "\x1c", "\x85", " the", "<|endoftext|>", "don't "]


def texts(n):
    rng = random.Random(1)
    return [None, "", " ", "a "] + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(n)]


def plain_ids(batch):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in batch]


@pytest.mark.parametrize("batch", [texts(2000), [None, ""], []])
def test_pieces_give_the_ids_of_whole_texts(batch):
    lengths, ids = PieceTokenizer(VOCABULARY).encode(pa.array(batch, pa.string()), 2)
    wanted = plain_ids(batch)
    assert lengths.tolist() == [len(w) for w in wanted]
    assert ids.tolist() == [i for w in wanted for i in w]


def test_a_spelled_special_token_gets_its_own_id():
    _, ids = PieceTokenizer(VOCABULARY).encode(pa.array(["a <|endoftext|> b"]), 2)
    assert ids.tolist() == [64, 220, 50256, 275, 2]


@pytest.mark.parametrize("n", [0, 1, 63, 1000, 70000, 300000])
def test_range_coder_round_trip_from_any_place(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.01, n), 3000).astype(np.uint32)
    coder = RangeCoder(scaled_frequencies(np.bincount(ids, minlength=4000)))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    for start in (0, n // 3, n - 5, CHECKPOINT_STEPS * block.lanes):
        start = max(0, start)
        assert (coder.decode(block, start, start + 50) == ids[start : start + 50]).all()


def test_a_damaged_block_is_refused():
    ids = np.arange(500, dtype=np.uint32)
    coder = RangeCoder(scaled_frequencies(np.bincount(ids)))
    block = coder.encode(ids)
    block.words = bytes([block.words[0] ^ 1]) + block.words[1:]
    with pytest.raises(ValueError):
        coder.decode(block)


def test_documents_are_read_back_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_blocks, "BLOCK_TOKENS", 500)
    batch = texts(300)
    order = random.Random(2).sample(range(len(batch)), len(batch))
    docs = spark.createDataFrame([(i * 3, batch[i], 1) for i in order], "doc_id long, text string, part int").repartition(5)
    rows = sorted(token_blocks.encode_and_read_back(docs).collect())
    start = 0
    for i, (row, ids) in enumerate(zip(rows, plain_ids(batch), strict=True)):
        assert tuple(row) == (i * 3, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_repeated_and_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, None)], "doc_id long, text string")
    rows = token_blocks.encode_and_read_back(docs).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 2, 3, 3]
    assert sorted(r.start for r in rows if r.doc_id == 1) == [3, 6]
    assert token_blocks.encode_and_read_back(docs.limit(0)).collect() == []
