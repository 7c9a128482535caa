"""Write a corpus as entropy-coded blocks of token ids, and read it back.

The file format is a folder with two Parquet tables. ``frequencies`` holds the
token counts of the whole corpus, scaled; all blocks are coded with it. Each row
of ``blocks`` is a run of whole documents in ascending id order: their ids and
lengths, and their tokens as :mod:`tidewatch.llm.range_coder` codes them. A block
needs no other block to be decoded, and its checkpoints allow starting inside it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.piece_tokenizer import PieceTokenizer
from tidewatch.llm.range_coder import Block, RangeCoder, scaled_frequencies
from tidewatch.llm.text import broadcast_if_small
from tidewatch.sources.tables import read_table, work_root

#: A block is closed once it holds this many tokens; documents are never cut.
BLOCK_TOKENS = 1 << 19
#: Up to this many blocks have their offsets joined by broadcast.
BROADCAST_BLOCKS = 500_000

RAW_SCHEMA = "part int, block int, doc_ids array<long>, lengths array<long>, planes binary"
CODED_SCHEMA = "part int, block int, n_tokens long, doc_ids array<long>, lengths array<long>, lanes int, word_offsets array<long>, states binary, words binary, crc32 long"

Batches = Iterable[pa.RecordBatch]


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text of ``docs(doc_id, text)`` into a new folder ``path``.

    ``end_id`` is added to each document. A null text is an empty one. Rows are
    in ascending ``doc_id`` order, nulls first; rows that share an id are
    ordered by text. Other columns are not used. The raw ids are written once,
    compressed, so that a lost executor never has a text tokenised again.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    raw = f"{path}/raw-{uuid.uuid4().hex}"
    ordered.mapInArrow(_tokenised(tokenizer_file, end_id), RAW_SCHEMA).write.option("compression", "zstd").parquet(raw)
    tokens = spark.read.schema(RAW_SCHEMA).parquet(raw)

    counts = tokens.select("planes").mapInArrow(_counted, "token int, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1, np.int64)
    table[counts["token"]] = counts["n"]
    frequencies = scaled_frequencies(table)
    spark.createDataFrame([(frequencies.tolist(),)], "frequencies array<long>").coalesce(1).write.parquet(f"{path}/frequencies")
    tokens.mapInArrow(_coded(frequencies), CODED_SCHEMA).write.parquet(f"{path}/blocks")


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from its decoded tokens.

    ``start`` counts the tokens of all documents before it.
    """
    frequencies = np.array(spark.read.parquet(f"{path}/frequencies").first()[0], np.uint64)
    blocks = spark.read.schema(CODED_SCHEMA).parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", "n_tokens")
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per written partition, so this window is small however large the corpus is.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).select("part", before(Window.orderBy("part")).alias("part_start"))
    offsets = sizes.withColumn("block_start", before(Window.partitionBy("part").orderBy("block"))).join(F.broadcast(parts), "part")
    offsets = offsets.select("part", "block", (F.col("part_start") + F.col("block_start")).alias("block_start"))
    decoded = blocks.mapInArrow(_decoded(frequencies), "part int, block int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    placed = decoded.join(broadcast_if_small(offsets, BROADCAST_BLOCKS), ["part", "block"])
    return placed.select("doc_id", (F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def _tokenised(tokenizer_file: str, end_id: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokenizer, part, number = PieceTokenizer.shared(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            lengths, ids = tokenizer.encode(batch.column(1), end_id)
            doc_ids, ends = batch.column(0), np.cumsum(lengths)
            first = 0
            while first < len(lengths):
                at = int(ends[first] - lengths[first])
                last = min(len(lengths), int(np.searchsorted(ends, at + BLOCK_TOKENS)) + 1)
                # The ids' lowest bytes, then their second bytes and so on: this compresses better.
                planes = ids[at : ends[last - 1]].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
                row = [[part], [number], [doc_ids[first:last].to_pylist()], [lengths[first:last]], [planes]]
                types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names=["part", "block", "doc_ids", "lengths", "planes"])
                first, number = last, number + 1

    return run


def _ids(planes: pa.Scalar) -> np.ndarray:
    return np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]


def _counted(batches: Batches) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for planes in batch.column(0):
            new = np.bincount(_ids(planes), minlength=len(counts))
            new[: len(counts)] += counts
            counts = new
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], names=["token", "n"])


def _coded(frequencies: np.ndarray) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(frequencies)
        for batch in batches:
            for i in range(len(batch)):
                b = coder.encode(_ids(batch.column(4)[i]))
                own = {"n_tokens": b.n_tokens, "lanes": b.lanes, "word_offsets": b.word_offsets, "states": b.states, "words": b.words, "crc32": b.crc32}
                columns = {n: batch.column(k).slice(i, 1) for k, n in enumerate(("part", "block", "doc_ids", "lengths"))}
                columns |= {n: pa.array([v], {"lanes": pa.int32(), "word_offsets": pa.list_(pa.int64()), "states": pa.binary(), "words": pa.binary()}.get(n, pa.int64())) for n, v in own.items()}
                order = ["part", "block", "n_tokens", "doc_ids", "lengths", "lanes", "word_offsets", "states", "words", "crc32"]
                yield pa.RecordBatch.from_arrays([columns[n] for n in order], names=order)

    return run


def _decoded(frequencies: np.ndarray) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(frequencies)
        for batch in batches:
            for i in range(len(batch)):
                v = {n: batch.column(n)[i] for n in batch.schema.names}
                block = Block(v["n_tokens"].as_py(), v["lanes"].as_py(), v["word_offsets"].as_py(), v["states"].as_py(), v["words"].as_py(), v["crc32"].as_py())
                data = coder.decode(block).astype("<u4").tobytes()
                lengths = np.array(v["lengths"].as_py(), np.int64)
                starts = np.cumsum(lengths) - lengths
                crcs = [zlib.crc32(memoryview(data)[4 * s : 4 * (s + n)]) for s, n in zip(starts, lengths)]
                same = lambda n: pa.array(np.full(len(lengths), v[n].as_py()), pa.int32())
                columns = [same("part"), same("block"), v["doc_ids"].values, pa.array(starts), pa.array(lengths), pa.array(crcs, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "doc_id", "offset", "n_tokens", "ids_crc32"])

    return run


def run_token_blocks(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token blocks with the 50k byte-level vocabulary and read them back."""
    return encode_and_read_back(read_table(spark, tables_dir, "documents"), tokenizer_dir)


def encode_and_read_back(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` to a new folder under the session's shared one; the documents as read from it."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{work_root(docs.sparkSession)}/token-blocks-{uuid.uuid4().hex}"
    write_token_blocks(docs, path, tokenizer_file, end_id=2)
    return read_token_blocks(docs.sparkSession, path)
