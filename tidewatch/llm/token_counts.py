"""Count the tokens of every document without ever holding its token ids.

Documents share most of their words. Each distinct pre-token of the corpus is
therefore encoded once, in a table of pre-tokens and their numbers of tokens. A
document's count is the sum over its own pre-tokens of frequency times tokens.

The most frequent pre-tokens, up to :data:`COMMON_BYTES`, are sent to all tasks,
which look up most frequencies while they read a text. Only the frequencies of
the other, rare pre-tokens are shuffled to meet the rest of the table. A
pre-token that a large share of all documents hold is thus never a shuffle key.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.pre_tokens import PreTokenizer, string_buffers
from tidewatch.sources.tables import read_table, work_root

#: Size of the table of common pre-tokens, counted as their bytes and 16 more for each.
COMMON_BYTES = 16 << 20
#: Texts are cut in groups of this many bytes, or one text if it is longer.
GROUP_BYTES = 4 << 20

Batches = Iterable[pa.RecordBatch]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs(doc_id, text)``.

    Counts equal those of the tokenizer over the whole text, without begin or end
    tokens; ``over_limit`` tells whether there are more than ``limit``. A null text
    is an empty one. Rows that share an id, or have none, each give a row. Other
    columns are not used. Both intermediate tables are written to the shared
    folder, so that a lost executor has no text read or encoded again.
    """
    spark = docs.sparkSession
    folder = f"{work_root(spark)}/token-counts-{uuid.uuid4().hex}"
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    used = texts.select("text").mapInArrow(_used(tokenizer_file), "piece string, n long")
    distinct = used.groupBy("piece").agg(F.sum("n").alias("n"))
    distinct.mapInArrow(_encoded(tokenizer_file), "piece string, n long, n_tokens long").write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    least = _least_common(pieces)
    common = spark.sparkContext.broadcast(pieces.where(F.col("n") >= least).select("piece", "n_tokens").toArrow())
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {id_type}, n_bytes long, n_tokens long, rare array<struct<piece:string,n:long>>"
    texts.mapInArrow(_summed(tokenizer_file, common), schema).write.parquet(f"{folder}/documents")
    counted = spark.read.schema(schema).parquet(f"{folder}/documents")

    rare = counted.select("row", F.inline("rare")).join(pieces.where(F.col("n") < least).select("piece", F.col("n_tokens").alias("each")), "piece")
    rest = rare.groupBy("row").agg(F.sum(F.col("n") * F.col("each")).alias("rest"))
    n_tokens = F.col("n_tokens") + F.coalesce("rest", F.lit(0))
    return counted.join(rest, "row", "left").select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))


def _least_common(pieces: DataFrame) -> int:
    """The least frequency, a power of two, from which on all pre-tokens fit into ``COMMON_BYTES``."""
    power = F.floor(F.log2("n")).cast("int")
    sizes = pieces.groupBy(power.alias("power")).agg(F.sum(F.octet_length("piece") + 16).alias("size"))
    room, least = COMMON_BYTES, 1 << 62
    # One row for each power of two that occurs, 63 at most.
    for power, size in sorted(sizes.collect(), reverse=True):
        room -= size
        if room < 0:
            break
        least = 1 << power
    return least


def _groups(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``GROUP_BYTES``, with the place of their first."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + GROUP_BYTES, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def _used(tokenizer_file: str) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """The distinct pre-tokens of each group of texts with their frequencies."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        splitter = PreTokenizer.shared(tokenizer_file)
        for batch in batches:
            for _, texts in _groups(batch.column(0)):
                found = splitter.split(texts)[0].dictionary_encode()
                n = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
                yield pa.RecordBatch.from_arrays([found.dictionary.cast(pa.string()), pa.array(n, pa.int64())], names=["piece", "n"])

    return run


def _encoded(tokenizer_file: str) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        splitter = PreTokenizer.shared(tokenizer_file)
        for batch in batches:
            n_tokens = pa.array(splitter.count(batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, n_tokens], names=["piece", "n", "n_tokens"])

    return run


def _summed(tokenizer_file: str, common) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Tokens of each text's common pre-tokens, and its rare pre-tokens with their frequencies."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        splitter = PreTokenizer.shared(tokenizer_file)
        known = common.value.column("piece").combine_chunks()
        # A pre-token that isn't known is looked up at the end, where there are no tokens.
        tokens = np.append(common.value.column("n_tokens").to_numpy(), 0)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, texts in _groups(batch.column(1)):
                pieces, per_text = splitter.split(texts)
                found = pieces.dictionary_encode()
                width = max(1, len(found.dictionary))
                text = np.repeat(np.arange(len(texts)), per_text)
                pairs, n = np.unique(text * width + found.indices.to_numpy(), return_counts=True)
                text, piece = np.divmod(pairs, width)
                place = pc.index_in(found.dictionary.cast(pa.string()), value_set=known).fill_null(len(known)).to_numpy()
                place = place[piece]
                summed = np.bincount(text, n * tokens[place], len(texts)).astype(np.int64)
                is_rare = place == len(known)
                ends = np.r_[0, np.cumsum(np.bincount(text[is_rare], minlength=len(texts)))]
                rare = [found.dictionary.take(pa.array(piece[is_rare])).cast(pa.string()), pa.array(n[is_rare], pa.int64())]
                columns = {
                    "row": pa.array(np.arange(row, row + len(texts))),
                    "doc_id": batch.column(0).slice(first, len(texts)),
                    "n_bytes": pa.array(np.diff(string_buffers(texts.cast(pa.large_string()))[0])),
                    "n_tokens": pa.array(summed),
                    "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(rare, ["piece", "n"])),
                }
                row += len(texts)
                yield pa.RecordBatch.from_pydict(columns)

    return run


def run_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents with the 50k byte-level vocabulary."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file)
