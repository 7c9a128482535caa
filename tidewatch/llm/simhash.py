"""Near duplicates by SimHash: exact search for fingerprints that differ in few bits.

Distinct fingerprints are sorted into tiles by the population counts of their
four 16-bit parts. Two fingerprints that differ in ``radius`` bits have part
counts that differ by ``radius`` in total at most, so every other pair of tiles
is skipped; what remains is compared in full with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, product, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.text import broadcast_if_small
from tidewatch.sources.tables import ensure_checkpoint_dir, read_table

PARTS = 4
#: Fingerprints of one tile that are held while others are compared with them. Each visitor
#: is copied to all tiles of a class: larger tiles mean fewer copies, but also longer tasks.
TILE = 1 << 15
#: Fingerprints of a tile and visitors that are compared at once.
BLOCK, VISITORS = 4096, 256
#: Up to this many documents to drop are joined by broadcast.
BROADCAST_ROWS = 500_000
SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of their hashes set it.

    A-Z are lower-cased. A text with fewer words is one shingle; a text without
    words has fingerprint 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    if len(tokens) < shingle_words:
        shingles = iter([b" ".join(tokens)])
    else:
        shingles = map(b" ".join, zip(*(islice(tokens, k, None) for k in range(shingle_words))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    n, ones = 0, np.zeros(64, np.int64)
    while len(block := np.fromiter(islice(hashes, 1 << 14), "<u8")):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
        n += len(block)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Column form of :func:`text_fingerprint`, as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_fingerprint(t, shingle_words)).astype("int64")

    return hashed(text)


def close_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """All pairs ``a, b`` of different fingerprints at ``radius`` or fewer differing bits.

    ``distinct`` holds each ``fingerprint`` once. Classes of equal part counts
    are at most 17 to the power of four, so their sizes fit a broadcast; a class
    with more than ``TILE`` fingerprints is cut into several tiles.
    """
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * p).bitwiseAND(F.lit(0xFFFF))) for p in range(PARTS)]
    rows = distinct.select("fingerprint", F.array(*counts).alias("counts"))
    code = lambda c: sum((c[p] * 17**p for p in range(1, PARTS)), c[0]).cast("int")
    tiles = F.broadcast(rows.groupBy(code(F.col("counts")).alias("class")).agg(F.ceil(F.count("*") / TILE).cast("int").alias("n_tiles")))
    homes = (
        rows.select("fingerprint", code(F.col("counts")).alias("class"))
        .join(tiles, "class")
        .select("class", F.pmod(F.xxhash64("fingerprint"), "n_tiles").cast("int").alias("tile"), F.lit(0).alias("visits"), "fingerprint")
    )
    # Of two neighbouring classes one visits the other, so only half the steps are needed.
    steps = [s for s in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, s)) <= radius and s >= (0,) * PARTS]
    moved = F.transform(F.lit(np.array(steps, dtype="int32").tolist()), lambda s: F.zip_with("counts", s, lambda a, b: a + b))
    valid = F.filter(moved, lambda c: F.forall(c, lambda x: x.between(0, 16)))
    visitors = (
        rows.select("fingerprint", F.explode(F.transform(valid, code)).alias("class"))
        .join(tiles, "class")
        .select("class", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)).alias("tile"), F.lit(1).alias("visits"), "fingerprint")
    )
    dealt = homes.union(visitors).repartition("class", "tile").sortWithinPartitions("class", "tile", "visits")
    return dealt.mapInArrow(lambda batches: _compare_tiles(batches, radius), "a long, b long")


def _compare_tiles(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive tile by tile, a tile's own fingerprints before its visitors."""
    tile, home = None, np.zeros(0, np.uint64)
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        prints = batch.column(3).to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else []
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for lo, hi in zip(starts, [*starts[1:], len(keys)]):
            if not keys[lo, 2]:
                same = tile == tuple(keys[lo, :2])
                tile, home = tuple(keys[lo, :2]), np.concatenate([home, prints[lo:hi]]) if same else prints[lo:hi]
                continue
            for at, own in product(range(lo, hi, VISITORS), range(0, len(home), BLOCK)):
                guests, hosts = prints[at : min(at + VISITORS, hi)], home[own : own + BLOCK]
                bits = np.bitwise_count(hosts[:, None] ^ guests[None, :])
                i, j = np.nonzero((bits <= radius) & (bits > 0))
                if len(i):
                    found.append((hosts[i], guests[j]))
        if found:
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_duplicate_groups(docs: DataFrame, shingle_words: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text_hash, fingerprint, component_id, group_root, is_first``.

    Documents are in one component if a chain of links of at most ``radius``
    differing bits joins them. ``component_id`` is the smallest id of the
    component (null if all its ids are null) and ``group_root`` its smallest
    fingerprint. ``is_first`` marks the row with that id, of equal ids the one with the
    smallest ``text_hash``. Null, empty and blank texts share fingerprint 0. Copies
    meet as one fingerprint, so their number adds no comparisons.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), fingerprint(text, shingle_words).alias("fingerprint")).checkpoint()
    row_order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    distinct = rows.groupBy("fingerprint").agg(F.min(row_order).alias("least")).checkpoint()
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), radius))
    linked = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("group_root"))
    least = linked.groupBy("group_root").agg(F.min("least").alias("first"))
    groups = linked.drop("least").join(least, "group_root")
    is_first = (F.col("first") == row_order.alias("row")) | (F.col("doc_id").isNull() & F.col("first.last") & (F.col("text_hash") == F.col("first.text_hash")))
    return rows.join(groups, "fingerprint").select("doc_id", "text_hash", "fingerprint", F.col("first.doc_id").alias("component_id"), "group_root", F.coalesce(is_first, F.lit(False)).alias("is_first"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate group, all columns kept.

    Ids that are null come last. Of rows that repeat both id and text one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius).checkpoint()
    others = groups.where(~F.col("is_first")).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))
    kept = rows.join(broadcast_if_small(others, BROADCAST_ROWS), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left_anti")
    if not groups.where("is_first").groupBy("group_root").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text_hash"])
    return kept.select("doc.*")


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles, two bits."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
