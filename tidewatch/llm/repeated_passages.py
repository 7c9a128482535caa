"""Cut passages that occur elsewhere in the corpus, with a run-length suffix index.

Wanted is every stretch of ``length`` bytes that also starts anywhere else. All
such stretches that are equal share an anchor: the smallest hash of a few bytes
near their beginning, and what follows it. Documents are first compared by these
keys, which are few. Where all that surrounds a key occurs twice, all its stretches are
repeated. Where a key has several surroundings, one copy of each is gathered by
key, and each task builds the run-length Burrows-Wheeler transform of what it
holds: match lengths are computed at the ends of runs only and follow from there
for all other places in the text. Keys with more surroundings than an index
should hold are compared by hash, so that no task holds them all: in parts, which are
divided further only where they match in some of their stretches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.text import broadcast_if_small
from tidewatch.sources.tables import read_table, work_root

#: Bytes whose hash can make them an anchor.
ANCHOR_BYTES = 16
#: Keys with more different surroundings than this aren't indexed in one task.
MOST_INDEXED = 2048
#: Bytes of surroundings in one index.
INDEX_BYTES = 1 << 20
#: Stretches in the parts of surroundings that are too many for an index.
PART_STARTS = (36, 6, 1)
#: Starts whose hashes are held at a time.
CHUNK = 1 << 18
#: Bytes of texts that are searched for anchors at a time.
SEARCHED_BYTES = 1 << 21
#: Surroundings whose hashes are held at a time.
PART_ROWS = 1000
BROADCAST_ROWS = 200_000

#: Odd factors of two polynomial hashes modulo 2 to the power of 64.
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
Batches = Iterable[pa.RecordBatch]


class RollingHash:
    """Hashes of any stretch of some bytes, for each of :data:`FACTORS`."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums, self.inverse = [], []
        for factor in FACTORS:
            powers, inverse = _powers(factor, n), _powers(pow(factor, -1, 1 << 64), n)
            self.sums.append(np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * powers[:n], dtype=np.uint64)])
            self.inverse.append(inverse)

    def of(self, start: np.ndarray, length: np.ndarray | int, which: int = 0) -> np.ndarray:
        h = (self.sums[which][start + length] - self.sums[which][start]) * self.inverse[which][start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(FACTORS[1])
        return h ^ (h >> np.uint64(29))


_POWERS: dict[int, np.ndarray] = {}


def _powers(factor: int, n: int) -> np.ndarray:
    if len(_POWERS.get(factor, ())) < n + 1:
        powers = np.full(n + 1, factor, np.uint64)
        powers[0] = 1
        _POWERS[factor] = np.cumprod(powers, dtype=np.uint64)
    return _POWERS[factor]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, from minima towards both ends of fixed blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: n - width + 1], left[width - 1 : n])


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of stretch starts that share an anchor: ``first, n, key, content`` arrays, chunk by chunk.

    ``data`` holds texts one after another and ``ends`` the end of the text at
    each byte. ``key`` hashes the bytes from the anchor on that all stretches
    of the run contain, ``content`` all bytes that any of them contains. The
    anchor is chosen among the places in the first half of a stretch.
    """
    choices = length // 2
    for at in range(0, len(data) - length + 1, CHUNK):
        part = data[at : at + CHUNK + length - 1]
        h = RollingHash(part)
        n_starts = len(part) - length + 1
        small = h.of(np.arange(n_starts + choices - 1), ANCHOR_BYTES)
        # The place in the low bits makes the leftmost of equal hashes the anchor.
        anchor = _sliding_minimum((small & ~np.uint64(CHUNK * 2 - 1)) | np.arange(len(small), dtype=np.uint64), choices)
        anchor = (anchor & np.uint64(CHUNK * 2 - 1)).astype(np.int64)
        starts = np.arange(n_starts)
        inside = ends[at : at + n_starts] - at - starts >= length
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (ends[at + 1 : at + n_starts] != ends[at : at + n_starts - 1])]
        first = np.flatnonzero(new)
        n = np.diff(np.r_[first, n_starts])
        first, n = first[inside[first]], n[inside[first]]
        yield first + at, n, h.of(anchor[first], length - choices + 1), h.of(first, n + length - 1) ^ (n.astype(np.uint64) << np.uint64(48))


def match_lengths(texts: list[bytes]) -> np.ndarray:
    """For each place in the joined texts, the longest match with any other place, not across texts.

    Each text is followed by one separator, which counts as a place. All separators
    are alike: a match beyond one is one with the same rest of a text, and is cut there.
    """
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int16) + 1
    symbols[ends] = 0
    n, order = len(symbols), _suffix_order(symbols)
    before = symbols[order - 1]
    before[order == 0] = -1
    change = np.flatnonzero(before[1:] != before[:-1]) + 1
    common = _common_prefix(symbols, order[change], order[change - 1])
    places = np.arange(n)
    longest = np.zeros(n, np.int64)
    # A run's first suffix is compared with the suffix above it, its last one with that below.
    for own in (order[change], order[change - 1]):
        sampled = np.full(n, -1, np.int64)
        sampled[own] = common
        last = np.maximum.accumulate(np.where(sampled >= 0, places, -1))
        longest = np.maximum(longest, np.where(last >= 0, sampled[last] - (places - last), 0))
    return np.minimum(longest, np.repeat(ends, np.diff(ends, prepend=-1)) - places)


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by doubling: suffixes are ordered by ever longer beginnings, until all differ."""
    n, known = len(symbols), 1
    used = np.bincount(symbols) > 0
    rank = (np.cumsum(used) - 1)[symbols]
    order, places = np.arange(n), np.arange(n)
    while True:
        top = int(rank.max()) + 2
        # As many known beginnings side by side as fit 62 bits.
        n_parts = max(2, int(62 / np.log2(top)))
        padded = np.r_[rank + 1, np.zeros(n_parts * known, np.int64)]
        suffixes = order[places]
        key = padded[suffixes]
        for k in range(1, n_parts):
            key = key * top + padded[suffixes + k * known]
        by_key = np.argsort(key)
        key, suffixes = key[by_key], suffixes[by_key]
        order[places] = suffixes
        new = np.r_[True, key[1:] != key[:-1]]
        # The place of the first of equals is their rank, so ranks that are final stay.
        rank[suffixes] = places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        known *= n_parts
        places = places[~(new & np.r_[new[1:], True])]
        if not len(places):
            return order


def _common_prefix(symbols: np.ndarray, a: np.ndarray, b: np.ndarray, step: int = 32) -> np.ndarray:
    windows = np.lib.stride_tricks.sliding_window_view(np.r_[symbols, np.full(2 * step, -1, symbols.dtype)], step)
    length, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(open_):
        x, y = a[open_] + length[open_], b[open_] + length[open_]
        differs = windows[x] != windows[y]
        same = ~differs.any(axis=1)
        length[open_] += np.where(same, step, differs.argmax(axis=1))
        open_ = open_[same]
    return length


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, t, first, n``: runs of places at which a stretch starts that also starts elsewhere.

    ``docs`` has ``doc_id, t, data``; ``t`` is a hash of ``data``. Every such place is in a run.
    """
    spark = docs.sparkSession
    runs_path = f"{work_root(spark)}/passage-runs-{uuid.uuid4().hex}"
    schema = "doc_id long, t long, first long, n int, key long, content long"
    docs.mapInArrow(_runs(length), schema).write.parquet(runs_path)
    runs = spark.read.schema(schema).parquet(runs_path)

    contents = _shared_contents(runs, ["doc_id", "t", "first", "n"])
    whole = _copied(runs, contents)
    one = F.struct("first", "n", "key", (F.col("n_contents") > MOST_INDEXED).alias("hot"))
    several = contents.where("n_contents > 1").groupBy("doc_id", "t").agg(F.collect_list(one).alias("runs")).checkpoint()

    def around(hot: bool) -> DataFrame:
        chosen = several.select("doc_id", "t", F.filter("runs", lambda r: r["hot"] == F.lit(hot)).alias("runs")).where("size(runs) > 0")
        texts = _with_rows(docs, chosen, "inner").select("doc_id", "t", F.inline("runs"), "data")
        return texts.select("doc_id", "t", "first", "n", "key", F.expr(f"substring(data, cast(first as int) + 1, n + {length - 1})").alias("bytes"))

    # A given number of tasks, since few bytes are much work here.
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    indexed = around(hot=False).repartition(n_tasks, "key").sortWithinPartitions("key").mapInArrow(_indexed(length), "doc_id long, t long, first long, n int")
    found = whole.union(indexed)
    if several.where(F.exists("runs", lambda r: r["hot"])).isEmpty():
        return found
    return found.union(_repeated_parts(around(hot=True), length))


def _shared_contents(runs: DataFrame, own: list[str]) -> DataFrame:
    """One run of each content whose key occurs twice or more, ``n_here`` times its content, and the key's ``n_contents``."""
    spark = runs.sparkSession
    # Any one run stands for all that are equal to it.
    by_content = runs.groupBy("key", "content").agg(F.count("*").alias("n_here"), *[F.first(c).alias(c) for c in own])
    by_key = by_content.groupBy("key").agg(F.sum("n_here").alias("n_runs"), F.count("*").alias("n_contents")).where("n_runs > 1")
    path = f"{work_root(spark)}/passage-contents-{uuid.uuid4().hex}"
    by_content.join(by_key, "key").write.parquet(path)
    return spark.read.parquet(path)


def _copied(runs: DataFrame, contents: DataFrame) -> DataFrame:
    # Copied contents grow with the corpus, so this join is by shuffle at every size.
    copied = contents.where("n_here > 1").select("key", "content").hint("merge")
    return runs.join(copied, ["key", "content"]).select("doc_id", "t", "first", "n")


def _repeated_parts(around: DataFrame, length: int) -> DataFrame:
    """Repeated starts among runs of few keys: parts of runs are compared, and divided while they differ but share a key."""
    spark = around.sparkSession
    path = f"{work_root(spark)}/passage-surroundings-{uuid.uuid4().hex}"
    around.select(F.monotonically_increasing_id().alias("run"), "doc_id", "t", "first", "n", "bytes").write.parquet(path)
    around = spark.read.parquet(path)
    open_, found = around.withColumn("parts", F.array(F.struct("first", "n"))), []
    for width in PART_STARTS:
        path = f"{work_root(spark)}/passage-parts-{uuid.uuid4().hex}"
        open_.select("run", "doc_id", "t", F.col("first").alias("begin"), "bytes", "parts").mapInArrow(
            _parts(length, width), "run long, doc_id long, t long, first long, n int, key long, content long"
        ).write.parquet(path)
        parts = spark.read.parquet(path)
        contents = _shared_contents(parts, ["run", "first", "n"])
        found.append(_copied(parts, contents))
        differing = contents.where("n_contents > 1").groupBy("run").agg(F.collect_list(F.struct("first", "n")).alias("parts"))
        open_ = around.join(differing, "run")
    return reduce(DataFrame.union, found)


def _with_rows(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    rows = broadcast_if_small(rows.withColumnsRenamed({"doc_id": "_id", "t": "_t"}), BROADCAST_ROWS)
    return docs.join(rows, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("t") == F.col("_t")), how)


def _in_parts(batch: pa.RecordBatch, n_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``n_bytes`` of data each; what is computed per byte takes many times that."""
    part = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(), dtype=np.int64) // n_bytes
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for start, end in zip(edges[:-1], edges[1:]):
        yield batch.slice(start, end - start)


def _runs(length: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _in_parts(whole, SEARCHED_BYTES)):
            texts = batch.column(2).cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            for first, n, key, content in anchored_runs(data, np.repeat(offsets[1:], np.diff(offsets)), length):
                row = np.searchsorted(offsets, first, "right") - 1
                own = [batch.column(k).take(pa.array(row)) for k in (0, 1)]
                values = [pa.array(first - offsets[row]), pa.array(n, pa.int32()), pa.array(key.view(np.int64)), pa.array(content.view(np.int64))]
                yield pa.RecordBatch.from_arrays([*own, *values], names=["doc_id", "t", "first", "n", "key", "content"])

    return run


def _indexed(length: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Rows arrive key by key; an index takes whole keys only."""

    def marked(rows: list[dict]) -> pa.RecordBatch:
        lengths = match_lengths([r["bytes"] for r in rows])
        size = np.array([len(r["bytes"]) + 1 for r in rows])
        hit = np.flatnonzero(lengths >= length)
        owner = np.searchsorted(np.cumsum(size), hit, "right")
        place = hit - (np.cumsum(size) - size)[owner]
        new = np.flatnonzero(np.r_[True, (np.diff(hit) != 1) | (np.diff(owner) != 0)]) if len(hit) else np.zeros(0, np.int64)
        columns = {k: pa.array([rows[i][k] for i in owner[new]], pa.int64()) for k in ("doc_id", "t")}
        first = np.array([rows[i]["first"] for i in owner[new]], np.int64) + place[new]
        return pa.RecordBatch.from_arrays([*columns.values(), pa.array(first), pa.array(np.diff(np.r_[new, len(hit)]), pa.int32())], names=["doc_id", "t", "first", "n"])

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if held >= INDEX_BYTES and row["key"] != rows[-1]["key"]:
                    yield marked(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row["bytes"])
        if rows:
            yield marked(rows)

    return run


def _parts(length: int, width: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Divides parts of runs at every ``width``-th place before the anchor, so that equal stretches are in like parts.

    ``key`` hashes the bytes that all stretches of a whole part contain, ``content`` those that any stretch here contains.
    """
    choices = length // 2

    def divided(batch: pa.RecordBatch) -> pa.RecordBatch:
        begin, texts, parts = batch.column(3).to_numpy(), batch.column(4).to_pylist(), batch.column(5)
        h = RollingHash(np.frombuffer(b"".join(texts), np.uint8))
        at = np.cumsum([0, *map(len, texts[:-1])])
        small = h.of(at[:, None] + np.arange(choices), ANCHOR_BYTES) & ~np.uint64(CHUNK * 2 - 1)
        anchor = begin + small.argmin(axis=1)
        row = np.repeat(np.arange(len(texts)), parts.value_lengths().to_numpy())
        first, n = (c.to_numpy() for c in parts.flatten().flatten())
        # Distances from the anchor fall from far to near; part k has those from k * width on.
        far = anchor[row] - first
        near = far - n + 1
        count = far // width - near // width + 1
        own = np.repeat(np.arange(len(row)), count)
        k = (far // width)[own] - (np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count))
        row, far, near = row[own], np.minimum(far[own], (k + 1) * width - 1), np.maximum(near[own], k * width)
        first, n, shift = anchor[row] - far, far - near + 1, (at - begin)[row]
        key = h.of(anchor[row] - k * width + shift, length - width + 1)
        content = h.of(first + shift, n + length - 1, 1) ^ (n.astype(np.uint64) << np.uint64(48))
        values = [pa.array(first), pa.array(n, pa.int32()), pa.array(key.view(np.int64)), pa.array(content.view(np.int64))]
        names = ["run", "doc_id", "t", "first", "n", "key", "content"]
        return pa.RecordBatch.from_arrays([*[batch.column(c).take(pa.array(row)) for c in range(3)], *values], names=names)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PART_ROWS):
                yield divided(batch.slice(at, PART_ROWS))

    return run


def cut_repeated_passages(docs: DataFrame, length: int) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Removed is every byte of the UTF-8 text that is covered by a stretch of
    ``length`` bytes which also starts elsewhere, in the same text or another.
    All stretches are judged on the input. ``kept`` is what remains, as bytes.
    Null and short texts lose nothing; rows that repeat lose all repeated parts alike.
    """
    if length < 4 * ANCHOR_BYTES:
        raise ValueError(f"passages must have {4 * ANCHOR_BYTES} bytes or more")
    data = F.coalesce("text", F.lit("")).cast("binary")
    docs = docs.select("doc_id", data.alias("data")).select("doc_id", F.xxhash64("data").alias("t"), "data")
    found = repeated_starts(docs, length).groupBy("doc_id", "t").agg(F.collect_list("first").alias("first"), F.collect_list("n").alias("n"))
    spans = found.mapInArrow(_merged(length), "doc_id long, t long, edges array<long>").checkpoint()
    rows = _with_rows(docs, spans, "left").select("doc_id", "data", "edges")
    return rows.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _merged(length: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """Starts and ends of the removed parts, in order, from all runs of a text."""

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for first, n in zip(batch.column(2), batch.column(3)):
                lo = first.values.to_numpy()
                hi = lo + n.values.to_numpy() + length - 1
                order = np.argsort(lo)
                lo, hi = lo[order], np.maximum.accumulate(hi[order])
                new = np.r_[True, lo[1:] > hi[:-1]]
                edges.append(np.c_[lo[new], hi[np.r_[new[1:], True]]].ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(edges, pa.list_(pa.int64()))], names=["doc_id", "t", "edges"])

    return run


def _cut(batches: Batches) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        out = []
        for data, removed in zip(batch.column(1), batch.column(2)):
            data, removed = data.as_py(), removed.as_py() or []
            edges = [0, *removed, len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((len(data), len(data) - len(kept), len(removed) // 2, kept))
        columns = [pa.array([row[k] for row in out], t) for k, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut all passages of 400 bytes that occur twice or more in all documents."""
    cut = cut_repeated_passages(read_table(spark, tables_dir, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
