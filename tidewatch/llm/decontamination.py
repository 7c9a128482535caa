"""Find benchmark items inside documents: MinHash containment search by item size.

An item is contained if 0.8 or more of its distinct five-word shingles are in the
document. One of two to four words is contained if the document holds just these words in
a row. In scripts without spaces every character counts as a word. Items are partitioned by their number of shingles. An item of a
partition is represented by its smallest shingle hashes, just so many that a
document which holds none of them cannot reach the containment. Documents of any
length are searched for those minima; what they hit is verified on the shingles
themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.text import broadcast_if_small, let
from tidewatch.sources.tables import ensure_checkpoint_dir, read_table

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
#: Up to this many rows are joined by broadcast.
BROADCAST_ROWS = 500_000


#: Scripts that put no spaces between words.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}])"


def plain_words(text: Column) -> Column:
    """Runs of letters and digits in lower case, so that markup and punctuation don't hide an item."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def search_words(text: Column) -> Column:
    """The plain words, with each character of a script without spaces as a word of its own."""
    return plain_words(F.regexp_replace(text, UNSPACED, " $1 "))


def runs(tokens: Column, width: int) -> Column:
    """All runs of ``width`` words, as arrays."""
    many = F.transform(F.sequence(F.lit(1), F.size(tokens) - width + 1), lambda i: F.slice(tokens, i, width))
    return F.when(F.size(tokens) >= width, many).otherwise(F.array().cast("array<array<string>>"))


def shingles(tokens: Column, width: int = SHINGLE_WORDS) -> Column:
    """Distinct runs of ``width`` words; all words together if there are fewer, none without words."""
    many = F.transform(F.sequence(F.lit(1), F.size(tokens) - width + 1), lambda i: F.array_join(F.slice(tokens, i, width), " "))
    few = F.filter(F.array(F.array_join(tokens, " ")), lambda s: s != "")
    return F.when(F.size(tokens) >= width, F.array_distinct(many)).otherwise(few)


def shingle_hashes(tokens: Column, width: int = SHINGLE_WORDS) -> Column:
    """64-bit hashes of the same shingles, made from the hashes of their words."""

    def hashed(h: Column) -> Column:
        many = F.transform(F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(width))))
        return F.when(F.size(h) >= width, F.array_distinct(many)).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<long>"))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), hashed)


def item_minima(items: DataFrame, least: float = LEAST_CONTAINMENT) -> DataFrame:
    """``item, size_class, minimum``: the smallest shingle hashes of each item.

    Size class ``c`` holds items of ``2**c`` to ``2**(c+1) - 1`` shingles. At most
    ``(1 - least)`` of an item's shingles may be absent from a document, so one more
    than that number at the class's largest size cannot all be absent.
    """
    sized = items.select("item", shingle_hashes(F.col("words")).alias("hashes")).where(F.size("hashes") > 0)
    classed = sized.withColumn("size_class", F.floor(F.log2(F.size("hashes"))).cast("int"))
    n_minima = F.floor(F.lit(1 - least) * (F.pow(F.lit(2.0), F.col("size_class") + 1) - 1) + 1e-9).cast("int") + 1
    minima = F.slice(F.array_sort("hashes"), F.lit(1), n_minima)
    return classed.select("item", "size_class", F.explode(minima).alias("minimum"))


def find_contained_items(docs: DataFrame, items: DataFrame, least: float = LEAST_CONTAINMENT) -> DataFrame:
    """``doc_id, item_id, n_shingles, containment`` for each item that a document contains.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns
    are not used. Texts without words contain nothing and are contained nowhere. An item of
    one word is only found in a document of just this word. Rows that share an id are one document or item here: its
    best containment counts. Null ids are ids like any other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = items.select(F.struct("item_id", F.xxhash64("text").alias("h")).alias("item"), search_words(F.col("text")).alias("words")).dropDuplicates(["item"])
    short = [r.n for r in items.select(F.size("words").alias("n")).where(F.col("n").between(2, SHINGLE_WORDS - 1)).distinct().collect()]
    short_runs = [runs(F.col("words"), n) for n in sorted(short)]
    minima = broadcast_if_small(item_minima(items, least), BROADCAST_ROWS)
    rows = docs.select("doc_id", search_words(F.col("text")).alias("words"))
    # An item of fewer than five words has the hash of all its words' hashes.
    short_hashes = [F.array_distinct(F.transform(r, lambda run: F.xxhash64(F.transform(run, lambda w: F.xxhash64(w))))) for r in short_runs]
    hits = rows.select("doc_id", F.explode(F.concat(shingle_hashes(F.col("words")), *short_hashes)).alias("minimum")).join(minima, "minimum")
    candidates = hits.groupBy("doc_id", "item").agg(F.count("*").alias("n")).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("item").alias("items")).checkpoint()

    found = rows.join(broadcast_if_small(candidates, BROADCAST_ROWS), F.col("doc_id").eqNullSafe(F.col("_id")))
    held = F.concat(shingles(F.col("words")), *(F.transform(r, lambda run: F.array_join(run, " ")) for r in short_runs))
    found = found.select("doc_id", held.alias("held"), F.explode("items").alias("item"))
    exact = broadcast_if_small(items.select("item", shingles(F.col("words")).alias("wanted")), BROADCAST_ROWS)
    share = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    verified = found.join(exact, found["item"].eqNullSafe(exact["item"])).select("doc_id", found["item"]["item_id"].alias("item_id"), F.size("wanted").alias("n_shingles"), share.alias("containment"))
    best = F.max(F.struct("containment", "n_shingles")).alias("b")
    return verified.where(F.col("containment") >= least).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "b.n_shingles", "b.containment")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document contains no item, with all their columns."""
    found = find_contained_items(docs, items).select(F.col("doc_id").alias("_found")).distinct().checkpoint()
    return docs.join(broadcast_if_small(found, BROADCAST_ROWS), F.col("doc_id").eqNullSafe(F.col("_found")), "left_anti")


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
