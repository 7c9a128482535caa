"""Mix sources to target weights by Pareto order sampling.

A source whose target is ``q`` times its size gives every document ``floor(q)``
certain copies. The remaining share is drawn: each document has an inclusion
probability, and documents are taken in the order of random odds divided by
inclusion odds until one doesn't fit the source's remaining words. The gap this leaves
is filled with documents that do, worked out from the counts of documents by size. The
number of Spark jobs is the same for every corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.text import broadcast_if_small, words
from tidewatch.sources.tables import ensure_checkpoint_dir, read_table

#: Ranks are 48-bit numbers. The rank at which a source is full is searched twelve
#: bits at a time, so no source is ever sorted as a whole.
RANK_BITS, STEP_BITS, STEPS = 48, 12, (36, 24)
#: Up to this many sources are joined by broadcast.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """``source, source_no, source_size, target``: what each source contributes, in words.

    ``sizes`` has ``source`` and ``size`` per document. Sources in code point
    order, null last, take the weights in turn. The mix is as large as the
    corpus. No target is over ``most_copies`` times its source's size; what is
    cut off goes to the others by weight. Since a source is cut off when its
    size by weight is small, one sum over the sources in that order finds the
    level at which the rest is reached. Works on one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    numbered = per_source.withColumn("source_no", F.row_number().over(by_name))
    turn = F.lit(list(weights))[F.pmod(F.col("source_no") - 1, F.lit(len(weights)))]
    capped = numbered.withColumn("weight", turn.cast("double")).withColumn("most", F.col("source_size") * most_copies)
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    # The words per weight left for this source and those after it, if all before it are cut off.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    share = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = capped.withColumn("share", share).withColumn("open", F.col("share") * F.col("weight") <= F.col("most"))
    first_open = F.min(F.when(F.col("open"), F.struct((F.col("most") / F.col("weight")).alias("ratio"), "share"))).over(everything)
    level = first_open["share"]
    return levels.select("source", "source_no", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most_copies: int = 3,
    seed: int = 17,
    chance: Column | None = None,
    keep_rows: bool = False,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, source, size, source_size, target, copies, taken``.

    ``copies`` is how often the mix holds the document and ``taken`` the words
    this gives. ``chance`` weighs a document's odds of inclusion within its
    source (1 if not given, null or not positive). The order depends only on ids, texts and
    ``seed``, so a rerun takes the same words. Null texts have size 0 and are never drawn;
    null sources are one source; rows that repeat are drawn separately. With
    ``keep_rows``, a column ``doc`` holds the whole row of ``docs``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chance = F.lit(1.0) if chance is None else chance.cast("double")
    kept = [F.struct("*").alias("doc")] if keep_rows else []
    sized = docs.select(
        "doc_id",
        "source",
        F.size(words(F.col("text"))).cast("long").alias("size"),
        F.when(chance > 0, chance).otherwise(1.0).alias("chance"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("luck"),
        F.monotonically_increasing_id().alias("row"),
        *kept,
    ).checkpoint()
    quota = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sized, weights, most_copies).withColumn("certain", F.least(F.floor(quota), F.lit(most_copies)).cast("long"))
    targets = targets.withColumn("to_draw", F.greatest(F.col("target") - F.col("certain") * F.col("source_size"), F.lit(0.0))).checkpoint()
    rows = sized.join(broadcast_if_small(targets, BROADCAST_SOURCES), sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    rows = rows.withColumn("rank", _rank(F.col("luck"), F.col("to_draw") / F.col("source_size") * F.col("chance")))
    candidates = rows.where("size > 0 and to_draw > 0").select("row", "source_no", "size", "rank", "to_draw")
    drawn = _draw(candidates)
    copies = F.col("certain") + F.when(F.col("drawn_row").isNotNull(), 1).otherwise(0)
    result = rows.join(drawn, rows["row"] == drawn["drawn_row"], "left").withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0).cast("long"))
    return result.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *(["doc"] if keep_rows else []))


def _rank(luck: Column, inclusion: Column) -> Column:
    """Random odds divided by inclusion odds, mapped to a 48-bit number in the same order."""
    inclusion = F.least(inclusion, F.lit(0.999999))
    u = (F.shiftrightunsigned(luck, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    odds = (u / (1 - u)) * ((1 - inclusion) / inclusion)
    return F.floor(odds / (1 + odds) * F.lit(float((1 << RANK_BITS) - 1))).cast("long")


def _draw(candidates: DataFrame) -> DataFrame:
    """``drawn_row``: per source, the rows of lowest rank that fill ``to_draw`` words, and those that fill the gap they leave."""
    first = _first_that_fit(candidates)
    taken = first.groupBy("source_no").agg(F.sum("size").alias("words"))
    gaps = candidates.select("source_no", "to_draw").distinct().join(taken, "source_no", "left")
    gaps = gaps.select("source_no", (F.col("to_draw") - F.coalesce("words", F.lit(0))).alias("gap")).checkpoint()
    rest = candidates.join(first.select("row"), "row", "left_anti").join(broadcast_if_small(gaps, BROADCAST_SOURCES), "source_no")
    rest = rest.where("size < 2 * gap").select("source_no", "row", "size", "rank", "gap").checkpoint()
    return first.select(F.col("row").alias("drawn_row")).union(_fill(rest).select("row"))


def _fill(rest: DataFrame) -> DataFrame:
    """``row`` of those ``rest(source_no, row, size, rank, gap)`` that fill each source's gap.

    The counts of documents by size say how many of each size fit, longer ones first;
    one more is taken if that comes closer. Of a size, the lowest ranks are taken.
    """
    sizes = rest.groupBy("source_no", "gap", "size").agg(F.count("*").alias("n"))
    listed = sizes.groupBy("source_no", "gap").agg(F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"))
    start = F.struct(F.col("gap").cast("double").alias("gap"), F.lit(None).cast("long").alias("spare"), F.array().cast("array<struct<size:long,n:long>>").alias("picks"))

    def pick(state: Column, size: Column) -> Column:
        n = F.least(size["n"], F.floor(state["gap"] / size["size"]).cast("long"))
        own = F.when(n > 0, F.array(F.struct(size["size"].alias("size"), n.alias("n")))).otherwise(F.array())
        # Sizes come in descending order, so the last one with a document left is the smallest.
        spare = F.when(n < size["n"], size["size"]).otherwise(state["spare"])
        return F.struct((state["gap"] - n * size["size"]).alias("gap"), spare.alias("spare"), F.concat(state["picks"], own).alias("picks"))

    filled = listed.select("source_no", F.explode(F.array(F.aggregate("sizes", start, pick))).alias("s"))
    one_more = F.when(F.col("s.spare") < 2 * F.col("s.gap"), F.array(F.struct(F.col("s.spare").alias("size"), F.lit(1).cast("long").alias("n")))).otherwise(F.array())
    picks = filled.select("source_no", F.inline(F.concat("s.picks", one_more))).groupBy("source_no", "size").agg(F.sum("n").alias("n"))
    # Each part of a size's documents is cut first, so a very common size is never one task.
    part = F.pmod(F.xxhash64("row"), F.lit(64)).alias("part")
    found = rest.join(picks, ["source_no", "size"]).select("source_no", "size", "row", "rank", "n", part).repartition("source_no", "size", "part")
    for group in (["source_no", "size", "part"], ["source_no", "size"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("rank", "row"))
        found = found.withColumn("place", place).where("place <= n").drop("place")
    return found


def _first_that_fit(candidates: DataFrame) -> DataFrame:
    """``source_no, row, size``: per source the rows of lowest rank, up to the first that doesn't fit ``to_draw`` words."""
    full = candidates.select("source_no", F.lit(0).cast("long").alias("cell"), F.col("to_draw").alias("left")).distinct()
    for shift in STEPS:
        in_cell = candidates.join(broadcast_if_small(full, BROADCAST_SOURCES), "source_no").where(F.shiftright("rank", shift + STEP_BITS) == F.col("cell"))
        cells = in_cell.groupBy("source_no", F.shiftright("rank", shift).alias("cell"), "left").agg(F.sum("size").alias("words"))
        reached = F.sum("words").over(Window.partitionBy("source_no").orderBy("cell"))
        over = cells.withColumn("reached", reached).where("reached > left")
        first = over.groupBy("source_no").agg(F.min(F.struct("cell", (F.col("left") - F.col("reached") + F.col("words")).alias("left"))).alias("c"))
        full = first.select("source_no", "c.cell", "c.left").checkpoint()
    placed = candidates.join(broadcast_if_small(full, BROADCAST_SOURCES), "source_no", "left").withColumn("own_cell", F.shiftright("rank", STEPS[-1]))
    # A source without a full cell has room for all its candidates.
    below = placed.where("cell is null or own_cell < cell").select("source_no", "row", "size")
    ranked = placed.where("own_cell = cell").withColumn("reached", F.sum("size").over(Window.partitionBy("source_no").orderBy("rank", "row")))
    fitting = ranked.where("reached <= left").select("source_no", "row", "size")
    return below.union(fitting).checkpoint()


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as :func:`mix_sources` takes it, with the columns of ``docs``.

    Each row gets its own copies, also where ids are null or repeat.
    """
    drawn = mix_sources(docs, keep_rows=True, **options).where("copies > 0")
    return drawn.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents with source weights 1, 2, 3 in turn and three copies at most."""
    return mix_sources(read_table(spark, tables_dir, "documents"), weights=(1, 2, 3), most_copies=3).drop("source")
