"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.tables import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node, root`` for every node of ``links(a, b)`` that is linked to another.

    ``root`` is the smallest node that can be reached. Each round hangs the
    neighbours of every node on its smallest neighbour, first upwards, then
    downwards, until only stars are left; the number of rounds grows with the
    logarithm of the longest chain. Links are checkpointed each round, so a
    lost executor costs one round at most. Nothing but a count and a hash of
    the links reaches the driver.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = _state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        up = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = up.groupBy("a").agg(F.min("b").alias("m"))
        pairs = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        links = up.join(smallest, "a").select(F.inline(pairs)).where("a <> b").distinct().checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
