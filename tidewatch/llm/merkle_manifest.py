"""Sign a table with hash trees, prove each row's membership and check received copies.

Every row is a leaf. The rows with one value of a chosen column form a tree, and
the roots of these trees form one more tree, whose root signs the table. A node is
the digest of up to :data:`FANOUT` consecutive nodes below it.

A manifest keeps only every :data:`STORED_EVERY`-th level. The nodes between two
kept levels lie in aligned subtrees of at most ``FANOUT ** STORED_EVERY`` kept
nodes. A proof regenerates them from these kept nodes, takes the siblings and
drops them again. Each subtree is one small group, so no tree is ever one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.text import let

#: Nodes under one parent.
FANOUT = 8
#: Levels from one kept level to the next.
STORED_EVERY = 3

NO_COPY: Mapping[str, str] = {}


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of all parts in a row, taken as UTF-8 text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its number of bytes, a colon and its text; null as ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def write_manifest(rows: DataFrame, folder: str, *, columns: Sequence[str], tree: str, key: str, received: Mapping[str, str] = NO_COPY) -> None:
    """Sign ``columns`` of all rows and keep the manifest in a new ``folder``.

    Rows with one value of ``tree`` (a null is a value) form a tree, ordered by
    ``key``, nulls first; rows that share a key are ordered by their digests, and
    equal rows each have a leaf. ``received`` names, for some of the columns, those
    that hold what a reader received in their place; the proofs can check it.
    Other columns are not used. An empty table has no trees and no root.
    """
    spark = rows.sparkSession
    copied = [received.get(c, c) for c in columns]
    # A null sorts before all texts, and "-" before "=".
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("-"))
    leaves = rows.select(
        name.alias("tree"),
        F.col(key).alias("key"),
        row_digest([F.col(c) for c in columns]).alias("digest"),
        row_digest([F.col(c) for c in copied]).alias("received"),
    )
    leaves.write.parquet(f"{folder}/leaves")
    tops = _grow(spark.read.parquet(f"{folder}/leaves"), f"{folder}/rows")
    # The roots of the trees, in the order of their names, are the leaves of the last tree.
    roots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.col("digest").alias("received"))
    _grow(roots, f"{folder}/trees")


def _grow(leaves: DataFrame, folder: str) -> DataFrame:
    """Write every kept level of the trees over ``leaves(tree, key, digest, received)``; the roots."""
    spark = leaves.sparkSession
    order = ["tree", F.asc_nulls_first("key"), "digest", "copy"]
    # Numbering equal rows lets even a large group of them be dealt to several tasks.
    ordered = leaves.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.drop("copy").withColumn("slot", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    part = F.shiftright("slot", 33)
    # One row for each tree and written partition that has rows of it.
    runs = spark.read.parquet(f"{folder}/ordered").groupBy("tree", part.alias("part")).agg(F.min("slot").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs.select("tree", "part", (before - F.col("first")).alias("shift"), _height(F.sum("n").over(whole)).alias("height")).write.parquet(f"{folder}/runs")

    for level in _kept_levels(spark, folder):
        subtrees = _subtrees(_level(spark, folder, level).select("tree", "height", "place", "digest"), level)
        top = let(F.col("levels"), lambda levels: F.get(F.get(levels, F.col("up")), F.lit(0)))
        subtrees.select("tree", "height", "place", top.alias("digest")).write.parquet(f"{folder}/level-{level + STORED_EVERY}")
    return _roots(spark, folder)


def _kept_levels(spark: SparkSession, folder: str) -> range:
    """The kept levels that have nodes above them, leaves first."""
    highest = spark.read.parquet(f"{folder}/runs").agg(F.max("height")).first()[0] or 0
    return range(0, max(1, highest), STORED_EVERY)


def _roots(spark: SparkSession, folder: str) -> DataFrame:
    return _level(spark, folder, _kept_levels(spark, folder)[-1] + STORED_EVERY)


def _height(n: Column) -> Column:
    """Levels above ``n`` leaves: the octal digits of ``n - 1``."""
    return F.when(n == 1, 0).otherwise(F.length(F.conv(n - 1, 10, FANOUT))).cast("int")


def _level(spark: SparkSession, folder: str, level: int) -> DataFrame:
    """The kept nodes of one level. Trees that end below it have their root here, too."""
    if level:
        return spark.read.parquet(f"{folder}/level-{level}")
    rows = spark.read.parquet(f"{folder}/ordered").withColumn("part", F.shiftright("slot", 33))
    placed = rows.join(spark.read.parquet(f"{folder}/runs"), ["tree", "part"])
    return placed.select("tree", "height", (F.col("slot") + F.col("shift")).alias("place"), "key", "digest", "received")


def _subtrees(nodes: DataFrame, level: int) -> DataFrame:
    """Each aligned subtree with its kept ``nodes`` and the digests of all its levels, regenerated.

    ``up`` is how many levels it reaches up, which is less for a tree's last one.
    """
    fields = [c for c in nodes.columns if c not in ("tree", "height")]
    place = F.col("place")
    grouped = nodes.groupBy("tree", "height", F.floor(place / FANOUT**STORED_EVERY).alias("subtree")).agg(
        F.array_sort(F.collect_list(F.struct("place", *[c for c in fields if c != "place"]))).alias("nodes")
    )
    up = F.greatest(F.lit(0), F.least(F.lit(STORED_EVERY), F.col("height") - level))
    levels = F.array("nodes.digest")
    for _ in range(STORED_EVERY):
        levels = let(levels, lambda known: F.concat(known, F.array(_parents(F.element_at(known, -1)))))
    return grouped.select("tree", "height", F.col("subtree").alias("place"), "nodes", up.alias("up"), levels.alias("levels"))


def _parents(digests: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: digest(F.array_join(F.slice(digests, i * FANOUT + 1, F.lit(FANOUT)), "")))


def _siblings(digests: Column, i: Column) -> Column:
    """The other nodes of the run that holds node ``i``, before and after it."""
    own = F.pmod(i, F.lit(FANOUT))
    run = F.slice(digests, i - own + 1, F.lit(FANOUT))
    return F.struct(F.array_join(F.slice(run, F.lit(1), own), "").alias("left"), F.array_join(F.slice(run, own + 2, F.lit(FANOUT)), "").alias("right"))


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every signed row: ``key, leaf, received, subroot, root, proof``.

    ``subroot`` is the root of the row's tree and ``root`` that of the table.
    ``proof`` holds the siblings on the way from leaf to root, as the digests
    before and after the own node on each level. ``received`` is the leaf that the
    received values give.
    """
    no_siblings = F.array().cast("array<struct<left:string,right:string>>")
    root = _roots(spark, f"{folder}/trees").select("tree", no_siblings.alias("proof"), F.struct(F.col("digest").alias("root")).alias("roots"))
    trees = _descend(spark, f"{folder}/trees", root)
    roots = F.struct(F.col("digest").alias("subroot"), "roots.root").alias("roots")
    rows = _descend(spark, f"{folder}/rows", trees.select(F.col("key").alias("tree"), "proof", roots))
    return rows.select("key", F.col("digest").alias("leaf"), "received", "roots.*", "proof")


def _descend(spark: SparkSession, folder: str, roots: DataFrame) -> DataFrame:
    """All leaves with their proofs, given ``roots(tree, proof, roots)``; level by kept level."""
    above = roots.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(_kept_levels(spark, folder)):

        def proved(levels: Column) -> Column:
            def steps(i: Column) -> Column:
                own = [_siblings(levels[k], F.floor(i / FANOUT**k).cast("int")) for k in range(STORED_EVERY)]
                return F.slice(F.array(*own), F.lit(1), F.col("up"))

            return F.transform("nodes", lambda node, i: F.struct(node.alias("node"), steps(i).alias("steps")))

        subtrees = _subtrees(_level(spark, folder, level), level).withColumn("nodes", let(F.col("levels"), proved))
        found = subtrees.select("tree", "place", "nodes").join(above.select("tree", "place", "proof", "roots"), ["tree", "place"]).select("tree", "proof", "roots", F.inline("nodes"))
        above = found.select("tree", "node.*", F.concat("steps", "proof").alias("proof"), "roots")
    return above


def check_received(proofs: DataFrame) -> DataFrame:
    """``proofs`` with the root that each received row leads to, and whether it is the signed one."""
    folded = F.aggregate("proof", F.col("received"), lambda own, step: digest(step["left"], own, step["right"]))
    return proofs.withColumn("folded_root", folded).withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof, from leaf to root and left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))
