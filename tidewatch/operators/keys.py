"""Key handling: null-safe grouping keys, first-seen dedup, anti-joins and
key-violation checks.

Stores are keyed like a SQL primary key, except that a null key part is a value
of its own: a null time equals a null time, so a rerun never reinserts it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def safe_key_columns(df: DataFrame, keys: Sequence[str], prefix: str = "_k") -> list[Column]:
    """Non-null stand-ins for possibly-null key columns.

    Each key becomes a flag ``isnull(k)`` and a value ``coalesce(k, <zero>)``.
    Plain equality on the pair is null-safe equality on ``k``, so joins and
    windows on them keep hash partitioning reusable (a ``<=>`` join condition is
    rewritten by the planner into keys that force another shuffle).
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols: list[Column] = []
    for i, k in enumerate(keys):
        c = F.col(k)
        cols.append(c.isNull().alias(f"{prefix}{i}n"))
        cols.append(F.coalesce(c, _zero_of(types[k])).alias(f"{prefix}{i}v"))
    return cols


def _zero_of(type_name: str) -> Column:
    if type_name == "string":
        return F.lit("")
    if type_name.startswith("timestamp") or type_name == "date":
        return F.lit("1970-01-01 00:00:00").cast(type_name)
    if type_name == "boolean":
        return F.lit(False)
    return F.lit(0).cast(type_name)


def safe_key_names(keys: Sequence[str], prefix: str = "_k") -> list[str]:
    names: list[str] = []
    for i, _ in enumerate(keys):
        names += [f"{prefix}{i}n", f"{prefix}{i}v"]
    return names


def with_safe_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the non-null stand-in columns of ``keys`` added."""
    names = safe_key_names(keys)
    if all(n in df.columns for n in names):
        return df
    return df.select("*", *safe_key_columns(df, keys))


def _from_safe_keys(keys: Sequence[str]) -> list[Column]:
    """``keys`` as they were before their stand-ins replaced them."""
    names = safe_key_names(keys)
    return [F.when(~F.col(flag), F.col(value)).alias(k) for k, flag, value in zip(keys, names[::2], names[1::2])]


def dedup_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], *, keep_safe_keys: bool = False) -> DataFrame:
    """One row per key (null-safe), the row with the lowest ``order`` winning.

    Written as a grouped ``min_by`` so the choice is deterministic; ``dropDuplicates``
    would keep an arbitrary row. Rows are dealt by key first: a few well-packed input
    files hold more rows than one task can sort in memory. The null-safe stand-in
    columns replace the keys on the way, so keys aren't moved twice. With ``keep_safe_keys``
    they stay in the result, so a following anti-join on them reuses this shuffle.
    """
    names = safe_key_names(keys)
    others = [c for c in df.columns if c not in keys]
    dealt = dealt_by_key(df.select(*safe_key_columns(df, keys), *others), names)
    best = F.min_by(F.struct(*others), F.struct(*order))
    out = dealt.groupBy(*names).agg(best.alias("_best"))
    picked = out.select(*names, *_from_safe_keys(keys), *[F.col(f"_best.{c}").alias(c) for c in others])
    return picked.select(*(names if keep_safe_keys else []), *df.columns)


def anti_join_new(incoming: DataFrame, stored_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key (null-safe, exact) is not in ``stored_keys``.

    The join is a plain equi-join on the null-safe stand-in columns, so an
    ``incoming`` already partitioned on them (see ``dedup_first``) is not
    shuffled again; only the stored keys move. They are never broadcast: keys take
    many times the room of the packed files that Spark judges their size by, and a
    broadcast passes through the driver.
    """
    names = safe_key_names(keys)
    cols = [c for c in incoming.columns if c not in names]
    left = with_safe_keys(incoming, keys)
    right = with_safe_keys(stored_keys.select(*keys), keys).select(*names)
    return left.join(right.hint("merge"), names, "left_anti").select(*cols)


def semi_join_stored(incoming: DataFrame, stored_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key (null-safe, exact) is in ``stored_keys``."""
    right = stored_keys.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    cond = None
    for k in keys:
        c = incoming[k].eqNullSafe(right[f"_s_{k}"])
        cond = c if cond is None else cond & c
    return incoming.join(right, cond, "left_semi")


def dealt_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` in as many parts as the session has shuffle partitions, by key.

    Unlike the parts of a plain shuffle, these aren't merged by their packed size, so
    what a task sorts or groups in memory stays a small share of the rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def key_violations(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keys (null-safe) that occur in more than one row, as a keyed store would
    refuse them: ``n_rows`` counts the rows and ``n_levels`` the distinct values
    of ``value`` among them, a null counting as one value."""
    v = F.col(value)
    n_levels = F.count_distinct(v) + F.max(F.when(v.isNull(), 1).otherwise(0))
    return (
        dealt_by_key(df, keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), n_levels.cast("bigint").alias("n_levels"))
        .where(F.col("n_rows") > 1)
    )
