"""Grouped quantiles that do not funnel a whole group through one task.

``percentile`` is exact but its final merge holds every distinct value of a
group in one task's memory; one station with a large share of the rows would
make that task the bottleneck or fail it. ``exact_quantile`` instead:

1. splits each group's values into fixed-width value bins and shuffles on
   (group, bin), so a hot group is spread over many tasks;
2. counts each (group, bin) with a map-side combined aggregate;
3. turns the small bin summary into each bin's starting rank per group and
   finds the (at most two) bins holding the ranks ``floor`` and ``ceil`` of
   ``q * (n - 1)``;
4. collapses the rows of those bins to distinct values with counts, ranks the
   distinct values, and interpolates linearly between the two order
   statistics.

The projected input rows are checkpointed (eagerly, into the shared
checkpoint folder) because the bin summary and the rank pass both read them:
the input, usually a chain of joins and windows, is computed once, and the
lineage below the quantile is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import APPROX_ACCURACY, DEFAULT_QUANTILE_BIN
from tidewatch.sources.tables import ensure_checkpoint_dir


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    q: float,
    *,
    out_col: str = "quantile",
    bin_width: float = DEFAULT_QUANTILE_BIN,
    extra_sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Exact ``q``-quantile of ``value`` per group, linear between ranks.

    Equals ``percentile(value, q)``: the order statistics at ranks
    ``floor(q*(n-1))`` and ``ceil(q*(n-1))`` counted from 0, blended by the
    fraction. Null values are ignored. ``extra_sums`` maps output names to
    row-level columns summed per group in the same pass, so callers can derive
    counts and sums without computing their input a second time. The result
    has ``keys``, ``_n`` (the non-null count), ``out_col`` and the extra sums.
    """
    if not 0.0 <= q <= 1.0:
        raise ValueError("q must lie in [0, 1]")
    extra_sums = extra_sums or {}
    v = F.col(value)
    rows = df.where(v.isNotNull()).select(
        *[F.col(k) for k in keys],
        v.cast("double").alias("_v"),
        F.floor(v / F.lit(bin_width)).alias("_bin"),
        *[c.alias(f"_x_{name}") for name, c in extra_sums.items()],
    )
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    part = [*keys, "_bin"]
    bins = rows.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_bin_n"),
        *[F.sum(f"_x_{name}").alias(f"_bs_{name}") for name in extra_sums],
    )
    by_group = Window.partitionBy(*keys)
    starts = bins.select(
        *part,
        "_bin_n",
        (F.sum("_bin_n").over(by_group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_bin_n")).alias(
            "_start"
        ),
        F.sum("_bin_n").over(by_group).alias("_n"),
    )
    rank = F.lit(q) * (F.col("_n") - 1)
    lo = F.floor(rank)
    hi = F.ceil(rank)

    def in_range(r: Column) -> Column:
        return (r >= F.col("_start")) & (r < F.col("_start") + F.col("_bin_n"))

    targets = starts.where(in_range(lo) | in_range(hi)).select(
        *part, "_start", lo.alias("_lo"), hi.alias("_hi"), (rank - lo).alias("_frac")
    )
    # Only the (at most two) bins holding the needed ranks are ranked, and their
    # rows are first collapsed to distinct values with counts.
    values = (
        rows.join(targets.select(*part), part, "left_semi")
        .groupBy(*part, "_v")
        .agg(F.count(F.lit(1)).alias("_vn"))
    )
    before = Window.partitionBy(*part).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.join(targets, part, "inner").select(
        *keys,
        "_v",
        "_lo",
        "_hi",
        "_frac",
        (F.col("_start") + F.sum("_vn").over(before) - F.col("_vn")).alias("_first"),
        "_vn",
    )

    def covers(r: str) -> Column:
        return (F.col(r) >= F.col("_first")) & (F.col(r) < F.col("_first") + F.col("_vn"))

    qv = ranked.where(covers("_lo") | covers("_hi")).groupBy(*keys).agg(
        F.max(F.when(covers("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(covers("_hi"), F.col("_v"))).alias("_vhi"),
        F.first("_frac").alias("_frac"),
    )
    totals = bins.groupBy(*keys).agg(
        F.sum("_bin_n").alias("_n"),
        *[F.sum(f"_bs_{name}").alias(name) for name in extra_sums],
    )
    value_at = F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))
    return totals.join(qv, list(keys), "inner").select(
        *keys, "_n", value_at.alias(out_col), *list(extra_sums)
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    qs: Sequence[float],
    names: Sequence[str],
    *,
    accuracy: int = APPROX_ACCURACY,
) -> list[Column]:
    """Aggregate expressions for approximate quantiles (mergeable sketch).

    ``percentile_approx`` keeps a bounded summary per partial aggregate, so it
    is safe for groups of any size; its rank error is at most ``n/accuracy``.
    Returns columns to use inside ``groupBy(...).agg``.
    """
    arr = F.percentile_approx(F.col(value), list(qs), accuracy)
    return [arr.getItem(i).alias(n) for i, n in enumerate(names)]
