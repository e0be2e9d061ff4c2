"""Running totals in value order and exact quantiles, without hot tasks.

A window ``partitionBy(group).orderBy(value)`` runs each group in one task;
when one group (a model run, or the whole table for a global quantile) holds a
large share of the rows, that task holds it all.  These operators split the
ordered rows into ranges instead:

1. ``repartitionByRange`` cuts the (group, value) order into contiguous
   ranges of similar size, and each row keeps the id of its range.  The
   result is checkpointed so every later reading sees the same ranges.
2. Totals per (group, range) form a small table, one row per range and
   group; a window over it gives each range the totals of the earlier ranges
   of its group.
3. A window partitioned by (group, range) adds the running totals inside each
   range, so no task holds more than one range.

Inputs are pre-aggregated to one row per distinct (group, value) first, so
the work grows with the number of distinct values, not of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import materialize

_RANGE = "_range"


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    sum_cols: list[str],
    descending: bool = False,
    num_ranges: int | None = None,
    suffix: str = "_cum",
) -> DataFrame:
    """Add inclusive running sums of ``sum_cols`` along ``order_col`` within each group.

    ``df`` must hold one row per distinct (group, order value).  For each row,
    ``<col><suffix>`` is the sum over rows of its group whose order value is at
    or before its own (ascending, or descending when ``descending``).
    """
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    keys = [*[F.col(g) for g in group_cols], order]
    # Without an explicit count the session's shuffle partitions are used and
    # adaptive execution may merge neighbouring small ranges, keeping the order.
    parted = df.repartitionByRange(num_ranges, *keys) if num_ranges else df.repartitionByRange(*keys)
    ranged = materialize(parted.withColumn(_RANGE, F.spark_partition_id()))
    totals = ranged.groupBy(*group_cols, _RANGE).agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols]
    )
    earlier = Window.partitionBy(*group_cols).orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *[F.col(g).alias(f"_g_{g}") for g in group_cols],
        F.col(_RANGE).alias("_g_range"),
        *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
    )
    within = Window.partitionBy(*group_cols, _RANGE).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.select(
        "*", *[F.sum(c).over(within).alias(f"_l_{c}") for c in sum_cols]
    )
    # Null-safe keys: a null group is a group like any other, never dropped.
    cond = F.col(_RANGE) == F.col("_g_range")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    joined = local.join(offsets, cond, how="inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"{c}{suffix}") for c in sum_cols],
    )


def exact_quantiles(df: DataFrame, value_col: str, probs: list[float]) -> DataFrame:
    """Exact quantiles of the non-null, non-NaN values of ``value_col``.

    One row: ``n`` and ``q0``, ``q1``, ... for ``probs``, each the linear
    interpolation at position p*(n-1) of the ascending values (repeats
    counted), null when n = 0.

    Values are first collapsed to distinct values with counts.  Their ranks come
    from range-partitioned running totals, so no task holds more than one range.
    """
    v = F.col(value_col)
    values = df.select(v.cast("double").alias("v")).where(v.isNotNull() & ~F.isnan(v))
    # Distinct values with their counts, written once: both the running ranks
    # and the total n read them without scanning the input again.
    counts = materialize(values.groupBy("v").agg(F.count(F.lit(1)).alias("c")))
    cum = running_totals(counts, [], "v", ["c"])
    n_df = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n"))
    # Positions needed: floor and ceil of p*(n-1) for every p.
    with_n = cum.crossJoin(F.broadcast(n_df))
    picks = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        start = F.col("c_cum") - F.col("c")
        picks += [
            F.max(F.when((start <= lo) & (lo < F.col("c_cum")), F.col("v"))).alias(f"_lo{i}"),
            F.max(F.when((start <= hi) & (hi < F.col("c_cum")), F.col("v"))).alias(f"_hi{i}"),
        ]
    found = with_n.agg(*picks)
    out = n_df.crossJoin(F.broadcast(found))
    cols = [F.col("n")]
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        q = lo + (hi - lo) * frac
        cols.append(F.when(F.col("n") > 0, q).alias(f"q{i}"))
    return out.select(*cols)
