"""Comparison of two samples of replicate metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.student import student_t_two_sided_p


def two_sample_ttest(boot: DataFrame, run_old: str, run_new: str) -> DataFrame:
    """Two-sided, equal-variance Student t-test of run_new's AUCs against run_old's.

    ``boot`` holds run_id, replicate, auc.  One row: run_old, run_new, n1, n2,
    m1, m2, mean_diff = m2 - m1, t, df, p_value; t and p_value are null when
    the pooled variance is zero or df < 1.  Counts, means and variances are
    a partial aggregation, so any number of replicates is fine.
    """
    a = F.col("auc")
    valid = boot.where(a.isNotNull() & ~F.isnan(a) & F.col("run_id").isin(run_old, run_new))
    stats = valid.agg(
        *[
            agg(F.when(F.col("run_id") == r, a)).alias(f"{name}{i}")
            for i, r in ((1, run_old), (2, run_new))
            for name, agg in (("n", F.count), ("m", F.avg), ("v", F.var_samp))
        ]
    )
    n1, n2 = F.col("n1"), F.col("n2")
    v1 = F.coalesce(F.col("v1"), F.lit(0.0))
    v2 = F.coalesce(F.col("v2"), F.lit(0.0))
    dfree = n1 + n2 - 2
    pooled = ((n1 - 1) * v1 + (n2 - 1) * v2) / dfree
    ok = (dfree >= 1) & (pooled > 0) & (n1 > 0) & (n2 > 0)
    t = F.when(ok, (F.col("m1") - F.col("m2")) / F.sqrt(pooled * (1.0 / n1 + 1.0 / n2)))
    return stats.select(
        F.lit(run_old).alias("run_old"),
        F.lit(run_new).alias("run_new"),
        n1.cast("long").alias("n1"),
        n2.cast("long").alias("n2"),
        F.col("m1"),
        F.col("m2"),
        (F.col("m2") - F.col("m1")).alias("mean_diff"),
        t.alias("t"),
        dfree.cast("long").alias("df"),
        F.when(ok, student_t_two_sided_p(t, dfree)).alias("p_value"),
    )
