"""Reports over stored holdout scores of earlier runs.

Each (run_id, transaction_id) is one observation: copies delivered twice are
counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.codec import prediction_message
from txrisk.operators import metrics, runs, stats, thresholds
from txrisk.plans.prepared import _history_for_budget
from txrisk.sources.tables import read_holdout_scores, read_model_runs


def holdout_observations(spark: SparkSession, tables: str) -> DataFrame:
    """Stored holdout scores, one row per (run_id, transaction_id): delivered copies count once."""
    return metrics.observations(read_holdout_scores(spark, tables), extra=["tx_datetime", "tx_amount"])


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Exact ROC AUC per run (ties count half) with the fraud and non-fraud counts."""
    return metrics.roc_auc(holdout_observations(spark, tables))


def roc_auc_binned(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate ROC AUC per run over about a thousand equal-frequency score bins."""
    return metrics.roc_auc_binned(holdout_observations(spark, tables))


def bootstrap_resample(spark: SparkSession, tables: str) -> DataFrame:
    """Per-observation repeat counts of 100 reproducible Poisson bootstrap resamples per run."""
    return metrics.bootstrap_weights(holdout_observations(spark, tables))


def bootstrap_auc(spark: SparkSession, tables: str) -> DataFrame:
    """ROC AUC of each run on each of its 100 bootstrap resamples."""
    return metrics.bootstrap_auc(holdout_observations(spark, tables))


def bootstrap_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Mean bootstrap AUC per run, the figure runs are ranked by."""
    return metrics.bootstrap_mean(bootstrap_auc(spark, tables))


def confusion_at_threshold(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision and recall per run when flagging probability >= threshold."""
    return metrics.confusion_at_threshold(holdout_observations(spark, tables), threshold)


def precision_recall_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Precision and recall per run at every distinct score cut-off."""
    return metrics.precision_recall_curve(holdout_observations(spark, tables))


def threshold_at_precision(spark: SparkSession, tables: str) -> DataFrame:
    """Per run, the cut-off with the best recall among those with precision >= 0.95."""
    return metrics.threshold_at_precision(holdout_observations(spark, tables))


def evaluate_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Model report per run: counts, exact AUC and the cut-off chosen at precision 0.95."""
    return metrics.evaluate_holdout(holdout_observations(spark, tables))


def monthly_loss(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Fraud amount missed per run and UTC month at a threshold, against the monthly loss budget."""
    return thresholds.monthly_loss(holdout_observations(spark, tables), threshold)


def threshold_meets_budget(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each run's precision-0.95 cut-off catches enough fraud amount.

    The recall required is that of the worst historical month under the
    monthly loss budget; the recall achieved is the caught share of the run's
    fraud amount at its cut-off.
    """
    obs = holdout_observations(spark, tables)
    chosen = metrics.threshold_at_precision(obs)
    achieved = thresholds.achieved_amount_recall(obs, chosen)
    required = thresholds.required_recall(thresholds.monthly_fraud_totals(_history_for_budget(spark, tables)))
    req = F.broadcast(required.select(F.col("required_recall")))
    out = achieved.crossJoin(req)
    a, r = F.col("achieved_recall"), F.col("required_recall")
    return out.select(
        "run_id", "threshold", a.alias("achieved_recall"), r.alias("required_recall"),
        F.when(a.isNotNull() & r.isNotNull(), a >= r).alias("meets"),
    )


def threshold_cost_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Per run and cut-off: flagged volume, frauds caught, caught and missed fraud amount."""
    return thresholds.threshold_cost_curve(holdout_observations(spark, tables))


def encode_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored score as the JSON prediction message, copies included."""
    s = read_holdout_scores(spark, tables)
    return s.select(
        "run_id", "transaction_id",
        prediction_message(F.col("transaction_id"), F.col("probability"), F.col("prediction")).alias("value"),
    )


def _runs_by_start(spark: SparkSession, tables: str, experiment: str | None = None) -> DataFrame:
    """Runs that have holdout scores, with their start time from the run history."""
    scored = read_holdout_scores(spark, tables).select("run_id").distinct()
    hist = read_model_runs(spark, tables).select("run_id", "experiment", "started_at")
    if experiment is not None:
        hist = hist.where(F.col("experiment") == experiment)
    return scored.join(hist, "run_id", "inner")


def oldest_and_newest_scored_runs(spark: SparkSession, tables: str) -> tuple[str | None, str | None]:
    """The earliest- and latest-started runs having holdout scores (two ids)."""
    r = _runs_by_start(spark, tables).agg(
        F.min(F.struct("started_at", "run_id")).alias("a"), F.max(F.struct("started_at", "run_id")).alias("b")
    ).first()
    if r is None or r["a"] is None:
        return None, None
    return r["a"]["run_id"], r["b"]["run_id"]


def two_sample_ttest(spark: SparkSession, tables: str, run_old: str | None = None, run_new: str | None = None) -> DataFrame:
    """t-test of the newest scored run's bootstrap AUCs against the oldest's."""
    if run_old is None or run_new is None:
        run_old, run_new = oldest_and_newest_scored_runs(spark, tables)
    obs = holdout_observations(spark, tables).where(F.col("run_id").isin(run_old, run_new))
    return stats.two_sample_ttest(metrics.bootstrap_auc(obs), run_old, run_new)


def compare_with_champion(
    spark: SparkSession, tables: str, challenger: str | None = None, experiment: str = "tx-risk"
) -> DataFrame:
    """Challenger against the champion of the history, by bootstrap AUC and a t-test.

    The challenger defaults to the latest-started run of the experiment that
    has holdout scores.  The champion is the best run of the history once the
    challenger is left out; with no champion, or no scores for it, the
    champion's mean, the difference and the p-value are null.
    """
    if challenger is None:
        r = _runs_by_start(spark, tables, experiment).agg(F.max(F.struct("started_at", "run_id")).alias("b")).first()
        challenger = r["b"]["run_id"] if r and r["b"] else None
    champ = runs.champion_from_history(read_model_runs(spark, tables), experiment, exclude_run=challenger)
    champ_row = champ.select("run_id").first()
    champion = champ_row["run_id"] if champ_row else None
    runs_needed = [r for r in (champion, challenger) if r is not None]
    obs = holdout_observations(spark, tables).where(F.col("run_id").isin(*runs_needed))
    boot = metrics.bootstrap_auc(obs)
    means = metrics.bootstrap_mean(boot)
    ch = F.broadcast(means.where(F.col("run_id") == F.lit(challenger)).select(F.col("mean_auc").alias("challenger_mean")))
    base = spark.range(1).select(
        F.lit(champion).cast("string").alias("champion_run"),
        F.lit(challenger).cast("string").alias("challenger_run"),
    ).join(ch, F.lit(True), "left")  # a challenger without scores still gets its row
    if champion is None:
        test = spark.range(1).select(F.lit(None).cast("double").alias("champion_mean"), F.lit(None).cast("double").alias("p_value"))
    else:
        t = stats.two_sample_ttest(boot, champion, challenger)
        test = t.select(F.when(F.col("n1") > 0, F.col("m1")).alias("champion_mean"), "p_value")
    out = base.crossJoin(F.broadcast(test))
    return out.select(
        "champion_run", "challenger_run", "champion_mean", "challenger_mean",
        (F.col("challenger_mean") - F.col("champion_mean")).alias("mean_diff"),
        F.when(F.col("champion_mean").isNotNull(), F.col("p_value")).alias("p_value"),
    )
