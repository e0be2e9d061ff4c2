"""Decision thresholds against the business targets: precision and monthly loss.

Loss is the fraud amount a cut-off lets through, so recall against the loss
budget is amount-weighted: the caught share of fraud amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.timeparts import month_utc
from txrisk.operators.ranking import running_totals

MONTHLY_BUDGET = 500_000.0


def monthly_loss(obs: DataFrame, threshold: float = 0.5, budget: float = MONTHLY_BUDGET) -> DataFrame:
    """Per run and UTC month: frauds, fraud amount, missed frauds and amount, within budget."""
    fraud = F.col("tx_fraud") == 1
    missed = fraud & ~(F.col("probability") >= F.lit(threshold))
    amount = F.col("tx_amount")
    agg = obs.groupBy("run_id", month_utc("tx_datetime").alias("month")).agg(
        F.count(F.when(fraud, 1)).cast("long").alias("frauds"),
        F.coalesce(F.sum(F.when(fraud, amount)), F.lit(0.0)).alias("fraud_amount"),
        F.count(F.when(missed, 1)).cast("long").alias("missed"),
        F.coalesce(F.sum(F.when(missed, amount)), F.lit(0.0)).alias("missed_amount"),
    )
    return agg.withColumn("within_budget", F.col("missed_amount") <= F.lit(budget))


def monthly_fraud_totals(rows: DataFrame, budget: float = MONTHLY_BUDGET) -> DataFrame:
    """Per UTC month: rows, frauds, fraud share and amount, and the recall the budget requires."""
    fraud = F.col("tx_fraud") == 1
    agg = rows.groupBy(month_utc("tx_datetime").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(fraud, 1)).cast("long").alias("frauds"),
        F.coalesce(F.sum(F.when(fraud, F.col("tx_amount"))), F.lit(0.0)).alias("fraud_amount"),
    )
    fa = F.col("fraud_amount")
    return agg.select(
        "month",
        "rows",
        "frauds",
        (F.col("frauds") / F.col("rows")).alias("fraud_share"),
        "fraud_amount",
        F.when(fa > 0, F.greatest(F.lit(0.0), 1 - F.lit(budget) / fa)).otherwise(0.0).alias(
            "required_recall"
        ),
    )


def required_recall(monthly: DataFrame, budget: float = MONTHLY_BUDGET) -> DataFrame:
    """One row: the amount-weighted recall that keeps the worst month within budget."""
    with_fraud = monthly.where(F.col("frauds") > 0)
    worst = with_fraud.agg(
        F.count(F.lit(1)).cast("long").alias("months"),
        F.max(F.struct(F.col("fraud_amount").alias("a"), (-F.unix_date("month")).alias("d"))).alias("w"),
    )
    wa = F.col("w.a")
    return worst.select(
        F.lit(float(budget)).alias("budget"),
        "months",
        F.date_from_unix_date(-F.col("w.d")).alias("worst_month"),
        wa.alias("worst_fraud_amount"),
        F.when(wa > 0, F.greatest(F.lit(0.0), 1 - F.lit(budget) / wa)).otherwise(0.0).alias(
            "required_recall"
        ),
    )


def achieved_amount_recall(obs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per run: caught fraud amount over all fraud amount at the run's threshold.

    ``thresholds`` holds run_id and threshold (one row per run at most).
    """
    fraud = F.col("tx_fraud") == 1
    joined = obs.join(thresholds.select("run_id", "threshold"), "run_id", "left")
    caught = fraud & (F.col("probability") >= F.col("threshold"))
    agg = joined.groupBy("run_id").agg(
        F.first("threshold", ignorenulls=True).alias("threshold"),
        F.sum(F.when(fraud, F.col("tx_amount"))).alias("_all"),
        F.coalesce(F.sum(F.when(caught, F.col("tx_amount"))), F.lit(0.0)).alias("_caught"),
    )
    return agg.select(
        "run_id",
        "threshold",
        F.when(F.col("threshold").isNotNull() & (F.col("_all") > 0), F.col("_caught") / F.col("_all")).alias(
            "achieved_recall"
        ),
    )




def threshold_cost_curve(obs: DataFrame) -> DataFrame:
    """Flagged volume against caught and missed fraud amount at every cut-off.

    One row per run and distinct score c: flagged (observations with
    probability >= c), tp, false_positives, caught_amount (fraud amount
    flagged) and missed_amount (fraud amount below c).  Observations are
    collapsed to one row per distinct score, then walked in descending score
    order with skew-safe running totals.
    """
    fraud = F.col("tx_fraud") == 1
    # Amounts are summed as decimals so caught + missed is exactly the total.
    amount = F.col("tx_amount").cast("decimal(38,9)")
    counts = obs.groupBy("run_id", "probability").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count(F.when(fraud, 1)).cast("long").alias("pos"),
        F.coalesce(F.sum(F.when(fraud, amount)), F.lit(0).cast("decimal(38,9)")).alias("amount"),
    )
    cum = running_totals(counts, ["run_id"], "probability", ["n", "pos", "amount"], descending=True)
    totals = cum.groupBy("run_id").agg(F.sum("amount").alias("_fraud_amount"))
    return cum.join(totals, "run_id").select(
        "run_id",
        F.col("probability").alias("threshold"),
        F.col("n_cum").cast("long").alias("flagged"),
        F.col("pos_cum").cast("long").alias("tp"),
        (F.col("n_cum") - F.col("pos_cum")).cast("long").alias("false_positives"),
        F.col("amount_cum").cast("double").alias("caught_amount"),
        (F.col("_fraud_amount") - F.col("amount_cum")).cast("double").alias("missed_amount"),
    )
