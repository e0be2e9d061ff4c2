"""Distance of each month's live transactions from the history, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.timeparts import hour_utc, month_utc
from txrisk.operators.ranking import running_totals
from txrisk.session import materialize

FEATURES = ["tx_amount", "terminal_id", "hour"]


def _values(rows: DataFrame, month) -> DataFrame:
    """One row per feature of each transaction."""
    columns = {"tx_amount": F.col("tx_amount"), "terminal_id": F.col("terminal_id"), "hour": hour_utc("tx_datetime")}
    entries = [F.struct(F.lit(f).alias("feature"), columns[f].cast("double").alias("value")) for f in FEATURES]
    return rows.select(month.alias("month"), F.explode(F.array(*entries)).alias("e")).select("month", "e.*")


def input_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """Per UTC month of ``live`` and feature: row counts, means and the distribution distance.

    ``distance`` is the largest difference between the shares of historic and of live
    values up to any value, 0 for equal distributions and at most 1.  The whole
    history serves every month.  Without history its mean and the distance are null.
    Both inputs need tx_datetime, tx_amount and terminal_id without nulls.

    Rows are first counted per distinct value; one ordered walk per feature then
    carries a running total for the history and one for each month.  The live rows and
    the counts are written once, so messages are decoded and the history read one time.
    """
    live_values = _values(materialize(live.select("tx_datetime", "tx_amount", "terminal_id")), month_utc("tx_datetime"))
    months = [r["month"] for r in live_values.select("month").distinct().orderBy("month").collect()]
    values = _values(history, F.lit(None).cast("date")).unionByName(live_values)
    parts = {"h": F.col("month").isNull(), **{f"m{i}": F.col("month") == F.lit(m) for i, m in enumerate(months)}}
    counts = materialize(
        values.groupBy("feature", "value").agg(*[F.count(F.when(c, 1)).alias(p) for p, c in parts.items()])
    )
    walked = running_totals(counts, ["feature"], "value", list(parts))
    sizes = counts.groupBy("feature").agg(
        *[F.sum(p).alias(f"{p}_n") for p in parts],
        *[F.try_divide(F.sum(F.when(F.col(p) > 0, F.col("value") * F.col(p))), F.sum(p)).alias(f"{p}_mean") for p in parts],
    )
    both = walked.join(F.broadcast(sizes), "feature")  # one row for each feature

    def share(part: str):
        return F.when(F.col(f"{part}_n") > 0, F.col(f"{part}_cum") / F.col(f"{part}_n"))

    gaps = both.groupBy("feature").agg(*[F.max(F.abs(share("h") - share(p))).alias(f"{p}_gap") for p in parts])
    found = [
        F.struct(
            F.lit(m).alias("month"), F.col("feature"), F.col("h_n").alias("history_rows"),
            F.col(f"m{i}_n").alias("live_rows"), F.col("h_mean").alias("history_mean"),
            F.col(f"m{i}_mean").alias("live_mean"), F.col(f"m{i}_gap").alias("distance"),
        )
        for i, m in enumerate(months)
    ]
    schema = (
        "month date, feature string, history_rows long, live_rows long, history_mean double, live_mean double, distance double"
    )
    if not found:
        return history.sparkSession.createDataFrame([], schema)
    return sizes.join(gaps, "feature").select(F.explode(F.array(*found)).alias("r")).select("r.*")
