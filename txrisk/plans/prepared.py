"""Cleaning, the prepared table and reports over transactions.

``prepare_transactions`` is the re-runnable cleaning job; the other functions
expose each rule, the fences, and the reports built on prepared rows.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.codec import encode_transaction_value
from txrisk.operators import behaviour, cleaning, features, sampling, thresholds
from txrisk.session import new_work_dir
from txrisk.sources.published import PublishedTable
from txrisk.sources.tables import read_additions, write_parquet_replacing
from txrisk.sources.tables import scan_transactions as _scan


def scan_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """The stored transaction history with the nine declared columns and types."""
    return _scan(spark, tables)


def work_stage(spark: SparkSession, name: str):
    """A stage that writes a table once to a new work folder and reads it back."""

    def stage(df: DataFrame) -> DataFrame:
        return write_parquet_replacing(df, new_work_dir(spark, name))

    return stage


def prepared_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The four cleaning rules applied in order to the whole history.

    The de-duplicated, complete rows are written once to a work folder, so the
    history is scanned and shuffled once for both the quartiles and the rows.
    """
    return cleaning.prepare(_scan(spark, tables), stage=work_stage(spark, "deduplicated"))


def drop_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The history with one copy of each distinct row."""
    return cleaning.drop_duplicates(_scan(spark, tables))


def drop_missing(spark: SparkSession, tables: str) -> DataFrame:
    """The history without rows that miss a value or have a NaN amount."""
    return cleaning.drop_missing(_scan(spark, tables))


def drop_amount_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """The history without amounts outside the Tukey fences of all amounts."""
    return cleaning.drop_amount_outliers(_scan(spark, tables))


def drop_unknown_customer(spark: SparkSession, tables: str) -> DataFrame:
    """The history without rows of the unknown customer -9999."""
    return cleaning.drop_unknown_customer(_scan(spark, tables))


def _deduped_complete(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.drop_missing(cleaning.drop_duplicates(_scan(spark, tables)))


def amount_fences(spark: SparkSession, tables: str) -> DataFrame:
    """Exact quartiles and fences the cleaning job applies (after rules 1 and 2)."""
    return cleaning.amount_fences(_deduped_complete(spark, tables))


def amount_fences_approx(spark: SparkSession, tables: str) -> DataFrame:
    """One-pass, bounded-error estimate of the same quartiles and fences."""
    return cleaning.amount_fences_approx(_deduped_complete(spark, tables))


def cleaning_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows each cleaning rule removes, split by fraud label."""
    return cleaning.cleaning_report(_scan(spark, tables), stage=work_stage(spark, "row-copies"))


def run_prepare_job(
    spark: SparkSession, tables: str, output: str, additions: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Clean the history and publish it as the current version of the table in ``output``.

    ``additions`` is a folder of live transactions that belong to the history, too.
    Returns the prepared table as stored and the per-rule report.
    """
    raw = _scan(spark, tables)
    if additions is not None:
        raw = raw.unionByName(read_additions(spark, additions))
    prepared, report = cleaning.prepare_with_report(raw, stage=work_stage(spark, "row-copies"))
    return PublishedTable(spark, output).publish(prepared), report


def prepare_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaning job: prepared rows written as Parquet, then read back."""
    prepared, _ = run_prepare_job(spark, tables, new_work_dir(spark, "prepared"))
    return prepared


def write_prepared(spark: SparkSession, tables: str) -> DataFrame:
    """Prepared rows stored in a folder (replacing earlier contents) and read back."""
    return write_parquet_replacing(prepared_rows(spark, tables), new_work_dir(spark, "prepared"))


def hour_of_day(spark: SparkSession, tables: str) -> DataFrame:
    """The UTC hour of each transaction."""
    t = features.with_time_features(_scan(spark, tables))
    return t.select("transaction_id", "tx_datetime", "hour")


def time_of_day(spark: SparkSession, tables: str) -> DataFrame:
    """The UTC hour and six-hour bucket of each transaction."""
    t = features.with_time_features(_scan(spark, tables))
    return t.select("transaction_id", "hour", "time_of_day")


def encode_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Each transaction as one JSON message value, labels included."""
    return _scan(spark, tables).select("transaction_id", encode_transaction_value().alias("value"))


def fraud_rate_by_time_of_day(spark: SparkSession, tables: str) -> DataFrame:
    """Prepared transactions, frauds, fraud rate and fraud amount per six-hour bucket."""
    t = features.with_time_features(prepared_rows(spark, tables))
    fraud = F.col("tx_fraud") == 1
    agg = t.groupBy("time_of_day").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(fraud, 1)).cast("long").alias("frauds"),
        F.coalesce(F.sum(F.when(fraud, F.col("tx_amount"))), F.lit(0.0)).alias("fraud_amount"),
    )
    return agg.select(
        "time_of_day", "rows", "frauds", (F.col("frauds") / F.col("rows")).alias("fraud_rate"), "fraud_amount"
    )


def _history_for_budget(spark: SparkSession, tables: str) -> DataFrame:
    """Rules 1, 2 and 4: outliers stay, since large frauds are real losses."""
    return cleaning.drop_unknown_customer(_deduped_complete(spark, tables))


def monthly_fraud_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly transactions and fraud with the recall the loss budget requires; outliers kept."""
    return thresholds.monthly_fraud_totals(_history_for_budget(spark, tables))


def required_recall(spark: SparkSession, tables: str) -> DataFrame:
    """The amount-weighted recall that keeps the worst month's missed fraud within budget."""
    monthly = thresholds.monthly_fraud_totals(_history_for_budget(spark, tables))
    return thresholds.required_recall(monthly)


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """The reproducible 70/30 side of each prepared transaction."""
    s = sampling.with_split(prepared_rows(spark, tables))
    return s.select("transaction_id", "tx_fraud", "split")


def prepared_split_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and amount on each side of the split, per fraud label."""
    s = sampling.with_split(prepared_rows(spark, tables))
    return s.groupBy("split", "tx_fraud").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.sum("tx_amount").alias("amount")
    )


def sample_capped(spark: SparkSession, tables: str) -> DataFrame:
    """A 10% pseudo-random sample of the history capped at 400 rows, independent of file order."""
    return sampling.sample_capped(_scan(spark, tables))


def one_hot(spark: SparkSession, tables: str) -> DataFrame:
    """The time-of-day bucket of each prepared transaction as three indicator slots."""
    t = features.with_time_features(prepared_rows(spark, tables))
    return t.select(
        "transaction_id", "time_of_day", features.one_hot_time_of_day(F.col("time_of_day")).alias("ohe")
    )


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """The six-slot feature vector of each prepared transaction."""
    f = features.with_features(prepared_rows(spark, tables))
    return f.select("transaction_id", "tx_fraud", "features")


def _split_features(spark: SparkSession, tables: str) -> DataFrame:
    return features.with_features(sampling.with_split(prepared_rows(spark, tables)))


def scaler_stddevs(spark: SparkSession, tables: str) -> DataFrame:
    """Per-slot sample standard deviations learnt from the training rows."""
    f = _split_features(spark, tables)
    return features.stddev_table(f.where(F.col("split") == "train"))


def scale_features(spark: SparkSession, tables: str) -> DataFrame:
    """Feature vectors divided by the training standard deviations, without centring."""
    f = _split_features(spark, tables)
    s = features.slot_stddevs(f.where(F.col("split") == "train"))
    return features.scale_by(f, s).select("transaction_id", "split", "scaled")


def behaviour_features(spark: SparkSession, tables: str) -> DataFrame:
    """Prepared transactions with the recent history of their customer and terminal."""
    return behaviour.behaviour_features(prepared_rows(spark, tables))


def terminal_fraud_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Traffic and fraud per terminal over prepared rows.

    One row per terminal: rows, frauds, fraud_rate, fraud_amount and share,
    its fraction of all prepared rows.  A terminal taking a large part of the
    traffic is summed per task before the shuffle (partial aggregation), so
    no task receives its rows; the total is a one-row aggregate broadcast to
    every task.
    """
    rows = prepared_rows(spark, tables)
    fraud = F.col("tx_fraud") == 1
    per = rows.groupBy("terminal_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(fraud, 1)).cast("long").alias("frauds"),
        F.coalesce(F.sum(F.when(fraud, F.col("tx_amount"))), F.lit(0.0)).alias("fraud_amount"),
    )
    total = F.broadcast(rows.agg(F.count(F.lit(1)).alias("_all")))
    return per.crossJoin(total).select(
        "terminal_id", "rows", "frauds",
        (F.col("frauds") / F.col("rows")).alias("fraud_rate"),
        "fraud_amount",
        (F.col("rows") / F.col("_all")).alias("share"),
    )


def main(argv: list[str] | None = None) -> None:
    """Scheduled cleaning job: ``python -m txrisk.plans.prepared``.

    Reads the history from ``--tables`` (default ``$TXRISK_TABLES``), with the live
    transactions in ``--additions`` (default ``$TXRISK_ADDITIONS``) if given, and
    publishes the prepared table in ``--output`` (default ``$TXRISK_PREPARED``), where
    it replaces the version of the run before.  Prints the per-rule report.
    """
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--tables", default=os.environ.get("TXRISK_TABLES"))
    parser.add_argument("--output", default=os.environ.get("TXRISK_PREPARED"))
    parser.add_argument("--additions", default=os.environ.get("TXRISK_ADDITIONS"))
    args = parser.parse_args(argv)
    if not args.tables or not args.output:
        parser.error("--tables and --output (or TXRISK_TABLES and TXRISK_PREPARED) are required")
    spark = (
        SparkSession.builder.appName("prepare-transactions").config("spark.ui.enabled", "false").getOrCreate()
    )
    _, report = run_prepare_job(spark, args.tables, args.output, args.additions)
    report.orderBy("step", "tx_fraud").show(truncate=False)


if __name__ == "__main__":
    main()
