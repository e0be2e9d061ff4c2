"""Reports on models and their input, and jobs that extend or share the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import backtest, calibration, drift, history, sampling
from txrisk.operators.models import load_model
from txrisk.operators.scoring import decode_messages
from txrisk.plans.evaluation import holdout_observations
from txrisk.plans.prepared import prepare_transactions, prepared_rows
from txrisk.plans.training import default_model
from txrisk.schema import TRANSACTION_COLUMNS
from txrisk.session import new_work_dir
from txrisk.sources.tables import read_additions, read_tx_messages, scan_transactions


def accepted_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions of the stored topic records that decode, re-sent copies included."""
    return decode_messages(read_tx_messages(spark, tables)).where("accepted").select(*TRANSACTION_COLUMNS)


def extend_stored_history(spark: SparkSession, tables: str, additions: str) -> DataFrame:
    """Add the live transactions that the history lacks to the folder ``additions``.

    The history is the stored table together with what earlier runs added, and is
    returned as it stands afterwards.  Stored rows are never written again, and a
    second run over the same messages finds nothing to add.
    """
    stored = scan_transactions(spark, tables)
    known = stored.unionByName(read_additions(spark, additions))
    history.not_in_history(accepted_messages(spark, tables), known).write.mode("append").parquet(additions)
    return stored.unionByName(read_additions(spark, additions))


def extend_history(spark: SparkSession, tables: str) -> DataFrame:
    """The transaction history with the live transactions of the topic, each once."""
    return extend_stored_history(spark, tables, new_work_dir(spark, "additions"))


def mask_history(spark: SparkSession, tables: str, secret: str | None = None) -> DataFrame:
    """A stored copy of the history with tokens instead of transaction, customer and terminal ids."""
    folder = new_work_dir(spark, "masked")
    history.mask_history(scan_transactions(spark, tables), secret).write.parquet(folder)
    return spark.read.parquet(folder)


def calibrate_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Fraud probability that each run's scores stand for on its holdout."""
    return calibration.calibrate_scores(holdout_observations(spark, tables))


def monthly_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """AUC of each month's transactions under a model fitted on all earlier ones."""
    return backtest.monthly_backtest(prepare_transactions(spark, tables))


def permutation_importance(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Fall of a model's AUC on the test rows when a field's values are rearranged."""
    model = load_model(model_path or default_model(spark, tables)[1])
    return backtest.permutation_importance(sampling.test_rows(prepared_rows(spark, tables)), model)


def input_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Distance of each month's live transactions from the prepared history."""
    return drift.input_drift(prepared_rows(spark, tables), accepted_messages(spark, tables))
