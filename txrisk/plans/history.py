"""Run history reports and appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import runs
from txrisk.session import new_work_dir
from txrisk.sources.tables import read_model_runs


def run_params(spark: SparkSession, tables: str) -> DataFrame:
    """Each run's logged tuning parameters as typed columns."""
    return runs.run_params(read_model_runs(spark, tables))


def champion_from_history(spark: SparkSession, tables: str, experiment: str = "tx-risk") -> DataFrame:
    """The best earlier run of the experiment by mean bootstrap AUC, or no row."""
    return runs.champion_from_history(read_model_runs(spark, tables), experiment)


def history_copy(spark: SparkSession, tables: str) -> runs.RunHistory:
    """A new append-only history folder holding the stored run history."""
    history = runs.RunHistory(spark, new_work_dir(spark, "run-history"))
    history.append(read_model_runs(spark, tables))
    return history


def record_run(spark: SparkSession, tables: str, record: DataFrame) -> DataFrame:
    """Append ``record`` to a copy of the stored history; returns the history after it.

    A record whose run_id is already present is refused and the history is
    returned unchanged.
    """
    history = history_copy(spark, tables)
    history.append(record)
    return history.read()
