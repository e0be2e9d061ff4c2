"""Run history of the training jobs: typed parameters, champion, appends.

The history is an append-only Parquet table with one row per run (run_id,
experiment, started_at, ended_at, status, params, roc_auc, val_roc_auc,
test_bootstrap_roc_auc, p_value, model_path).  Rows are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.schema import RUN_HISTORY_SCHEMA
from txrisk.sources.tables import conform

# Parameter-name suffixes MLlib logs for the tuned classifier settings.
PARAM_SUFFIXES = {
    "max_depth": "__maxDepth",
    "max_iter": "__maxIter",
    "subsampling_rate": "__subsamplingRate",
}


def _last_param(params: Column, suffix: str) -> Column:
    hits = F.filter(params, lambda e: e["key"].endswith(suffix))
    return F.when(F.size(hits) > 0, F.element_at(hits, -1)["value"])


def _as_int(text: Column) -> Column:
    d = text.try_cast("double")
    return F.when(d == F.floor(d), d.try_cast("int"))


def run_params(runs: DataFrame) -> DataFrame:
    """run_id, experiment and the typed max_depth, max_iter, subsampling_rate.

    Values come from the last params entry whose key ends in the setting's
    suffix; a missing entry or an unparseable value gives null.
    """
    p = F.col("params")
    return runs.select(
        "run_id",
        "experiment",
        _as_int(_last_param(p, PARAM_SUFFIXES["max_depth"])).alias("max_depth"),
        _as_int(_last_param(p, PARAM_SUFFIXES["max_iter"])).alias("max_iter"),
        _last_param(p, PARAM_SUFFIXES["subsampling_rate"]).try_cast("double").alias("subsampling_rate"),
    )


def champion_from_history(runs: DataFrame, experiment: str = "tx-risk", exclude_run: str | None = None) -> DataFrame:
    """The best earlier run of ``experiment`` by test_bootstrap_roc_auc, or no row.

    Runs without that metric (null or NaN) cannot be champion; status is not
    filtered.  Ties go to the latest started_at, then the greatest run_id.
    """
    m = F.col("test_bootstrap_roc_auc")
    cands = runs.where((F.col("experiment") == experiment) & m.isNotNull() & ~F.isnan(m))
    if exclude_run is not None:
        cands = cands.where(F.col("run_id") != exclude_run)
    best = cands.groupBy("experiment").agg(
        F.max(F.struct(m.alias("m"), F.col("started_at").alias("s"), F.col("run_id").alias("r"), F.col("model_path").alias("p"))).alias("b")
    )
    return best.select(
        "experiment",
        F.col("b.r").alias("run_id"),
        F.col("b.s").alias("started_at"),
        F.col("b.m").alias("test_bootstrap_roc_auc"),
        F.col("b.p").alias("model_path"),
    )


class RunHistory:
    """An append-only run history stored as Parquet in ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        try:
            return conform(self.spark.read.parquet(self.path), RUN_HISTORY_SCHEMA)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return self.spark.createDataFrame([], RUN_HISTORY_SCHEMA)
            raise

    def append(self, records: DataFrame) -> bool:
        """Append run records; refuse them all if any run_id is already present.

        Returns whether the records were written.  Existing rows are never
        touched: new files are added to the folder.
        """
        new = conform(records, RUN_HISTORY_SCHEMA)
        clash = new.join(self.read().select("run_id"), "run_id", "left_semi").limit(1).count()
        repeated = new.groupBy("run_id").count().where("count > 1").limit(1).count()
        if clash or repeated:
            return False
        new.write.mode("append").parquet(self.path)
        return True
