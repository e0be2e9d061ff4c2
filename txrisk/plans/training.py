"""Model fitting, tuning, scoring and the two training jobs.

The two training jobs fit anew in every run, on the prepared rows that they are
given.  Only reports reuse fitted models: the default model (fitted on the 'train'
side of the prepared table) and the tuning results of a table are kept per
application and tables folder.
"""

from __future__ import annotations

import argparse
import os
import threading
import uuid
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import metrics, models, runs, sampling
from txrisk.plans.prepared import prepare_transactions, prepared_rows, write_prepared
from txrisk.schema import RUN_HISTORY_SCHEMA
from txrisk.session import new_work_dir
from txrisk.sources.published import PublishedTable
from txrisk.sources.tables import read_model_runs

_lock = threading.Lock()
_fitted: dict[tuple, object] = {}


def _key(spark: SparkSession, tables: str, what: str) -> tuple:
    return (spark.sparkContext.applicationId, os.path.abspath(tables), what)


def _memo(spark: SparkSession, tables: str, what: str, build):
    key = _key(spark, tables, what)
    with _lock:
        if key in _fitted:
            return _fitted[key]
    value = build()
    with _lock:
        _fitted.setdefault(key, value)
        return _fitted[key]


def train_and_test(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """The prepared table's 'train' and 'test' sides."""
    prep = prepared_rows(spark, tables)
    return sampling.train_rows(prep), sampling.test_rows(prep)


def default_model(spark: SparkSession, tables: str) -> tuple[PipelineModel, str]:
    """The chain fitted with default settings on the 'train' rows, and its saved path."""

    def build():
        train, _ = train_and_test(spark, tables)
        model = models.fit_model(train)
        path = models.save_model(model, new_work_dir(spark, "models"), uuid.uuid4().hex)
        return model, path

    return _memo(spark, tables, "default-model", build)


def fit_gbt(spark: SparkSession, tables: str) -> DataFrame:
    """Test rows scored by the default model: margin, probability and class."""
    model, _ = default_model(spark, tables)
    _, test = train_and_test(spark, tables)
    return models.score(model, test, keep=["transaction_id", "tx_fraud"])


def fit_feature_chain(spark: SparkSession, tables: str) -> DataFrame:
    """Test rows with the chain's feature vectors, scaled vectors and scores."""
    from pyspark.ml.functions import vector_to_array

    model, _ = default_model(spark, tables)
    _, test = train_and_test(spark, tables)
    out = model.transform(test)
    p = vector_to_array("probability")[1]
    return out.select(
        "transaction_id",
        vector_to_array("features").alias("features"),
        vector_to_array("scaled").alias("scaled"),
        p.alias("probability"),
        F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )


def score_batch(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """All prepared rows scored by a saved model (the default one if none is named)."""
    model = models.load_model(model_path or default_model(spark, tables)[1])
    return models.score(model, prepared_rows(spark, tables), keep=["transaction_id"])


def save_and_load_model(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of the fitted model and of its saved copy loaded in a fresh session."""
    model, _ = default_model(spark, tables)
    path = models.save_model(model, new_work_dir(spark, "models"), uuid.uuid4().hex)
    fresh = spark.newSession()
    loaded = PipelineModel.load(path)
    _, test = train_and_test(fresh, tables)
    before = models.score(model, test, keep=test.columns).withColumnRenamed(
        "probability", "probability_saved"
    ).drop("margin", "prediction")
    after = models.score(loaded, before, keep=["transaction_id", "probability_saved"])
    return after.select("transaction_id", "probability_saved", F.col("probability").alias("probability_loaded"))


def tune_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Validation AUC of each of the 18 grid candidates and the chosen one."""
    return _memo(spark, tables, "tuned", lambda: models.tune_holdout(write_prepared(spark, tables)))[0]


def best_candidate(spark: SparkSession, tables: str) -> DataFrame:
    """The grid candidate with the best validation AUC."""
    return models.best_candidate(tune_holdout(spark, tables))


def _params_entries(model: PipelineModel) -> list[tuple[str, str]]:
    gbt = model.stages[-1]
    return [
        (f"{gbt.uid}__maxDepth", str(gbt.getOrDefault("maxDepth"))),
        (f"{gbt.uid}__maxIter", str(gbt.getOrDefault("maxIter"))),
        (f"{gbt.uid}__subsamplingRate", str(gbt.getOrDefault("subsamplingRate"))),
    ]


def _record(spark: SparkSession, **values) -> DataFrame:
    row = {f.name: values.get(f.name) for f in RUN_HISTORY_SCHEMA.fields}
    return spark.createDataFrame([row], RUN_HISTORY_SCHEMA)


def run_training_job(
    rows: DataFrame, history: runs.RunHistory, models_dir: str, experiment: str = "tx-risk",
    candidates: list[dict] | None = None,
) -> DataFrame:
    """Daily training: tune on all prepared ``rows``, refit, save, then append the run.

    The record is appended only after the model folder was written.  Returns
    the appended record.
    """
    spark, started = rows.sparkSession, datetime.now(timezone.utc)
    _, model, chosen = models.tune_holdout(rows, candidates)
    run_id = uuid.uuid4().hex
    path = models.save_model(model, models_dir, run_id)
    record = _record(
        spark, run_id=run_id, experiment=experiment, started_at=started,
        ended_at=datetime.now(timezone.utc), status="FINISHED",
        params=[{"key": k, "value": v} for k, v in _params_entries(model)],
        roc_auc=chosen["auc"], model_path=path,
    )
    if not history.append(record):
        raise RuntimeError(f"run {run_id} is already recorded")
    return history.read().where(F.col("run_id") == run_id)


def train_and_record(spark: SparkSession, tables: str) -> DataFrame:
    """The training job against a copy of the stored history; returns the new record."""
    history = runs.RunHistory(spark, new_work_dir(spark, "run-history"))
    history.append(read_model_runs(spark, tables))
    rec = run_training_job(prepare_transactions(spark, tables), history, new_work_dir(spark, "models"))
    typed = runs.run_params(rec).select("run_id", "max_depth", "max_iter", "subsampling_rate")
    return rec.join(typed, "run_id").select(
        "run_id", "experiment", "started_at", "status", "max_depth", "max_iter",
        "subsampling_rate", "roc_auc", "model_path",
    )


def _load_or_none(path: str | None) -> PipelineModel | None:
    """The model saved at ``path``; None if nothing is there or this session cannot open such storage."""
    if not path:
        return None
    try:
        return PipelineModel.load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "UnsupportedFileSystemException":
            raise
        return None


def run_retraining_job(
    rows: DataFrame, history: runs.RunHistory, models_dir: str, experiment: str = "tx-risk",
    replicates: int = metrics.DEFAULT_BOOTSTRAPS, candidates: list[dict] | None = None,
) -> DataFrame:
    """Retraining: split prepared ``rows`` 70/30, tune on 'train', compare with the champion on 'test'.

    The champion is the best earlier run of the experiment by mean bootstrap
    AUC; its model is loaded and both models score the same test rows.  If it is
    gone or in storage that this session cannot open, the comparison is null.  The
    two bootstrap AUC samples are compared by a t-test (reported, gating
    nothing).  The new model is saved and its record appended after the save.
    Returns the new record with the champion's id and mean and the mean
    difference.
    """
    from txrisk.operators import stats

    spark, started = rows.sparkSession, datetime.now(timezone.utc)
    test = sampling.test_rows(rows)
    champ = runs.champion_from_history(history.read(), experiment).first()
    _, model, chosen = models.tune_holdout(sampling.train_rows(rows), candidates)
    run_id = uuid.uuid4().hex
    scored = [models.score(model, test, keep=["transaction_id", "tx_fraud"]).withColumn("run_id", F.lit(run_id))]
    old = _load_or_none(champ["model_path"]) if champ else None
    if old is not None:
        scored.append(
            models.score(old, test, keep=["transaction_id", "tx_fraud"]).withColumn("run_id", F.lit(champ["run_id"]))
        )
    obs = scored[0] if len(scored) == 1 else scored[0].unionByName(scored[1])
    boot = metrics.bootstrap_auc(metrics.observations(obs), replicates).cache()
    means = {r["run_id"]: r["mean_auc"] for r in metrics.bootstrap_mean(boot).collect()}
    p_value = None
    if old is not None:
        p_value = stats.two_sample_ttest(boot, champ["run_id"], run_id).first()["p_value"]
    path = models.save_model(model, models_dir, run_id)
    record = _record(
        spark, run_id=run_id, experiment=experiment, started_at=started,
        ended_at=datetime.now(timezone.utc), status="FINISHED",
        params=[{"key": k, "value": v} for k, v in _params_entries(model)],
        val_roc_auc=chosen["auc"], test_bootstrap_roc_auc=means.get(run_id),
        p_value=p_value, model_path=path,
    )
    if not history.append(record):
        raise RuntimeError(f"run {run_id} is already recorded")
    boot.unpersist()
    champion_mean = means.get(champ["run_id"]) if (champ and old is not None) else None
    return history.read().where(F.col("run_id") == run_id).select(
        "*",
        F.lit(champ["run_id"] if champ else None).cast("string").alias("champion_run"),
        F.lit(champion_mean).cast("double").alias("champion_mean"),
        (F.col("test_bootstrap_roc_auc") - F.lit(champion_mean).cast("double")).alias("mean_diff"),
    )


def champion_challenger(spark: SparkSession, tables: str) -> DataFrame:
    """The retraining job against a copy of the stored history; returns the new record."""
    history = runs.RunHistory(spark, new_work_dir(spark, "run-history"))
    history.append(read_model_runs(spark, tables))
    return run_retraining_job(prepare_transactions(spark, tables), history, new_work_dir(spark, "models"))


def main(argv: list[str] | None = None) -> None:
    """Scheduled training jobs: ``python -m txrisk.plans.training {train,retrain}``.

    ``--prepared`` (``$TXRISK_PREPARED``) holds the table that the cleaning job
    publishes, ``--history`` (``$TXRISK_RUN_HISTORY``) the append-only run table and
    ``--models`` (``$TXRISK_MODELS``) the model folders.
    """
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("job", choices=["train", "retrain"])
    parser.add_argument("--prepared", default=os.environ.get("TXRISK_PREPARED"))
    parser.add_argument("--history", default=os.environ.get("TXRISK_RUN_HISTORY"))
    parser.add_argument("--models", default=os.environ.get("TXRISK_MODELS"))
    parser.add_argument("--experiment", default="tx-risk")
    args = parser.parse_args(argv)
    if not (args.prepared and args.history and args.models):
        parser.error("--prepared, --history and --models are required")
    spark = SparkSession.builder.appName(f"tx-risk-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    history = runs.RunHistory(spark, args.history)
    job = run_training_job if args.job == "train" else run_retraining_job
    rows = PublishedTable(spark, args.prepared).read()
    job(rows, history, args.models, args.experiment).show(truncate=False)


if __name__ == "__main__":
    main()
