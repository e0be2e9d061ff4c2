"""Run history: typed parameters, champion choice and append-only records.

The run records here are made up for the tests.
"""

import datetime as dt

from txrisk.operators import runs
from txrisk.schema import RUN_HISTORY_SCHEMA

UTC = dt.timezone.utc


def run(run_id, params, metric=None, started=1, experiment="tx-risk", status="FINISHED"):
    return {
        "run_id": run_id, "experiment": experiment,
        "started_at": dt.datetime(2026, 5, started, tzinfo=UTC), "ended_at": None, "status": status,
        "params": [{"key": k, "value": v} for k, v in params], "roc_auc": None, "val_roc_auc": None,
        "test_bootstrap_roc_auc": metric, "p_value": None, "model_path": f"models/{run_id}",
    }


def test_run_params_rules(spark):
    rows = [
        run("a", [("GBT_1__maxDepth", "5"), ("GBT_1__maxIter", "10"), ("GBT_1__subsamplingRate", "1")]),
        run("b", [("GBT_1__maxDepth", "5"), ("GBT_2__maxDepth", "10"), ("x__maxIter", "many")]),
        run("c", []),
        run("d", [("maxDepth", "7"), ("GBT__subsamplingRate", "0.7")]),
    ]
    got = {r.run_id: r for r in runs.run_params(spark.createDataFrame(rows, RUN_HISTORY_SCHEMA)).collect()}
    assert (got["a"].max_depth, got["a"].max_iter, got["a"].subsampling_rate) == (5, 10, 1.0)
    assert (got["b"].max_depth, got["b"].max_iter) == (10, None)
    assert (got["c"].max_depth, got["c"].max_iter, got["c"].subsampling_rate) == (None, None, None)
    assert (got["d"].max_depth, got["d"].subsampling_rate) == (None, 0.7)


def test_champion_ties_and_missing_metrics(spark):
    rows = [
        run("r1", [], 0.9, started=1),
        run("r2", [], 0.9, started=3),
        run("r3", [], 0.9, started=3),
        run("r4", [], float("nan"), started=9),
        run("r5", [], None, started=9, status="FAILED"),
        run("r6", [], 0.99, started=2, experiment="tx-risk-dev"),
    ]
    hist = spark.createDataFrame(rows, RUN_HISTORY_SCHEMA)
    best = runs.champion_from_history(hist, "tx-risk").collect()
    assert [b.run_id for b in best] == ["r3"]
    assert runs.champion_from_history(hist, "tx-risk", exclude_run="r3").first().run_id == "r2"
    only_first_training = spark.createDataFrame([run("t1", [], None)], RUN_HISTORY_SCHEMA)
    assert runs.champion_from_history(only_first_training).count() == 0


def test_history_is_append_only(spark, tmp_path):
    history = runs.RunHistory(spark, str(tmp_path / "history"))
    assert history.read().count() == 0
    assert history.append(spark.createDataFrame([run("a", [], 0.8)], RUN_HISTORY_SCHEMA))
    assert not history.append(spark.createDataFrame([run("a", [], 0.95)], RUN_HISTORY_SCHEMA))
    assert history.append(spark.createDataFrame([run("b", [], 0.85)], RUN_HISTORY_SCHEMA))
    rows = {r.run_id: r.test_bootstrap_roc_auc for r in history.read().collect()}
    assert rows == {"a": 0.8, "b": 0.85}
