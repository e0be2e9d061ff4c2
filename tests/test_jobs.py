"""The scheduled jobs on stored tables: training, retraining and the stream scorer."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from txrisk.operators.runs import RunHistory
from txrisk.plans import training
from txrisk.plans.prepared import run_prepare_job
from txrisk.sources.tables import read_tx_messages
from txrisk.streaming import scorer

ONE_CANDIDATE = [{"grid_index": 0, "max_depth": 3, "max_iter": 3, "subsampling_rate": 1.0}]


def test_new_data_give_a_new_model_and_the_next_run_is_compared(spark, tables):
    work = tempfile.mkdtemp(prefix="jobs-test-")
    rows, _ = run_prepare_job(spark, tables, f"{work}/prepared")
    history, saved = RunHistory(spark, f"{work}/runs"), f"{work}/models"
    record = training.run_training_job(rows, history, saved, candidates=ONE_CANDIDATE).first()
    assert record.status == "FINISHED" and 0 <= record.roc_auc <= 1
    # The label now follows the amount alone, so a model of these rows must differ.
    changed = rows.withColumn("tx_fraud", (F.col("tx_amount") > 80).cast("int"))
    first = training.run_retraining_job(changed, history, saved, replicates=5, candidates=ONE_CANDIDATE).first()
    assert first.p_value is None and first.test_bootstrap_roc_auc > 0.95
    second = training.run_retraining_job(changed, history, saved, replicates=5, candidates=ONE_CANDIDATE).first()
    assert second.champion_run == first.run_id and second.mean_diff is not None
    assert history.read().count() == 3
    assert training._load_or_none(f"{work}/no-model") is None


def test_a_champion_in_storage_that_cannot_be_opened_gives_a_null_comparison(spark, tables):
    work = tempfile.mkdtemp(prefix="jobs-test-")
    rows, _ = run_prepare_job(spark, tables, f"{work}/prepared")
    history = RunHistory(spark, f"{work}/runs")
    champion = training._record(
        spark, run_id="old", experiment="tx-risk", started_at=dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc),
        status="FINISHED", params=[], test_bootstrap_roc_auc=0.8, model_path="store://models/old",
    )
    assert history.append(champion)
    new = training.run_retraining_job(rows, history, f"{work}/models", replicates=5, candidates=ONE_CANDIDATE).first()
    assert new.champion_run == "old" and new.mean_diff is None and new.p_value is None
    assert new.test_bootstrap_roc_auc is not None and os.path.isdir(new.model_path)


def test_rejects_keep_their_text_over_a_restart(spark, tables):
    work = tempfile.mkdtemp(prefix="scorer-test-")
    _, model = training.default_model(spark, tables)
    records = read_tx_messages(spark, tables)
    late = F.col("offset") % 2 == 1
    arguments = ["--once", "--model", model]
    for name in ("source", "sink", "checkpoint"):
        arguments += [f"--{name}", os.path.join(work, name)]
    for part in (records.where(~late), records.where(late)):
        part.write.mode("append").parquet(os.path.join(work, "source"))
        scorer.main(arguments)
    sink = os.path.join(work, "sink")
    rejects = scorer.read_rejects(spark, sink).select("partition", "offset", "raw")
    scored = scorer.read_scored(spark, sink)
    assert scored.count() == records.count()
    texts = records.select("partition", "offset", F.col("value").cast("string").alias("raw"))
    assert rejects.exceptAll(texts).count() == 0
    assert 0 < rejects.count() == scored.where("status = 'rejected'").count() == rejects.distinct().count()
