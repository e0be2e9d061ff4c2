"""Model chain, tuning by tree prefixes, and the streaming jobs.

The streams read a folder of Kafka-shaped record files; a restart on the same
checkpoint must add only the new records.
"""

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from txrisk.operators.scoring import scored_messages
from txrisk.plans import training
from txrisk.sources.tables import read_tx_messages, scan_transactions
from txrisk.sources.topics import Topic
from txrisk.streaming import scorer


@pytest.fixture(scope="module")
def fitted(spark, tables):
    model, path = training.default_model(spark, tables)
    return model, path


def test_stream_equals_batch_and_restart_adds_only_new_records(spark, tables, fitted):
    _, path = fitted
    work = tempfile.mkdtemp(prefix="stream-test-")
    inbox, sink, ckpt = (os.path.join(work, d) for d in ("inbox", "sink", "ckpt"))
    records = read_tx_messages(spark, tables)
    cut = F.lit("2026-06-01T00:00:00Z").cast("timestamp")
    records.where(F.col("timestamp") < cut).write.parquet(inbox)
    scorer.start_scorer(spark, Topic(folder=inbox), path, Topic(folder=sink), ckpt, available_now=True).awaitTermination()
    first = spark.read.parquet(sink).count()
    records.where(F.col("timestamp") >= cut).write.mode("append").parquet(inbox)
    scorer.start_scorer(spark, Topic(folder=inbox), path, Topic(folder=sink), ckpt, available_now=True).awaitTermination()
    streamed = spark.read.parquet(sink)
    total = records.count()
    assert 0 < first < total
    assert streamed.count() == total
    assert streamed.select("partition", "offset").distinct().count() == total
    batch = scored_messages(PipelineModel.load(path), records).select("partition", "offset", "status", "probability")
    diff = streamed.select("partition", "offset", "status", "probability").exceptAll(batch)
    assert diff.count() == 0
    assert streamed.where("status = 'rejected'").where(F.col("reason").isNull()).count() == 0


def test_landing_splits_records_exactly_once(spark, tables):
    work = tempfile.mkdtemp(prefix="landing-test-")
    landed, ckpt = (os.path.join(work, d) for d in ("landed", "ckpt"))
    source = Topic(folder=tables, file_pattern="tx_messages.parquet")
    scorer.start_landing(spark, source, landed, ckpt, available_now=True).awaitTermination()
    scorer.start_landing(spark, source, landed, ckpt, available_now=True).awaitTermination()
    a = scorer.read_landed(spark, landed).select("partition", "offset")
    b = scorer.read_quarantine(spark, landed).select("partition", "offset")
    assert scorer.read_quarantine(spark, landed).where("reason IS NULL OR reason = ''").count() == 0
    total = read_tx_messages(spark, tables).count()
    assert a.count() + b.count() == total
    assert a.union(b).distinct().count() == total


def test_equal_request_values_score_equally(spark, fitted):
    # Made-up request bodies: the same transaction written in different text forms.
    from txrisk.operators.scoring import score_decoded, validate_requests

    model, _ = fitted
    bodies = [
        '{"transaction_id": 7, "tx_datetime": "2026-05-01T17:30:00", "customer_id": 10, "terminal_id": 1002173, "tx_amount": 276.65, "tx_time_seconds": 5, "tx_time_days": 0}',
        '{"transaction_id": "7", "tx_datetime": "2026-05-01 20:30:00+03:00", "customer_id": 10.0, "terminal_id": "1002173", "tx_amount": "276.65", "tx_time_seconds": 5, "tx_time_days": 0, "tx_fraud": 1}',
        '{"transaction_id": 7, "tx_datetime": "2026-05-01T17:30:00.000Z", "customer_id": 10, "terminal_id": 1002173.0, "tx_amount": 276.650, "tx_time_seconds": 5, "tx_time_days": 0, "note": "x"}',
    ]
    import datetime as dt

    req = spark.createDataFrame([(i, dt.datetime(2026, 5, 1), b) for i, b in enumerate(bodies)], "request_id bigint, received_at timestamp, body string")
    scored = score_decoded(model, validate_requests(req), ["request_id", "accepted"]).collect()
    assert all(r.accepted for r in scored)
    assert len({r.probability for r in scored}) == 1


def test_alerts_are_the_scored_rows_above_threshold(spark, tables, fitted):
    model, path = fitted
    records = read_tx_messages(spark, tables)
    scored = scored_messages(model, records).where("status = 'scored'")
    threshold = scored.approxQuantile("probability", [0.5], 0.0)[0]
    work = tempfile.mkdtemp(prefix="alerts-test-")
    source = Topic(folder=tables, file_pattern="tx_messages.parquet")
    scorer.start_alerts(spark, source, path, threshold, os.path.join(work, "out"), os.path.join(work, "ckpt"), available_now=True).awaitTermination()
    alerts = spark.read.parquet(os.path.join(work, "out")).select("partition", "offset")
    expected = scored.where(F.col("probability") >= threshold).select("partition", "offset")
    assert alerts.count() > 0
    assert alerts.exceptAll(expected).count() == 0 and expected.exceptAll(alerts).count() == 0


def _parse_tree(text):
    """Nested (feature, threshold, left, right) or leaf value from a tree's debug text."""
    lines = [ln.strip() for ln in text.strip().splitlines()[1:]]
    pos = 0

    def node():
        nonlocal pos
        line = lines[pos]
        pos += 1
        if line.startswith("Predict:"):
            return float(line.split(":")[1])
        head = line[len("If (feature "):-1]
        feature, _, threshold = head.split(" ", 2)
        assert _ == "<="
        left = node()
        assert lines[pos].startswith("Else")
        pos += 1
        right = node()
        return (int(feature), float(threshold), left, right)

    return node()


def _walk(tree, x):
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if x[feature] <= threshold else right
    return tree


def test_stored_topic_as_folder_of_parts(spark, tables):
    from txrisk.plans import streams

    folder = tempfile.mkdtemp(prefix="parts-")
    read_tx_messages(spark, tables).repartition(3).write.parquet(os.path.join(folder, "tx_messages.parquet"))
    got = streams.message_source(spark, folder)
    assert got.count() == read_tx_messages(spark, tables).count()
