"""Queries without reference SQL: bounds, brute force and exact round trips."""

import json
import math
import statistics

import pytest
from pyspark.sql import functions as F

from txrisk.operators import stats
from txrisk.plans import evaluation, messages, prepared, streams
from txrisk.sources.tables import read_holdout_scores, read_tx_messages, scan_transactions


def test_approximate_fences_within_five_percent(spark, tables):
    exact = prepared.amount_fences(spark, tables).first()
    approx = prepared.amount_fences_approx(spark, tables).first()
    assert approx.n == exact.n
    for name in ("q1", "q3", "iqr", "lower", "upper"):
        assert abs(approx[name] - exact[name]) <= 0.05 * abs(exact[name])


def test_ttest_against_brute_force(spark):
    old = [0.80, 0.82, 0.81, 0.79, 0.83, 0.80]
    new = [0.84, 0.85, 0.83, 0.86, 0.84, 0.85, float("nan")]
    rows = [("old", i, a) for i, a in enumerate(old)] + [("new", i, a) for i, a in enumerate(new)] + [("new", 99, None)]
    boot = spark.createDataFrame(rows, "run_id string, replicate int, auc double")
    got = stats.two_sample_ttest(boot, "old", "new").first()
    clean_new = [a for a in new if not math.isnan(a)]
    n1, n2 = len(old), len(clean_new)
    m1, m2 = statistics.mean(old), statistics.mean(clean_new)
    s2 = ((n1 - 1) * statistics.variance(old) + (n2 - 1) * statistics.variance(clean_new)) / (n1 + n2 - 2)
    t = (m1 - m2) / math.sqrt(s2 * (1 / n1 + 1 / n2))
    assert (got.n1, got.n2, got.df) == (n1, n2, n1 + n2 - 2)
    assert got.t == pytest.approx(t, rel=1e-12)
    assert got.mean_diff == pytest.approx(m2 - m1, rel=1e-12)
    # Two-sided p of Student's t with 10 df at |t| (even-df closed form).
    v = n1 + n2 - 2
    c = v / (v + t * t)
    a, total = 1.0, 0.0
    for j in range(v // 2):
        total += a
        a *= c * (2 * j + 1) / (2 * j + 2)
    assert got.p_value == pytest.approx(1 - abs(t) / math.sqrt(v + t * t) * total, abs=1e-12)
    same = spark.createDataFrame([("a", 0, 0.5), ("a", 1, 0.5), ("b", 0, 0.5), ("b", 1, 0.5)], "run_id string, replicate int, auc double")
    flat = stats.two_sample_ttest(same, "a", "b").first()
    assert flat.t is None and flat.p_value is None


def _fields(text):
    d = json.loads(text)
    return (d["transaction_id"], d.get("tx_amount"), d.get("tx_datetime"), d.get("customer_id"), d.get("tx_fraud"))


def test_publish_batch_round_trip(spark, tables):
    out = messages.publish_batch(spark, tables)
    raw = scan_transactions(spark, tables)
    assert out.count() == raw.count()
    published = sorted(_fields(r.value) for r in out.collect())
    expected = sorted(_fields(r.value) for r in prepared.encode_transactions(spark, tables).collect())
    assert published == expected
    assert out.where(F.col("transaction_id").isNull()).count() == 0


def test_replay_is_the_capped_sample(spark, tables):
    out = messages.replay_transactions(spark, tables)
    sample = prepared.sample_capped(spark, tables)
    assert sorted(r.transaction_id for r in out.collect()) == sorted(r.transaction_id for r in sample.collect())


def test_prediction_sink_round_trip(spark, tables):
    got = streams.prediction_sink(spark, tables).collect()
    scores = read_holdout_scores(spark, tables).collect()
    key = lambda t: (t[0], round(t[1], 12), t[2])
    assert sorted(key((r.transaction_id, r.p1, r.prediction)) for r in got) == sorted(
        key((r.transaction_id, r.probability, r.prediction)) for r in scores
    )
    assert all(abs(r.p0 + r.p1 - 1.0) < 1e-12 for r in got)


def test_message_source_equals_table(spark, tables):
    got = streams.message_source(spark, tables)
    table = read_tx_messages(spark, tables).select("partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))
    assert got.exceptAll(table).count() == 0 and table.exceptAll(got).count() == 0


def test_encode_predictions_fields(spark, tables):
    rows = evaluation.encode_predictions(spark, tables).collect()
    for r in rows[:200]:
        d = json.loads(r.value)
        assert d["transaction_id"] == r.transaction_id
        assert d["probability"]["type"] == 1
        assert abs(sum(d["probability"]["values"]) - 1.0) < 1e-12
