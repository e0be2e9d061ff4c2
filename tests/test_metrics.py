"""AUC, curves and bootstrap weights against brute force on hand-built scores."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.operators import metrics
from txrisk.operators.ranking import running_totals


def obs(spark, rows):
    return spark.createDataFrame(rows, "run_id string, transaction_id bigint, probability double, tx_fraud int")


def brute_auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return total / (len(pos) * len(neg))


@pytest.mark.parametrize(
    "scores,expected",
    [
        ([(0.9, 1), (0.8, 1), (0.2, 0), (0.1, 0)], 1.0),
        ([(0.1, 1), (0.2, 1), (0.8, 0), (0.9, 0)], 0.0),
        ([(0.5, 1), (0.5, 0), (0.5, 1), (0.5, 0)], 0.5),
        ([(0.5, 1), (0.7, 1)], None),
    ],
)
def test_auc_edge_cases(spark, scores, expected):
    rows = [("r", i, p, y) for i, (p, y) in enumerate(scores)]
    got = metrics.roc_auc(obs(spark, rows)).first()
    assert got.auc == expected


def test_auc_matches_brute_force_with_ties_and_repartitioning(spark):
    rng = random.Random(7)
    rows = []
    for run in ("a", "b", "c"):
        for i in range(400):
            y = 1 if rng.random() < 0.1 else 0
            p = round(min(1.0, max(0.0, rng.gauss(0.3 + 0.3 * y, 0.2))), 2)
            rows.append((run, i, p, y))
    df = obs(spark, rows)
    for parts in (1, 5):
        got = {r.run_id: r.auc for r in metrics.roc_auc(df.repartition(parts)).collect()}
        for run in ("a", "b", "c"):
            expected = brute_auc([(p, y) for r, _, p, y in rows if r == run])
            assert got[run] == pytest.approx(expected, abs=1e-12)


def test_binned_auc_is_close(spark):
    rng = random.Random(3)
    rows = [("r", i, rng.random() * (1.5 if i % 17 == 0 else 1.0), 1 if i % 17 == 0 else 0) for i in range(5000)]
    df = obs(spark, rows)
    exact = metrics.roc_auc(df).first().auc
    approx = metrics.roc_auc_binned(df).first().auc
    assert approx == pytest.approx(exact, rel=0.002)


def test_running_totals_against_brute_force(spark):
    rng = random.Random(11)
    rows = [(g, v, rng.randint(0, 5)) for g in ("x", "y") for v in rng.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "g string, v int, c int")
    got = running_totals(df, ["g"], "v", ["c"], descending=True, num_ranges=6).collect()
    for r in got:
        expected = sum(c for g, v, c in rows if g == r.g and v >= r.v)
        assert r.c_cum == expected


def test_precision_recall_curve_and_threshold(spark):
    scores = [(0.9, 1), (0.8, 1), (0.8, 0), (0.7, 1), (0.4, 0), (0.3, 0), (0.3, 1)]
    df = obs(spark, [("r", i, p, y) for i, (p, y) in enumerate(scores)])
    curve = {r.threshold: r for r in metrics.precision_recall_curve(df).collect()}
    for c, r in curve.items():
        flagged = [(p, y) for p, y in scores if p >= c]
        assert r.flagged == len(flagged)
        assert r.tp == sum(y for _, y in flagged)
        assert r.recall == pytest.approx(r.tp / 4)
    best = metrics.threshold_at_precision(df, 0.95).collect()
    assert [(b.threshold, b.tp, b.fp) for b in best] == [(0.9, 1, 0)]
    assert metrics.threshold_at_precision(df, 0.5).first().threshold == 0.3


def test_copies_count_once(spark):
    rows = [("r", 1, 0.9, 1), ("r", 1, 0.9, 1), ("r", 2, 0.1, 0)]
    got = metrics.evaluate_holdout(metrics.observations(obs(spark, rows))).first()
    assert got.n == 2 and got.n_fraud == 1 and got.auc == 1.0


def test_bootstrap_weights_are_reproducible_and_poisson(spark):
    rows = [("r", i, 0.5, i % 2) for i in range(300)]
    df = obs(spark, rows)
    a = metrics.bootstrap_weights(df, 20).collect()
    b = metrics.bootstrap_weights(df.repartition(3), 20).collect()
    assert sorted(a) == sorted(b)
    total = sum(r.weight for r in a)
    assert total == pytest.approx(300 * 20, rel=0.05)


def test_bootstrap_auc_equals_weighted_brute_force(spark):
    rng = random.Random(5)
    rows = [("r", i, round(rng.random(), 1), 1 if rng.random() < 0.3 else 0) for i in range(120)]
    df = obs(spark, rows)
    weights = metrics.bootstrap_weights(df, 3).collect()
    aucs = {r.replicate: r.auc for r in metrics.bootstrap_auc(df, 3).collect()}
    for b in range(3):
        w = {r.transaction_id: r.weight for r in weights if r.replicate == b}
        expanded = [(p, y) for _, i, p, y in rows for _ in range(w.get(i, 0))]
        assert aucs[b] == pytest.approx(brute_auc(expanded), abs=1e-12)


def test_running_totals_keep_null_groups(spark):
    rows = [(None, 1, 2), (None, 2, 3), ("a", 1, 5)]
    df = spark.createDataFrame(rows, "g string, v int, c int")
    got = sorted((r.g or "", r.v, r.c_cum) for r in running_totals(df, ["g"], "v", ["c"], num_ranges=2).collect())
    assert got == [("", 1, 2), ("", 2, 5), ("a", 1, 5)]


def test_exact_auc_equals_mllib_without_binning(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rng = random.Random(21)
    rows = [("r", i, round(rng.random() * (1.4 if i % 9 == 0 else 1.0), 2), 1 if i % 9 == 0 else 0) for i in range(3000)]
    df = obs(spark, rows)
    ours = metrics.roc_auc(df).first().auc
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    theirs = evaluator.evaluate(df.select("probability", F.col("tx_fraud").cast("double").alias("label")))
    assert ours == pytest.approx(theirs, abs=1e-12)


def test_achieved_amount_recall_brute_force(spark):
    from txrisk.operators.thresholds import achieved_amount_recall

    rows = [("r", 1, 0.9, 1, 100.0), ("r", 2, 0.4, 1, 300.0), ("r", 3, 0.8, 0, 50.0),
            ("s", 4, 0.2, 0, 10.0), ("t", 5, 0.7, 1, 20.0)]
    df = spark.createDataFrame(rows, "run_id string, transaction_id bigint, probability double, tx_fraud int, tx_amount double")
    thr = spark.createDataFrame([("r", 0.5), ("s", 0.1)], "run_id string, threshold double")
    got = {r.run_id: r for r in achieved_amount_recall(df, thr).collect()}
    assert got["r"].achieved_recall == pytest.approx(100.0 / 400.0)
    assert got["s"].achieved_recall is None
    assert got["t"].threshold is None and got["t"].achieved_recall is None


def test_a_score_that_many_share_keeps_its_own_bin(spark):
    rows = [("r", i, 0.2, int(i % 50 == 0)) for i in range(900)]
    rows += [("r", 1000 + i, 0.2 + i / 1000, int(i % 2)) for i in range(1, 100)]
    obs = spark.createDataFrame(rows, "run_id string, transaction_id long, probability double, tx_fraud int")
    exact = metrics.roc_auc(obs).first().auc
    for bins in (5, 20, 1000):
        assert abs(metrics.roc_auc_binned(obs, bins).first().auc - exact) <= (0.02 if bins < 1000 else 0.0005) * exact


def test_bootstrap_auc_equals_pairwise_counts_over_any_ranges(spark):
    rng = np.random.default_rng(12)
    rows = [(r, i, float(s) / 20, int(rng.random() < s / 20)) for r in "ab" for i, s in enumerate(rng.integers(0, 20, 120))]
    rows += [("c", 1, 0.5, 1)]
    obs = spark.createDataFrame(rows, "run_id string, transaction_id long, probability double, tx_fraud int")
    weights = {}
    for w in metrics.bootstrap_weights(obs, 4).collect():
        weights[w.run_id, w.replicate, w.transaction_id] = w.weight
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.run_id, r.replicate): r.auc for r in metrics.bootstrap_auc(obs, 4).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == 12 and all(got["c", b] is None for b in range(4))
    for run in "ab":
        for b in range(4):
            mine = [(s, y, weights.get((r, b, i), 0)) for r, i, s, y in rows if r == run]
            pairs = [((p > q) + (p == q) / 2, v * w) for p, y, v in mine if y for q, z, w in mine if not z]
            assert got[run, b] == pytest.approx(sum(a * w for a, w in pairs) / sum(w for _, w in pairs), rel=1e-12)


def test_bootstrap_draws_are_hashed_once(spark, capsys):
    metrics.bootstrap_weights(obs(spark, [("r", 1, 0.5, 1)]), 3).explain()
    assert capsys.readouterr().out.count("md5(") == 1
