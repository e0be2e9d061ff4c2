"""Cleaning rules on small hand-built tables with awkward rows."""

import datetime as dt
import math

import numpy as np
import pytest

from txrisk.operators import cleaning
from txrisk.operators.ranking import exact_quantiles
from txrisk.schema import TRANSACTION_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def row(tid, amount, customer=10, fraud=0, ts=T0, terminal=5):
    return (tid, ts, customer, terminal, amount, 1, 0, fraud, 0)


def frame(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def test_same_id_different_amount_both_kept(spark):
    df = frame(spark, [row(1, 10.0), row(1, 12.0), row(1, 10.0), row(2, float("nan")), row(2, float("nan"))])
    got = cleaning.drop_duplicates(df).collect()
    assert len(got) == 3


def test_missing_values_and_nan_dropped(spark):
    df = frame(spark, [row(1, 10.0), row(2, float("nan")), row(3, None), row(4, 5.0, customer=None), row(5, 7.0, ts=None)])
    assert sorted(r.transaction_id for r in cleaning.drop_missing(df).collect()) == [1]


def test_unknown_customer_keeps_null(spark):
    df = frame(spark, [row(1, 1.0, customer=-9999), row(2, 1.0, customer=None), row(3, 1.0)])
    assert sorted(r.transaction_id for r in cleaning.drop_unknown_customer(df).collect()) == [2, 3]


def test_fences_keep_bounds_and_match_numpy(spark):
    amounts = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 100.0, float("nan"), None]
    df = frame(spark, [row(i, a) for i, a in enumerate(amounts)])
    f = cleaning.amount_fences(df).first()
    valid = np.array([a for a in amounts if a is not None and not math.isnan(a)])
    q1, q3 = np.quantile(valid, 0.25), np.quantile(valid, 0.75)
    assert f.n == len(valid)
    assert f.q1 == pytest.approx(q1) and f.q3 == pytest.approx(q3)
    assert f.lower == pytest.approx(q1 - 1.5 * (q3 - q1)) and f.upper == pytest.approx(q3 + 1.5 * (q3 - q1))
    on_fence = frame(spark, [row(i, a) for i, a in enumerate([0.0, 1.0, 2.0, 3.0, 4.0, 8.0, 9.0])])
    g = cleaning.amount_fences(on_fence).first()
    kept = cleaning.drop_amount_outliers(on_fence).select("tx_amount").collect()
    assert all(g.lower <= r.tx_amount <= g.upper for r in kept)
    assert 8.0 in [r.tx_amount for r in kept] or g.upper < 8.0


def test_empty_table(spark):
    empty = frame(spark, [])
    f = cleaning.amount_fences(empty).first()
    assert f.n == 0 and f.q1 is None and f.upper is None
    assert cleaning.prepare(empty).count() == 0


@pytest.mark.parametrize("values", [[5.0], [1.0, 1.0, 1.0], list(np.random.default_rng(3).normal(size=500).round(2))])
def test_exact_quantiles_against_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, "v", probs).first()
    for i, p in enumerate(probs):
        assert got[f"q{i}"] == pytest.approx(float(np.quantile(values, p)), abs=1e-12)


def test_cleaning_report_accounts_for_every_row(spark):
    rows = [row(1, 10.0), row(1, 10.0), row(2, None, fraud=1), row(3, 1e6, fraud=1), row(4, 11.0, customer=-9999),
            row(5, 12.0, fraud=None), row(6, 9.0), row(7, 10.5)]
    df = frame(spark, rows)
    rep = cleaning.cleaning_report(df).collect()
    assert len(rep) == 12
    dropped = sum(r.rows_dropped for r in rep)
    prepared = cleaning.prepare(df).count()
    assert dropped + prepared == len(rows)
    by = {(r.step, r.tx_fraud): r.rows_dropped for r in rep}
    assert by[(1, 0)] == 1 and by[(2, 1)] == 1 and by[(3, 1)] == 1 and by[(4, 0)] == 1
    assert by[(2, None)] == 1


def test_prepare_with_report_matches_separate_runs(spark):
    rows = [row(1, 10.0), row(1, 10.0), row(2, None, fraud=1), row(3, 1e6, fraud=1), row(4, 11.0, customer=-9999),
            row(5, 12.0, fraud=None), row(6, 9.0), row(7, 10.5), row(8, 10.0, customer=None)]
    df = frame(spark, rows)
    prepared, report = cleaning.prepare_with_report(df)
    assert sorted(prepared.collect()) == sorted(cleaning.prepare(df).collect())
    assert sorted(report.collect(), key=str) == sorted(cleaning.cleaning_report(df).collect(), key=str)


def test_exact_quantiles_with_ties_and_without_rows(spark):
    values = list(np.random.default_rng(9).integers(0, 50, size=400).astype(float)) + [7.5, 7.5, 1e9]
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, "v", probs).first()
    for i, p in enumerate(probs):
        assert got[f"q{i}"] == pytest.approx(float(np.quantile(values, p)), abs=1e-12)
    empty = exact_quantiles(df.where("v < 0"), "v", probs).first()
    assert empty.n == 0 and empty.q0 is None
