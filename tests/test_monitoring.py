"""History merge, masking, calibration, drift and rearranged fields, against plain loops."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.operators import backtest, calibration, cleaning, drift, history
from txrisk.plans import monitoring, prepared
from txrisk.schema import TRANSACTION_SCHEMA
from txrisk.sources.published import PublishedTable
from txrisk.sources.tables import scan_transactions

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def row(tid, amount=1.0, customer=10, fraud=0, ts=T0, terminal=5):
    return (tid, ts, customer, terminal, amount, 1, 0, fraud, fraud)


def frame(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def test_only_unknown_transactions_are_new(spark):
    nan = float("nan")
    old = [row(1), row(1), row(2, nan), row(3, fraud=None), row(4, 5.0)]
    live = [row(1), row(2, nan), row(3, fraud=None), row(4, 6.0), row(4, 6.0), row(5, fraud=None), row(1, terminal=None)]
    got = history.not_in_history(frame(spark, live), frame(spark, old)).collect()
    assert sorted((r.transaction_id, r.tx_amount, r.terminal_id or 0) for r in got) == [(1, 1.0, 0), (4, 6.0, 5), (5, 1.0, 5)]


def test_second_run_adds_no_transaction(spark, tables):
    additions = os.path.join(tempfile.mkdtemp(prefix="history-test-"), "additions")
    first = monitoring.extend_stored_history(spark, tables, additions).count()
    assert first > scan_transactions(spark, tables).count()
    assert monitoring.extend_stored_history(spark, tables, additions).count() == first


def test_tokens_are_unique_and_keep_what_cleaning_needs(spark):
    ids = [*range(-2000, 2000), 2**63 - 1, -(2**63), None, -9999, -9999]
    rows = frame(spark, [row(1, customer=i, terminal=i) for i in ids])
    masked = history.mask_history(rows, "made up for this test").select("customer_id", "terminal_id").collect()
    again = history.mask_history(rows.repartition(3), "made up for this test").select("customer_id", "terminal_id").collect()
    other = history.mask_history(rows, "another one").select("customer_id").collect()
    customers = [r.customer_id for r in masked]
    assert sorted(map(str, masked)) == sorted(map(str, again))
    assert len(set(customers)) == len(set(ids)) and customers[-3:] == [None, -9999, -9999]
    assert len({r.terminal_id for r in masked}) == len(set(ids)) and masked[-1].terminal_id != -9999
    assert len(set(customers) & {r.customer_id for r in other}) == 2


def test_cleaning_keeps_the_same_rows_of_a_masked_copy(spark, tables):
    original = scan_transactions(spark, tables)
    rest = ["tx_datetime", "tx_amount", "tx_time_seconds", "tx_fraud"]
    kept = [
        sorted(map(tuple, cleaning.prepare(t).select(*rest).collect())) for t in (original, history.mask_history(original))
    ]
    assert kept[0] == kept[1]


def plain_isotonic(parts):
    """For each score, the largest over starts of the smallest share up to any end."""
    n, f = (np.array([p[i] for p in parts], float) for i in (1, 2))
    out = []
    for i in range(len(parts)):
        out.append(max(min(f[a : b + 1].sum() / n[a : b + 1].sum() for b in range(i, len(parts))) for a in range(i + 1)))
    return out


def test_calibration_matches_the_definition(spark):
    rng = np.random.default_rng(1)
    rows, labels = [], {}
    for run, chance in (("rising", lambda s: s), ("noise", lambda s: 0.3), ("falling", lambda s: 1 - s), ("none", lambda s: 0)):
        for i, s in enumerate(rng.integers(0, 40, 300) / 40):
            y = int(rng.random() < chance(s))
            rows.append((run, i, float(s), y))
            labels.setdefault(run, {}).setdefault(float(s), []).append(y)
    got = calibration.calibrate_scores(
        spark.createDataFrame(rows, "run_id string, transaction_id long, probability double, tx_fraud int").repartition(5)
    ).collect()
    for run, by_score in labels.items():
        parts = [(s, len(y), sum(y)) for s, y in sorted(by_score.items())]
        mine = sorted((r.score, r.observations, r.frauds, r.calibrated) for r in got if r.run_id == run)
        assert [m[:3] for m in mine] == parts
        assert [m[3] for m in mine] == pytest.approx(plain_isotonic(parts), abs=1e-12)


def test_drift_matches_a_comparison_at_every_value(spark):
    rng = np.random.default_rng(2)
    past = [row(i, float(a), terminal=int(k)) for i, (a, k) in enumerate(zip(rng.integers(0, 20, 200), rng.integers(0, 9, 200)))]
    months = {dt.date(2026, 4, 1): 10, dt.date(2026, 5, 1): 0}
    live = [
        row(i, float(a), ts=dt.datetime(m.year, m.month, 2, h, tzinfo=dt.timezone.utc), terminal=3)
        for m, shift in months.items()
        for i, (a, h) in enumerate(zip(rng.integers(0, 20, 50) + shift, rng.integers(0, 24, 50)))
    ]
    got = {(r.month, r.feature): r for r in drift.input_drift(frame(spark, past), frame(spark, live)).collect()}
    assert len(got) == 6
    for m in months:
        columns = {"tx_amount": lambda r: r[4], "terminal_id": lambda r: r[3], "hour": lambda r: r[1].hour}
        for feature, value in columns.items():
            h = np.array([value(r) for r in past], float)
            x = np.array([value(r) for r in live if r[1].month == m.month], float)
            distance = max(abs((h <= v).mean() - (x <= v).mean()) for v in np.concatenate([h, x]))
            r = got[m, feature]
            assert (r.history_rows, r.live_rows) == (200, 50)
            assert [r.history_mean, r.live_mean, r.distance] == pytest.approx([h.mean(), x.mean(), distance])
    empty = drift.input_drift(frame(spark, []), frame(spark, live)).collect()
    assert len(empty) == 6 and all(r.distance is None and r.history_mean is None and r.history_rows == 0 for r in empty)


def test_rearranged_values_are_used_once_whatever_the_partitions(spark):
    rows = [row(i % 90, float(i), terminal=i % 7) for i in range(200)] + [row(1, 1.0)] * 3
    found = [
        sorted(map(tuple, backtest.rearranged(frame(spark, rows).repartition(n), "tx_amount").collect())) for n in (1, 5)
    ]
    assert found[0] == found[1]
    assert sorted(r[4] for r in found[0]) == sorted(r[4] for r in rows)
    assert sorted(r[:1] + r[2:4] for r in found[0]) == sorted(r[:1] + r[2:4] for r in rows)
    assert sum(a == b for a, b in zip(found[0], sorted(rows))) < 50


def test_random_order_keys_stay_short_however_wide_the_rows(spark):
    rows = frame(spark, [row(i, float(i)) for i in range(50)])
    keys = rows.select(backtest.random_order("salt", rows.columns).alias("k"))
    assert [f.dataType.simpleString() for f in keys.schema["k"].dataType] == ["double", "bigint"]
    assert keys.distinct().count() == 50


def test_one_version_is_current(spark, tables):
    folder = tempfile.mkdtemp(prefix="published-test-")
    table = PublishedTable(spark, folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    n = prepared.run_prepare_job(spark, tables, folder)[0].count()
    assert table.read().count() == n
    prepared.run_prepare_job(spark, tables, folder)
    assert table.read().count() == n
    table.publish(spark.range(3))
    assert table.read().count() == 3


def test_drift_reads_each_live_row_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(amount):
        read.add(1)
        return amount

    live = frame(spark, [row(i, float(i)) for i in range(20)]).withColumn("tx_amount", counted("tx_amount"))
    assert len(drift.input_drift(frame(spark, [row(1)]), live).collect()) == 3
    assert read.value == 20
