"""Customer and terminal history against a plain loop over all rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.operators.behaviour import FEATURES, _pieces, behaviour_features

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "transaction_id long, tx_datetime timestamp, customer_id long, terminal_id long, tx_amount double, tx_fraud int"


def plain(rows):
    """The six columns of each row by looking at all others."""
    day = dt.timedelta(days=1)
    found = []
    for _, t, customer, terminal, _, _ in rows:
        out = []
        for days in (1, 30):
            past = [r[4] for r in rows if r[2] == customer and t - days * day <= r[1] < t]
            out += [len(past), sum(past) / len(past) if past else None]
        past = [r[5] for r in rows if r[3] == terminal and t - 37 * day <= r[1] < t - 7 * day]
        found.append([*out, len(past), sum(past) / len(past) if past else None])
    return found


@pytest.mark.parametrize("piece_rows", [1_000_000, 20, 1])
def test_history_matches_a_plain_loop(spark, piece_rows):
    rng = np.random.default_rng(6)
    # Whole hours, so that many rows lie exactly on the edge of another's period.
    hours = rng.integers(0, 24 * 60, 400)
    rows = [
        (i, START + dt.timedelta(hours=int(h)), int(c), int(k), round(float(a), 2), int(f))
        for i, (h, c, k, a, f) in enumerate(
            zip(hours, rng.choice([1, 1, 1, 2, 3], 400), rng.choice([1, 1, 1, 3], 400), rng.uniform(0, 99, 400), rng.random(400) < 0.2)
        )
    ]
    rows.append(rows[7])
    got = behaviour_features(spark.createDataFrame(rows, SCHEMA).repartition(3), piece_rows).collect()
    assert len(got) == len(rows)
    expected = plain(rows)
    for r in got:
        for mine, plain_one in zip([r[c] for c in FEATURES], expected[r.transaction_id]):
            assert (mine is None) == (plain_one is None)
            assert mine is None or mine == pytest.approx(plain_one, rel=1e-12)


def test_no_rows(spark):
    assert behaviour_features(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_history_longer_than_a_piece_is_cut_whatever_time_it_spans(spark):
    half_year = 180 * 86_400_000_000
    rows = spark.range(1_000_001).select(
        F.lit("terminal_id").alias("side"), F.lit(1).alias("key"), F.lit(None).cast("int").alias("moment"),
        F.when(F.col("id") > 0, half_year).otherwise(0).alias("at"),
    )
    piece = _pieces(rows, 1_000_000).first()
    assert half_year / 2 < piece.width <= half_year
