"""Column functions: UTC time parts, pseudo-random numbers, Student's t."""

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from txrisk.functions.student import student_t_two_sided_p
from txrisk.functions.timeparts import hour_utc, month_utc, time_of_day
from txrisk.functions.uniform import POISSON1_CDF, poisson1_count, poisson1_of_digest, uniform

UTC = dt.timezone.utc


def test_hour_and_bucket_boundaries(spark):
    stamps = ["00:00:00", "05:59:59", "06:00:00", "12:00:00", "18:00:00", "23:59:59"]
    rows = [(dt.datetime.fromisoformat(f"2026-05-01T{s}").replace(tzinfo=UTC),) for s in stamps] + [(None,)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = df.select(hour_utc("ts").alias("h")).select("h", time_of_day("h").alias("b")).collect()
    assert [(r.h, r.b) for r in got] == [(0, 0), (5, 0), (6, 1), (12, 2), (18, 3), (23, 3), (None, None)]


def test_month_is_utc(spark):
    # 2026-05-31T23:30 in UTC is already June in UTC+3 and still May in New York.
    ts = dt.datetime(2026, 5, 31, 23, 30, tzinfo=UTC)
    got = spark.createDataFrame([(ts,)], "ts timestamp").select(month_utc("ts")).first()[0]
    assert got == dt.date(2026, 5, 1)


def test_uniform_matches_duckdb(spark):
    ids = [0, 1, 4100000009, 9000000017, -5]
    got = spark.createDataFrame([(i,) for i in ids], "id bigint").select(
        "id", uniform("split42", F.col("id")).alias("u")
    ).collect()
    con = duckdb.connect()
    for r in got:
        expected = con.sql(
            f"SELECT CAST(concat('0x', substr(md5(concat('split42:', '{r.id}')), 1, 8)) AS BIGINT) / 4294967296.0"
        ).fetchall()[0][0]
        assert r.u == pytest.approx(expected, rel=0, abs=0)
        assert 0 <= r.u < 1


def test_poisson_counts_follow_the_distribution_function(spark):
    us = [0.0, POISSON1_CDF[0] - 1e-12, POISSON1_CDF[0], POISSON1_CDF[1], 0.9999999]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in us], "u double").select(poisson1_count("u")).collect()]
    assert got[:4] == [0, 0, 1, 2]
    assert got[4] >= 5


@pytest.mark.parametrize(
    "t,df,p",
    [(2.0, 198, 0.0468668836), (0.3, 198, 0.7644918753), (-1.0, 8, 0.3465935071), (5.0, 1, 0.1256659164), (3.0, 3, 0.0576688856)],
)
def test_student_p_values(spark, t, df, p):
    got = spark.createDataFrame([(t, df)], "t double, df long").select(student_t_two_sided_p("t", "df")).first()[0]
    assert got == pytest.approx(p, abs=1e-9)


@pytest.mark.parametrize("df", [100_000, 1_000_000, 50_000_000])
@pytest.mark.parametrize("t", [0.5, 1.7, 3.5])
def test_student_p_for_many_degrees_of_freedom(spark, t, df):
    # The normal tail with the first correction for a finite number of degrees.
    density = math.exp(-t * t / 2) / math.sqrt(2 * math.pi)
    expected = math.erfc(t / math.sqrt(2)) + t * (t * t + 1) * density / (2 * df)
    got = spark.createDataFrame([(t, df)], "t double, df long").select(student_t_two_sided_p("t", "df")).first()[0]
    assert got == pytest.approx(expected, abs=1e-9)


def test_student_p_keeps_precision_in_the_tail(spark):
    got = spark.createDataFrame([(24.2167, 198)], "t double, df long").select(student_t_two_sided_p("t", "df")).first()[0]
    assert 1e-62 < got < 1e-59


def test_student_p_null_for_bad_df(spark):
    got = spark.createDataFrame([(1.0, 0), (None, 5)], "t double, df long").select(student_t_two_sided_p("t", "df")).collect()
    assert [r[0] for r in got] == [None, None]


def test_poisson_of_a_digest_equals_that_of_its_number(spark):
    heads = [0, 2**32 - 1] + [math.ceil(v * 2**32) + d for v in POISSON1_CDF for d in (-1, 0, 1)]
    rows = [(f"{h:08x}" + tail, h / 2**32) for h in heads if h < 2**32 for tail in ("0" * 24, "f" * 24)]
    df = spark.createDataFrame(rows, "digest string, u double")
    assert df.where(poisson1_of_digest(F.col("digest")) != poisson1_count("u")).count() == 0
