"""Stored types are converted without change, or not at all."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from txrisk.sources.tables import conform


def converted(spark, value, source, target):
    df = spark.createDataFrame([(value,), (None,)], f"x {source}")
    rows = conform(df, T.StructType([T.StructField("x", target)])).collect()
    assert rows[1].x is None
    return rows[0].x


@pytest.mark.parametrize(
    "value, source, target, expected",
    [
        (7, "int", T.LongType(), 7), (2**31 - 1, "long", T.IntegerType(), 2**31 - 1), (5.0, "double", T.LongType(), 5),
        (2**53, "long", T.DoubleType(), 2.0**53), (Decimal("12.34"), "decimal(10,2)", T.DoubleType(), 12.34),
        ("41", "string", T.LongType(), 41), (1.5, "float", T.DoubleType(), 1.5),
    ],
)
def test_values_that_fit(spark, value, source, target, expected):
    assert converted(spark, value, source, target) == expected


@pytest.mark.parametrize(
    "value, source, target",
    [
        (2**31, "long", T.IntegerType()), (2**53 + 1, "long", T.DoubleType()), (2**63 - 1, "long", T.DoubleType()),
        (1.5, "double", T.LongType()), (1e19, "double", T.LongType()), (float("nan"), "double", T.IntegerType()),
        (Decimal("1.2345678901234567890123"), "decimal(38,22)", T.DoubleType()), ("4x", "string", T.LongType()),
        ("soon", "string", T.TimestampType()),
    ],
)
def test_values_that_do_not_fit_stop_the_job(spark, value, source, target):
    with pytest.raises(Exception, match="does not fit"):
        converted(spark, value, source, target)


@pytest.mark.parametrize(
    "value, source",
    [
        (dt.datetime(2026, 3, 8, 2, 30), "timestamp_ntz"), ("2026-03-08T02:30:00", "string"),
        ("2026-03-08 05:30:00+03:00", "string"), ("2026-03-08T02:30:00.000Z", "string"),
    ],
)
def test_times_without_a_zone_are_in_utc(spark, value, source):
    assert converted(spark, value, source, T.TimestampType()).timestamp() == 1772937000
