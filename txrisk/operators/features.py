"""Model features of a transaction, as plain columns and as an MLlib chain.

Feature vector, six slots: [tx_amount, terminal_id (as a number), hour,
time_of_day = 0, time_of_day = 1, time_of_day = 2].  The hour is taken in UTC.
The time-of-day indicators have a fixed width of three (the evening bucket is
all zeros), so a model fitted on data without some bucket still accepts it.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.timeparts import hour_utc, time_of_day
from txrisk.schema import FEATURE_NAMES


def with_time_features(df: DataFrame) -> DataFrame:
    """Add ``hour`` (0-23, UTC) and ``time_of_day`` (0-3)."""
    return df.withColumn("hour", hour_utc("tx_datetime")).withColumn(
        "time_of_day", time_of_day("hour")
    )


def one_hot_time_of_day(bucket: Column) -> Column:
    """Three indicator doubles [bucket = 0, bucket = 1, bucket = 2]."""
    return F.array(*[(bucket == i).cast("double") for i in range(3)])


def feature_array(df: DataFrame) -> Column:
    """The six feature slots as ``array<double>`` (needs ``with_time_features``)."""
    tod = F.col("time_of_day")
    return F.array(
        F.col("tx_amount").cast("double"),
        F.col("terminal_id").cast("double"),
        F.col("hour").cast("double"),
        *[(tod == i).cast("double") for i in range(3)],
    )


def with_features(df: DataFrame) -> DataFrame:
    """Add ``hour``, ``time_of_day`` and ``features`` (six doubles)."""
    timed = with_time_features(df)
    return timed.withColumn("features", feature_array(timed))


def slot_stddevs(featured: DataFrame) -> DataFrame:
    """One row ``s0..s5``: sample standard deviation of each slot (divisor n - 1)."""
    return featured.agg(
        *[F.stddev_samp(F.col("features")[i]).alias(f"s{i}") for i in range(len(FEATURE_NAMES))]
    )


def stddev_table(featured: DataFrame) -> DataFrame:
    """Six rows: slot, name, stddev; null with fewer than two rows, 0 for a constant slot."""
    one = slot_stddevs(featured)
    entries = [
        F.struct(
            F.lit(i).alias("slot"), F.lit(name).alias("name"), F.col(f"s{i}").alias("stddev")
        )
        for i, name in enumerate(FEATURE_NAMES)
    ]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def scale_by(featured: DataFrame, stddevs: DataFrame, out: str = "scaled") -> DataFrame:
    """Divide slot j by s_j without centring; 0.0 where s_j is zero or undefined.

    ``stddevs`` is the one-row result of ``slot_stddevs``, broadcast to every
    task.
    """
    joined = featured.crossJoin(F.broadcast(stddevs))
    scaled = F.array(
        *[
            F.when(
                F.col(f"s{i}").isNull() | (F.col(f"s{i}") == 0) | F.isnan(F.col(f"s{i}")),
                F.lit(0.0),
            ).otherwise(F.col("features")[i] / F.col(f"s{i}"))
            for i in range(len(FEATURE_NAMES))
        ]
    )
    return joined.withColumn(out, scaled).drop(*[f"s{i}" for i in range(len(FEATURE_NAMES))])


# ----------------------------------------------------------------- MLlib chain

# Time parts and indicators as a SQL statement, so the fitted chain holds only
# built-in stages and loads anywhere without this package.
TIME_FEATURES_SQL = (
    "SELECT *, "
    "CAST(pmod(unix_micros(tx_datetime), 86400000000L) / 3600000000L AS INT) AS hour, "
    "CAST(CAST(pmod(unix_micros(tx_datetime), 86400000000L) / 3600000000L AS INT) / 6 AS INT) AS time_of_day, "
    "CAST(CAST(pmod(unix_micros(tx_datetime), 86400000000L) / 21600000000L AS INT) = 0 AS DOUBLE) AS time_of_day_0, "
    "CAST(CAST(pmod(unix_micros(tx_datetime), 86400000000L) / 21600000000L AS INT) = 1 AS DOUBLE) AS time_of_day_1, "
    "CAST(CAST(pmod(unix_micros(tx_datetime), 86400000000L) / 21600000000L AS INT) = 2 AS DOUBLE) AS time_of_day_2 "
    "FROM __THIS__"
)


def feature_stages() -> list:
    """Time features, assembly into ``features`` and scaling into ``scaled``."""
    return [
        SQLTransformer(statement=TIME_FEATURES_SQL),
        VectorAssembler(
            inputCols=["tx_amount", "terminal_id", "hour", "time_of_day_0", "time_of_day_1", "time_of_day_2"],
            outputCol="features",
            handleInvalid="error",
        ),
        StandardScaler(inputCol="features", outputCol="scaled", withMean=False, withStd=True),
    ]

