"""Stored tables: read by name from a folder and conformed to declared schemas.

Parquet keeps its own schema, so a declared schema cannot simply be forced on
a scan (asking for ``int`` over an INT64 column fails the scan).  Tables are
read as stored and then conformed with a projection that converts only when no
value changes and fails loudly otherwise.  Catalyst drops the projection when
the stored types already match, and pushes filters and column pruning through
it into the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.schema import (
    HOLDOUT_SCORES_SCHEMA,
    MESSAGE_SCHEMA,
    REQUEST_TABLE_SCHEMA,
    RUN_HISTORY_SCHEMA,
    TRANSACTION_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder`` (a file or a folder of parts)."""
    return spark.read.parquet(table_path(folder, name))


def _as_utc(c: Column) -> Column:
    """An instant from text, a date or a time without zone; what names no zone is in UTC."""
    text = c.cast("string")
    forms = [F.concat(text, F.lit("Z")), F.concat(text, F.lit("T00:00:00Z")), text]
    return F.coalesce(*[f.try_cast("timestamp") for f in forms])


def _convert(c: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """``c`` in another type; a value that would be lost or changed stops the job."""
    if source == target or isinstance(target, (T.StringType, T.ArrayType)):
        return c if source == target else c.cast(target)
    if isinstance(target, T.TimestampType) and isinstance(source, (T.StringType, T.DateType, T.TimestampNTZType)):
        converted = _as_utc(c)
    else:
        converted = c.try_cast(target)
    kept = converted.isNotNull()
    if isinstance(source, T.NumericType) and isinstance(target, T.NumericType):
        # Back in a long, the double 2^63 would pass for the largest long.
        kept = converted.try_cast(source).eqNullSafe(c) & (converted != F.lit(2.0**63))
    fail = F.raise_error(F.lit(f"column {name} holds a value that does not fit {target.simpleString()}"))
    return F.when(c.isNull() | kept, converted).otherwise(fail.cast(target))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: its columns, in order, with its types."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in stored:
            raise ValueError(f"table has no column {field.name}")
        c = _convert(F.col(field.name), stored[field.name], field.dataType, field.name)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def scan_transactions(spark: SparkSession, folder: str, name: str = "tx_raw") -> DataFrame:
    """The transaction table with the nine declared columns and types."""
    return conform(read_table(spark, folder, name), TRANSACTION_SCHEMA)


def read_additions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that were added to the history in ``folder``; none before the first."""
    try:
        return spark.read.schema(TRANSACTION_SCHEMA).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], TRANSACTION_SCHEMA)


def read_holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The stored holdout scores, conformed to their declared types."""
    return conform(read_table(spark, folder, "holdout_scores"), HOLDOUT_SCORES_SCHEMA)


def read_model_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The stored run history, conformed to its declared types."""
    return conform(read_table(spark, folder, "model_runs"), RUN_HISTORY_SCHEMA)


def read_tx_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored topic records, conformed to Kafka's record layout."""
    return conform(read_table(spark, folder, "tx_messages"), MESSAGE_SCHEMA)


def read_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The stored scoring requests, conformed to their declared types."""
    return conform(read_table(spark, folder, "score_requests"), REQUEST_TABLE_SCHEMA)


def write_parquet_replacing(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, replacing what was there, and read it back.

    Overwrite mode makes a rerun replace the earlier output instead of
    appending to it.  Only pass folders the calling job owns: the jobs here
    pass folders they created for the run.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
