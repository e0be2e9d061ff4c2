"""Message topics and scoring requests as batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions.codec import encode_transaction_value
from txrisk.operators import sampling, scoring
from txrisk.operators.models import load_model
from txrisk.plans.training import default_model
from txrisk.session import new_work_dir
from txrisk.sources.tables import read_score_requests, read_tx_messages, scan_transactions
from txrisk.sources.topics import Topic, read_written_messages, write_messages
from txrisk.schema import REQUEST_COLUMNS, TRANSACTION_COLUMNS


def decode_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Topic records decoded into typed transactions, each marked accepted or rejected."""
    d = scoring.decode_messages(read_tx_messages(spark, tables))
    return d.select("partition", "offset", "accepted", *TRANSACTION_COLUMNS, "raw")


def message_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Topic records that fail decoding, stored with their raw text and the first failed check."""
    d = scoring.decode_messages(read_tx_messages(spark, tables))
    rejects = d.where(~F.col("accepted")).select("partition", "offset", "timestamp", "raw", "reason")
    folder = new_work_dir(spark, "rejects")
    rejects.write.parquet(folder)
    return spark.read.parquet(folder)


def validate_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Scoring requests validated into typed fields, with a reason for each refusal."""
    v = scoring.validate_requests(read_score_requests(spark, tables))
    return v.select("request_id", "accepted", *REQUEST_COLUMNS, "reason")


def request_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Scoring requests that fail validation, with their body and the first failed check."""
    v = scoring.validate_requests(read_score_requests(spark, tables))
    return v.where(~F.col("accepted")).select("request_id", "received_at", "body", "reason")


def score_requests(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Fraud probability of each valid request by a saved model (the default one if none is named)."""
    model = load_model(model_path or default_model(spark, tables)[1])
    v = scoring.validate_requests(read_score_requests(spark, tables))
    s = scoring.score_decoded(model, v, ["request_id", "accepted", "transaction_id", "reason"])
    return s.select("request_id", "accepted", "transaction_id", "probability", "reason")


def publish(df: DataFrame, topic: Topic) -> None:
    """Write transactions as JSON messages, one per row and no key, in one batch."""
    write_messages(df.select(encode_transaction_value().alias("value")), topic)


def _read_back(spark: SparkSession, topic: Topic) -> DataFrame:
    m = read_written_messages(spark, topic)
    tid = F.get_json_object(F.col("value"), "$.transaction_id").try_cast("bigint")
    return m.select(tid.alias("transaction_id"), "value")


def publish_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored transaction published to a folder topic, read back."""
    topic = Topic(folder=new_work_dir(spark, "topic"))
    publish(scan_transactions(spark, tables), topic)
    return _read_back(spark, topic)


def replay_transactions(spark: SparkSession, tables: str, cap: int = 400, fraction: float = 0.1) -> DataFrame:
    """One batch of the load producer: a capped sample published as messages."""
    topic = Topic(folder=new_work_dir(spark, "topic"))
    publish(sampling.sample_capped(scan_transactions(spark, tables), fraction, cap), topic)
    return _read_back(spark, topic)


LATENESS_BUCKETS = [
    (None, 0, "early"),
    (0, 60, "under 1 minute"),
    (60, 3600, "1 minute to 1 hour"),
    (3600, 86400, "1 hour to 1 day"),
    (86400, None, "1 day or more"),
]


def message_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """How late accepted messages reach the broker, by lateness bucket.

    Lateness is the broker timestamp minus the transaction time, in seconds.
    One row per bucket present: bucket (its lower bound in seconds is
    ``bucket_start``), records, share of accepted records, and the largest
    lateness seen.  Late records matter to any windowed aggregation of the
    stream: they set how long a watermark must wait.
    """
    d = scoring.decode_messages(read_tx_messages(spark, tables)).where(F.col("accepted"))
    late = F.unix_micros("timestamp") - F.unix_micros("tx_datetime")
    seconds = F.floor(late / F.lit(1_000_000)).cast("long")
    bucket, start = None, None
    for lo, hi, name in LATENESS_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (seconds >= lo)
        if hi is not None:
            cond = cond & (seconds < hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
        lo_value = F.lit(lo if lo is not None else None).cast("long")
        start = F.when(cond, lo_value) if start is None else start.when(cond, lo_value)
    tagged = d.select(bucket.alias("bucket"), start.alias("bucket_start"), seconds.alias("lateness_seconds"))
    per = tagged.groupBy("bucket", "bucket_start").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.max("lateness_seconds").alias("max_lateness_seconds"),
    )
    accepted = F.sum("records").over(Window.partitionBy(F.lit(0)))  # over one row for each bucket
    return per.select(
        "bucket", "bucket_start", "records",
        (F.col("records") / accepted).alias("share"),
        "max_lateness_seconds",
    )
