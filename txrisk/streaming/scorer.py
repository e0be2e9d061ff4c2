"""Streaming scorer, alert stream, landing job and monitors.

Every job reads the input topic from the earliest offset (Kafka, or landed
record files offline), decodes records strictly, and keeps refused records
with their raw text and a reason instead of failing.  Progress is recorded in
an explicit checkpoint folder, so a restart continues after the last committed
micro-batch: nothing is lost and, with the file sink's commit log, nothing is
written twice.  The model is loaded
once when the query is defined; scoring is stateless and shuffle-free.
"""

from __future__ import annotations

import argparse
import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.codec import prediction_message
from txrisk.operators.scoring import decode_messages, scored_messages
from txrisk.schema import HOLDOUT_SCORES_SCHEMA, TRANSACTION_COLUMNS
from txrisk.sources.topics import Topic, message_text, read_topic_stream

SCORED_COLUMNS = ["partition", "offset", "status", "transaction_id", "probability", "prediction", "value", "reason"]


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_scorer(
    spark: SparkSession,
    source: Topic,
    model_path: str,
    sink: Topic,
    checkpoint: str,
    rejects_topic: str | None = None,
    available_now: bool = False,
    interval: str = "1 second",
) -> StreamingQuery:
    """Score every message and append results to ``sink``.

    Kafka sink: scored rows go to ``sink.name`` as prediction messages and
    refused ones to ``rejects_topic`` (raw text and reason), no key, via a
    per-row topic column.  Folder sink: two outputs below the folder, one for
    scored records and one for refused ones, written by one commit log, so each
    record is in one of them exactly once, also after a restart.  Read them with
    ``read_scored`` and ``read_rejects``.
    """
    model = PipelineModel.load(model_path)
    scored = scored_messages(model, read_topic_stream(spark, source))
    if sink.is_kafka:
        rejected = F.to_json(F.struct(F.col("raw"), F.col("reason"), F.col("partition"), F.col("offset")))
        out = scored.select(
            F.when(F.col("status") == "scored", F.lit(sink.name)).otherwise(F.lit(rejects_topic or f"{sink.name}-rejects")).alias("topic"),
            F.when(F.col("status") == "scored", F.col("value")).otherwise(rejected).alias("value"),
        )
        writer = (
            out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", sink.bootstrap_servers)
            .option("checkpointLocation", checkpoint)
        )
    else:
        raw = F.when(F.col("status") == "rejected", F.col("raw")).alias("raw")
        writer = (
            scored.select(*SCORED_COLUMNS, "timestamp", raw).writeStream.format("parquet")
            .option("path", sink.folder)
            .option("checkpointLocation", checkpoint)
            .partitionBy("status")
            .outputMode("append")
        )
    return _trigger(writer, available_now, interval).start()


def read_scored(spark: SparkSession, folder: str) -> DataFrame:
    """All records a folder sink holds, refused ones with a reason instead of a score."""
    return spark.read.parquet(folder).select(*SCORED_COLUMNS)


def read_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The refused records of a folder sink with their raw text and the reason."""
    return spark.read.parquet(folder).where(F.col("status") == "rejected").select(*QUARANTINE_COLUMNS)


def start_alerts(
    spark: SparkSession, source: Topic, model_path: str, threshold: float, sink_folder: str,
    checkpoint: str, available_now: bool = False, interval: str = "1 second",
) -> StreamingQuery:
    """Append accepted records whose fraud probability reaches ``threshold``."""
    model = PipelineModel.load(model_path)
    scored = scored_messages(model, read_topic_stream(spark, source))
    alerts = scored.where((F.col("status") == "scored") & (F.col("probability") >= F.lit(threshold))).select(
        "partition", "offset", "transaction_id", "tx_datetime", "tx_amount", "probability"
    )
    writer = (
        alerts.writeStream.format("parquet").option("path", sink_folder)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


LANDED_COLUMNS = ["partition", "offset", *TRANSACTION_COLUMNS]
QUARANTINE_COLUMNS = ["partition", "offset", "timestamp", "raw", "reason"]


def start_landing(
    spark: SparkSession, source: Topic, folder: str, checkpoint: str,
    available_now: bool = False, interval: str = "10 seconds",
) -> StreamingQuery:
    """Land every record once: accepted ones typed, refused ones quarantined.

    One query decodes each micro-batch once and appends it to a Parquet file
    sink partitioned by ``status`` ('accepted' or 'rejected').  The sink's
    commit log makes each batch visible exactly once, also after a restart
    or a replayed batch, and nothing is ever deleted.  Read the two outputs
    with ``read_landed`` and ``read_quarantine``.
    """
    decoded = decode_messages(read_topic_stream(spark, source))
    out = decoded.select(
        *LANDED_COLUMNS, "timestamp", "raw", "reason",
        F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("status"),
    )
    writer = (
        out.writeStream.format("parquet").option("path", folder)
        .option("checkpointLocation", checkpoint).partitionBy("status").outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed transactions: partition, offset and the nine typed fields."""
    return spark.read.parquet(folder).where(F.col("status") == "accepted").select(*LANDED_COLUMNS)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The refused records with their raw text and the reason."""
    return spark.read.parquet(folder).where(F.col("status") == "rejected").select(*QUARANTINE_COLUMNS)


def start_message_copy(spark: SparkSession, source: Topic, sink_folder: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Copy the topic as text records (partition, offset, timestamp, value) to Parquet."""
    text = message_text(read_topic_stream(spark, source))
    writer = (
        text.writeStream.format("parquet").option("path", sink_folder)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    return _trigger(writer, available_now, "1 second").start()


def start_prediction_sink(
    spark: SparkSession, scores_folder: str, scores_pattern: str | None, sink: Topic, checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Stream stored scores as JSON prediction messages (no key) to a topic or folder."""
    reader = spark.readStream.schema(HOLDOUT_SCORES_SCHEMA)
    if scores_pattern:
        reader = reader.option("pathGlobFilter", scores_pattern)
    scores = reader.parquet(scores_folder)
    msgs = scores.select(
        F.lit(None).cast("binary").alias("key"),
        prediction_message(F.col("transaction_id"), F.col("probability"), F.col("prediction")).alias("value"),
    )
    if sink.is_kafka:
        writer = (
            msgs.writeStream.format("kafka").option("kafka.bootstrap.servers", sink.bootstrap_servers)
            .option("topic", sink.name).option("checkpointLocation", checkpoint)
        )
    else:
        writer = (
            msgs.writeStream.format("parquet").option("path", sink.folder)
            .option("checkpointLocation", checkpoint).outputMode("append")
        )
    return _trigger(writer, available_now, "1 second").start()


def start_precision_monitor(
    spark: SparkSession, source: Topic, model_path: str, threshold: float, query_name: str,
    checkpoint: str, available_now: bool = False,
) -> StreamingQuery:
    """Running precision and recall of flagged transactions against labels in the messages.

    A global streaming aggregation of four counters (state is four numbers),
    published in complete mode to an in-memory table named ``query_name``.
    """
    model = PipelineModel.load(model_path)
    scored = scored_messages(model, read_topic_stream(spark, source))
    labelled = F.col("status") == "scored"
    labelled = labelled & F.col("tx_fraud").isin(0, 1)
    flagged = labelled & (F.col("probability") >= F.lit(threshold))
    counts = scored.agg(
        F.count(F.when(labelled, 1)).cast("long").alias("labelled"),
        F.count(F.when(labelled & (F.col("tx_fraud") == 1), 1)).cast("long").alias("frauds"),
        F.count(F.when(flagged, 1)).cast("long").alias("flagged"),
        F.count(F.when(flagged & (F.col("tx_fraud") == 1), 1)).cast("long").alias("tp"),
    )
    writer = (
        counts.writeStream.format("memory").queryName(query_name).outputMode("complete")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, "1 second").start()


def precision_from_counts(counts: DataFrame) -> DataFrame:
    """Precision and recall from the monitor's four counters."""
    tp, flagged, frauds = F.col("tp"), F.col("flagged"), F.col("frauds")
    return counts.select(
        "labelled", "frauds", "flagged", "tp",
        F.when(flagged > 0, tp / flagged).alias("precision"),
        F.when(frauds > 0, tp / frauds).alias("recall"),
    )


def new_query_name(prefix: str) -> str:
    """A fresh name for an in-memory streaming table."""
    return f"{prefix}_{uuid.uuid4().hex}"


def main(argv: list[str] | None = None) -> None:
    """Score a topic until stopped: ``python -m txrisk.streaming.scorer``.

    ``--model`` (``$TXRISK_MODEL``) is a saved model and ``--checkpoint``
    (``$TXRISK_CHECKPOINT``) the folder that records progress; started again with the
    same one, the job goes on where it was stopped.  With ``--brokers``
    (``$TXRISK_BROKERS``) ``--source`` and ``--sink`` name Kafka topics, otherwise
    folders of records.
    """
    parser = argparse.ArgumentParser(description=main.__doc__)
    for name in ("model", "checkpoint", "source", "sink"):
        variable = f"TXRISK_{name.upper()}"
        parser.add_argument(f"--{name}", default=os.environ.get(variable), required=variable not in os.environ)
    parser.add_argument("--brokers", default=os.environ.get("TXRISK_BROKERS"))
    parser.add_argument("--interval", default="1 second")
    parser.add_argument("--once", action="store_true", help="stop when all present records are scored")
    args = parser.parse_args(argv)

    def topic(where: str) -> Topic:
        return Topic(name=where, bootstrap_servers=args.brokers) if args.brokers else Topic(folder=where)

    spark = SparkSession.builder.appName("score-stream").config("spark.ui.enabled", "false").getOrCreate()
    query = start_scorer(
        spark, topic(args.source), args.model, topic(args.sink), args.checkpoint,
        available_now=args.once, interval=args.interval,
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
