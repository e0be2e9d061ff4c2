"""Streaming jobs run to completion over the stored topic table.

The stored ``tx_messages`` table holds Kafka-shaped records, so it serves as
the landed form of the input topic: each job streams it from the start with
an ``availableNow`` trigger, then returns what its sink holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.plans.training import default_model
from txrisk.session import new_work_dir
from txrisk.sources.topics import Topic
from txrisk.streaming import scorer


def _stored_table_source(tables: str, name: str) -> tuple[str, str | None]:
    """(folder, file pattern) under which a stream finds the stored table ``name``.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as one Parquet file is picked out of the tables folder by
    its file name.
    """
    path = f"{tables.rstrip('/')}/{name}.parquet"
    local = path[len("file:"):] if path.startswith("file:") else (None if "://" in path else path)
    if local is not None and os.path.isdir(local):
        return path, None
    return tables, f"{name}.parquet"


def stored_topic(tables: str) -> Topic:
    """The stored input topic: the ``tx_messages`` table of the folder."""
    folder, pattern = _stored_table_source(tables, "tx_messages")
    return Topic(name="tx-input", folder=folder, file_pattern=pattern)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def message_source(spark: SparkSession, tables: str) -> DataFrame:
    """The input topic streamed from the earliest offset, values as text."""
    sink = new_work_dir(spark, "messages")
    _run(scorer.start_message_copy(spark, stored_topic(tables), sink, new_work_dir(spark, "checkpoint"), available_now=True))
    return spark.read.parquet(sink).select("partition", "offset", "timestamp", "value")


def score_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Every topic record scored by the saved model, with prediction messages and rejects."""
    _, model_path = default_model(spark, tables)
    sink = Topic(folder=new_work_dir(spark, "scored"))
    _run(scorer.start_scorer(spark, stored_topic(tables), model_path, sink, new_work_dir(spark, "checkpoint"), available_now=True))
    return scorer.read_scored(spark, sink.folder)


def flag_stream(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Streamed alerts: accepted records whose fraud probability reaches the threshold."""
    _, model_path = default_model(spark, tables)
    sink = new_work_dir(spark, "alerts")
    _run(scorer.start_alerts(spark, stored_topic(tables), model_path, threshold, sink, new_work_dir(spark, "checkpoint"), available_now=True))
    return spark.read.parquet(sink)


def land_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The typed transaction table landed from the topic, exactly once per record."""
    landed = new_work_dir(spark, "landed")
    _run(scorer.start_landing(spark, stored_topic(tables), landed, new_work_dir(spark, "checkpoint"), available_now=True))
    return scorer.read_landed(spark, landed)


def prediction_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Stored scores streamed out as prediction messages, parsed back from the sink."""
    sink = Topic(name="tx-predictions", folder=new_work_dir(spark, "predictions"))
    folder, pattern = _stored_table_source(tables, "holdout_scores")
    _run(scorer.start_prediction_sink(spark, folder, pattern, sink, new_work_dir(spark, "checkpoint"), available_now=True))
    msgs = spark.read.parquet(sink.folder)
    parsed = F.from_json(
        F.col("value"),
        "transaction_id bigint, probability struct<type: int, values: array<double>>, prediction double",
    )
    return msgs.select(parsed.alias("m")).select(
        F.col("m.transaction_id").alias("transaction_id"),
        F.col("m.probability.values")[0].alias("p0"),
        F.col("m.probability.values")[1].alias("p1"),
        F.col("m.prediction").alias("prediction"),
    )


def stream_precision_recall(spark: SparkSession, tables: str, threshold: float = 0.5) -> DataFrame:
    """Running precision and recall of the stream scorer against labels in the messages."""
    _, model_path = default_model(spark, tables)
    name = scorer.new_query_name("precision_monitor")
    _run(scorer.start_precision_monitor(spark, stored_topic(tables), model_path, threshold, name, new_work_dir(spark, "checkpoint"), available_now=True))
    return scorer.precision_from_counts(spark.table(name))
