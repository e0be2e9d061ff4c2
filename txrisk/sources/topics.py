"""Message topics: Kafka when brokers are configured, landed record files otherwise.

Both transports deliver the same record layout (partition, offset, timestamp,
topic, key, value), so decoding and scoring never depend on the transport.
The offline form is a folder of Parquet files holding Kafka-shaped records,
read by Spark's file stream source, which tracks files already processed in
the query checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.schema import MESSAGE_SCHEMA


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.

    ``bootstrap_servers`` and ``name`` select Kafka.  Otherwise ``folder``
    holds landed records as Parquet (``file_pattern`` picks the files).
    """

    name: str = "tx-input"
    bootstrap_servers: str | None = None
    folder: str | None = None
    file_pattern: str | None = None
    kafka_options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def read_topic_stream(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from the earliest offset, tolerating lost offsets."""
    if topic.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false")
        )
        for k, v in topic.kafka_options.items():
            reader = reader.option(k, v)
        return reader.load().select(*MESSAGE_SCHEMA.fieldNames())
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if topic.file_pattern:
        reader = reader.option("pathGlobFilter", topic.file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic.folder)


def message_text(df: DataFrame) -> DataFrame:
    """Records with the value bytes as UTF-8 text (null stays null); nothing parsed or dropped."""
    return df.select(
        "partition",
        "offset",
        "timestamp",
        F.col("value").cast("string").alias("value"),
    )


def write_messages(df: DataFrame, topic: Topic) -> None:
    """Write a batch of ``value`` strings as messages with no key, in one job."""
    out = df.select(F.col("value").cast("string").alias("value"))
    if topic.is_kafka:
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("topic", topic.name)
            .options(**topic.kafka_options)
            .save()
        )
        return
    out.select(F.lit(None).cast("binary").alias("key"), "value").write.mode("append").parquet(
        topic.folder
    )


def read_written_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read back the messages a folder sink holds, one row per message."""
    return spark.read.parquet(topic.folder)
