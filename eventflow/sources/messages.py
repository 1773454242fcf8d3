"""The message log: a Kafka topic, or files with the columns a Kafka source delivers.

Both forms yield ``key, value, topic, partition, offset, timestamp,
timestampType``. The file form (a folder of Parquet segments, or one file)
is how a log exported from a broker, or a test fixture, is replayed; Spark
tracks which files a streaming query has consumed in its checkpoint, as it
tracks offsets for Kafka. The Kafka form needs the spark-sql-kafka package on
the classpath and is not exercised in this repository's tests.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from eventflow.schema import message_schema


@dataclass(frozen=True)
class MessageLog:
    """Where messages come from: ``format`` is ``kafka`` or a file format such as ``parquet``."""

    path: str | None = None
    format: str = "parquet"
    options: dict = field(default_factory=dict)

    @staticmethod
    def kafka(bootstrap_servers: str, topic: str, **options: str) -> MessageLog:
        """Subscribe to ``topic`` from the earliest offset, tolerating offsets that are gone."""
        opts = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        opts.update(options)
        return MessageLog(format="kafka", options=opts)

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"


def read_message_stream(spark: SparkSession, log: MessageLog, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a streaming DataFrame, read with the broker's schema."""
    reader = spark.readStream.format(log.format).options(**log.options)
    if log.is_kafka:
        return reader.load()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    schema = message_schema()
    # Partition folders outside the schema would add columns; keep the broker's.
    return reader.schema(schema).load(log.path).select(*schema.fieldNames())


def read_messages(spark: SparkSession, log: MessageLog) -> DataFrame:
    """The whole log as a batch DataFrame."""
    reader = spark.read.format(log.format).options(**log.options)
    if log.is_kafka:
        return reader.load()
    return reader.schema(message_schema()).load(log.path)


def write_messages(messages: DataFrame, path: str | None = None, topic: str | None = None, **kafka_options: str) -> None:
    """Publish ``key, value`` messages to a Kafka topic, or append them to a folder.

    With ``topic`` and Kafka options the rows go to the broker; otherwise they
    are appended as Parquet files under ``path``.
    """
    if topic is not None:
        messages.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value").write.format(
            "kafka"
        ).option("topic", topic).options(**kafka_options).save()
        return
    if path is None:
        raise ValueError("write_messages needs a folder path or a Kafka topic")
    messages.write.mode("append").parquet(path)
