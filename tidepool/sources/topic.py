"""Message-topic sources (Kafka). The Kafka connector must be on the session's classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import schemas


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str = "sensor",
               starting_offsets: str = "latest", options: dict | None = None) -> DataFrame:
    """Subscribe to ``topic`` as a stream, starting at ``starting_offsets``."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def as_messages(kafka_rows: DataFrame) -> DataFrame:
    """Kafka rows in the shape the topic jobs read: offset, partition, key and value as text.

    Offsets are only ordered within a partition; jobs that need one arrival order per sensor
    rely on messages being keyed (partitioned) by sensor."""
    return kafka_rows.select(
        F.col("offset").alias("msg_offset"), F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("msg_time"))


MESSAGE_SCHEMA = schemas.SENSOR_MESSAGES
