"""Punctuated watermarks on a stream: only marker rows move event time forward.

Spark keeps one watermark per input and combines them with a session-wide policy. Marker rows
get the real delay and every other row a delay longer than any stream's lifetime; under the
``max`` policy the query's watermark is then the marker rows' greatest event time minus the
delay. The policy is a session setting recorded in the checkpoint, so these queries run in their
own session and other queries keep the default ``min`` policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Longer than any stream is expected to run: rows that are not markers never hold time back.
NEVER = "36500 days"


def punctuated_session(spark: SparkSession) -> SparkSession:
    """A session sharing ``spark``'s context whose watermark policy takes the maximum."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "max")
    return session


def with_punctuated_watermark(readings: DataFrame, is_marker, delay: str,
                              time_col: str = "ts") -> DataFrame:
    """Readings whose watermark only marker rows advance (to their time minus ``delay``).

    ``readings`` must come from a session made by ``punctuated_session``."""
    markers = readings.where(is_marker).withWatermark(time_col, delay)
    others = readings.where(~F.coalesce(is_marker, F.lit(False))).withWatermark(time_col, NEVER)
    return markers.unionByName(others)


def punctuated_window_counts(readings: DataFrame, marker: str = "sensor_1",
                             delay: str = "60 seconds", size: str = "10 seconds") -> DataFrame:
    """Reading count per sensor and tumbling window, windows closing only as marker readings
    arrive; readings for windows the marker time has already closed are dropped."""
    timed = readings.withColumn("ts", F.timestamp_seconds("timestamp"))
    marked = with_punctuated_watermark(timed, F.col("id") == F.lit(marker), delay)
    return (marked.groupBy(F.window("ts", size), "id").agg(F.count(F.lit(1)).alias("cnt"))
            .select("id", F.col("window.end").alias("window_end"), "cnt"))
