"""Lateness audits of the reading log: the watermark each reading met on arrival, which
readings fell behind it, and what the live windowed jobs would have kept.

Readings without a temperature are left out before the watermark is computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.watermarks import (
    AUDIT_CHUNK_ROWS, MICROS, behind, tumbling_end, window_closed, with_watermark_audit)
from tidepool.plans.common import readings

WINDOW_SECONDS = 10


def audit_readings(spark: SparkSession, data_dir: str, delay_seconds: float,
                   marker: str | None = None,
                   chunk_rows: int = AUDIT_CHUNK_ROWS) -> DataFrame:
    """Readings with event_time, watermark (greatest earlier event time of all readings, or of
    the ``marker`` sensor's readings only, minus the delay) and window_end of their 10 s window."""
    advances = None if marker is None else F.col("id") == F.lit(marker)
    audited = with_watermark_audit(readings(spark, data_dir), int(delay_seconds * MICROS),
                                   advances=advances, chunk_rows=chunk_rows)
    return audited.withColumn("window_end", tumbling_end(F.col("event_time"), WINDOW_SECONDS))


def watermark_assign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's event time and 1-second bounded watermark, and whether it arrived behind."""
    a = audit_readings(spark, data_dir, 1)
    return a.select("seq", "id", "event_time", "watermark",
                    behind(F.col("event_time"), F.col("watermark")).alias("behind"))


def watermark_periodic_audit(spark: SparkSession, data_dir: str,
                             delay_seconds: int = 6) -> DataFrame:
    """The same audit under a periodic watermark of greatest event time minus 6 seconds."""
    a = audit_readings(spark, data_dir, delay_seconds)
    return a.select("seq", "id", "event_time", "watermark",
                    behind(F.col("event_time"), F.col("watermark")).alias("behind"))


def watermark_punctuated_audit(spark: SparkSession, data_dir: str, marker: str = "sensor_1",
                               delay_seconds: int = 60) -> DataFrame:
    """Only the marker sensor's readings advance the watermark; which 10 s windows had closed."""
    a = audit_readings(spark, data_dir, delay_seconds, marker=marker)
    return a.select("seq", "id", "event_time", "window_end", "watermark",
                    window_closed(F.col("window_end"), F.col("watermark")).alias("dropped"))


def late_data_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose 10 s window had closed under a 1 s watermark when they arrived."""
    a = audit_readings(spark, data_dir, 1)
    return (a.where(window_closed(F.col("window_end"), F.col("watermark")))
            .select("seq", "id", "event_time", "window_end", "watermark"))


def _on_time(spark: SparkSession, data_dir: str, delay_seconds: int) -> DataFrame:
    a = audit_readings(spark, data_dir, delay_seconds)
    return a.where(~window_closed(F.col("window_end"), F.col("watermark")))


def tumbling_count_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor and 10 s window, leaving out those that arrived after it closed."""
    kept = _on_time(spark, data_dir, 1)
    return kept.groupBy("id", "window_end").agg(F.count(F.lit(1)).alias("cnt"))


def window_min_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed minimum as the live job with a 6 s bound delivers it: late readings dropped."""
    kept = _on_time(spark, data_dir, 6)
    return kept.groupBy("id", "window_end").agg(F.min("temperature").alias("min_temperature"))


def sensor_window_stats_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per sensor and 10 s window as a live job with a 6 s bound delivers them."""
    kept = _on_time(spark, data_dir, 6)
    return (kept.groupBy("id", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("avg_temperature"))
            .select("id", (F.col("window_end") - F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")).alias("window_start"),
                    "window_end", "cnt", "min_temperature", "max_temperature", "avg_temperature"))


# Expected results as SQL (DuckDB dialect).

_AUDIT_CTE = """
WITH a AS (
  SELECT seq, id, timestamp, temperature,
         max({mover}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM sensor_readings WHERE temperature IS NOT NULL),
b AS (
  SELECT *, make_timestamp(timestamp * 1000000) AS event_time,
         make_timestamp(m * 1000000 - {delay_us}) AS watermark,
         make_timestamp((timestamp // 10 + 1) * 10 * 1000000) AS window_end,
         (timestamp // 10 + 1) * 10 * 1000000 - 1000 <= m * 1000000 - {delay_us} AS closed
  FROM a)
"""

WATERMARK_ASSIGN_SQL = _AUDIT_CTE.format(mover="timestamp", delay_us=1_000_000) + """
SELECT seq, id, event_time, watermark,
       coalesce(timestamp * 1000000 <= m * 1000000 - 1000000, false) AS behind FROM b
"""

WATERMARK_PERIODIC_SQL = _AUDIT_CTE.format(mover="timestamp", delay_us=6_000_000) + """
SELECT seq, id, event_time, watermark,
       coalesce(timestamp * 1000000 <= m * 1000000 - 6000000, false) AS behind FROM b
"""

WATERMARK_PUNCTUATED_SQL = _AUDIT_CTE.format(
    mover="CASE WHEN id = 'sensor_1' THEN timestamp END", delay_us=60_000_000) + """
SELECT seq, id, event_time, window_end, watermark, coalesce(closed, false) AS dropped FROM b
"""

LATE_DATA_DROP_SQL = _AUDIT_CTE.format(mover="timestamp", delay_us=1_000_000) + """
SELECT seq, id, event_time, window_end, watermark FROM b WHERE closed
"""

TUMBLING_COUNT_ON_TIME_SQL = _AUDIT_CTE.format(mover="timestamp", delay_us=1_000_000) + """
SELECT id, window_end, count(*) AS cnt FROM b WHERE NOT coalesce(closed, false)
GROUP BY id, window_end
"""

WINDOW_MIN_ON_TIME_SQL = _AUDIT_CTE.format(mover="timestamp", delay_us=6_000_000) + """
SELECT id, window_end, min(temperature) AS min_temperature FROM b
WHERE NOT coalesce(closed, false) GROUP BY id, window_end
"""

SENSOR_WINDOW_STATS_ON_TIME_SQL = _AUDIT_CTE.format(mover="timestamp", delay_us=6_000_000) + """
SELECT id, window_end - INTERVAL 10 SECONDS AS window_start, window_end, count(*) AS cnt,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature
FROM b WHERE NOT coalesce(closed, false) GROUP BY id, window_end
"""

PUNCTUATED_COUNT_SQL = _AUDIT_CTE.format(
    mover="CASE WHEN id = 'sensor_1' THEN timestamp END", delay_us=60_000_000) + """
SELECT id, window_end, count(*) AS cnt FROM b WHERE NOT coalesce(closed, false)
GROUP BY id, window_end
"""
