"""Sensor monitoring jobs: tables and routes, keyed folds and alerts, windows and sessions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import keyed, routing, windows
from tidepool.plans.common import readings
from tidepool.sinks.console import print_table
from tidepool.sinks.files import read_csv_table, write_csv_table
from tidepool.session import new_work_dir

log = logging.getLogger(__name__)


def event_time_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as a table whose ``ts`` (from epoch seconds) is the event-time attribute."""
    table = readings(spark, data_dir, with_nulls=True).select(
        "seq", "id", F.timestamp_seconds("timestamp").alias("ts"), "temperature")
    log.info("event-time table schema:\n%s", table.schema.treeString())
    return table


def proc_time_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with ``pt``, the processing-time attribute (the query's wall-clock time)."""
    return readings(spark, data_dir, with_nulls=True).select(
        "seq", "id", "timestamp", "temperature", F.current_timestamp().alias("pt"))


def csv_table_job(spark: SparkSession, data_dir: str, sensor: str = "sensor_1") -> DataFrame:
    """Register readings as a named table, print it and select one sensor's readings in SQL."""
    readings(spark, data_dir, with_nulls=True).createOrReplaceTempView("sensor_table")
    print_table(spark.table("sensor_table").select("id", "timestamp", "temperature"))
    return spark.sql("SELECT seq, id, temperature FROM sensor_table WHERE id = :sensor",
                     args={"sensor": sensor})


def csv_table_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings as headerless CSV (myid, temperature, timestamp) and read the files back."""
    table = routing.to_table(readings(spark, data_dir, with_nulls=True),
                             renames={"id": "myid", "temperature": "temperature",
                                      "timestamp": "timestamp"})
    path = new_work_dir(spark, "csv_table_sink") + "/out"
    write_csv_table(table, path)
    return read_csv_table(spark, path)


def sensor_transform_job(spark: SparkSession, data_dir: str, threshold: float = 30.0,
                         chunk_rows: int = keyed.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The high, low, all and rolling outputs of one read of the readings, told apart by
    ``output``. The route tag and the fold are computed on the same scan, then every reading
    is fanned out to its three labelled copies."""
    folded = keyed.with_rolling_fold(readings(spark, data_dir), chunk_rows=chunk_rows, one_read=True)
    route = F.when(F.col("temperature") > threshold, F.lit("high")).otherwise(F.lit("low"))
    own = F.struct("seq", "id", "timestamp", "temperature")
    rolled = F.struct("seq", "id", F.col("rolled_timestamp").alias("timestamp"),
                      F.col("rolled_temperature").alias("temperature"))
    outputs = F.array(
        F.struct(route.alias("output"), own.alias("row")),
        F.struct(F.lit("all").alias("output"), own.alias("row")),
        F.struct(F.lit("rolling").alias("output"), rolled.alias("row")))
    return (folded.select(F.explode(outputs).alias("o"))
            .select(F.col("o.output").alias("output"), "o.row.*"))


def sensor_connect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both routes merged: warnings (> 30) keep their temperature, healthy rows do not."""
    return routing.connect_routes(readings(spark, data_dir))


def freezing_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main output (>= 32.0) and side output with an alert message (< 32.0), tagged."""
    return routing.freezing_side_output(readings(spark, data_dir))


def jump_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts in arrival order; the first reading of a sensor compares with 0.0."""
    return keyed.jump_alerts(readings(spark, data_dir), zero_seed=True)


def jump_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts where a sensor's first reading only sets the state."""
    return keyed.jump_alerts(readings(spark, data_dir), zero_seed=False)


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's readings folded in arrival order (timestamp + 1, temperature + 10)."""
    return keyed.rolling_reduce(readings(spark, data_dir))


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running temperature sum per sensor in arrival order, one value per reading."""
    return keyed.rolling_sum(readings(spark, data_dir))


def over_rows_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean temperature over each reading and its sensor's two previous readings."""
    return keyed.over_rows_count_avg(readings(spark, data_dir))


def rising_alert_job(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Alerts where a sensor's temperature keeps rising for the horizon without a fall."""
    return keyed.rising_alerts(readings(spark, data_dir), horizon=horizon)


def sensor_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, maximum and mean temperature per sensor and 10-second window."""
    base = readings(spark, data_dir).withColumn("ts", F.timestamp_seconds("timestamp"))
    return windows.tumbling(base, "10 seconds", [
        F.count(F.lit(1)).alias("cnt"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature")])


def window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum temperature per sensor per 10-second window over every reading."""
    base = readings(spark, data_dir).withColumn("ts", F.timestamp_seconds("timestamp"))
    return windows.tumbling(base, "10 seconds", [F.min("temperature").alias("min_temperature")])


def window_count_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading count per sensor per 10-second window, in SQL over a named view."""
    readings(spark, data_dir).withColumn("ts", F.timestamp_seconds("timestamp")) \
        .createOrReplaceTempView("sensor_view")
    return spark.sql("""
        SELECT id, count(id) AS cnt, window.end AS window_end
        FROM sensor_view
        GROUP BY id, window(ts, '10 seconds')
    """)


def session_count(spark: SparkSession, data_dir: str, gap_seconds: int = 10) -> DataFrame:
    """Readings per gap session of each sensor."""
    sessions = windows.gap_sessions(readings(spark, data_dir), ["id"], gap_seconds,
                                    {"cnt": F.count(F.lit(1))})
    return sessions.select("id", "session_start", "session_end", "cnt")


def changelog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final keyed table of the running count and highest temperature per sensor."""
    return readings(spark, data_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("temperature").alias("max_temperature"))


# Expected results as SQL (DuckDB dialect) over tables named like the project tables.

SENSOR_WINDOW_STATS_SQL = """
SELECT id, make_timestamp((timestamp // 10) * 10 * 1000000) AS window_start,
       make_timestamp((timestamp // 10 + 1) * 10 * 1000000) AS window_end,
       count(*) AS cnt, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS avg_temperature
FROM sensor_readings WHERE temperature IS NOT NULL
GROUP BY id, timestamp // 10
"""

WINDOW_MIN_SQL = """
SELECT id, make_timestamp((timestamp // 10) * 10 * 1000000) AS window_start,
       make_timestamp((timestamp // 10 + 1) * 10 * 1000000) AS window_end,
       min(temperature) AS min_temperature
FROM sensor_readings WHERE temperature IS NOT NULL
GROUP BY id, timestamp // 10
"""

WINDOW_COUNT_SQL = """
SELECT id, count(*) AS cnt, make_timestamp((timestamp // 10 + 1) * 10 * 1000000) AS window_end
FROM sensor_readings WHERE temperature IS NOT NULL
GROUP BY id, timestamp // 10
"""

JUMP_ALERT_ZERO_SEED_SQL = """
SELECT seq, id, prev_temperature, temperature FROM (
  SELECT seq, id, temperature,
         coalesce(lag(temperature) OVER (PARTITION BY id ORDER BY seq), 0.0) AS prev_temperature
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE abs(temperature - prev_temperature) > 10.0
"""

JUMP_ALERT_SQL = """
SELECT seq, id, prev_temperature, temperature FROM (
  SELECT seq, id, temperature,
         lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE abs(temperature - prev_temperature) > 10.0
"""

ROLLING_REDUCE_SQL = """
SELECT seq, id,
       first_value(timestamp) OVER w + row_number() OVER w - 1 AS timestamp,
       CASE WHEN row_number() OVER w = 1 THEN temperature ELSE temperature + 10 END
         AS temperature
FROM sensor_readings WHERE temperature IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ROLLING_SUM_SQL = """
SELECT seq, id,
       sum(temperature) OVER (PARTITION BY id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM sensor_readings WHERE temperature IS NOT NULL
"""

OVER_ROWS_COUNT_AVG_SQL = """
SELECT seq, id, make_timestamp(timestamp * 1000000) AS ts,
       count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temperature
FROM sensor_readings WHERE temperature IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY timestamp, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

SENSOR_CONNECT_SQL = """
SELECT seq, id, CASE WHEN temperature > 30 THEN temperature END AS temperature,
       CASE WHEN temperature > 30 THEN 'warning' ELSE 'healthy' END AS status
FROM sensor_readings WHERE temperature IS NOT NULL
"""

FREEZING_ALERT_SQL = """
SELECT CASE WHEN temperature < 32.0 THEN 'side' ELSE 'main' END AS output,
       seq, id, timestamp, temperature,
       CASE WHEN temperature < 32.0 THEN 'freezing alert for ' || id END AS message
FROM sensor_readings WHERE temperature IS NOT NULL
"""

SENSOR_TRANSFORM_SQL = """
WITH r AS (SELECT * FROM sensor_readings WHERE temperature IS NOT NULL),
rolled AS (
  SELECT seq, id,
         first_value(timestamp) OVER w + row_number() OVER w - 1 AS timestamp,
         CASE WHEN row_number() OVER w = 1 THEN temperature ELSE temperature + 10 END
           AS temperature
  FROM r
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS output,
       seq, id, timestamp, temperature FROM r
UNION ALL SELECT 'all', seq, id, timestamp, temperature FROM r
UNION ALL SELECT 'rolling', seq, id, timestamp, temperature FROM rolled
"""

EVENT_TIME_TABLE_SQL = """
SELECT seq, id, make_timestamp(timestamp * 1000000) AS ts, temperature FROM sensor_readings
"""

CSV_TABLE_SQL = """
SELECT seq, id, temperature FROM sensor_readings WHERE id = 'sensor_1'
"""

CSV_TABLE_SINK_SQL = """
SELECT id AS myid, temperature, timestamp FROM sensor_readings
"""

SESSION_COUNT_SQL = """
WITH r AS (SELECT seq, id, timestamp FROM sensor_readings WHERE temperature IS NOT NULL),
flagged AS (
  SELECT seq, id, timestamp,
         CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp, seq)
                   <= 10 THEN 0 ELSE 1 END AS opens
  FROM r),
numbered AS (
  SELECT id, timestamp,
         sum(opens) OVER (PARTITION BY id ORDER BY timestamp, seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM flagged)
SELECT id, make_timestamp(min(timestamp) * 1000000) AS session_start,
       make_timestamp((max(timestamp) + 10) * 1000000) AS session_end, count(*) AS cnt
FROM numbered GROUP BY id, session
"""

CHANGELOG_UPSERT_SQL = """
SELECT id, count(*) AS cnt, max(temperature) AS max_temperature
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY id
"""

# The rising alert as a step-by-step walk over each sensor's readings in (timestamp, seq)
# order, carrying the previous temperature and the pending deadline (horizon 1 second).
RISING_ALERT_SQL = """
WITH RECURSIVE r AS (
  SELECT id, timestamp AS ts, temperature AS t,
         row_number() OVER (PARTITION BY id ORDER BY timestamp, seq) AS rn
  FROM sensor_readings WHERE temperature IS NOT NULL),
walk(id, rn, prev, deadline, fired) AS (
  SELECT id, rn, t, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM r WHERE rn = 1
  UNION ALL
  SELECT r.id, r.rn, r.t,
         CASE WHEN w.deadline IS NOT NULL AND w.deadline < r.ts
                THEN CASE WHEN r.t > w.prev THEN r.ts + 1 END
              WHEN r.t > w.prev AND w.deadline IS NULL THEN r.ts + 1
              WHEN r.t < w.prev THEN NULL
              ELSE w.deadline END,
         CASE WHEN w.deadline IS NOT NULL AND w.deadline < r.ts THEN w.deadline END
  FROM walk w JOIN r ON r.id = w.id AND r.rn = w.rn + 1),
last AS (SELECT id, max(rn) AS rn FROM r GROUP BY id)
SELECT id, fired AS deadline, id || '温度连续上升' AS message FROM walk WHERE fired IS NOT NULL
UNION ALL
SELECT w.id, w.deadline, w.id || '温度连续上升'
FROM walk w JOIN last l ON w.id = l.id AND w.rn = l.rn WHERE w.deadline IS NOT NULL
"""

SENSOR_DEDUP_SQL = """
SELECT min(seq) AS seq, id, timestamp, arg_min(temperature, seq) AS temperature, count(*) AS deliveries
FROM (SELECT seq, id, timestamp, CASE WHEN temperature = 0 THEN 0 ELSE temperature END AS t, temperature
      FROM sensor_readings)
GROUP BY id, timestamp, t
"""
