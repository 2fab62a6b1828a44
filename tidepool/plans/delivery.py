"""Delivery jobs: the database table of latest temperatures, the key-value hash, the search
index and the bulk append. Each returns what the target holds (or receives) after the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans.common import readings
from tidepool.session import new_work_dir
from tidepool.sinks.database import append_to_folder, latest_per_key, merge_upsert
from tidepool.sinks.keyvalue import hash_fields
from tidepool.sinks.search import reading_documents
from tidepool.sources.tables import read_table

HASH_KEY = "SensorReading"


def latest_temperatures(df: DataFrame, arrival: str) -> DataFrame:
    """(sensor, temp) of each sensor's last-arriving reading with a temperature."""
    latest = latest_per_key(df.where(F.col("temperature").isNotNull()), "id", ["temperature"],
                            arrival)
    return latest.select(F.col("id").alias("sensor"), F.col("temperature").alias("temp"))


def db_upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperatures table after upserting every reading (batch form)."""
    prior = read_table(spark, data_dir, "temperatures")
    return merge_upsert(prior, latest_temperatures(readings(spark, data_dir), "seq"), "sensor")


def db_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperatures table checked against the reading log, sensor by sensor: 'current' where both
    agree, 'outdated' where they don't, 'missing' without a row in the table, 'silent' without a reading."""
    stored = read_table(spark, data_dir, "temperatures").select(
        "sensor", F.col("temp").alias("stored_temp"), F.lit(True).alias("is_stored"))
    latest = latest_temperatures(readings(spark, data_dir), "seq").withColumnRenamed("temp", "latest_temp")
    status = (F.when(F.col("is_stored").isNull(), "missing").when(F.col("latest_temp").isNull(), "silent")
              .when(F.col("stored_temp") == F.col("latest_temp"), "current").otherwise("outdated"))
    return stored.join(latest, "sensor", "full").select("sensor", "stored_temp", "latest_temp", status.alias("status"))


def kv_hash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the 'SensorReading' hash: each sensor's last temperature as text."""
    return hash_fields(readings(spark, data_dir), HASH_KEY, "id", "temperature", "seq")


def search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents for index 'sensor' (type 'readingdata'), one per reading with a temperature."""
    return reading_documents(readings(spark, data_dir, with_nulls=True), "seq")


def db_bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every reading to an empty table in bulk, and return the table's rows."""
    rows = readings(spark, data_dir, with_nulls=True).select("id", "timestamp", "temperature")
    folder = new_work_dir(spark, "db_bulk_append") + "/readings"
    append_to_folder(rows, folder)
    return spark.read.schema("id STRING, timestamp BIGINT, temperature DOUBLE").parquet(folder)


def db_query_job(spark: SparkSession, data_dir: str, sensor: str | None = None) -> DataFrame:
    """Rows of a query over the temperatures table with an optional bound sensor parameter."""
    read_table(spark, data_dir, "temperatures").createOrReplaceTempView("temperatures")
    if sensor is None:
        return spark.sql("SELECT * FROM temperatures")
    return spark.sql("SELECT * FROM temperatures WHERE sensor = :sensor",
                     args={"sensor": sensor})


# Expected results as SQL (DuckDB dialect).

DB_UPSERT_SQL = """
WITH latest AS (
  SELECT id AS sensor, arg_max(temperature, seq) AS temp
  FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY id)
SELECT sensor, temp FROM temperatures WHERE sensor NOT IN (SELECT sensor FROM latest)
UNION ALL SELECT sensor, temp FROM latest
"""

DB_BULK_APPEND_SQL = """
SELECT id, timestamp, temperature FROM sensor_readings
"""

DB_QUERY_SQL = """
SELECT sensor, temp FROM temperatures
"""

DB_RECONCILE_SQL = """
WITH latest AS (
  SELECT id AS sensor, arg_max(temperature, seq) AS latest_temp
  FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY id)
SELECT coalesce(t.sensor, l.sensor) AS sensor, temp AS stored_temp, latest_temp,
       CASE WHEN t.sensor IS NULL THEN 'missing' WHEN l.sensor IS NULL THEN 'silent'
            WHEN temp = latest_temp THEN 'current' ELSE 'outdated' END AS status
FROM temperatures t FULL JOIN latest l ON t.sensor = l.sensor
"""
