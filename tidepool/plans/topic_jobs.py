"""Jobs over the raw messages of the sensor topic: parsing with a quarantine, documents for the
search index and the database table of latest temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.parsing import tag_sensor_csv_strict, tag_sensor_messages
from tidepool.plans.delivery import latest_temperatures
from tidepool.session import new_work_dir
from tidepool.sinks.database import merge_upsert
from tidepool.sinks.files import read_outcome, write_by_outcome
from tidepool.sinks.search import reading_documents
from tidepool.sources.tables import read_table

READING_COLUMNS = ["msg_offset", "id", "timestamp", "temperature"]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def _parse_and_quarantine(tagged: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(tagged.sparkSession, purpose) + "/parsed"
    write_by_outcome(tagged, path)
    return read_outcome(tagged, path, True).select(*READING_COLUMNS)


def parse_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from topic messages (lenient trimming); rejected messages quarantined."""
    return _parse_and_quarantine(tag_sensor_messages(_messages(spark, data_dir)), "sensor_messages")


def parse_sensor_csv_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from message lines read as strict CSV; rejected lines quarantined."""
    return _parse_and_quarantine(tag_sensor_csv_strict(_messages(spark, data_dir)), "sensor_csv_strict")


def topic_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's offset and value text exactly as sent."""
    return _messages(spark, data_dir).select("msg_offset", "value")


def topic_documents(parsed: DataFrame) -> DataFrame:
    """Search documents for parsed messages, keyed by (id, msg_offset)."""
    return reading_documents(parsed, "msg_offset")


def topic_latest_table(spark: SparkSession, data_dir: str, parsed: DataFrame) -> DataFrame:
    """The temperatures table after upserting every accepted message (last offset wins)."""
    prior = read_table(spark, data_dir, "temperatures")
    return merge_upsert(prior, latest_temperatures(parsed, "msg_offset"), "sensor")


# Expected results as SQL (DuckDB dialect).

_LENIENT_CTE = r"""
WITH f AS (
  SELECT msg_offset, value, string_split(value, ',') AS p FROM sensor_messages),
t AS (
  SELECT msg_offset, value, len(p) AS n,
         regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
  FROM f),
ok AS (
  SELECT msg_offset, f1 AS id, CAST(f2 AS BIGINT) AS timestamp, CAST(f3 AS DOUBLE) AS temperature
  FROM t
  WHERE value IS NOT NULL AND n >= 3
    AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL
    AND regexp_full_match(f3, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(f3 AS DOUBLE)))
"""

PARSE_SENSOR_READINGS_SQL = _LENIENT_CTE + """
SELECT msg_offset, id, timestamp, temperature FROM ok
"""

PARSE_SENSOR_CSV_STRICT_SQL = r"""
WITH f AS (SELECT msg_offset, value, string_split(value, ',') AS p FROM sensor_messages)
SELECT msg_offset, p[1] AS id, CAST(p[2] AS BIGINT) AS timestamp,
       CAST(p[3] AS DOUBLE) AS temperature
FROM f
WHERE value IS NOT NULL AND len(p) = 3
  AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(p[3] AS DOUBLE))
"""

TOPIC_SOURCE_SQL = """
SELECT msg_offset, value FROM sensor_messages
"""

TOPIC_TO_DB_UPSERT_SQL = _LENIENT_CTE + """,
latest AS (SELECT id AS sensor, arg_max(temperature, msg_offset) AS temp FROM ok GROUP BY id)
SELECT sensor, temp FROM temperatures WHERE sensor NOT IN (SELECT sensor FROM latest)
UNION ALL SELECT sensor, temp FROM latest
"""

SENSOR_ALERTS_SQL = _LENIENT_CTE + """,
once AS (SELECT min(msg_offset) AS msg_offset, id, temperature FROM ok GROUP BY id, timestamp, temperature),
prev AS (SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY msg_offset) AS prev_temperature FROM once)
SELECT msg_offset, 'freezing' AS alert, id, temperature, NULL::DOUBLE AS prev_temperature
FROM once WHERE temperature < 32
UNION ALL
SELECT msg_offset, 'jump', id, temperature, prev_temperature
FROM prev WHERE abs(temperature - prev_temperature) > 10
"""
