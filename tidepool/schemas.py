"""Declared schemas of the tables the jobs read and write (DDL strings)."""

SENSOR_READINGS = "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE"
SENSOR_MESSAGES = ("msg_offset BIGINT, topic_partition INT, msg_key STRING, value STRING, "
                   "msg_time TIMESTAMP")
USER_BEHAVIOR = ("seq BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, "
                 "timestamp BIGINT")
BEHAVIOR_LINES = "line_no BIGINT, value STRING"
TEXT_LINES = "line_id BIGINT, file_name STRING, line_no INT, value STRING"
TEMPERATURES = "sensor STRING, temp DOUBLE"

# A reading as the CSV files and topic messages carry it.
READING_CSV = "id STRING, timestamp BIGINT, temperature DOUBLE"
# The CSV table sink's columns, renamed from the reading's.
READING_CSV_OUT = "myid STRING, temperature DOUBLE, timestamp BIGINT"

TABLES = {
    "sensor_readings": SENSOR_READINGS,
    "sensor_messages": SENSOR_MESSAGES,
    "user_behavior": USER_BEHAVIOR,
    "behavior_lines": BEHAVIOR_LINES,
    "text_lines": TEXT_LINES,
    "temperatures": TEMPERATURES,
}
