"""Delivery formats and clients. The connections below are stand-ins made up for the test:
they record what a database, key-value store or search index would receive."""

import json
import random
from tidepool.sinks import database, keyvalue
from tidepool.sinks.files import read_csv_table, write_csv_table


def _java_text(x: float) -> str:
    """Shortest round-trip digits (Python's repr) in the JVM Double.toString layout."""
    from decimal import Decimal
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = format(Decimal(repr(x)), "f")
        return text if "." in text else text + ".0"
    _, digits, exponent = Decimal(repr(abs(x))).as_tuple()
    digits = "".join(map(str, digits))
    power = exponent + len(digits) - 1
    digits = digits.rstrip("0") or "0"
    return f"{'-' if x < 0 else ''}{digits[0]}.{digits[1:] or '0'}E{power}"


class FakeCursor:
    def __init__(self, log):
        self.log = log

    def executemany(self, sql, rows):
        self.log.append((sql, list(rows)))


class FakeConnection:
    log = []

    def cursor(self):
        return FakeCursor(FakeConnection.log)

    def commit(self):
        FakeConnection.log.append(("commit", []))

    def close(self):
        pass


def test_upsert_partition_statements():
    FakeConnection.log = []
    rows = [{"sensor": "a", "temp": 1.0}, {"sensor": "b", "temp": None}]
    database.upsert_partition(iter(rows), FakeConnection, "temperatures", "sensor", ["temp"])
    update, insert, commit = FakeConnection.log
    assert update[0].startswith("UPDATE temperatures SET temp = ? WHERE sensor = ?")
    assert update[1] == [(1.0, "a"), (None, "b")]
    assert insert[1] == [("a", 1.0, "a"), ("b", None, "b")]
    assert commit[0] == "commit"
    mysql = database.upsert_statements("temperatures", "sensor", ["temp"], "mysql")
    assert "ON DUPLICATE KEY UPDATE temp = VALUES(temp)" in mysql[0]


def test_merge_upsert_keeps_unmatched_rows(spark):
    prior = spark.createDataFrame([("a", 1.0), ("old", None)], "sensor STRING, temp DOUBLE")
    updates = spark.createDataFrame([("a", 5.0), ("new", 2.0)], "sensor STRING, temp DOUBLE")
    got = sorted(database.merge_upsert(prior, updates, "sensor").collect())
    assert [tuple(r) for r in got] == [("a", 5.0), ("new", 2.0), ("old", None)]


class FakePipeline:
    sent = []

    def hset(self, key, field, value):
        FakePipeline.sent.append((key, field, value))

    def execute(self):
        FakePipeline.sent.append("flush")


class FakeKeyValueClient:
    def pipeline(self, transaction=False):
        return FakePipeline()


def test_hash_fields_and_pipelined_writes(spark):
    readings = spark.createDataFrame(
        [(1, "a", 1, 20.0), (2, "a", 2, 1e7), (3, "b", 3, None), (4, "b", 4, 0.5),
         (5, "b", 5, None)], "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE")
    fields = keyvalue.hash_fields(readings, "SensorReading", "id", "temperature", "seq")
    rows = sorted(tuple(r) for r in fields.collect())
    assert rows == [("SensorReading", "a", "1.0E7"), ("SensorReading", "b", "0.5")]
    FakePipeline.sent = []
    keyvalue.set_partition(iter([r.asDict() for r in fields.collect()]), FakeKeyValueClient,
                           pipeline_size=1)
    assert FakePipeline.sent.count("flush") == 2


def test_csv_round_trip_keeps_values(spark, tmp_path):
    rows = [("sensor_1 ", 35.80018327300259, 1), ("", None, 2), ("x", 1e-7, 3), ("x", 1e-7, 3)]
    df = spark.createDataFrame(rows, "myid STRING, temperature DOUBLE, timestamp BIGINT")
    write_csv_table(df, str(tmp_path / "out"))
    back = sorted((tuple(r) for r in read_csv_table(spark, str(tmp_path / "out")).collect()),
                  key=lambda r: (r[0], r[2]))
    assert back == sorted(rows, key=lambda r: (r[0], r[2]))
