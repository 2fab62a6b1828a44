"""Delivery writers run through Spark partitions. The clients below are stand-ins made up for
the test: each records what it would send to a file, one file per partition."""

import json
import os
import uuid
from datetime import datetime
from types import SimpleNamespace

import duckdb
from tidepool.sinks import database, keyvalue


class FileRecorder:
    """Appends every call to a fresh file in ``folder``."""

    def __init__(self, folder):
        self.path = os.path.join(folder, uuid.uuid4().hex + ".jsonl")

    def record(self, *args):
        with open(self.path, "a") as f:
            f.write(json.dumps(args) + "\n")


def _recorded(folder):
    calls = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as f:
            calls += [json.loads(line) for line in f]
    return calls


class RecordingPipeline:
    def __init__(self, folder):
        self.recorder = FileRecorder(folder)

    def hset(self, key, field, value):
        self.recorder.record("hset", key, field, value)

    def execute(self):
        self.recorder.record("execute")


class RecordingClient:
    def __init__(self, folder):
        self.folder = folder

    def pipeline(self, transaction=False):
        return RecordingPipeline(self.folder)


def test_hash_writer_sets_every_field(spark, tmp_path):
    folder = str(tmp_path)
    fields = spark.createDataFrame(
        [("SensorReading", f"s{i}", f"{i}.0") for i in range(25)],
        "hash_key STRING, field STRING, value STRING").repartition(4)
    keyvalue.write_hash(fields, lambda: RecordingClient(folder))
    sets = {(c[1], c[2], c[3]) for c in _recorded(folder) if c[0] == "hset"}
    assert sets == {("SensorReading", f"s{i}", f"{i}.0") for i in range(25)}


class RecordingCursor:
    def __init__(self, recorder):
        self.recorder = recorder

    def executemany(self, sql, rows):
        self.recorder.record(sql, [list(r) for r in rows])


class RecordingConnection:
    def __init__(self, folder):
        self.recorder = FileRecorder(folder)

    def cursor(self):
        return RecordingCursor(self.recorder)

    def commit(self):
        pass

    def close(self):
        pass


def test_database_upsert_sends_each_key(spark, tmp_path):
    folder = str(tmp_path)
    latest = spark.createDataFrame([(f"s{i}", float(i)) for i in range(12)],
                                   "sensor STRING, temp DOUBLE").repartition(3)
    database.upsert_to_database(latest, lambda: RecordingConnection(folder), "temperatures",
                                "sensor", ["temp"], dialect="mysql")
    rows = [tuple(r) for sql, batch in _recorded(folder) for r in batch]
    assert sorted(rows) == sorted((f"s{i}", float(i)) for i in range(12))


def test_upsert_statements_update_and_insert():
    engine = duckdb.connect()
    engine.execute("CREATE TABLE temperatures (sensor TEXT, temp DOUBLE)")
    engine.execute("INSERT INTO temperatures VALUES ('a', 1.0), ('b', 2.0)")
    connection = SimpleNamespace(cursor=engine.cursor, commit=lambda: None, close=lambda: None)
    rows = [{"sensor": "b", "temp": 3.0}, {"sensor": "c", "temp": None}, {"sensor": "d", "temp": 4.5}]
    for _ in range(2):  # A retried partition changes nothing.
        database.upsert_partition(iter(rows), lambda: connection, "temperatures", "sensor", ["temp"], batch_size=2)
        assert engine.execute("SELECT * FROM temperatures ORDER BY sensor").fetchall() == [
            ("a", 1.0), ("b", 3.0), ("c", None), ("d", 4.5)]
    assert not any("?" in s for s in database.upsert_statements("t", "k", ["v"], marker="%s"))
