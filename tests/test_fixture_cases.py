"""Small exact cases: the boundary readings, the hot-items sample and tokenizer edge cases."""

import pytest
from pyspark.sql import functions as F

from tidepool import schemas
from tidepool.operators import keyed, routing, windows, wordcount
from tidepool.sinks.database import latest_per_key

BOUNDARY = [(1, "a", 100, 35.0), (2, "b", 101, 30.0), (3, "a", 102, 45.0), (4, "a", 104, 55.5),
            (5, "b", 105, 32.0), (6, "a", 109, 55.5), (7, "b", 110, 31.5), (8, "a", 110, 20.0),
            (9, "b", 112, 0.0), (10, "a", 121, 21.0), (11, "b", 122, -12.0)]
SCHEMA = "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE"


@pytest.fixture(scope="module")
def boundary(spark):
    return spark.createDataFrame(BOUNDARY, SCHEMA)


@pytest.mark.parametrize("chunk_rows", [1, 2, 3, 1 << 20])
def test_rolling_fold(boundary, chunk_rows):
    got = {r.seq: (r.timestamp, r.temperature)
           for r in keyed.rolling_reduce(boundary, chunk_rows=chunk_rows).collect()}
    want = {1: (100, 35.0), 2: (101, 30.0), 3: (101, 55.0), 4: (102, 65.5), 5: (102, 42.0),
            6: (103, 65.5), 7: (103, 41.5), 8: (104, 30.0), 9: (104, 10.0), 10: (105, 31.0),
            11: (105, -2.0)}
    assert got == want


@pytest.mark.parametrize("chunk_seconds", [1, 5, 3600])
def test_over_rows_count_avg(boundary, chunk_seconds):
    got = {r.seq: (r.cnt, round(r.avg_temperature, 4))
           for r in keyed.over_rows_count_avg(boundary, chunk_seconds=chunk_seconds).collect()}
    assert got == {1: (1, 35.0), 2: (1, 30.0), 3: (2, 40.0), 4: (3, 45.1667), 5: (2, 31.0),
                   6: (3, 52.0), 7: (3, 31.1667), 8: (3, 43.6667), 9: (3, 21.1667),
                   10: (3, 32.1667), 11: (3, 6.5)}


def test_rolling_sum(boundary):
    got = {r.seq: r.running_sum for r in keyed.rolling_sum(boundary, chunk_rows=2).collect()}
    assert got == {1: 35.0, 2: 30.0, 3: 80.0, 4: 135.5, 5: 62.0, 6: 191.0, 7: 93.5, 8: 211.0,
                   9: 93.5, 10: 232.0, 11: 81.5}


def test_jump_alerts(boundary):
    seeded = sorted(r.seq for r in keyed.jump_alerts(boundary, zero_seed=True,
                                                     chunk_rows=3).collect())
    plain = sorted(r.seq for r in keyed.jump_alerts(boundary, zero_seed=False,
                                                    chunk_rows=3).collect())
    assert seeded == [1, 2, 4, 8, 9, 11]
    assert plain == [4, 8, 9, 11]


def test_rising_alert_with_five_second_horizon(boundary):
    got = sorted((r.id, r.deadline) for r in keyed.rising_alerts(boundary, horizon=5,
                                                                 chunk_seconds=7).collect())
    assert got == [("a", 107), ("a", 126)]


def test_routes(boundary):
    high = sorted(r.seq for r in routing.select_tags(routing.split_tags(boundary), "high")
                  .collect())
    side = sorted(r.seq for r in routing.freezing_side_output(boundary)
                  .where(F.col("output") == "side").collect())
    assert high == [1, 3, 4, 5, 6, 7]
    assert side == [2, 7, 8, 9, 10, 11]
    both = routing.select_tags(routing.split_tags(boundary), "high", "low")
    assert both.count() == len(BOUNDARY)


def test_tumbling_windows(boundary):
    base = boundary.withColumn("ts", F.timestamp_seconds("timestamp"))
    rows = windows.tumbling(base, "10 seconds", [F.count(F.lit(1)).alias("cnt"),
                                                 F.min("temperature").alias("mn")]).collect()
    got = sorted((r.id, int(r.window_end.timestamp()), r.cnt, r.mn) for r in rows)
    assert got == [("a", 110, 4, 35.0), ("a", 120, 1, 20.0), ("a", 130, 1, 21.0),
                   ("b", 110, 2, 30.0), ("b", 120, 2, 0.0), ("b", 130, 1, -12.0)]


@pytest.mark.parametrize("chunk_seconds", [1, 10, 86400])
def test_gap_sessions(boundary, chunk_seconds):
    rows = windows.gap_sessions(boundary, ["id"], 10, {"cnt": F.count(F.lit(1))},
                                chunk_seconds=chunk_seconds).collect()
    got = sorted((r.id, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.cnt)
                 for r in rows)
    assert got == [("a", 100, 120, 5), ("a", 121, 131, 1), ("b", 101, 132, 5)]


def test_latest_values(boundary):
    latest = {r.id: r.temperature
              for r in latest_per_key(boundary, "id", ["temperature"], "seq").collect()}
    assert latest == {"a": 21.0, "b": -12.0}


def test_hot_items_sample(spark):
    from tidepool.operators import ranking
    rows = [(1, 1, 20, 1, "pv", 3600), (2, 2, 20, 1, "pv", 3601), (3, 3, 10, 1, "pv", 3899),
            (4, 4, 10, 1, "buy", 3899), (5, 5, 10, 1, "pv", 3900)]
    df = spark.createDataFrame(rows, "seq BIGINT, user_id BIGINT, item_id BIGINT, "
                                     "category_id INT, behavior STRING, timestamp BIGINT")
    counts = windows.sliding_counts(df.where(F.col("behavior") == "pv"), ["item_id"])
    ranked = ranking.rank_hot_items(counts).collect()
    assert len(ranked) == 25
    by_end = {}
    for r in ranked:
        by_end.setdefault(int(r.window_end.timestamp()), []).append((r.row_num, r.item_id, r.cnt))
    assert sorted(by_end[3900]) == [(1, 20, 2), (2, 10, 1)]
    assert sorted(by_end[4200]) == [(1, 10, 2), (2, 20, 2)]
    assert sorted(by_end[7500]) == [(1, 10, 1)]


def test_tokens(spark):
    # Lines made up for the test: spaces at the edges, doubled spaces, a tab, empty and blank.
    lines = spark.createDataFrame([(1, " a  b  "), (2, ""), (3, "   "), (4, "x\ty z")],
                                  "line_id BIGINT, value STRING")
    got = sorted((r.line_id, r.pos, r.token) for r in wordcount.tokenize(lines).collect())
    assert got == [(1, 1, ""), (1, 2, "a"), (1, 3, ""), (1, 4, "b"), (2, 1, ""),
                   (4, 1, "x\ty"), (4, 2, "z")]


def test_parsing_a_table_without_any_accepted_message(spark, tmp_path):
    from tidepool.plans import topic_jobs

    # A message made up for the test.
    spark.createDataFrame([(1, 0, None, "no reading", None)], schemas.TABLES["sensor_messages"]).write.parquet(
        f"{tmp_path}/sensor_messages.parquet")
    for job in (topic_jobs.parse_sensor_readings, topic_jobs.parse_sensor_csv_strict):
        assert job(spark, str(tmp_path)).collect() == []
