"""Jobs with a time or temperature limit, on made-up rows that lie exactly on it and just beyond."""

import pytest

from tidepool import schemas
from tidepool.plans import sensor_health, shopping


@pytest.fixture
def table(spark, tmp_path):
    def write(name, rows):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


@pytest.mark.parametrize("start", [0, 1, 900, 1799])
def test_cart_entries_settle_up_to_the_limit(spark, table, start):
    events = [(1, 1, "cart", start), (1, 1, "buy", start + 1800), (1, 2, "cart", start), (1, 2, "buy", start + 1801),
              (1, 3, "cart", start + 5), (1, 3, "buy", start + 4), (1, 4, "cart", start + 5), (1, 4, "buy", start + 5),
              (2, 1, "cart", start), (2, 1, "cart", start), (2, 5, "cart", start + 1802), (3, 1, "pv", start + 3601)]
    data = table("user_behavior", [(i, user, item, None, what, at) for i, (user, item, what, at) in enumerate(events)])
    left = shopping.cart_abandonment_job(spark, data).select("user_id", "item_id").collect()
    assert sorted(map(tuple, left)) == [(1, 2), (1, 3), (2, 1)]


def test_next_items_count_steps_up_to_the_limit(spark, table):
    views = [(1, 10, 0), (1, 11, 1800), (1, 12, 3601), (1, 12, 3602), (1, 10, 3603), (2, 10, 5), (2, 9, 5), (3, 10, 9)]
    data = table("user_behavior", [(i, user, item, None, "pv", at) for i, (user, item, at) in enumerate(views)])
    steps = shopping.next_items_job(spark, data).collect()
    assert sorted(map(tuple, steps)) == [(10, 9, 1, 1), (10, 11, 1, 2), (12, 10, 1, 1)]


def test_silences_are_longer_than_the_limit(spark, table):
    times = [("a", 599), ("a", 1199), ("a", 1800), ("b", 1799), ("c", 0), ("c", 0), ("d", 2400)]
    data = table("sensor_readings", [(i, sensor, at, None) for i, (sensor, at) in enumerate(times)])
    found = [(row.id, row.silent_seconds, row.resumed_at is None)
             for row in sensor_health.sensor_silence_job(spark, data).collect()]
    assert sorted(found) == [("a", 601, False), ("b", 601, True), ("c", 2400, True)]


def test_outliers_are_farther_than_the_limit(spark, table):
    values = {"a": [10.0, 20.0, 20.0, 20.5, 30.0, 30.25, 9.5], "b": [0.0, 50.0], "c": [1.0, 2.0, 3.0, 1e300],
              "d": [5.0, 5.0, float("nan"), float("inf"), None]}
    readings = [(sensor, value) for sensor, sensor_values in values.items() for value in sensor_values]
    data = table("sensor_readings", [(i, sensor, 60 + i, value) for i, (sensor, value) in enumerate(readings)])
    found = [(row.id, row.temperature, row.median_temperature)
             for row in sensor_health.sensor_outlier_job(spark, data).collect()]
    assert sorted(found) == [("a", 9.5, 20.0), ("a", 30.25, 20.0), ("c", 1e300, 2.5)]
