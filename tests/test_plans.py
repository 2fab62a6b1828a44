"""Plan properties that keep the jobs balanced at scale: no window runs over the full data in a
single partition, filters reach the Parquet scan, and column-expression jobs stay in the JVM."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidepool.operators.windows import sliding_counts
from tidepool.plans import hot_items, lateness, sensor_jobs, topic_jobs, word_count

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

JVM_ONLY = [hot_items.hot_items_job, hot_items.sliding_item_counts,
            hot_items.hot_items_per_category, hot_items.hot_items_on_time,
            hot_items.hot_items_late_views, hot_items.watermark_ascending_audit,
            hot_items.user_session_count, sensor_jobs.sensor_transform_job,
            sensor_jobs.jump_alert_job, sensor_jobs.jump_alert, sensor_jobs.rolling_reduce,
            sensor_jobs.rolling_sum, sensor_jobs.over_rows_count_avg,
            sensor_jobs.sensor_window_stats, sensor_jobs.session_count,
            lateness.late_data_drop, lateness.window_min_on_time,
            lateness.watermark_punctuated_audit, word_count.word_count_batch_job,
            word_count.word_count_running, word_count.word_count_top_n,
            word_count.word_count_per_file, topic_jobs.topic_values]


def _plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def _single_partition_windows(plan: str) -> list[str]:
    """Window operators without a partition spec (all rows in one task): their window
    definition starts with an ordering (or the frame) instead of a partition column."""
    found = []
    for line in plan.split("\n"):
        if "Window [" not in line or "WindowGroupLimit" in line:
            continue
        for first in re.findall(r"windowspecdefinition\(([^,]*)", line):
            if " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe"):
                found.append(line.strip())
                break
    return found


def test_single_partition_windows_are_detected(spark, data_root):
    plan = _plan(lateness.late_data_drop(spark, f"{data_root}/sf0.01"))
    windows = _single_partition_windows(plan)
    assert len(windows) == 1 and "_outer" in windows[0]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_plans_stay_in_the_jvm_and_partitioned(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"))
    assert not [n for n in PYTHON_NODES if n in plan]
    for window in _single_partition_windows(plan):
        # Allowed: the carry-in over one row per group of scan chunks, and ranking the n rows of a
        # top-n.
        assert "_outer" in window or "row_number()" in window, window


def test_page_view_filter_reaches_the_scan(spark, data_root):
    plan = _plan(hot_items.hot_items_job(spark, f"{data_root}/sf0.01"))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "EqualTo(behavior,pv)" in scan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,timestamp:bigint>" in scan


def test_windows_are_counted_in_all_partitions(spark):
    # Few bytes of panes make many windows, so their tasks must not be merged by the bytes they read.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    views = spark.range(1000).select(F.col("id").alias("item_id"), (F.col("id") * 7).alias("timestamp"))
    counts = hot_items.item_window_counts(views)
    assert counts.rdd.getNumPartitions() == partitions
    panes = views.select("item_id", F.lit(0).alias("pane"), F.lit(1).alias("first_open"), F.lit(1).alias("n"))
    assert hot_items.open_window_counts(panes).rdd.getNumPartitions() == partitions


def test_categories_are_ranked_where_their_items_are_counted(spark, data_root):
    # One shuffle merges the panes and one brings a category's items together.
    assert _plan(hot_items.hot_items_per_category(spark, f"{data_root}/sf0.01")).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("size", [300, 3600, 7200])
def test_counts_for_a_ranking_are_those_of_all_windows(spark, size):
    times = [None, -1, 0, 299, 300, 3299, 3300, 3600, 3600, 7199, 86_400]
    rows = [(category, item, t) for category in (None, 1, 2) for item in (None, 3, 4, 4) for t in times]
    views = spark.createDataFrame(rows, "category_id int, item_id long, timestamp long")

    def counts(df, **kwargs):
        found = sliding_counts(df, ["category_id", "item_id"], size_seconds=size, **kwargs)
        return Counter(map(tuple, found.select("category_id", "item_id", "window_end", "cnt").collect()))

    assert counts(views, together=["category_id"]) == counts(views)
    assert not counts(views.limit(0), together=["category_id"])


def test_top_words_rank_only_the_top_rows(spark, data_root):
    plan = _plan(word_count.word_count_top_n(spark, f"{data_root}/sf0.01"))
    assert "TakeOrderedAndProject" in plan


def test_routes_and_fold_come_from_one_read(spark, data_root):
    plan = _plan(sensor_jobs.sensor_transform_job(spark, f"{data_root}/sf0.01"))
    # The second branch reuses the shuffled rows of the first one.
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan
