"""Every job with an expected-result SQL statement returns the same rows as that SQL run in DuckDB,
on the regular tables and on the small tables with nulls, repeats and duplicate keys."""

import pytest

from tests.conftest import assert_same_rows, duck_frame, to_pandas
from tidepool.plans import (delivery, hot_items, lateness, sensor_health, sensor_jobs, shopping, topic_jobs,
                            word_count)
from tidepool.streaming import alert_jobs, window_jobs
from tidepool.streaming import jobs as stream_jobs

CASES = [
    (hot_items.hot_items_job, hot_items.HOT_ITEMS_SQL),
    (hot_items.sliding_item_counts, hot_items.SLIDING_ITEM_COUNTS_SQL),
    (hot_items.hot_items_per_category, hot_items.HOT_ITEMS_PER_CATEGORY_SQL),
    (hot_items.hot_items_from_lines, hot_items.HOT_ITEMS_FROM_LINES_SQL),
    (hot_items.parse_user_behavior, hot_items.PARSE_USER_BEHAVIOR_SQL),
    (hot_items.hot_items_on_time, hot_items.HOT_ITEMS_ON_TIME_SQL),
    (hot_items.hot_items_late_views, hot_items.HOT_ITEMS_LATE_VIEWS_SQL),
    (hot_items.watermark_ascending_audit, hot_items.WATERMARK_ASCENDING_AUDIT_SQL),
    (hot_items.user_session_count, hot_items.USER_SESSION_COUNT_SQL),
    (hot_items.sessions_per_category, hot_items.SESSIONS_PER_CATEGORY_SQL),
    (lateness.sensor_window_stats_on_time, lateness.SENSOR_WINDOW_STATS_ON_TIME_SQL),
    (sensor_jobs.event_time_table_job, sensor_jobs.EVENT_TIME_TABLE_SQL),
    (sensor_jobs.csv_table_job, sensor_jobs.CSV_TABLE_SQL),
    (sensor_jobs.csv_table_sink_job, sensor_jobs.CSV_TABLE_SINK_SQL),
    (sensor_jobs.sensor_transform_job, sensor_jobs.SENSOR_TRANSFORM_SQL),
    (sensor_jobs.sensor_connect_job, sensor_jobs.SENSOR_CONNECT_SQL),
    (sensor_jobs.freezing_alert_job, sensor_jobs.FREEZING_ALERT_SQL),
    (sensor_jobs.jump_alert_job, sensor_jobs.JUMP_ALERT_ZERO_SEED_SQL),
    (sensor_jobs.jump_alert, sensor_jobs.JUMP_ALERT_SQL),
    (sensor_jobs.rolling_reduce, sensor_jobs.ROLLING_REDUCE_SQL),
    (sensor_jobs.rolling_sum, sensor_jobs.ROLLING_SUM_SQL),
    (sensor_jobs.over_rows_count_avg, sensor_jobs.OVER_ROWS_COUNT_AVG_SQL),
    (sensor_jobs.rising_alert_job, sensor_jobs.RISING_ALERT_SQL),
    (sensor_jobs.sensor_window_stats, sensor_jobs.SENSOR_WINDOW_STATS_SQL),
    (sensor_jobs.window_min, sensor_jobs.WINDOW_MIN_SQL),
    (sensor_jobs.window_count_sql, sensor_jobs.WINDOW_COUNT_SQL),
    (sensor_jobs.session_count, sensor_jobs.SESSION_COUNT_SQL),
    (sensor_jobs.changelog_upsert, sensor_jobs.CHANGELOG_UPSERT_SQL),
    (lateness.watermark_assign_job, lateness.WATERMARK_ASSIGN_SQL),
    (lateness.watermark_periodic_audit, lateness.WATERMARK_PERIODIC_SQL),
    (lateness.watermark_punctuated_audit, lateness.WATERMARK_PUNCTUATED_SQL),
    (lateness.late_data_drop, lateness.LATE_DATA_DROP_SQL),
    (lateness.tumbling_count_on_time, lateness.TUMBLING_COUNT_ON_TIME_SQL),
    (lateness.window_min_on_time, lateness.WINDOW_MIN_ON_TIME_SQL),
    (word_count.word_count_batch_job, word_count.WORD_COUNT_BATCH_SQL),
    (word_count.word_count_final, word_count.WORD_COUNT_FINAL_SQL),
    (word_count.tokenize, word_count.TOKENIZE_SQL),
    (word_count.word_count_running, word_count.WORD_COUNT_RUNNING_SQL),
    (word_count.word_count_top_n, word_count.WORD_COUNT_TOP_N_SQL),
    (word_count.word_count_per_file, word_count.WORD_COUNT_PER_FILE_SQL),
    (delivery.db_upsert_table, delivery.DB_UPSERT_SQL),
    (delivery.db_bulk_append, delivery.DB_BULK_APPEND_SQL),
    (delivery.db_reconcile_job, delivery.DB_RECONCILE_SQL),
    (shopping.shop_traffic_job, shopping.SHOP_TRAFFIC_SQL),
    (shopping.view_to_purchase_job, shopping.VIEW_TO_PURCHASE_SQL),
    (shopping.cart_abandonment_job, shopping.CART_ABANDONMENT_SQL),
    (shopping.next_items_job, shopping.NEXT_ITEMS_SQL),
    (sensor_health.sensor_silence_job, sensor_health.SENSOR_SILENCE_SQL),
    (sensor_health.sensor_series_job, sensor_health.SENSOR_SERIES_SQL),
    (sensor_health.sensor_outlier_job, sensor_health.SENSOR_OUTLIER_SQL),
    (delivery.db_query_job, delivery.DB_QUERY_SQL),
    (topic_jobs.parse_sensor_readings, topic_jobs.PARSE_SENSOR_READINGS_SQL),
    (topic_jobs.parse_sensor_csv_strict, topic_jobs.PARSE_SENSOR_CSV_STRICT_SQL),
    (topic_jobs.topic_values, topic_jobs.TOPIC_SOURCE_SQL),
]

STREAM_CASES = [
    (alert_jobs.sensor_alerts_job, topic_jobs.SENSOR_ALERTS_SQL),
    (stream_jobs.sensor_dedup_job, sensor_jobs.SENSOR_DEDUP_SQL),
    (window_jobs.hot_items_stream_late_bound, hot_items.HOT_ITEMS_LATE_BOUND_SQL),
    (window_jobs.punctuated_window_counts, lateness.PUNCTUATED_COUNT_SQL),
    (window_jobs.hot_items_streaming, hot_items.HOT_ITEMS_SQL),
    (window_jobs.hot_items_from_lines, hot_items.HOT_ITEMS_FROM_LINES_SQL),
    (stream_jobs.jump_alert_job, sensor_jobs.JUMP_ALERT_ZERO_SEED_SQL),
    (stream_jobs.rolling_reduce_job, sensor_jobs.ROLLING_REDUCE_SQL),
    (window_jobs.window_min_job, sensor_jobs.WINDOW_MIN_SQL),
    (window_jobs.window_sql_job, sensor_jobs.WINDOW_COUNT_SQL),
    (stream_jobs.session_count_stream_job, sensor_jobs.SESSION_COUNT_SQL),
    (stream_jobs.rising_alert_stream_job, sensor_jobs.RISING_ALERT_SQL),
    (stream_jobs.over_rows_stream_job, sensor_jobs.OVER_ROWS_COUNT_AVG_SQL),
    (stream_jobs.rolling_sum_stream_job, sensor_jobs.ROLLING_SUM_SQL),
    (stream_jobs.event_time_table_job, sensor_jobs.EVENT_TIME_TABLE_SQL),
    (stream_jobs.changelog_upsert, sensor_jobs.CHANGELOG_UPSERT_SQL),
    (stream_jobs.word_count_stream_job, word_count.WORD_COUNT_FINAL_SQL),
    (stream_jobs.db_upsert_job, delivery.DB_UPSERT_SQL),
    (stream_jobs.topic_source_job, topic_jobs.TOPIC_SOURCE_SQL),
    (stream_jobs.topic_table_job, topic_jobs.PARSE_SENSOR_READINGS_SQL),
    (stream_jobs.topic_to_db_upsert_job, topic_jobs.TOPIC_TO_DB_UPSERT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_batch_job_matches_expected_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(to_pandas(job(spark, data_dir)), duck_frame(data_dir, sql))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_job_matches_expected_sql(spark, data_root, scale, job, sql):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(to_pandas(job(spark, data_dir)), duck_frame(data_dir, sql))
