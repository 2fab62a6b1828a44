"""Streams equal their batch forms when input arrives in several files and the query is stopped
and resumed from its checkpoint in between."""

import os
import time
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, to_pandas
from tidepool import schemas
from tidepool.operators import keyed, wordcount
from tidepool.plans import hot_items, sensor_jobs
from tidepool.streaming import alert_jobs, jobs, window_jobs
from tidepool.streaming.ordered import DELAY_SECONDS
from tidepool.streaming.runner import run_until_done, stream_parquet


def _split(spark, tmp_path, data_dir, table, order, parts):
    """Write a table as ``parts`` files cut along ``order``; return (folder, file paths)."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    staged = tmp_path / f"{table}_parts"
    df.repartitionByRange(parts, order).sortWithinPartitions(order) \
        .write.parquet(str(staged))
    files = sorted(p for p in staged.iterdir() if p.name.endswith(".parquet"))
    return files


def _arrive(files, inbox, upto):
    """Copy files into the watched folder with increasing modification times, so the stream
    picks them up in order, as files landing one after another would be."""
    inbox.mkdir(exist_ok=True)
    base = time.time() - 10_000
    for i, f in enumerate(files[:upto]):
        target = inbox / f.name
        if not target.exists():
            target.write_bytes(f.read_bytes())
            os.utime(target, (base + i, base + i))


@pytest.fixture
def readings_files(spark, tmp_path, data_root):
    return _split(spark, tmp_path, f"{data_root}/sf0.001", "sensor_readings", "seq", 4)


def test_hot_items_stream_matches_batch(spark, tmp_path, data_root):
    data_dir = f"{data_root}/sf0.001"
    files = _split(spark, tmp_path, data_dir, "user_behavior", "seq", 3)
    inbox = tmp_path / "inbox"
    _arrive(files, inbox, len(files))
    stream = stream_parquet(spark, str(inbox), schemas.USER_BEHAVIOR, max_files_per_trigger=1)
    streamed = window_jobs.hot_items_stream(spark, stream)
    want = hot_items.hot_items_job(spark, data_dir)
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in want.collect())


def test_word_count_stream_resumes(spark, tmp_path, data_root):
    data_dir = f"{data_root}/sf0.001"
    files = _split(spark, tmp_path, data_dir, "text_lines", "line_id", 3)
    inbox = tmp_path / "inbox"
    results = None
    ckpt_root = tmp_path / "wc"
    for upto in (1, len(files)):
        _arrive(files, inbox, upto)
        lines = stream_parquet(spark, str(inbox), schemas.TEXT_LINES, max_files_per_trigger=1)
        checkpoint, out = str(ckpt_root / "ckpt"), str(ckpt_root / "out")
        running = wordcount.words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
        from tidepool.streaming.runner import write_batch
        run_until_done(running.writeStream.outputMode("update").foreachBatch(
            lambda b, i: write_batch(b, out, i)), checkpoint)
        results = jobs._apply_changelog(spark, out, "word STRING, cnt BIGINT", "word")
    want = wordcount.word_count(spark.read.parquet(f"{data_dir}/text_lines.parquet"),
                                drop_empty=True)
    assert sorted(tuple(r) for r in results.collect()) == sorted(tuple(r) for r in want.collect())


def test_punctuated_watermark_closes_windows_only_on_markers(spark, tmp_path):
    from tidepool.streaming.watermarks import punctuated_session, punctuated_window_counts
    session = punctuated_session(spark)
    batches = [[("m", 101), ("b", 102), ("b", 500)], [("b", 600)], [("b", 103)], [("m", 115)]]
    staged = tmp_path / "staged"
    staged.mkdir()
    files = []
    for i, rows in enumerate(batches):
        part = staged / f"b{i}"
        session.createDataFrame([(i * 10 + j, k, t, 20.0) for j, (k, t) in enumerate(rows)],
                                schemas.SENSOR_READINGS).coalesce(1).write.parquet(str(part))
        files.append(next(p for p in part.iterdir() if p.name.endswith(".parquet")))
    inbox = tmp_path / "inbox"
    emitted = []
    for upto in range(1, len(files) + 1):
        _arrive(files, inbox, upto)
        stream = stream_parquet(session, str(inbox), schemas.SENSOR_READINGS,
                                max_files_per_trigger=1)
        counts = punctuated_window_counts(stream, marker="m", delay="1 second")
        run_until_done(counts.writeStream.outputMode("append").foreachBatch(
            lambda b, i: emitted.extend((r.id, int(r.window_end.timestamp()), r.cnt)
                                        for r in b.collect())), str(tmp_path / "ckpt"))
        if upto < len(files):
            assert emitted == []
    assert sorted(emitted) == [("b", 110, 2), ("m", 110, 1)]


def test_replaying_the_hot_items_changelog_rebuilds_the_ranking(spark, tmp_path, data_root):
    data_dir = f"{data_root}/sf0.001"
    files = _split(spark, tmp_path, data_dir, "user_behavior", "seq", 3)
    inbox = tmp_path / "inbox"
    _arrive(files, inbox, len(files))
    stream = stream_parquet(spark, str(inbox), schemas.USER_BEHAVIOR, max_files_per_trigger=1)
    changes = window_jobs.hot_items_changelog_stream(spark, stream).collect()
    assert len({r.batch for r in changes}) > 1
    table = {}
    for r in sorted(changes, key=lambda r: (r.batch, r.is_add)):
        row = (r.item_id, r.cnt, r.window_end, r.row_num)
        if r.is_add:
            table[row] = table.get(row, 0) + 1
        else:
            assert table.get(row, 0) > 0
            table[row] -= 1
    rebuilt = sorted(row for row, n in table.items() for _ in range(n))
    want = sorted(tuple(r) for r in hot_items.hot_items_job(spark, data_dir).collect())
    assert rebuilt == want


def test_hot_items_changelog_keeps_counts_where_they_are(spark, tmp_path):
    # Counts of all items are too many to send to every task; rankings are small.
    views = spark.range(200_000).select(
        F.col("id").alias("seq"), F.lit(1).cast("long").alias("user_id"), (F.col("id") % 100_000).alias("item_id"),
        F.lit(1).alias("category_id"), F.lit("pv").alias("behavior"), F.lit(600).cast("long").alias("timestamp"))
    views.repartitionByRange(2, "seq").write.parquet(str(tmp_path / "views"))
    stream = stream_parquet(spark, str(tmp_path / "views"), schemas.USER_BEHAVIOR, max_files_per_trigger=1)
    spark.conf.set("spark.sql.maxBroadcastTableSize", "80m")
    try:
        changes = window_jobs.hot_items_changelog_stream(spark, stream).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    now = {(r.item_id, r.cnt, r.row_num) for r in changes if r.is_add and r.batch == 1}
    assert now == {(item, 2, item + 1) for item in range(5)}
    assert sum(r.is_add for r in changes) - sum(not r.is_add for r in changes) == 12 * 5


def test_word_count_over_arriving_text_files(spark, tmp_path):
    # Text made up for the test: repeated words, a doubled space and an empty line.
    inbox = tmp_path / "texts"
    inbox.mkdir()
    (inbox / "a.txt").write_text("hello world\nhello  you\n\n")
    (inbox / "b.txt").write_text("you and you\n")
    got = {r.word: r.cnt for r in jobs.word_count_text_files(spark, str(inbox)).collect()}
    assert got == {"hello": 2, "world": 1, "you": 3, "and": 1}


def test_hot_items_stream_resumes_from_its_folder(spark, tmp_path, data_root):
    data_dir = f"{data_root}/sf0.001"
    files = _split(spark, tmp_path, data_dir, "user_behavior", "seq", 4)
    inbox, root = tmp_path / "inbox", str(tmp_path / "run")
    for upto in (2, len(files)):
        _arrive(files, inbox, upto)
        stream = stream_parquet(spark, str(inbox), schemas.USER_BEHAVIOR, max_files_per_trigger=1)
        result = window_jobs.hot_items_stream(spark, stream, root=root)
    want = hot_items.hot_items_job(spark, data_dir)
    assert sorted(tuple(r) for r in result.collect()) == sorted(tuple(r) for r in want.collect())


def test_proc_time_is_within_the_run(spark, data_root):
    import datetime
    start = datetime.datetime.now()
    rows = jobs.proc_time_table_job(spark, f"{data_root}/sf0.001").collect()
    end = datetime.datetime.now()
    assert rows and all(r.pt is not None and start - datetime.timedelta(seconds=1) <= r.pt <= end
                        for r in rows)


def test_jump_alert_carry_stream_across_batches_and_restart(spark, tmp_path, data_root,
                                                            readings_files):
    inbox, root = tmp_path / "inbox", str(tmp_path / "run")
    for upto in (2, len(readings_files)):
        _arrive(readings_files, inbox, upto)
        stream = stream_parquet(spark, str(inbox), schemas.SENSOR_READINGS,
                                max_files_per_trigger=1)
        result = jobs.jump_alert_carry_stream(spark, stream, root=root)
    got = sorted(tuple(r) for r in result.collect())
    batch = spark.read.parquet(f"{data_root}/sf0.001/sensor_readings.parquet") \
        .where(F.col("temperature").isNotNull())
    want = sorted(tuple(r) for r in keyed.jump_alerts(batch).collect())
    assert got == want and len(got) > 0


@pytest.mark.parametrize("which", ["fold", "sum"])
def test_carry_streams_across_batches_and_restart(spark, tmp_path, data_root, readings_files,
                                                  which):
    inbox, root = tmp_path / "inbox", str(tmp_path / "run")
    run = jobs.rolling_fold_carry_stream if which == "fold" else jobs.rolling_sum_carry_stream
    for upto in (2, len(readings_files)):
        _arrive(readings_files, inbox, upto)
        stream = stream_parquet(spark, str(inbox), schemas.SENSOR_READINGS,
                                max_files_per_trigger=1)
        result = run(spark, stream, root=root)
    batch = spark.read.parquet(f"{data_root}/sf0.001/sensor_readings.parquet") \
        .where(F.col("temperature").isNotNull())
    want = keyed.rolling_reduce(batch) if which == "fold" else keyed.rolling_sum(batch)
    assert sorted(tuple(r) for r in result.collect()) == sorted(tuple(r) for r in want.collect())


def test_session_bound_on_files_per_trigger(spark, tmp_path, data_root, readings_files):
    from tidepool.streaming.runner import MAX_FILES_SETTING, stream_table
    inbox = tmp_path / "tables"
    inbox.mkdir()
    # Several files under one table name: a folder named like the table.
    table = inbox / "sensor_readings.parquet"
    _arrive(readings_files, table, len(readings_files))
    spark.conf.set(MAX_FILES_SETTING, "1")
    try:
        batches = []
        stream = stream_table(spark, str(inbox), "sensor_readings")
        run_until_done(stream.writeStream.foreachBatch(
            lambda b, i: batches.append(b.count())), str(tmp_path / "ckpt"))
    finally:
        spark.conf.unset(MAX_FILES_SETTING)
    assert len([n for n in batches if n]) == len(readings_files)


@pytest.fixture(scope="module")
def cut_tables(spark, tmp_path_factory, data_root):
    """The reading, message and behaviour tables cut into 16 files in arrival order."""
    folder = tmp_path_factory.mktemp("cut")
    for name, order in (("sensor_readings", "seq"), ("sensor_messages", "msg_offset"), ("user_behavior", "seq"),
                        ("behavior_lines", "line_no")):
        table = spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        table.repartitionByRange(16, order).sortWithinPartitions(order).write.parquet(f"{folder}/{name}.parquet")
        parts = sorted(p for p in os.listdir(f"{folder}/{name}.parquet") if p.endswith(".parquet"))
        for i, part in enumerate(parts):
            os.utime(f"{folder}/{name}.parquet/{part}", (1_700_000_000 + i,) * 2)
    return str(folder)


@pytest.mark.parametrize("stream, batch", [
    (window_jobs.hot_items_streaming, hot_items.hot_items_job),
    (window_jobs.hot_items_from_lines, hot_items.hot_items_from_lines),
    (window_jobs.window_min_job, sensor_jobs.window_min),
    (window_jobs.window_sql_job, sensor_jobs.window_count_sql),
    (jobs.session_count_stream_job, sensor_jobs.session_count),
    (jobs.over_rows_stream_job, sensor_jobs.over_rows_count_avg),
    (jobs.rising_alert_stream_job, sensor_jobs.rising_alert_job),
    (jobs.sensor_dedup_job, jobs.sensor_dedup_job),
    (alert_jobs.sensor_alerts_job, alert_jobs.sensor_alerts_job),
    (window_jobs.hot_items_stream_late_bound, window_jobs.hot_items_stream_late_bound),
    (partial(window_jobs.hot_items_stream_late_bound, lateness_seconds=0), hot_items.hot_items_on_time),
    (window_jobs.punctuated_window_counts, window_jobs.punctuated_window_counts),
])
def test_results_do_not_depend_on_how_the_input_is_cut(spark, cut_tables, data_root, stream, batch):
    from tidepool.streaming.runner import MAX_FILES_SETTING

    spark.conf.set(MAX_FILES_SETTING, "1")
    try:
        got = stream(spark, cut_tables)
        want = batch(spark, f"{data_root}/sf0.01").select(*got.columns)
        assert_same_rows(to_pandas(got), to_pandas(want))
    finally:
        spark.conf.unset(MAX_FILES_SETTING)


@pytest.mark.parametrize("job, query, late_rows", [
    (window_jobs.hot_items_streaming, window_jobs.HOT_ITEMS, True),
    (window_jobs.punctuated_window_counts, window_jobs.PUNCTUATED_COUNT, False),
])
def test_windows_are_emitted_as_they_close(spark, cut_tables, tmp_path, job, query, late_rows):
    from tidepool.streaming.closing import emitted_windows
    from tidepool.streaming.runner import MAX_FILES_SETTING

    spark.conf.set(MAX_FILES_SETTING, "1")
    try:
        job(spark, cut_tables, root=str(tmp_path))
    finally:
        spark.conf.unset(MAX_FILES_SETTING)
    emitted = to_pandas(emitted_windows(spark, query, str(tmp_path)))
    first = emitted[~emitted.corrected]
    # Every micro-batch closes some windows, each for the first time and after all earlier ones.
    assert first.batch.nunique() >= 15
    assert not first.duplicated([*query.unit, *first.columns.intersection(["row_num"])]).any()
    spans = first.groupby("batch").window_end.agg(["min", "max"])
    assert (spans["min"].iloc[1:].to_numpy() > spans["max"].iloc[:-1].to_numpy()).all()
    assert emitted.corrected.any() == late_rows


def _arriving_readings(spark, folder, batches):
    """A table of one file for each list of (id, timestamp, temperature), made up for the test."""
    seq = 0
    for number, rows in enumerate(batches):
        table = pa.table({"seq": range(seq, seq + len(rows)), "id": [r[0] for r in rows],
                          "timestamp": [r[1] for r in rows], "temperature": [float(r[2]) for r in rows]})
        seq += len(rows)
        path = folder / "sensor_readings.parquet" / f"{number}.parquet"
        path.parent.mkdir(exist_ok=True)
        if not path.exists():
            pq.write_table(table, path)
            os.utime(path, (1_700_000_000 + number,) * 2)


def test_a_pending_deadline_survives_a_restart(spark, tmp_path):
    wait = DELAY_SECONDS
    # The first file releases everything up to 101, where a and b have just risen. Then b falls.
    batches = [[("a", 100, 1), ("a", 101, 2), ("b", 100, 5), ("b", 101, 6), ("c", 101 + wait, 1)],
               [("b", 102, 1), ("c", 2 * wait, 2)],
               [("c", 4 * wait, 1)]]
    run, alerts = tmp_path / "run", []
    for upto in range(1, 4):
        _arriving_readings(spark, tmp_path, batches[:upto])
        result = jobs.rising_alert_stream_job(spark, str(tmp_path), root=str(run))
        alerts.append(sorted((r.id, r.deadline) for r in result.collect()))
    assert alerts[0] == [("a", 102), ("b", 102)]
    assert alerts[1] == [("a", 102), ("c", 2 * wait + 1)]
    assert alerts[2] == [("a", 102), ("c", 2 * wait + 1)]
    # What the first run released is not scanned again, so it need not even be there.
    assert spark.read.parquet(str(run / "output")).where("id = 'a'").count() == 1


def test_readings_after_their_time_was_released_are_set_aside(spark, tmp_path):
    day = 86_400
    _arriving_readings(spark, tmp_path, [[("a", 3 * day, 1)]])
    jobs.over_rows_stream_job(spark, str(tmp_path), root=str(tmp_path / "run"))
    _arriving_readings(spark, tmp_path, [[("a", 3 * day, 1)], [("a", day, 7), ("a", 3 * day + 1, 2)]])
    result = jobs.over_rows_stream_job(spark, str(tmp_path), root=str(tmp_path / "run"))
    assert sorted((r.seq, r.cnt) for r in result.collect()) == [(0, 1), (2, 2)]
    assert [r.temperature for r in spark.read.parquet(str(tmp_path / "run" / "late")).collect()] == [7.0]


def test_wall_clock_timer_keeps_its_deadline():
    from tidepool.streaming.stateful import next_timer

    rise, fall = np.array([2.0, 3.0]), np.array([1.0])
    assert next_timer(rise, 1.0, None, 100, 1000) == 1100
    assert next_timer(rise, 1.0, 500, 100, 1000) == 500
    assert next_timer(fall, 3.0, 500, 100, 1000) is None
    assert next_timer(np.array([1.0, 4.0]), 3.0, 500, 100, 1000) == 1100
    assert next_timer(fall, None, None, 100, 1000) is None


def test_wall_clock_alerts_follow_the_whole_input(spark, cut_tables, data_root):
    alerts = jobs.rising_alert_processing_time(spark, cut_tables)
    assert alerts.count() > 0
    assert alerts.where("message <> concat(id, '\u6e29\u5ea6\u8fde\u7eed\u4e0a\u5347')").isEmpty()


def test_topic_alerts_resume_and_know_earlier_messages(spark, tmp_path):
    # Readings made up for the test. The second run repeats a message of the first one.
    topic, schema = f"{tmp_path}/sensor_messages.parquet", schemas.TABLES["sensor_messages"]

    def arrive(first_offset, *values):
        rows = [(first_offset + i, 0, None, value, None) for i, value in enumerate(values)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(topic)

    def run():
        found = alert_jobs.sensor_alerts_job(spark, str(tmp_path), root=f"{tmp_path}/run").collect()
        return sorted((row.msg_offset, row.alert, row.prev_temperature) for row in found)

    arrive(0, "a,100,40.0", "b,100,31.0", "b,100,31", "nonsense")
    assert run() == [(1, "freezing", None)]
    arrive(4, "b,100,31.0", "a,101,50.0", "a,100,40.0", "a,102,60.5")
    assert run() == [(1, "freezing", None), (7, "jump", 50.0)]
    assert spark.read.parquet(f"{tmp_path}/run/quarantine").count() == 1
