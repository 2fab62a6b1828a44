"""Continuous jobs over arriving files (or topic messages), run to completion on bounded input.

Each job function takes (spark, data_dir), streams the table's files with a checkpoint in a
fresh folder below the shared checkpoint root, and returns what its sink holds afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.numbers import java_double_text
from tidepool.operators import keyed, ranking, windows
from tidepool.operators.keyed import RISING_MESSAGE
from tidepool.operators.scans import DEFAULT_CHUNK_ROWS, range_chunk, running_totals
from tidepool.operators.parsing import accepted_rows, rejected_rows, tag_sensor_messages
from tidepool.operators.wordcount import words
from tidepool.session import materialize, new_work_dir
from tidepool.sinks.database import latest_per_key, merge_upsert
from tidepool.sinks.search import reading_documents
from tidepool.sources.files import stream_text_lines
from tidepool.sources.tables import read_table
from tidepool.streaming import stateful
from tidepool.streaming.ordered import READING_SCHEMA, scan_in_order
from tidepool.streaming.runner import (
    read_batches, run_until_done, stream_table, write_batch)


def _work(spark: SparkSession, purpose: str, root: str | None = None) -> tuple[str, str]:
    """Checkpoint and output folder of a run; passing the ``root`` of an earlier run resumes it."""
    root = root or new_work_dir(spark, purpose)
    return f"{root}/checkpoint", f"{root}/out"


# --- Merging what every micro-batch contributes -----------------------------------------------

def merged_log(spark: SparkSession, stream: DataFrame, reduce: Callable[[DataFrame], DataFrame],
               schema: str, purpose: str, root: str | None = None) -> DataFrame:
    """Reduce every micro-batch to rows that can be merged later, and return those of all batches.

    A late row joins the log like any other, so results merged from it do not depend on how the
    input was cut into micro-batches, and a single wrong time value closes nothing. A replayed
    batch replaces its earlier attempt.
    """
    checkpoint, out = _work(spark, purpose, root)
    run_until_done(stream.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(reduce(batch), out, batch_id)), checkpoint)
    return read_batches(spark, out, schema).drop("batch")


def sensor_dedup_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every measurement once, as first delivered, with its number of deliveries.

    Readings are deliveries of one measurement when sensor, time and temperature are equal. Spark groups
    0.0 with -0.0, NaN with NaN and null with null. Each micro-batch adds one row per measurement in it, so
    deliveries that arrive later only raise the count."""
    keys = ["id", "timestamp", "temperature"]
    first = F.struct("seq", F.col("temperature").alias("as_delivered"))
    parts = merged_log(
        spark, stream_table(spark, data_dir, "sensor_readings"),
        lambda batch: batch.groupBy(*keys).agg(F.min(first).alias("first"), F.count("*").alias("n")),
        "id STRING, timestamp BIGINT, temperature DOUBLE, first STRUCT<seq: BIGINT, as_delivered: DOUBLE>, n BIGINT",
        "sensor_dedup", root)
    return (parts.groupBy(*keys).agg(F.min("first").alias("first"), F.sum("n").alias("deliveries"))
            .select("first.seq", "id", "timestamp", F.col("first.as_delivered").alias("temperature"), "deliveries"))


# --- Running aggregates delivered as upsert changelogs ----------------------------------------

def _apply_changelog(spark: SparkSession, folder: str, schema: str, key: str) -> DataFrame:
    """The keyed table a target holds after applying every upsert message in batch order."""
    messages = read_batches(spark, folder, schema).withColumn(
        "_b", F.col("batch").cast("bigint"))
    value_cols = [c.strip().split(" ")[0] for c in schema.split(",") if
                  c.strip().split(" ")[0] != key]
    return latest_per_key(messages, key, value_cols, "_b")


def running_aggregate_changelog(spark: SparkSession, keyed_stream: DataFrame, key: str,
                                aggs: dict, schema: str, purpose: str,
                                root: str | None = None) -> DataFrame:
    """Run ``groupBy(key).agg(aggs)`` in update mode: every micro-batch emits one upsert message
    per key it changed, written replay-safely to the changelog. Returns the keyed table that
    applying the messages in order produces."""
    checkpoint, out = _work(spark, purpose, root)
    running = keyed_stream.groupBy(key).agg(*[e.alias(n) for n, e in aggs.items()])
    run_until_done(running.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, out, batch_id)), checkpoint)
    return _apply_changelog(spark, out, schema, key)


def running_word_counts(spark: SparkSession, lines: DataFrame,
                        root: str | None = None) -> DataFrame:
    """Running counts of non-empty words over a stream of lines (column ``value``): each
    micro-batch emits the new count of every word it changed; returns the final counts."""
    return running_aggregate_changelog(
        spark, words(lines), "word", {"cnt": F.count(F.lit(1))},
        "word STRING, cnt BIGINT", "word_count_stream", root)


def word_count_stream_job(spark: SparkSession, data_dir: str,
                          root: str | None = None) -> DataFrame:
    """Running counts of non-empty words over the text-line table's arriving files."""
    return running_word_counts(spark, stream_table(spark, data_dir, "text_lines"), root)


def word_count_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of non-empty words over text files arriving in ``folder``."""
    return running_word_counts(spark, stream_text_lines(spark, folder))


def changelog_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running reading count and highest temperature per sensor as an upsert changelog."""
    readings = stream_table(spark, data_dir, "sensor_readings").where(
        F.col("temperature").isNotNull())
    return running_aggregate_changelog(
        spark, readings, "id",
        {"cnt": F.count(F.lit(1)), "max_temperature": F.max("temperature")},
        "id STRING, cnt BIGINT, max_temperature DOUBLE", "changelog_upsert", root)


# --- Database upserts and topic jobs -----------------------------------------------------------

def upsert_stream(spark: SparkSession, prior: DataFrame, updates: DataFrame, arrival: str,
                  purpose: str, tagged: bool = False, root: str | None = None) -> DataFrame:
    """Keep a (sensor, temp) table current from a stream of (id, temperature, arrival) rows.

    Each micro-batch reduces to the latest temperature per sensor (the last arrival wins) and
    is written replay-safely as upsert messages; the table is the prior contents with every
    message applied in order. With ``tagged`` the stream comes from a parser: rejected records
    go to a quarantine folder and only accepted ones update the table."""
    root = root or new_work_dir(spark, purpose)
    checkpoint, out = _work(spark, purpose, root)
    quarantine = f"{root}/quarantine"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        if tagged:
            batch.persist()
            write_batch(rejected_rows(batch, arrival), quarantine, batch_id)
            rows = accepted_rows(batch)
        else:
            rows = batch
        latest = latest_per_key(rows.where(F.col("temperature").isNotNull()), "id",
                                ["temperature", arrival], arrival)
        write_batch(latest.select(F.col("id").alias("sensor"), F.col("temperature").alias("temp"),
                                  F.col(arrival).alias("arrival")), out, batch_id)
        if tagged:
            batch.unpersist()

    run_until_done(updates.writeStream.foreachBatch(deliver), checkpoint)
    messages = read_batches(spark, out, "sensor STRING, temp DOUBLE, arrival BIGINT")
    latest = latest_per_key(messages, "sensor", ["temp"], "arrival")
    return merge_upsert(prior, latest, "sensor")


def db_upsert_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The temperatures table kept current from the reading stream (last arrival by seq wins)."""
    return upsert_stream(spark, read_table(spark, data_dir, "temperatures"),
                         stream_table(spark, data_dir, "sensor_readings"), "seq", "db_upsert",
                         root=root)


def topic_table_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Typed readings landed from the topic stream; rejected messages quarantined; offsets and
    progress checkpointed, so a restart neither loses nor duplicates messages."""
    checkpoint, out = _work(spark, "topic_table", root)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("accepted").parquet(f"{out}/batch={batch_id}")

    tagged = tag_sensor_messages(stream_table(spark, data_dir, "sensor_messages"))
    run_until_done(tagged.writeStream.foreachBatch(deliver), checkpoint)
    landed = spark.read.schema(tagged.schema).parquet(out)
    return (landed.where("accepted")
            .select("msg_offset", "id", "timestamp", "temperature"))


def topic_source_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each topic message's value as text, handed on to a file sink as it arrives."""
    checkpoint, out = _work(spark, "topic_source", root)
    values = stream_table(spark, data_dir, "sensor_messages").select("msg_offset", "value")
    run_until_done(values.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.schema("msg_offset BIGINT, value STRING").parquet(out)


def topic_to_index_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Parse the topic stream and index each accepted message as a document keyed by
    (id, msg_offset); a replayed batch rewrites the same documents."""
    root = root or new_work_dir(spark, "topic_to_index")
    checkpoint, out = _work(spark, "topic_to_index", root)
    quarantine = f"{root}/quarantine"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(rejected_rows(batch, "msg_offset"), quarantine, batch_id)
            write_batch(reading_documents(accepted_rows(batch), "msg_offset"), out, batch_id)
        finally:
            batch.unpersist()

    tagged = tag_sensor_messages(stream_table(spark, data_dir, "sensor_messages"))
    run_until_done(tagged.writeStream.foreachBatch(deliver), checkpoint)
    return read_batches(spark, out, "msg_offset BIGINT, doc_id STRING, sensor_id STRING, "
                                    "temperature STRING, ts STRING").drop("batch")


def topic_to_db_upsert_job(spark: SparkSession, data_dir: str,
                           root: str | None = None) -> DataFrame:
    """Parse the topic stream and keep the temperatures table current (last offset wins)."""
    tagged = tag_sensor_messages(stream_table(spark, data_dir, "sensor_messages"))
    return upsert_stream(spark, read_table(spark, data_dir, "temperatures"), tagged,
                         "msg_offset", "topic_to_db_upsert", tagged=True, root=root)


# --- Keyed state ------------------------------------------------------------------------------

def jump_alert_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Jump alerts on the reading stream (first reading compared with 0.0), each micro-batch
    scanned in chunks with the sensors' last readings carried between batches."""
    return jump_alert_carry_stream(spark, stream_table(spark, data_dir, "sensor_readings"), root=root)


def rolling_reduce_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The rolling fold on the reading stream, carried between micro-batches."""
    return rolling_fold_carry_stream(spark, stream_table(spark, data_dir, "sensor_readings"), root=root)


# --- Rising alert with processing-time timers ---------------------------------------------------

def rising_alert_processing_time(spark: SparkSession, data_dir: str, timer_ms: int = 1000,
                                 trigger: str = "1 second", root: str | None = None) -> DataFrame:
    """The rising alert on wall-clock timers: a rise starts a ``timer_ms`` processing-time timer
    when none is pending, a fall cancels it, and a timer that expires emits an alert.

    The query runs until the whole input is read and every timer has had time to fire."""
    checkpoint, out = _work(spark, "rising_alert_processing_time", root)
    readings = stream_table(spark, data_dir, "sensor_readings").where(
        F.col("temperature").isNotNull())
    alerts = stateful.rising_alert_wall_clock(readings, timer_ms)
    query = (alerts.writeStream.outputMode("append").format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start())
    try:
        quiet_since = None
        while query.isActive:
            last = query.lastProgress
            if last is None or last["numInputRows"]:
                quiet_since = None
            else:
                began = datetime.fromisoformat(last["timestamp"])
                quiet_since = quiet_since or began
                # Timers started by the last input expired before this batch without input began.
                if began - quiet_since > timedelta(milliseconds=timer_ms):
                    break
            query.awaitTermination(0.2)
        if query.exception():
            raise query.exception()
    finally:
        query.stop()
    return spark.read.schema(stateful.WALL_CLOCK_ALERT_SCHEMA).parquet(out)


# --- Scans in order of event time ----------------------------------------------------------------

def rising_alert_stream_job(spark: SparkSession, data_dir: str, horizon: int = 1,
                            root: str | None = None) -> DataFrame:
    """Rising alerts in event time on the reading stream.

    Each sensor's last reading and pending deadline are kept between micro-batches. A deadline fires
    as soon as no earlier reading can come any more.
    """
    def step(readings: DataFrame, memory: DataFrame, _: int | None,
             upto: int | None) -> tuple[DataFrame, DataFrame]:
        rows = readings.withColumn("deadline", F.lit(None).cast("bigint")).unionByName(memory)
        deadlines = materialize(keyed.rising_deadlines_per_sensor(rows, horizon))
        waits = F.col("pending") & (F.lit(False) if upto is None else F.col("deadline") > upto)
        alerts = deadlines.where(~waits).select("id", "deadline", F.concat("id", F.lit(RISING_MESSAGE)).alias("message"))
        last = latest_per_key(rows, "id", ["seq", "timestamp", "temperature"], F.struct("timestamp", "seq"))
        return alerts, last.join(deadlines.where(waits).select("id", "deadline"), "id", "left")

    return scan_in_order(spark, stream_table(spark, data_dir, "sensor_readings"), step,
                         READING_SCHEMA + ", deadline BIGINT", "id STRING, deadline BIGINT, message STRING",
                         root or new_work_dir(spark, "rising-alerts"))


def over_rows_stream_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The three-row count and average on the reading stream, with each sensor's last two readings
    kept between micro-batches."""
    def step(readings: DataFrame, memory: DataFrame, after: int | None,
             _: int | None) -> tuple[DataFrame, DataFrame]:
        rows = readings.unionByName(memory)
        frames = keyed.over_rows_count_avg(rows)
        if after is not None:
            frames = frames.where(F.unix_seconds("ts") > after)
        last = ranking.top_n_per_group(rows, ["id"], [F.desc("timestamp"), F.desc("seq")], 2).drop("row_num")
        return frames, last

    return scan_in_order(spark, stream_table(spark, data_dir, "sensor_readings"), step, READING_SCHEMA,
                         "seq BIGINT, id STRING, ts TIMESTAMP, cnt BIGINT, avg_temperature DOUBLE",
                         root or new_work_dir(spark, "over-rows"))


def session_count_stream_job(spark: SparkSession, data_dir: str, gap_seconds: int = 10,
                             root: str | None = None) -> DataFrame:
    """Readings per gap session of each sensor on the reading stream. Sessions that later readings may
    continue are kept between micro-batches."""
    def step(readings: DataFrame, memory: DataFrame, _: int | None,
             upto: int | None) -> tuple[DataFrame, DataFrame]:
        sessions = windows.gap_sessions(readings, ["id"], gap_seconds, {"cnt": F.count(F.lit(1))}, earlier=memory)
        is_open = F.lit(False) if upto is None else F.unix_seconds("session_end") > upto
        return sessions.where(~is_open), sessions.where(is_open)

    schema = "id STRING, session_start TIMESTAMP, session_end TIMESTAMP, cnt BIGINT"
    return scan_in_order(spark, stream_table(spark, data_dir, "sensor_readings"), step, schema, schema,
                         root or new_work_dir(spark, "sessions"))


def rolling_sum_stream_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running temperature sum per sensor on the reading stream, carried between batches."""
    return rolling_sum_carry_stream(spark, stream_table(spark, data_dir, "sensor_readings"), root=root)


# --- Tables emitted as append streams ------------------------------------------------------------

def _append_table(spark: SparkSession, table: DataFrame, schema: str, purpose: str,
                  root: str | None) -> DataFrame:
    checkpoint, out = _work(spark, purpose, root)
    run_until_done(table.writeStream.outputMode("append").format("parquet")
                   .option("path", out), checkpoint)
    return spark.read.schema(schema).parquet(out)


def event_time_table_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Readings as an append stream whose ``ts`` (from epoch seconds) is the declared
    event-time attribute (the stream's watermark column)."""
    table = (stream_table(spark, data_dir, "sensor_readings")
             .select("seq", "id", F.timestamp_seconds("timestamp").alias("ts"), "temperature")
             .withWatermark("ts", "0 seconds"))
    table.printSchema()
    return _append_table(spark, table, "seq BIGINT, id STRING, ts TIMESTAMP, temperature DOUBLE",
                         "event_time_table", root)


def proc_time_table_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Readings as an append stream with ``pt``, the processing time of each micro-batch."""
    table = stream_table(spark, data_dir, "sensor_readings").select(
        "seq", "id", "timestamp", "temperature", F.current_timestamp().alias("pt"))
    return _append_table(spark, table, "seq BIGINT, id STRING, timestamp BIGINT, "
                                       "temperature DOUBLE, pt TIMESTAMP", "proc_time_table", root)


# --- Key-value hash and search index fed by the reading stream ----------------------------------

def kv_hash_stream_job(spark: SparkSession, data_dir: str, hash_key: str = "SensorReading",
                       root: str | None = None) -> DataFrame:
    """Each sensor's latest temperature as a text field of one hash, from the reading stream.

    Every micro-batch reduces to the latest reading per sensor and is delivered as field
    updates, written replay-safely (a replayed batch sets the same fields again); the hash is
    the result of applying the updates in order. ``sinks.keyvalue.write_hash`` sends the same
    updates to a key-value store."""
    checkpoint, out = _work(spark, "kv_hash", root)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch.where(F.col("temperature").isNotNull()), "id",
                                ["temperature", "seq"], "seq")
        write_batch(latest.select(F.col("id").alias("field"),
                                  java_double_text(F.col("temperature"), signed_zero=True).alias("value"),
                                  F.col("seq").alias("arrival")), out, batch_id)

    run_until_done(stream_table(spark, data_dir, "sensor_readings").writeStream
                   .foreachBatch(deliver), checkpoint)
    updates = read_batches(spark, out, "field STRING, value STRING, arrival BIGINT")
    latest = latest_per_key(updates, "field", ["value"], "arrival")
    return latest.select(F.lit(hash_key).alias("hash_key"), "field", "value")


def search_index_stream_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One all-text document per reading with a temperature, indexed from the reading stream
    under ids derived from (id, seq); a replayed batch rewrites the same documents.
    ``sinks.search.index_documents`` sends the same documents in bulk requests."""
    checkpoint, out = _work(spark, "search_index", root)
    run_until_done(stream_table(spark, data_dir, "sensor_readings").writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(reading_documents(batch, "seq"), out, batch_id)),
        checkpoint)
    return read_batches(spark, out, "seq BIGINT, doc_id STRING, sensor_id STRING, "
                                    "temperature STRING, ts STRING").drop("batch")


# --- Jump alerts per micro-batch with a carried state table ----------------------------------------

LAST_READING_SCHEMA = "id STRING, seq BIGINT, temperature DOUBLE"


def jump_alerts_with_carry(batch: DataFrame, last: DataFrame, threshold: float = 10.0,
                           zero_seed: bool = True) -> tuple[DataFrame, DataFrame]:
    """Jump alerts of one micro-batch, given each sensor's last reading from earlier batches.

    The last readings join the batch as rows that precede it, so the chunked previous-value scan
    gives every new reading its predecessor, whether in this batch or an earlier one; they are
    dropped again before alerting. Returns (alerts, new last readings)."""
    rows = batch.select("seq", "id", "temperature", F.lit(False).alias("_carried"))
    carried = last.select("seq", "id", "temperature", F.lit(True).alias("_carried"))
    combined = rows.unionByName(carried)
    fresh = keyed.jump_alerts(combined, threshold=threshold, zero_seed=zero_seed, only=~F.col("_carried"))
    newest = latest_per_key(combined, "id", ["seq", "temperature"], "seq")
    return fresh, newest.select("id", "seq", "temperature")


def state_before(spark: SparkSession, state_dir: str, batch_id: int, schema: str) -> DataFrame:
    """State left by the batch before ``batch_id``. Only the first batch starts without any; a
    version that cannot be read stops the job."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{state_dir}/v={batch_id - 1}")


ALERT_SCHEMA = "seq BIGINT, id STRING, prev_temperature DOUBLE, temperature DOUBLE"


def jump_alert_carry_stream(spark: SparkSession, readings: DataFrame, zero_seed: bool = True,
                            root: str | None = None) -> DataFrame:
    """Jump alerts on a reading stream, each micro-batch evaluated by the chunked batch scan.

    The only state is one last reading per sensor, kept as a versioned folder (one version per
    batch, so a replayed batch recomputes the same alerts and state); no task ever holds more
    than one chunk of one sensor, however large a micro-batch or a sensor is. Passing the
    ``root`` of an earlier run resumes it."""
    root = root or new_work_dir(spark, "jump_alert_carry")
    checkpoint, out, state_dir = f"{root}/checkpoint", f"{root}/out", f"{root}/state"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        previous = state_before(spark, state_dir, batch_id, LAST_READING_SCHEMA)
        batch = batch.where(F.col("temperature").isNotNull()).persist()
        alerts, newest = jump_alerts_with_carry(batch, previous, zero_seed=zero_seed)
        write_batch(alerts, out, batch_id)
        newest.write.mode("overwrite").parquet(f"{state_dir}/v={batch_id}")
        batch.unpersist()

    run_until_done(readings.writeStream.foreachBatch(deliver), checkpoint)
    return read_batches(spark, out, ALERT_SCHEMA).drop("batch")


# --- Rolling fold and running sum per micro-batch with a carried state table -------------------

TOTALS_SCHEMA = "id STRING, seq BIGINT, timestamp BIGINT, n BIGINT, total DECIMAL(38,18)"


def running_totals_with_carry(batch: DataFrame, carried: DataFrame
                              ) -> tuple[DataFrame, DataFrame]:
    """Per-reading running count, exact sum and first timestamp of each sensor, for one
    micro-batch, given each sensor's totals from earlier batches (id, seq of its last reading,
    first timestamp, count, sum).

    The carried totals join the batch as one weighted row per sensor that precedes it, so the
    chunked running-totals scan continues each sensor where the last batch stopped. Returns
    (rows with n, total and first_ts, new carried totals)."""
    rows = batch.select("seq", "id", "timestamp", "temperature",
                        F.lit(1).cast("bigint").alias("_w"),
                        F.col("temperature").cast(keyed.EXACT_SUM).alias("_v"),
                        F.lit(False).alias("_carried"))
    prior = carried.select("seq", "id", "timestamp", F.lit(None).cast("double").alias(
        "temperature"), F.col("n").alias("_w"), F.col("total").alias("_v"),
        F.lit(True).alias("_carried"))
    combined = rows.unionByName(prior)
    scanned = running_totals(combined, ["id"], ["seq"], range_chunk("seq", DEFAULT_CHUNK_ROWS),
                             sums={"n": F.col("_w"), "total": F.col("_v")},
                             firsts={"first_ts": "timestamp"})
    fresh = scanned.where(~F.col("_carried")).drop("_w", "_v", "_carried")
    newest = combined.groupBy("id").agg(
        F.max("seq").alias("seq"), F.min_by("timestamp", "seq").alias("timestamp"),
        F.sum("_w").alias("n"), F.sum("_v").cast(keyed.EXACT_SUM).alias("total"))
    return fresh, newest.select("id", "seq", "timestamp", "n", "total")


def _carry_stream(spark: SparkSession, readings: DataFrame, shape, schema: str, purpose: str,
                  root: str | None) -> DataFrame:
    root = root or new_work_dir(spark, purpose)
    checkpoint, out, state_dir = f"{root}/checkpoint", f"{root}/out", f"{root}/state"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        carried = state_before(spark, state_dir, batch_id, TOTALS_SCHEMA)
        batch = batch.where(F.col("temperature").isNotNull()).persist()
        fresh, newest = running_totals_with_carry(batch, carried)
        write_batch(shape(fresh), out, batch_id)
        newest.write.mode("overwrite").parquet(f"{state_dir}/v={batch_id}")
        batch.unpersist()

    run_until_done(readings.writeStream.foreachBatch(deliver), checkpoint)
    return read_batches(spark, out, schema).drop("batch")


def _rolled(rows: DataFrame) -> DataFrame:
    return rows.select("seq", "id",
                       (F.col("first_ts") + F.col("n") - 1).alias("timestamp"),
                       F.when(F.col("n") == 1, F.col("temperature"))
                        .otherwise(F.col("temperature") + 10.0).alias("temperature"))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.select("seq", "id", F.col("total").cast("double").alias("running_sum"))


def rolling_fold_carry_stream(spark: SparkSession, readings: DataFrame,
                              root: str | None = None) -> DataFrame:
    """The rolling fold on a reading stream: the chunked running-totals scan per micro-batch,
    with each sensor's count and first timestamp carried between batches."""
    return _carry_stream(spark, readings, _rolled, READING_SCHEMA, "rolling_fold",
                         root)


def rolling_sum_carry_stream(spark: SparkSession, readings: DataFrame,
                             root: str | None = None) -> DataFrame:
    """Running temperature sums on a reading stream, carried exactly between batches."""
    return _carry_stream(spark, readings, _summed, "seq BIGINT, id STRING, running_sum DOUBLE", "rolling_sum",
                         root)
