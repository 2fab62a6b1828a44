"""Rankings and per-sensor windows on streams, emitted as the windows close.

Every job takes ``(spark, data_dir, root)``. Its micro-batches add emitted windows and corrections to the
folder ``root``, where ``closing.emitted_windows`` reads them; the job returns the newest result of each window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import ranking, windows
from tidepool.operators.changelog import retract_changes
from tidepool.operators.parsing import accepted_rows, rejected_rows, tag_behavior_lines
from tidepool.operators.watermarks import tumbling_end, window_closed, with_watermark_audit
from tidepool.plans.hot_items import (
    SLIDE_SECONDS, TOP_N, WINDOW_SECONDS, open_window_counts, open_window_panes, with_first_open_window)
from tidepool.session import new_work_dir
from tidepool.streaming.closing import WindowedQuery, run_windows
from tidepool.streaming.jobs import over_rows_stream_job
from tidepool.streaming.runner import read_batches, run_until_done, stream_table, write_batch

RANKING_SCHEMA = "item_id BIGINT, cnt BIGINT, window_end TIMESTAMP, row_num BIGINT"
PANE_SCHEMA = "item_id BIGINT, pane BIGINT, n BIGINT"


def rank_windows(counts: DataFrame) -> DataFrame:
    return ranking.rank_hot_items(counts, TOP_N).select("item_id", "cnt", "window_end", "row_num")


def pane_views(behavior: DataFrame) -> DataFrame:
    """Page views per item and five-minute pane."""
    return (behavior.where(F.col("behavior") == "pv").groupBy("item_id", _pane(SLIDE_SECONDS))
            .agg(F.count(F.lit(1)).alias("n")))


def _pane(seconds: int) -> Column:
    return (F.floor(F.col("timestamp") / seconds).cast("bigint") * seconds).alias("pane")


def sliding_totals(panes: DataFrame) -> DataFrame:
    """Page views per item and sliding hour from those per pane."""
    return windows.sliding_counts(panes, ["item_id"], "pane", weight=F.col("n"))


# The watermark of ordered event times stays a millisecond behind the greatest one.
HOT_ITEMS = WindowedQuery(
    reduce=lambda batch, _: pane_views(batch), pane_schema=PANE_SCHEMA, totals=sliding_totals, finish=rank_windows,
    output_schema=RANKING_SCHEMA, unit=("window_end",), size=WINDOW_SECONDS, slide=SLIDE_SECONDS, delay_ms=1)


def hot_items_stream(spark: SparkSession, behavior: DataFrame, root: str | None = None) -> DataFrame:
    """Top five items per sliding hour on a behaviour stream (``behavior``, ``item_id``, ``timestamp``).

    Each hour's ranking is emitted when the hour closes, and again as a correction when late views change its
    counts.
    """
    return run_windows(spark, behavior, HOT_ITEMS, root or new_work_dir(spark, "hot-items"))


def hot_items_streaming(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hot items as a continuous job over the behaviour log's files."""
    return hot_items_stream(spark, stream_table(spark, data_dir, "user_behavior"), root)


def hot_items_from_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hot items from raw behaviour lines as they arrive; lines that don't parse go to ``root``/rejected."""
    root = root or new_work_dir(spark, "hot-items-from-lines")
    tagged = tag_behavior_lines(stream_table(spark, data_dir, "behavior_lines"))
    run_until_done(rejected_rows(tagged, "line_no").writeStream.format("parquet").option("path", f"{root}/rejected"),
                   f"{root}/rejected-checkpoint")
    return hot_items_stream(spark, accepted_rows(tagged), f"{root}/ranking")


def hot_items_changelog_stream(spark: SparkSession, behavior: DataFrame, root: str | None = None) -> DataFrame:
    """Hot items as a retract stream: each change of an hour's top five, as the withdrawal of the old row and
    the addition of the new one, with the micro-batch it came from.

    Views count at once, in open and closed windows alike. Counts only grow, so an item that a micro-batch
    doesn't change can't enter a top five that it wasn't in. New rankings come from the old ones and the best
    changed items alone, and only those of changed windows are written.
    """
    root = root or new_work_dir(spark, "hot-items-changelog")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        write_batch(pane_views(batch).repartitionByRange("pane"), f"{root}/panes", batch_id)
        # A replayed micro-batch does not see what later ones have added.
        number = F.col("batch").cast("long")
        log = read_batches(spark, f"{root}/panes", PANE_SCHEMA).where(number <= batch_id)
        new = log.where(number == batch_id)
        if not batch_id:
            old, ranking_now = spark.createDataFrame([], RANKING_SCHEMA), rank_windows(sliding_totals(new)).persist()
        else:
            first, last = new.agg(F.min("pane"), F.max("pane")).first()
            reach = WINDOW_SECONDS - SLIDE_SECONDS
            near = log.where(F.col("pane").between((first or 0) - reach, (last or 0) + reach))
            # A micro-batch can hold any number of items, too many to send to every task.
            items = new.select("item_id").distinct().hint("merge")
            ends = F.explode(F.sequence(F.col("pane") + SLIDE_SECONDS, F.col("pane") + WINDOW_SECONDS,
                                        F.lit(SLIDE_SECONDS)))
            changed = (new.select("pane").distinct().select(ends.alias("end")).distinct()
                       .select(F.timestamp_seconds("end").alias("window_end")))
            totals = sliding_totals(near.join(items, "item_id", "left_semi"))
            best = rank_windows(totals.join(changed, "window_end", "left_semi"))
            ranked = read_batches(spark, f"{root}/rankings", RANKING_SCHEMA).where(number < batch_id)
            touched = ranked.join(changed, "window_end", "left_semi")
            newest = F.max(number).over(Window.partitionBy("window_end"))
            old = touched.withColumn("newest", newest).where(number == F.col("newest")).select(*best.columns)
            # The greater count of an item is the newer one. An outdated count whose item is not among the best
            # changed ones is below all five of them.
            counts = old.unionByName(best).groupBy("item_id", "window_end").agg(F.max("cnt").alias("cnt"))
            ranking_now = rank_windows(counts).persist()
        write_batch(ranking_now, f"{root}/rankings", batch_id)
        write_batch(retract_changes(old, ranking_now), f"{root}/changes", batch_id)
        ranking_now.unpersist()

    run_until_done(behavior.writeStream.foreachBatch(deliver), f"{root}/checkpoint")
    return (read_batches(spark, f"{root}/changes", RANKING_SCHEMA + ", is_add BOOLEAN")
            .select(F.col("batch").cast("bigint").alias("batch"), "is_add", "item_id", "cnt", "window_end", "row_num"))


def hot_items_changelog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hot items over the behaviour log's files as a retract stream."""
    return hot_items_changelog_stream(spark, stream_table(spark, data_dir, "user_behavior"), root)


def late_bound_query(lateness_seconds: int) -> WindowedQuery:
    """Hot items without views that arrive longer than ``lateness_seconds`` after their window closed."""
    def reduce(batch: DataFrame, seen: int | None) -> DataFrame:
        audited = with_watermark_audit(batch, 1000, seen=seen)
        return open_window_panes(with_first_open_window(audited, lateness_seconds))

    return WindowedQuery(
        reduce=reduce, pane_schema="item_id BIGINT, pane BIGINT, first_open INT, n BIGINT", totals=open_window_counts,
        finish=rank_windows, output_schema=RANKING_SCHEMA, unit=("window_end",), size=WINDOW_SECONDS,
        slide=SLIDE_SECONDS, delay_ms=1 + 1000 * lateness_seconds)


def hot_items_stream_late_bound(spark: SparkSession, data_dir: str, root: str | None = None,
                                lateness_seconds: int = 300) -> DataFrame:
    """Hot items on the behaviour stream with bounded lateness.

    A window waits ``lateness_seconds`` after it closes and is then emitted once and for all. Every view is
    judged by the watermark in force when it arrived, so the result depends on the order of arrival (``seq``)
    but not on the micro-batches.
    """
    return run_windows(spark, stream_table(spark, data_dir, "user_behavior"), late_bound_query(lateness_seconds),
                       root or new_work_dir(spark, "hot-items-late-bound"))


def _measured(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("temperature").isNotNull())


def _ten_seconds(panes: DataFrame, *values: Column) -> DataFrame:
    end = F.timestamp_seconds(F.col("pane") + 10)
    return panes.groupBy("id", end.alias("window_end")).agg(*values)


WINDOW_MIN = WindowedQuery(
    reduce=lambda batch, _: _measured(batch).groupBy("id", _pane(10)).agg(F.min("temperature").alias("least")),
    pane_schema="id STRING, pane BIGINT, least DOUBLE",
    totals=lambda panes: _ten_seconds(panes, F.min("least").alias("min_temperature")).select(
        "id", (F.col("window_end") - F.expr("INTERVAL 10 SECONDS")).alias("window_start"), "window_end",
        "min_temperature"),
    output_schema="id STRING, window_start TIMESTAMP, window_end TIMESTAMP, min_temperature DOUBLE",
    unit=("id", "window_end"), size=10, slide=10, delay_ms=6000, advances="temperature is not null")


def window_min_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Minimum temperature per sensor and 10-second window, emitted six seconds after the window."""
    return run_windows(spark, stream_table(spark, data_dir, "sensor_readings"), WINDOW_MIN,
                       root or new_work_dir(spark, "window-min"))


def _sql_counts(batch: DataFrame, _: int | None) -> DataFrame:
    return batch.sparkSession.sql("""
        SELECT id, CAST(floor(timestamp / 10) AS BIGINT) * 10 AS pane, count(id) AS n FROM {readings}
        WHERE temperature IS NOT NULL GROUP BY ALL""", readings=batch)


WINDOW_COUNT = WindowedQuery(
    reduce=_sql_counts, pane_schema="id STRING, pane BIGINT, n BIGINT",
    totals=lambda panes: _ten_seconds(panes, F.sum("n").alias("cnt")).select("id", "cnt", "window_end"),
    output_schema="id STRING, cnt BIGINT, window_end TIMESTAMP", unit=("id", "window_end"), size=10, slide=10,
    delay_ms=1000, advances="temperature is not null")


def window_sql_outputs(spark: SparkSession, data_dir: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Readings per sensor and 10-second window, and the three-row count and average of every reading.

    Both are added to ``root`` while the stream runs.
    """
    root = root or new_work_dir(spark, "window-sql")
    counts = run_windows(spark, stream_table(spark, data_dir, "sensor_readings"), WINDOW_COUNT, f"{root}/counts")
    return counts, over_rows_stream_job(spark, data_dir, f"{root}/over-rows")


def window_sql_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The first of ``window_sql_outputs``; the second one is left in ``root``/over-rows."""
    return window_sql_outputs(spark, data_dir, root)[0]


def _marked_counts(batch: DataFrame, seen: int | None) -> DataFrame:
    audited = with_watermark_audit(_measured(batch), 60_000_000, advances=F.col("id") == "sensor_1", seen=seen)
    on_time = audited.where(~window_closed(tumbling_end(F.col("event_time"), 10), F.col("watermark")))
    return on_time.groupBy("id", _pane(10)).agg(F.count(F.lit(1)).alias("n"))


PUNCTUATED_COUNT = WindowedQuery(
    reduce=_marked_counts, pane_schema="id STRING, pane BIGINT, n BIGINT",
    totals=lambda panes: _ten_seconds(panes, F.sum("n").alias("cnt")),
    output_schema="id STRING, window_end TIMESTAMP, cnt BIGINT", unit=("id", "window_end"), size=10, slide=10,
    delay_ms=60_000, advances="temperature is not null and id = 'sensor_1'")


def punctuated_window_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Readings per sensor and 10-second window when only readings of sensor_1 advance event time.

    A reading whose window had closed when it arrived is left out, so each window is emitted once.
    """
    return run_windows(spark, stream_table(spark, data_dir, "sensor_readings"), PUNCTUATED_COUNT,
                       root or new_work_dir(spark, "punctuated-counts"))
