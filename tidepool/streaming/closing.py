"""Event-time windows that are emitted as they close, with corrections for late rows.

Every micro-batch is reduced to partial results per *pane*, a slide's length of event time, which are added to
a log. The greatest event time seen so far, less a delay, is the watermark. Windows that it passes are computed
from the panes they cover and emitted once. A row that arrives after that still counts: the results it changes
are emitted again, marked as corrections. No window waits for the end of the input, and results don't depend on
how the input was cut into micro-batches.

Files of the log hold ranges of event time, so a micro-batch reads only the panes of the windows it emits. A
replayed micro-batch sees only what earlier ones left and replaces its own earlier attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.streaming.runner import read_batches, run_until_done, write_batch


@dataclass(frozen=True)
class WindowedQuery:
    """What a stream computes per window. Times are epoch seconds; ``pane`` is a pane's start.

    ``reduce`` turns a micro-batch, given the greatest event time before it, into rows of ``pane_schema``.
    ``totals`` merges such rows into one row per result and ``window_end``. ``finish`` turns all rows of whole
    windows into the output. A late row renews all results that share its ``unit`` columns. ``advances`` is the
    condition for rows to move event time.
    """

    reduce: Callable[[DataFrame, int | None], DataFrame]
    pane_schema: str
    totals: Callable[[DataFrame], DataFrame]
    output_schema: str
    unit: tuple[str, ...]
    size: int
    slide: int
    delay_ms: int
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals
    advances: str = "true"

    def closed(self, latest: int | None) -> int | None:
        """End of the last window whose last millisecond the watermark has reached."""
        if latest is None:
            return None
        return (1000 * latest - self.delay_ms + 1) // (1000 * self.slide) * self.slide


def _latest(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """Greatest event time up to and including a micro-batch."""
    if batch_id < 0:
        return None
    return spark.read.schema("latest BIGINT").parquet(f"{root}/progress/batch={batch_id}").first()[0]


def _end() -> Column:
    return F.unix_seconds("window_end")


def _emit(query: WindowedQuery, root: str, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    before = _latest(spark, root, batch_id - 1)
    write_batch(query.reduce(batch, before).repartitionByRange("pane"), f"{root}/panes", batch_id)
    moved = batch.where(query.advances).agg(F.max("timestamp")).first()[0]
    latest = max((t for t in (before, moved) if t is not None), default=None)

    closed_before, closed = query.closed(before), query.closed(latest)
    log = read_batches(spark, f"{root}/panes", query.pane_schema).where(F.col("batch").cast("long") <= batch_id)
    due = log.where(F.col("pane") < closed)
    if closed_before is None:
        due = query.totals(due).where(_end() <= closed)
    else:
        # The first window that covers a pane ends with it.
        late = (log.where(F.col("batch").cast("long") == batch_id)
                .where(F.col("pane") + query.slide <= closed_before))
        first = late.agg(F.min("pane")).first()[0]
        start = (closed_before if first is None else first) + query.slide - query.size
        due = query.totals(due.where(F.col("pane") >= start)).where(_end() <= closed)
        if first is None:
            due = due.where(_end() > closed_before)
        else:
            changed = query.totals(late).select(*query.unit, F.lit(True).alias("changed")).distinct()
            due = (due.join(changed, list(query.unit), "left").where((_end() > closed_before) | F.col("changed"))
                   .drop("changed"))
    is_late = F.lit(False) if closed_before is None else _end() <= closed_before
    write_batch(query.finish(due).withColumn("corrected", is_late), f"{root}/emitted", batch_id)
    write_batch(spark.range(1).select(F.lit(latest).cast("long").alias("latest")), f"{root}/progress", batch_id)


def emitted_windows(spark: SparkSession, query: WindowedQuery, root: str) -> DataFrame:
    """Everything emitted so far, in order of ``batch``; ``corrected`` marks renewed results."""
    return (read_batches(spark, f"{root}/emitted", query.output_schema + ", corrected BOOLEAN")
            .withColumn("batch", F.col("batch").cast("long")))


def current_windows(spark: SparkSession, query: WindowedQuery, root: str) -> DataFrame:
    """The newest result of every closed window, and those of open windows as far as they have come."""
    latest = (read_batches(spark, f"{root}/progress", "latest BIGINT").agg(F.max("latest")).first()[0])
    emitted = emitted_windows(spark, query, root)
    newest = F.max("batch").over(Window.partitionBy(*query.unit))
    final = emitted.withColumn("newest", newest).where("batch = newest").drop("batch", "newest", "corrected")
    panes, closed = read_batches(spark, f"{root}/panes", query.pane_schema), query.closed(latest)
    if closed is None:
        return query.finish(query.totals(panes)).select(*final.columns)
    still_open = query.totals(panes.where(F.col("pane") >= closed + query.slide - query.size)).where(_end() > closed)
    return final.unionByName(query.finish(still_open).select(*final.columns))


def run_windows(spark: SparkSession, stream: DataFrame, query: WindowedQuery, root: str) -> DataFrame:
    """Process what has arrived on ``stream`` and return ``current_windows``.

    Windows are emitted below ``root`` while the stream runs. The same folder resumes a stopped run.
    """
    run_until_done(stream.writeStream.foreachBatch(lambda batch, batch_id: _emit(query, root, batch, batch_id)),
                   f"{root}/checkpoint")
    return current_windows(spark, query, root)
