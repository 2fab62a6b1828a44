"""Arrival-order watermarks for stored logs: which rows a live event-time job would find late.

A live job's watermark is the greatest event time it has seen minus a delay. Over a stored log
in arrival order (``seq``), the watermark in force when a row arrives is the running maximum of
event time over all earlier rows, minus the delay. The running maximum is a global scan, done in
bounded chunks of ``seq`` by ``operators.scans.running_max_before``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.scans import range_chunk, running_max_before

MICROS = 1_000_000
# Rows of arrival order per chunk of the global watermark scan. The carry-in is computed in two
# levels, so small chunks keep tasks short without a large single-partition step.
AUDIT_CHUNK_ROWS = 1 << 14


def with_watermark_audit(df: DataFrame, delay_micros: int, seq_col: str = "seq",
                         epoch_col: str = "timestamp", advances: Column | None = None,
                         chunk_rows: int = AUDIT_CHUNK_ROWS, seen: int | None = None) -> DataFrame:
    """Add ``event_time`` and ``watermark`` (both timestamps; watermark null for rows with
    nothing before them). ``advances`` limits which rows move the watermark (punctuated
    watermarks); by default every row does. ``seen`` is the greatest such time (in epoch seconds)
    before the first row, for logs that continue an earlier one."""
    event_us = F.col(epoch_col) * F.lit(MICROS)
    mover = event_us if advances is None else F.when(advances, event_us)
    scanned = running_max_before(df, seq_col, range_chunk(seq_col, chunk_rows), mover,
                                 "_max_before_us")
    if seen is not None:
        scanned = scanned.withColumn("_max_before_us", F.greatest("_max_before_us", F.lit(seen * MICROS)))
    return (scanned
            .withColumn("event_time", F.timestamp_micros(event_us))
            .withColumn("watermark",
                        F.timestamp_micros(F.col("_max_before_us") - F.lit(delay_micros)))
            .drop("_max_before_us"))


def window_closed(window_end: Column, watermark: Column) -> Column:
    """True when a window ending at ``window_end`` was already closed under ``watermark``: its last
    instant, end - 1 ms, is at or before the watermark."""
    return F.coalesce(window_end - F.expr("INTERVAL 1 MILLISECOND") <= watermark, F.lit(False))


def behind(event_time: Column, watermark: Column) -> Column:
    """True when a row's event time is at or before the watermark in force at its arrival."""
    return F.coalesce(event_time <= watermark, F.lit(False))


def tumbling_end(event_time: Column, size_seconds: int) -> Column:
    """End of the epoch-aligned tumbling window of ``size_seconds`` holding ``event_time``."""
    secs = F.unix_micros(event_time)
    size = size_seconds * MICROS
    return F.timestamp_micros((F.floor(secs / F.lit(size)).cast("bigint") + 1) * F.lit(size))
