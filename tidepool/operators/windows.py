"""Event-time windows: tumbling statistics, sliding counts and gap sessions.

Windows are epoch-aligned and half-open, ``[start, end)``; windows without rows emit nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tumbling(readings: DataFrame, size: str, aggs: Sequence[Column], key: str = "id",
             time_col: str = "ts") -> DataFrame:
    """Aggregate per key and tumbling window; adds window_start and window_end.

    Works on batch and streaming frames alike (on a stream, put a watermark on ``time_col``).
    """
    grouped = readings.groupBy(key, F.window(time_col, size).alias("w")).agg(*aggs)
    return grouped.select(key, F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"),
                          *[c for c in grouped.columns if c not in (key, "w")])


# Windows that are counted in one row when keys are ranked afterwards.
STRETCH_WINDOWS = 12


def spread_by_key(panes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Panes dealt over all shuffle partitions by key, ahead of their fan-out to windows.

    Adaptive execution sizes tasks by the bytes they read, and would give each as many panes as fit. Their
    windows take far more memory, so the number of partitions is fixed here. A key's panes meet in one task,
    where its windows are summed without another shuffle.
    """
    partitions = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return panes.repartition(partitions, *keys)


def sliding_counts(events: DataFrame, keys: Sequence[str], epoch_col: str = "timestamp",
                   size_seconds: int = 3600, slide_seconds: int = 300,
                   weight: Column | None = None, together: Sequence[str] = ()) -> DataFrame:
    """Count rows per key in every sliding window of ``size_seconds`` starting every
    ``slide_seconds`` (epoch-aligned). Returns keys, window_end (timestamp) and cnt.

    Rows are first counted per *pane* (key, slide slot), which Spark pre-aggregates map-side
    before the shuffle, and only the pane counts are fanned out to the size/slide windows each
    pane belongs to. A hot key therefore costs one partial count per task, and the fan-out works
    on panes rather than events, in tasks of bounded size.

    To rank keys within some of them, name those in ``together``. The result then also has ``stretch``, which
    numbers runs of successive windows, and a ranking grouped by ``together``, ``stretch`` and window_end needs no
    further shuffle. Weights must not be null in this case.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    per_window = size_seconds // slide_seconds
    slot = F.floor(F.col(epoch_col) / F.lit(slide_seconds)).cast("bigint")
    amount = F.count(F.lit(1)) if weight is None else F.sum(weight)
    panes = events.groupBy(*keys, slot.alias("_slot")).agg(amount.alias("_n"))
    if together:
        return _counts_by_stretch(panes, keys, together, per_window, slide_seconds)
    fanned = spread_by_key(panes, keys).select(*keys, "_n", F.explode(F.sequence(F.lit(1), F.lit(per_window)))
                          .alias("_j"), "_slot")
    ends = (F.col("_slot") + F.col("_j")) * F.lit(slide_seconds)
    return (fanned.groupBy(*keys, ends.alias("_end")).agg(F.sum("_n").cast("bigint").alias("cnt"))
            .select(*keys, F.timestamp_seconds("_end").alias("window_end"), "cnt"))


def _counts_by_stretch(panes: DataFrame, keys: Sequence[str], together: Sequence[str], per_window: int,
                       slide_seconds: int) -> DataFrame:
    """Window counts from panes, with all keys of one stretch that agree in ``together`` in one task.

    A pane is sent once to each stretch that it counts in, rather than once for each window. A key has one row
    with a sum for each window of a stretch, which takes less memory than a row for each window.
    """
    def stretch(slots: int) -> Column:
        return F.floor((F.col("_slot") + slots) / F.lit(STRETCH_WINDOWS))

    # The outer form keeps events without a time.
    dealt = spread_by_key(panes.select("*", F.explode_outer(F.sequence(stretch(1), stretch(per_window)))
                                       .alias("stretch")), [*together, "stretch"])
    first = F.col("stretch") * STRETCH_WINDOWS
    amounts = [F.when((first + i - F.col("_slot")).between(1, per_window), F.col("_n"))
               for i in range(STRETCH_WINDOWS)]
    # Their windows have no end and are one group.
    amounts[0] = amounts[0].when(F.col("_slot").isNull(), F.col("_n") * per_window)
    sums = [F.sum(amount).cast("bigint").alias(f"_{i}") for i, amount in enumerate(amounts)]
    counted = dealt.groupBy(*keys, "stretch").agg(*sums).select(
        *keys, "stretch", F.posexplode(F.array(*[f"_{i}" for i in range(STRETCH_WINDOWS)])).alias("_i", "cnt"))
    return counted.where(F.col("cnt").isNotNull()).select(
        *keys, "stretch", F.timestamp_seconds((first + F.col("_i")) * slide_seconds).alias("window_end"), "cnt")


def gap_sessions(events: DataFrame, keys: Sequence[str], gap_seconds: int,
                 aggs: dict[str, Column], epoch_col: str = "timestamp",
                 chunk_seconds: int = 60, earlier: DataFrame | None = None) -> DataFrame:
    """Sessions per key: a new session starts where the next event is more than ``gap_seconds``
    after the previous one (events exactly a gap apart share a session).

    Returns keys, session_start (first event time), session_end (last event time + gap) and the
    named aggregates, which must be sums of per-row values (counts are sums of 1).

    Two levels keep a busy key from landing in one task: sessions are first built per
    (key, time chunk) with Spark's ``session_window``, then pieces that touch across chunk
    boundaries are chained per key over the much smaller table of pieces. ``earlier`` holds sessions
    (a result of this function) that the events may continue.
    """
    ts = F.timestamp_seconds(F.col(epoch_col))
    gap = f"{int(gap_seconds)} seconds"
    chunk = F.floor(F.col(epoch_col) / F.lit(chunk_seconds)).cast("bigint")
    pieces = (events.withColumn("_ts", ts).withColumn("_chunk", chunk)
              .groupBy(*keys, "_chunk", F.session_window("_ts", gap).alias("_s"))
              .agg(*[expr.alias(name) for name, expr in aggs.items()])
              .select(*keys, F.col("_s.start").alias("_start"), F.col("_s.end").alias("_end"),
                      *aggs))
    if earlier is not None:
        pieces = pieces.unionByName(earlier.withColumnsRenamed({"session_start": "_start", "session_end": "_end"}))
    by_key = Window.partitionBy(*keys).orderBy("_start")
    opens = F.when(F.lag("_end").over(by_key) >= F.col("_start"), 0).otherwise(1)
    numbered = pieces.withColumn("_new", opens).withColumn(
        "_session", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(*keys, "_session")
            .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
                 *[F.sum(name).cast("bigint").alias(name) for name in aggs])
            .drop("_session"))
