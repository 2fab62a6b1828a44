"""Per-sensor ordered operators: rolling reduce and sum, jump alerts, row-frame averages and
the rising-temperature alert. All are built on the chunked scans of ``operators.scans`` so a hot
sensor is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import materialize, ship_package
from tidepool.operators.scans import (
    DEFAULT_CHUNK_ROWS, previous_values, range_chunk, running_totals)

# Decimal type for exact running sums of temperatures: order-independent, so chunking cannot
# change the result.
EXACT_SUM = "decimal(38,18)"


def time_chunk(readings: DataFrame, seconds: int | None, rows: int = DEFAULT_CHUNK_ROWS) -> Column:
    """Ranges of event time for scans in its order: ``seconds`` long, or as long as ``rows`` readings of
    all sensors together take on average, so that a task holds about that many even if one sensor sends
    them all. Times far from the others, such as wrong dates, don't count for the average."""
    if seconds is None:
        count, spread = readings.agg(F.count("*"), F.percentile_approx("timestamp", [0.05, 0.95])).first()
        spread = spread or [0, 0]
        seconds = max(1, int(rows * (spread[1] - spread[0] + 1) / (0.9 * count or 1)))
    return range_chunk("timestamp", seconds)


def with_rolling_fold(readings: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                      bump: float = 10.0, one_read: bool = False) -> DataFrame:
    """Add ``rolled_timestamp`` and ``rolled_temperature``: each sensor folded in arrival order
    with ``(acc.id, acc.timestamp + 1, new.temperature + bump)``.

    The n-th reading of a sensor folds to (first timestamp + n - 1, temperature + bump), except
    the first, which passes unchanged.
    """
    scanned = running_totals(readings, ["id"], ["seq"], range_chunk("seq", chunk_rows),
                             count_out="_n", firsts={"_first_ts": "timestamp"}, one_read=one_read)
    return (scanned
            .withColumn("rolled_timestamp", F.col("_first_ts") + F.col("_n") - 1)
            .withColumn("rolled_temperature",
                        F.when(F.col("_n") == 1, F.col("temperature"))
                         .otherwise(F.col("temperature") + bump))
            .drop("_n", "_first_ts"))


def rolling_reduce(readings: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                   bump: float = 10.0) -> DataFrame:
    """The rolling fold as rows (seq, id, timestamp, temperature); see ``with_rolling_fold``."""
    return with_rolling_fold(readings, chunk_rows, bump).select(
        "seq", "id", F.col("rolled_timestamp").alias("timestamp"),
        F.col("rolled_temperature").alias("temperature"))


def rolling_sum(readings: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Running temperature sum per sensor in arrival order, one value per reading."""
    scanned = running_totals(readings, ["id"], ["seq"], range_chunk("seq", chunk_rows),
                             sums={"_sum": F.col("temperature").cast(EXACT_SUM)})
    return scanned.select("seq", "id", F.col("_sum").cast("double").alias("running_sum"))


def jump_alerts(readings: DataFrame, threshold: float = 10.0, zero_seed: bool = True,
                chunk_rows: int = DEFAULT_CHUNK_ROWS, only: Column | None = None) -> DataFrame:
    """Alert when a reading differs from the sensor's previous one by more than ``threshold``.

    Readings are taken in arrival (``seq``) order. With ``zero_seed`` the first reading of a
    sensor is compared with 0.0; otherwise it only sets the previous value. ``only`` limits which
    readings can raise an alert.
    """
    scanned = previous_values(readings, ["id"], ["seq"], range_chunk("seq", chunk_rows),
                              "temperature", k=1, prefix="_prev")
    if only is not None:
        scanned = scanned.where(only)
    prev = F.col("_prev1")
    if zero_seed:
        prev = F.coalesce(prev, F.lit(0.0))
    return (scanned.select("seq", "id", prev.alias("prev_temperature"), "temperature")
            .where(F.abs(F.col("temperature") - F.col("prev_temperature")) > threshold))


def over_rows_count_avg(readings: DataFrame, preceding: int = 2,
                        chunk_seconds: int | None = None) -> DataFrame:
    """Count and mean temperature over each reading and its sensor's ``preceding`` previous
    readings in event-time order (ties by seq)."""
    scanned = previous_values(readings, ["id"], ["timestamp", "seq"],
                              time_chunk(readings, chunk_seconds), "temperature",
                              k=preceding, prefix="_p")
    frame = [F.col(f"_p{j}") for j in range(preceding, 0, -1)] + [F.col("temperature")]
    cnt = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in frame), F.lit(0))
    total = frame[0]
    total = F.coalesce(total, F.lit(0.0))
    for c in frame[1:]:
        total = total + F.coalesce(c, F.lit(0.0))
    return scanned.select(
        "seq", "id", F.timestamp_seconds("timestamp").alias("ts"),
        cnt.cast("bigint").alias("cnt"), (total / cnt).alias("avg_temperature"))


# The alert text appended to the sensor id: "temperature keeps rising".
RISING_MESSAGE = "温度连续上升"

_FIRST, _RISE, _EQUAL, _FALL = 0, 1, 2, 3


def rising_deadlines(ts: np.ndarray, direction: np.ndarray, horizon: int,
                     pending: int | None = None, complete: bool = True
                     ) -> tuple[list[int], int | None]:
    """Deadlines that fire in a stretch of one run of readings (a run holds no fall except
    possibly its last row). Rows are sorted by (timestamp, seq); ``direction`` codes each against
    its predecessor; ``pending`` is a deadline carried in from the run's earlier rows.

    A pending deadline fires at the first later row whose time is strictly after it (a fall row
    included, which then clears the state); a rise with nothing pending sets time + horizon. When
    the stretch ends the run (``complete``) without a closing fall, a pending deadline fires (end
    of input); otherwise it is returned to carry into the run's next stretch.
    Returns (fired deadlines, deadline still pending).
    """
    n = len(ts)
    closed_by_fall = n > 0 and direction[-1] == _FALL
    rises = np.flatnonzero(direction == _RISE)
    fired: list[int] = []

    def unfired(deadline: int) -> tuple[list[int], int | None]:
        # No row of the stretch is after the deadline.
        if closed_by_fall:
            return fired, None
        if complete:
            return fired + [deadline], None
        return fired, deadline

    start = 0
    if pending is not None:
        e = int(np.searchsorted(ts, pending, side="right"))
        if e >= n:
            return unfired(pending)
        fired.append(int(pending))
        if direction[e] == _FALL:
            return fired, None
        start = e
    k = int(np.searchsorted(rises, start, side="left"))
    if k >= len(rises):
        return fired, None
    i = int(rises[k])
    while True:
        deadline = int(ts[i]) + horizon
        e = int(np.searchsorted(ts, deadline, side="right"))
        if e >= n:
            return unfired(deadline)
        fired.append(deadline)
        if direction[e] == _FALL:
            return fired, None
        if direction[e] == _RISE:
            i = e
            continue
        k = int(np.searchsorted(rises, e, side="right"))
        if k >= len(rises):
            return fired, None
        i = int(rises[k])


def rising_alerts(readings: DataFrame, horizon: int = 1,
                  chunk_seconds: int | None = None,
                  message: str = RISING_MESSAGE) -> DataFrame:
    """Alert when a sensor's temperature keeps rising for ``horizon`` seconds without a fall.

    Per sensor in (timestamp, seq) order, with a pending deadline: a pending deadline strictly
    before a reading's time fires; then a rise with nothing pending sets time + horizon, a fall
    clears the deadline and an equal value does nothing; the first reading only sets the previous
    value; at the end of input a pending deadline fires.
    """
    return (rising_deadlines_per_sensor(readings, horizon, chunk_seconds)
            .select("id", "deadline", F.concat("id", F.lit(message)).alias("message")))


def rising_deadlines_per_sensor(readings: DataFrame, horizon: int = 1,
                                chunk_seconds: int | None = None) -> DataFrame:
    """Deadlines of the rising alert: ``id``, ``deadline`` and ``pending``, true for one that no
    later reading has made fire or cleared.

    A column ``deadline`` of the readings, if there is one, holds what was pending after a sensor's
    last reading before them, on a row that repeats this reading.

    Falls reset the state, so each sensor's readings are cut into runs that end at a fall. The
    runs are independent: they are hash-partitioned by (sensor, run), sorted within partitions
    and evaluated many runs per Arrow batch, so a busy sensor's runs spread over all tasks.
    """
    if "deadline" not in readings.columns:
        readings = readings.withColumn("deadline", F.lit(None).cast("bigint"))
    order = ["timestamp", "seq"]
    chunk = time_chunk(readings, chunk_seconds)
    with_prev = previous_values(readings, ["id"], order, chunk, "temperature", k=1,
                                prefix="_prev")
    direction = (F.when(F.col("_prev1").isNull(), F.lit(_FIRST))
                 .when(F.col("temperature") > F.col("_prev1"), F.lit(_RISE))
                 .when(F.col("temperature") < F.col("_prev1"), F.lit(_FALL))
                 .otherwise(F.lit(_EQUAL)))
    coded = materialize(with_prev.select("id", "timestamp", "seq", "deadline", direction.alias("direction")))
    falls = running_totals(coded, ["id"], order, chunk,
                           sums={"_falls": (F.col("direction") == _FALL).cast("bigint")})
    # A fall closes the run it ends; the next row opens a new one.
    runs = falls.withColumn(
        "run", F.col("_falls") - (F.col("direction") == _FALL).cast("bigint"))

    def fire(batches):
        # Rows arrive sorted by (id, run, timestamp, seq); a run may continue in the next batch,
        # so only its pending deadline is carried over, never its rows.
        carried_key, carried = None, None
        for pdf in batches:
            out, carried_key, carried = _fire_runs(pdf, horizon, carried_key, carried)
            if len(out):
                yield out
        if carried is not None:
            yield _deadlines([(carried_key[0], carried, True)])

    ship_package(readings.sparkSession)
    return (runs.select("id", "run", "timestamp", "seq", "direction", "deadline")
            .repartition("id", "run")
            .sortWithinPartitions("id", "run", "timestamp", "seq")
            .mapInPandas(fire, "id string, deadline bigint, pending boolean"))


def _deadlines(rows: list[tuple[str, int, bool]]) -> pd.DataFrame:
    ids, deadlines, pending = zip(*rows) if rows else ((), (), ())
    return pd.DataFrame({
        "id": pd.Series(ids, dtype=object), "deadline": pd.Series(deadlines, dtype="int64"),
        "pending": pd.Series(pending, dtype=bool)})


def _fire_runs(pdf: pd.DataFrame, horizon: int, carried_key, carried):
    """Deadlines of the runs in one batch (rows sorted by id, run, timestamp, seq), given the
    deadline pending at the end of the previous batch for run ``carried_key``. The batch's
    last run may continue in the next batch; its pending deadline is returned to carry."""
    found = []
    if len(pdf) == 0:
        return _deadlines(found), carried_key, carried
    ts = pdf["timestamp"].to_numpy()
    direction = pdf["direction"].to_numpy()
    sensor = pdf["id"].to_numpy()
    run = pdf["run"].to_numpy()
    given = pdf["deadline"].to_numpy(dtype="float64", na_value=np.nan)
    starts = np.flatnonzero(np.r_[True, (sensor[1:] != sensor[:-1]) | (run[1:] != run[:-1])])
    ends = np.r_[starts[1:], len(pdf)]
    for a, b in zip(starts, ends):
        key = (sensor[a], run[a])
        pending = None if np.isnan(given[a]) else int(given[a])
        if carried_key is not None and key == carried_key:
            pending = carried
        elif carried is not None:
            # The carried run ended with the previous batch.
            found.append((carried_key[0], carried, True))
        fired, carried = rising_deadlines(ts[a:b], direction[a:b], horizon, pending, complete=False)
        carried_key = key
        found += [(sensor[a], d, False) for d in fired]
    return _deadlines(found), carried_key, carried
