"""Keyed state on streams: the rising alert with wall-clock timers."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.operators.keyed import RISING_MESSAGE
from tidepool.session import ship_package

WALL_CLOCK_ALERT_SCHEMA = "id STRING, fired_at TIMESTAMP, message STRING"


def next_timer(temps: np.ndarray, prev: float | None, deadline: int | None, now: int,
               timer_ms: int) -> int | None:
    """The deadline pending after readings that arrive together, given the one before them.

    A rise with nothing pending sets a deadline ``timer_ms`` from ``now`` and a fall clears it, so
    only what follows the last fall matters.
    """
    steps = np.diff(temps if prev is None else np.concatenate([[prev], temps]))
    falls = np.flatnonzero(steps < 0)
    if len(falls):
        deadline, steps = None, steps[falls[-1] + 1:]
    return now + timer_ms if deadline is None and (steps > 0).any() else deadline


def rising_alert_wall_clock(readings: DataFrame, timer_ms: int = 1000,
                            message: str = RISING_MESSAGE) -> DataFrame:
    """Rising alert on processing-time timers (the alert text means "temperature keeps rising").

    State per sensor: the previous temperature and the pending deadline. The deadline stays where
    the rise put it while more readings arrive, and fires with the first batch after it.
    """
    def step(key, chunks, state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        prev, deadline = state.get if state.exists else (None, None)
        fired = deadline is not None and deadline <= now
        if fired:
            deadline = None
        if not state.hasTimedOut:
            rows = pd.concat([c[["seq", "temperature"]] for c in chunks], ignore_index=True)
            temps = rows.sort_values("seq", kind="mergesort")["temperature"].to_numpy(dtype="float64")
            deadline = next_timer(temps, prev, deadline, now, timer_ms)
            prev = float(temps[-1])
        state.update((prev, deadline))
        if deadline is not None:
            state.setTimeoutDuration(max(1, deadline - now))
        at = [datetime.fromtimestamp(now / 1000, timezone.utc)] * fired
        yield pd.DataFrame({"id": pd.Series([key[0]] * fired, dtype=object),
                            "fired_at": pd.Series(at, dtype="datetime64[us, UTC]"),
                            "message": pd.Series([key[0] + message] * fired, dtype=object)})

    ship_package(readings.sparkSession)
    return readings.groupBy("id").applyInPandasWithState(
        step, WALL_CLOCK_ALERT_SCHEMA, "prev DOUBLE, deadline BIGINT", "append",
        GroupStateTimeout.ProcessingTimeTimeout)
