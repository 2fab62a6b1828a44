"""Event-time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(epoch: Column, unit: str = "seconds") -> Column:
    """Turn an epoch number into a TIMESTAMP event-time attribute (UTC)."""
    if unit == "seconds":
        return F.timestamp_seconds(epoch)
    if unit == "millis":
        return F.timestamp_millis(epoch)
    if unit == "micros":
        return F.timestamp_micros(epoch)
    raise ValueError(f"unknown epoch unit {unit!r}")


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp (floor)."""
    return F.unix_seconds(ts)
