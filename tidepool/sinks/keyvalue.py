"""Key-value hash delivery: one hash whose fields hold each key's latest value as text."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.numbers import java_double_text
from tidepool.sinks.database import latest_per_key


def hash_fields(df: DataFrame, hash_key: str, field_col: str, value_col: str,
                arrival: str) -> DataFrame:
    """(hash_key, field, value) rows: the latest non-null value per field as JVM double text."""
    latest = latest_per_key(df.where(F.col(value_col).isNotNull()), field_col, [value_col],
                            arrival)
    return latest.select(F.lit(hash_key).alias("hash_key"), F.col(field_col).alias("field"),
                         java_double_text(F.col(value_col), signed_zero=True).alias("value"))


def set_partition(rows: Iterable, connect: Callable, pipeline_size: int = 1000) -> None:
    """HSET one partition's fields through a pipelined client (redis-py style API).
    Setting a field twice to the same value is harmless, so retries are safe."""
    client = connect()
    pipe = client.pipeline(transaction=False)
    pending = 0
    for row in rows:
        pipe.hset(row["hash_key"], row["field"], row["value"])
        pending += 1
        if pending >= pipeline_size:
            pipe.execute()
            pending = 0
    if pending:
        pipe.execute()


def write_hash(fields: DataFrame, connect: Callable) -> None:
    """Deliver (hash_key, field, value) rows; one client connection per partition."""
    fields.foreachPartition(lambda rows: set_partition(rows, connect))
