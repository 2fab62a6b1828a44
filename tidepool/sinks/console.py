"""Console output with an optional label."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(df: DataFrame, label: str | None) -> DataFrame:
    """Prefix rows with a label column, as a labelled print distinguishes several outputs."""
    return df if label is None else df.select(F.lit(label).alias("label"), "*")


def print_table(df: DataFrame, label: str | None = None) -> None:
    """Print every row, as a line of JSON, where it is computed.

    Each executor prints its own rows to its log, so a table of any size passes through no single machine."""
    def show(rows: Iterable) -> None:
        for row in rows:
            print(row[0])

    every = labelled(df, label)
    every.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).foreachPartition(show)
