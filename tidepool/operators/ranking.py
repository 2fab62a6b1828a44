"""Top-N per group and the hot-items ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "row_num") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered 1..n in ``rank_col``.

    Spark plans the ``row_number() <= n`` filter as a partial group limit before the shuffle, so
    at most n rows per group and task cross the network.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
            .where(F.col(rank_col) <= n))


def rank_hot_items(counts: DataFrame, n: int = 5, group_cols: Sequence[str] = ("window_end",),
                   count_col: str = "cnt", item_col: str = "item_id") -> DataFrame:
    """Per window, rank items by count descending, ties by item ascending, and keep the top n."""
    return top_n_per_group(counts, list(group_cols),
                           [F.col(count_col).desc(), F.col(item_col).asc()], n)
