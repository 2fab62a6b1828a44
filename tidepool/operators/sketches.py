"""Frequent items in bounded memory: mergeable Misra-Gries summaries.

Each task keeps at most ``k`` counters per group while its rows stream past in Arrow batches.
When a merge leaves more than k counters, the (k+1)-th largest count is subtracted from all
of them and non-positive ones are dropped; the total subtracted, ``dec``, bounds how far any
counter (or an absent item's count, which is at most ``dec``) falls short of the truth. Every
subtraction removes at least k+1 times its size from the stream's mass, so dec <= n / (k+1).

Summaries of all tasks are merged with a grouped sum. For an item, ``S`` is the sum of its
counters and ``D`` the sum of all tasks' ``dec``; then true <= S + D <= true + D, with
D <= N / (k+1) for the group's N rows. ``S + D`` is therefore an estimate that never falls
below the true count and exceeds it by at most N / (k+1).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import ship_package


def _prune(counts: pd.Series, k: int) -> tuple[pd.Series, int]:
    if len(counts) <= k:
        return counts, 0
    cut = int(counts.nlargest(k + 1).iloc[-1])
    kept = counts - cut
    return kept[kept > 0], cut


def misra_gries(df: DataFrame, item_col: str, k: int,
                group_cols: Sequence[str] = ()) -> DataFrame:
    """Per-task summaries: rows (groups, item, mg, dec, n). A row with a null item carries the
    task's total decrement ``dec`` and row count ``n`` for its group."""
    group_cols = list(group_cols)
    cols = [*group_cols, item_col]
    schema = T.StructType(
        [df.schema[c] for c in group_cols]
        + [T.StructField("item", df.schema[item_col].dataType, True),
           T.StructField("mg", T.LongType()), T.StructField("dec", T.LongType()),
           T.StructField("n", T.LongType())])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict = {}
        for batch in batches:
            batch = batch.dropna(subset=[item_col])
            if batch.empty:
                continue
            if group_cols:
                groups = batch.groupby(group_cols, sort=False)[item_col]
            else:
                groups = [((), batch[item_col])]
            for key, items in groups:
                key = key if isinstance(key, tuple) else (key,)
                counts, dec, n = state.get(key, (pd.Series(dtype="int64"), 0, 0))
                merged = counts.add(items.value_counts(), fill_value=0).astype("int64")
                merged, cut = _prune(merged, k)
                state[key] = (merged, dec + cut, n + len(items))
        frames = []
        for key, (counts, dec, n) in state.items():
            part = pd.DataFrame({"item": counts.index, "mg": counts.to_numpy(dtype="int64"),
                                 "dec": 0, "n": 0})
            total = pd.DataFrame({"item": [None], "mg": [0], "dec": [dec], "n": [n]})
            block = pd.concat([part, total], ignore_index=True)
            for name, value in zip(group_cols, key):
                block.insert(len(block.columns) - 4, name, value)
            frames.append(block[[*group_cols, "item", "mg", "dec", "n"]])
        if frames:
            yield pd.concat(frames, ignore_index=True)

    ship_package(df.sparkSession)
    return df.select(*cols).mapInPandas(summarise, schema)


def combine_summaries(summaries: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge summary rows (groups, item, mg, dec, n) into estimates per group and item:
    (groups, item, est, lower, N, D) with lower <= true <= est = lower + D.

    Summaries of disjoint parts of a group (tasks, or time panes of a window) may be mixed
    freely: the sums stay within D <= N / (k+1)."""
    group_cols = list(group_cols)
    key = group_cols or ["_all"]
    if not group_cols:
        summaries = summaries.withColumn("_all", F.lit(0))
    totals = (summaries.where(F.col("item").isNull()).groupBy(*key)
              .agg(F.sum("dec").alias("D"), F.sum("n").alias("N")))
    if not group_cols:
        # A global aggregate has exactly one row, so broadcasting it is always safe.
        totals = F.broadcast(totals)
    candidates = (summaries.where(F.col("item").isNotNull()).groupBy(*key, "item")
                  .agg(F.sum("mg").alias("lower")))
    out = (candidates.join(totals, key, "inner")
           .withColumn("est", F.col("lower") + F.col("D")))
    return out.drop("_all") if not group_cols else out


def frequent_items(df: DataFrame, item_col: str, k: int,
                   group_cols: Sequence[str] = ()) -> DataFrame:
    """Candidates with upper-bound estimates: (groups, item, est, lower, N, D) where
    lower <= true <= est = lower + D and D <= N / (k+1)."""
    return combine_summaries(misra_gries(df, item_col, k, group_cols), group_cols)
