"""Ordered scans per key that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task, so a
sensor with a third of the rows would be sorted and scanned by a single core. These scans cut
each key's order into *chunks* (ranges of an ordering column, such as ``seq div 1048576``),
compute the scan inside each (key, chunk) window, and add a carry-in from the preceding chunks:

1. the rows are shuffled once, by (key, chunk), and scanned locally;
2. the local result is folded to one summary row per (key, chunk), with no further shuffle;
3. a window over the summaries (one row per chunk, so small) computes each chunk's carry-in;
4. the carry is joined back on (key, chunk); Spark broadcasts it when its measured size allows.

The chunk expression must be non-decreasing in the order (a range of the leading order column).
A chunk holds at most as many rows as its range of ``seq`` values, so every task is bounded.
Null keys form one group, as in a window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1 << 18
_CHUNK = "_scan_chunk"


def _join_carry(local: DataFrame, carry: DataFrame, part: Sequence[str]) -> DataFrame:
    """Left-join the carry table on (keys, chunk) with null-safe equality. Null-safe keys group
    nulls the way the window does and keep Spark from inferring not-null filters, which would
    make the two branches over ``local`` differ and stop them sharing one shuffle."""
    renamed = carry.select(*[F.col(c).alias(f"_c_{c}") for c in part],
                           *[c for c in carry.columns if c not in part])
    cond = [local[c].eqNullSafe(renamed[f"_c_{c}"]) for c in part]
    return local.join(renamed, cond, "left").drop(*[f"_c_{c}" for c in part])


def range_chunk(col: str, width: int) -> Column:
    """Chunk id of an integer ordering column: consecutive ranges of ``width`` values."""
    return F.expr(f"`{col}` div {int(width)}")


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                    value: str, k: int = 1, prefix: str = "prev") -> DataFrame:
    """Add ``{prefix}1 .. {prefix}k``: the key's k preceding ``value``s in ``order`` (null when
    fewer exist). ``value`` must be non-null on every row."""
    part = [*keys, _CHUNK]
    d = df.withColumn(_CHUNK, chunk)
    asc = Window.partitionBy(*part).orderBy(*order)
    local = d.withColumn("_rn", F.row_number().over(asc))
    for j in range(1, k + 1):
        local = local.withColumn(f"_lag{j}", F.lag(value, j).over(asc))
    # The last k values of each chunk, nearest first.
    if k == 1:
        # A mergeable aggregate over the rows: partially aggregated per task before the shuffle.
        tails = d.groupBy(*part).agg(
            F.array(F.max_by(F.col(value), F.struct(*order))).alias("_tail"))
    else:
        # The last row's value and its k-1 lags, from the window's own output, so this branch
        # shares the window's shuffle of the rows (same columns, same partitioning).
        last = F.max_by(F.array(F.col(value), *[F.col(f"_lag{j}") for j in range(1, k)]), "_rn")
        tails = local.groupBy(*part).agg(F.filter(last, lambda x: x.isNotNull()).alias("_tail"))
    by_chunk = Window.partitionBy(*keys).orderBy(_CHUNK)
    empty = F.array().cast(tails.schema["_tail"].dataType)
    preceding = F.concat(*[F.coalesce(F.lag("_tail", j).over(by_chunk), empty)
                           for j in range(1, k + 1)])
    carry = tails.select(*part, F.slice(preceding, 1, k).alias("_carry"))
    joined = _join_carry(local, carry, part)
    for j in range(1, k + 1):
        joined = joined.withColumn(
            f"{prefix}{j}",
            F.when(F.col("_rn") > j, F.col(f"_lag{j}"))
             .otherwise(F.get(F.col("_carry"), F.lit(j) - F.col("_rn"))))
    return joined.drop(_CHUNK, "_rn", "_carry", *[f"_lag{j}" for j in range(1, k + 1)])


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                   count_out: str | None = None, sums: dict[str, Column] | None = None,
                   firsts: dict[str, str] | None = None, maxes: dict[str, Column] | None = None,
                   one_read: bool = False) -> DataFrame:
    """Add inclusive running aggregates per key in ``order``.

    ``count_out``: 1-based position of the row within its key.
    ``sums``: output name -> Column to add up (use an exact type, integer or decimal, so the
    result does not depend on how rows were grouped into chunks).
    ``firsts``: output name -> column whose value on the key's first row is wanted.
    ``one_read``: take the chunk totals from the shuffled rows instead of reading the input twice.
    ``maxes``: output name -> Column whose greatest value so far is wanted; nulls are ignored.
    """
    sums = sums or {}
    firsts = firsts or {}
    maxes = maxes or {}
    part = [*keys, _CHUNK]
    d = df.withColumn(_CHUNK, chunk)
    for name, expr in (sums | maxes).items():
        d = d.withColumn(f"_v_{name}", expr)
    asc = Window.partitionBy(*part).orderBy(*order)
    upto = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = d.withColumn("_rn", F.row_number().over(asc))
    for name in sums:
        local = local.withColumn(f"_ls_{name}", F.sum(f"_v_{name}").over(upto))
    for name in maxes:
        local = local.withColumn(f"_ls_{name}", F.max(f"_v_{name}").over(upto))
    # Chunk totals straight from the rows: mergeable aggregates that Spark partially
    # aggregates per task, so only one small row per (key, chunk) and task is shuffled.
    order_key = F.struct(*order)
    # Whole rows in the order of the window need what the scan needs, so that both share its shuffle.
    whole = [F.min_by(F.struct(*d.columns), "_rn").alias("_row")] if one_read else []
    summary = (local if one_read else d).groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"), *whole,
        *[F.sum(f"_v_{name}").alias(f"_s_{name}") for name in sums],
        *[F.max(f"_v_{name}").alias(f"_s_{name}") for name in maxes],
        *[F.min_by(col, order_key).alias(f"_f_{name}") for name, col in firsts.items()])
    if one_read:
        summary = summary.where(F.col("_row").isNotNull())
    by_chunk = Window.partitionBy(*keys).orderBy(_CHUNK)
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        *[F.sum(f"_s_{name}").over(before).alias(f"_sb_{name}") for name in sums],
        *[F.max(f"_s_{name}").over(before).alias(f"_sb_{name}") for name in maxes],
        *[F.first(f"_f_{name}").over(by_chunk).alias(f"_fb_{name}") for name in firsts])
    out = _join_carry(local, carry, part)
    drops = [_CHUNK, "_rn", "_n_before"]
    if count_out:
        out = out.withColumn(count_out, F.col("_n_before") + F.col("_rn"))
    for name in sums:
        out = out.withColumn(name, F.col(f"_ls_{name}") + F.coalesce(
            F.col(f"_sb_{name}"), F.lit(0).cast(d.schema[f"_v_{name}"].dataType)))
        drops += [f"_v_{name}", f"_ls_{name}", f"_sb_{name}"]
    for name in maxes:
        out = out.withColumn(name, F.greatest(f"_ls_{name}", f"_sb_{name}"))
        drops += [f"_v_{name}", f"_ls_{name}", f"_sb_{name}"]
    for name in firsts:
        out = out.withColumnRenamed(f"_fb_{name}", name)
    return out.drop(*drops)


def running_max_before(df: DataFrame, order: str, chunk: Column, value: Column,
                       out: str, fanout: int = 4096) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows earlier in ``order`` (exclusive), across
    the whole table. Nulls in ``value`` are ignored; the result is null when nothing precedes.

    The global order is cut into chunks of the ordering column; each chunk is scanned in its own
    task. The carry-in of a chunk is a prefix maximum over the chunk maxima, itself computed in
    two levels: within groups of ``fanout`` consecutive chunks (in parallel), plus a prefix over
    one row per group, so no task ever holds more than ``fanout`` chunk rows or group rows.
    """
    d = df.withColumn(_CHUNK, chunk).withColumn("_val", value)
    local = d.withColumn("_local", F.max("_val").over(
        Window.partitionBy(_CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)))
    before = Window.unboundedPreceding
    per_chunk = (d.groupBy(_CHUNK).agg(F.max("_val").alias("_cmax"))
                 .withColumn("_group", F.floor(F.col(_CHUNK) / F.lit(fanout)).cast("bigint")))
    within = per_chunk.withColumn("_inner", F.max("_cmax").over(
        Window.partitionBy("_group").orderBy(_CHUNK).rowsBetween(before, -1)))
    per_group = per_chunk.groupBy("_group").agg(F.max("_cmax").alias("_gmax"))
    group_carry = per_group.select("_group", F.max("_gmax").over(
        Window.orderBy("_group").rowsBetween(before, -1)).alias("_outer"))
    carry = (within.join(group_carry, "_group", "left")
             .select(_CHUNK, F.greatest("_inner", "_outer").alias("_carry")))
    return (_join_carry(local, carry, [_CHUNK])
            .withColumn(out, F.greatest("_local", "_carry"))
            .drop(_CHUNK, "_val", "_local", "_carry"))
