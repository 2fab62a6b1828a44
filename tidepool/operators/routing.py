"""Projection, threshold routing, side outputs and stream merging for sensor readings.

Each router tags rows instead of building separate streams, so one read of the input feeds every
route: a consumer filters by tag, or writes the tagged frame once partitioned by route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_table(readings: DataFrame, renames: dict[str, str] | None = None,
             columns: list[str] | None = None) -> DataFrame:
    """Pick, order and rename fields, turning a reading stream into a table."""
    renames = renames or {}
    columns = columns or list(renames) or readings.columns
    return readings.select([F.col(c).alias(renames.get(c, c)) for c in columns])


def split_tags(readings: DataFrame, threshold: float = 30.0, temp_col: str = "temperature",
               high: str = "high", low: str = "low") -> DataFrame:
    """Add ``tags``: [high] when temperature > threshold, else [low] (threshold itself is low)."""
    tag = F.when(F.col(temp_col) > threshold, F.lit(high)).otherwise(F.lit(low))
    return readings.withColumn("tags", F.array(tag))


def select_tags(tagged: DataFrame, *wanted: str) -> DataFrame:
    """Rows carrying any of the wanted tags; one scan however many tags are asked for."""
    return tagged.where(F.arrays_overlap(F.col("tags"), F.array(*[F.lit(t) for t in wanted])))


def connect_routes(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Merge both routes into one stream: warnings keep their temperature, healthy rows drop it."""
    high = F.col("temperature") > threshold
    return readings.select(
        "seq", "id",
        F.when(high, F.col("temperature")).alias("temperature"),
        F.when(high, F.lit("warning")).otherwise(F.lit("healthy")).alias("status"))


def freezing_side_output(readings: DataFrame, limit: float = 32.0,
                         prefix: str = "freezing alert for ") -> DataFrame:
    """Tag each reading 'side' (with an alert message) below ``limit``, else 'main'."""
    cold = F.col("temperature") < limit
    return readings.select(
        F.when(cold, F.lit("side")).otherwise(F.lit("main")).alias("output"),
        "seq", "id", "timestamp", "temperature",
        F.when(cold, F.concat(F.lit(prefix), F.col("id"))).alias("message"))
