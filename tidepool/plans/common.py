"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str, with_nulls: bool = False) -> DataFrame:
    """Sensor readings; by default readings without a temperature are left out."""
    df = read_table(spark, data_dir, "sensor_readings")
    return df if with_nulls else df.where(F.col("temperature").isNotNull())


def behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_behavior")


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour rows that are page views: behavior exactly 'pv' (case and spaces matter)."""
    return behavior(spark, data_dir).where(F.col("behavior") == "pv")


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")
