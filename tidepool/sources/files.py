"""Text and CSV file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool import schemas


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` (a file, folder or glob), column ``value``."""
    return spark.read.text(path)


def stream_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of text files as they arrive in ``folder``: an unbounded line stream."""
    return spark.readStream.text(folder)


def read_csv_readings(spark: SparkSession, path: str, schema: str = schemas.READING_CSV,
                      streaming: bool = False) -> DataFrame:
    """Headerless reading CSV files with a declared schema; malformed lines fail the read."""
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)


def register_csv_table(spark: SparkSession, name: str, path: str,
                       schema: str = schemas.READING_CSV) -> DataFrame:
    """Register CSV files with a declared schema as a named table for SQL."""
    table = read_csv_readings(spark, path, schema)
    table.createOrReplaceTempView(name)
    return table
