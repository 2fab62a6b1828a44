"""Database sources: query results with bound parameters, every column returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.sinks.database import read_query


def query_rows(spark: SparkSession, url: str, table: str, params: dict | None = None,
               properties: dict | None = None, partition_column: str | None = None,
               bounds: tuple | None = None, num_partitions: int | None = None) -> DataFrame:
    """Rows of ``table`` through JDBC, filtered by equality on the given parameters.

    The filters are applied to the DataFrame, so Spark pushes them into the database query as a
    WHERE clause with the values bound; with a numeric partition column and bounds the rows are
    read in parallel slices."""
    from pyspark.sql import functions as F
    df = read_query(spark, url, f"SELECT * FROM {table}", properties, partition_column, bounds,
                    num_partitions)
    for column, value in (params or {}).items():
        df = df.where(F.col(column) == F.lit(value))
    return df


def query_view(spark: SparkSession, view: str, params: dict | None = None) -> DataFrame:
    """The same query over a registered view, with parameters bound as named SQL arguments."""
    params = params or {}
    where = " AND ".join(f"`{c}` = :{c}" for c in params)
    sql = f"SELECT * FROM `{view}`" + (f" WHERE {where}" if where else "")
    return spark.sql(sql, args=params)
