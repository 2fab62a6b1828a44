"""Database delivery: keyed upserts where the last arrival wins, and bulk appends.

The upsert is computed by Spark first: the latest row per key in the batch (``max_by`` over an
arrival column, which Spark pre-aggregates per task, so a busy key costs one partial row per
task), merged with the table's prior contents. The merged rows are then delivered either to a
folder table that Spark versions per batch, or to a database through a DB-API connection with one
batched statement per partition. Re-running a batch writes the same rows again, so replays are
harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, value_cols: Sequence[str],
                   arrival: str | Column) -> DataFrame:
    """The latest row per key by ``arrival`` (greatest wins): key and value columns."""
    arrival_col = F.col(arrival) if isinstance(arrival, str) else arrival
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), arrival_col).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in value_cols])


def merge_upsert(prior: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Update rows whose key matches and insert new keys; unmatched prior rows stay unchanged."""
    kept = prior.join(updates.select(key), on=key, how="left_anti")
    return kept.unionByName(updates)


def upsert_statements(table: str, key: str, value_cols: Sequence[str],
                      dialect: str = "standard", marker: str = "?") -> list[str]:
    """Parameterised statements for a keyed upsert.

    ``mysql`` uses one ``INSERT ... ON DUPLICATE KEY UPDATE`` (the key must be unique);
    ``standard`` uses ``UPDATE`` and then ``INSERT`` of rows whose key is absent, in SQL that needs no
    ``SELECT`` without ``FROM``. ``marker`` is the driver's parameter marker, such as ``%s``.
    """
    cols = [key, *value_cols]
    marks = ", ".join([marker] * len(cols))
    if dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in value_cols)
        return [f"INSERT INTO {table} ({', '.join(cols)}) VALUES ({marks}) "
                f"ON DUPLICATE KEY UPDATE {updates}"]
    sets = ", ".join(f"{c} = {marker}" for c in value_cols)
    return [f"UPDATE {table} SET {sets} WHERE {key} = {marker}",
            f"INSERT INTO {table} ({', '.join(cols)}) SELECT {marks} "
            f"FROM (SELECT COUNT(*) AS n FROM {table} WHERE {key} = {marker}) found WHERE found.n = 0"]


def upsert_partition(rows: Iterable, connect: Callable, table: str, key: str,
                     value_cols: Sequence[str], dialect: str = "standard",
                     batch_size: int = 1000, marker: str = "?") -> None:
    """Deliver one partition of latest rows with batched statements on one connection."""
    statements = upsert_statements(table, key, value_cols, dialect, marker)
    conn = connect()
    try:
        cur = conn.cursor()
        batch = []

        def flush():
            if not batch:
                return
            if dialect == "mysql":
                cur.executemany(statements[0], [(r[key], *[r[c] for c in value_cols])
                                                for r in batch])
            else:
                cur.executemany(statements[0], [(*[r[c] for c in value_cols], r[key])
                                                for r in batch])
                cur.executemany(statements[1], [(r[key], *[r[c] for c in value_cols], r[key])
                                                for r in batch])
            conn.commit()
            batch.clear()

        for row in rows:
            batch.append(row.asDict() if hasattr(row, "asDict") else row)
            if len(batch) >= batch_size:
                flush()
        flush()
    finally:
        conn.close()


def upsert_to_database(latest: DataFrame, connect: Callable, table: str, key: str,
                       value_cols: Sequence[str], dialect: str = "standard", marker: str = "?") -> None:
    """Upsert the latest rows into a database table, one connection per partition.

    ``connect`` is a picklable zero-argument factory returning a DB-API connection whose driver marks
    parameters with ``marker``."""
    latest.foreachPartition(
        lambda rows: upsert_partition(rows, connect, table, key, value_cols, dialect, marker=marker))


def append_to_database(df: DataFrame, url: str, table: str, properties: dict | None = None,
                       batch_size: int = 10000) -> None:
    """Bulk append through Spark's JDBC writer (batched inserts per partition). A retried task
    can append its rows twice; a clean run appends each row once."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def append_to_folder(df: DataFrame, folder: str) -> None:
    """Bulk append to a folder table; Spark's commit protocol keeps retries from duplicating."""
    df.write.mode("append").parquet(folder)


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None,
               partition_column: str | None = None, bounds: tuple | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Rows of a database query, every column kept, read in parallel slices when a numeric
    partition column and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    # Spark slices tables and derived tables, but not queries.
    reader = reader.option("dbtable", f"({query}) AS q")
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", bounds[0]).option("upperBound", bounds[1])
                  .option("numPartitions", num_partitions or 8))
    return reader.load()
