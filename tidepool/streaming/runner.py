"""Running streams, delivering micro-batches idempotently and closing windows at end of input.

Every sink here writes a micro-batch to its own ``batch=<id>`` folder with overwrite, so a
batch replayed after a failure replaces its earlier attempt instead of adding to it; together
with the query checkpoint this gives exactly-once results. Readers of such a folder see the
union of all batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tidepool import schemas


def stream_parquet(spark: SparkSession, path: str, schema: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files as they arrive in a folder; a single file is streamed as a folder
    holding just that file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not os.path.isdir(path):
        # The file source lists folders; a one-character class makes the path a glob that
        # matches exactly this file, under its folder as the base path.
        reader = reader.option("basePath", os.path.dirname(path))
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


# Session setting that bounds every stream job's micro-batches to this many new files.
MAX_FILES_SETTING = "spark.tidepool.stream.maxFilesPerTrigger"


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of a data folder with its declared schema. Without an explicit
    bound, micro-batches take at most ``spark.tidepool.stream.maxFilesPerTrigger`` new files
    when the session sets it."""
    if max_files_per_trigger is None:
        configured = spark.conf.get(MAX_FILES_SETTING, None)
        max_files_per_trigger = int(configured) if configured else None
    return stream_parquet(spark, f"{data_dir.rstrip('/')}/{name}.parquet", schemas.TABLES[name],
                          max_files_per_trigger)


def write_batch(df: DataFrame, folder: str, batch_id) -> None:
    """Write one micro-batch's rows to its own sub-folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All delivered micro-batches of a folder (the ``batch`` column is the batch id)."""
    return spark.read.schema(schema + ", batch STRING").parquet(folder)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None):
    """Start a query with its checkpoint: ``availableNow`` processes what has arrived and stops;
    otherwise it runs continuously on a processing-time trigger."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_done(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available, then stop (a bounded run of a continuous job)."""
    start(writer, checkpoint, available_now=True).awaitTermination()
