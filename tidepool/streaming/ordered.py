"""Scans in order of event time over a stream.

Readings wait in a log until the watermark, the greatest event time seen so far less a delay, has passed them.
Each micro-batch then takes those that it released, in order, and continues from a small table of what the
scan must remember of every sensor. A reading is scanned once, whatever the length of the history, and a
resumed run reads only what is new.

Files of the log hold ranges of event time, so each release reads only its own part. Readings that arrive
after their time was released can't be put in order any more; they go to the folder ``late``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.streaming.runner import read_batches, run_until_done, write_batch

READING_SCHEMA = "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE"
# Readings may arrive up to six hours behind others.
DELAY_SECONDS = 7 * 3600

# Takes readings in any order, what earlier ones left, and the event times between which the readings lie.
# Either limit is None where there is none. Returns the output and what to remember.
Step = Callable[[DataFrame, DataFrame, int | None, int | None], tuple[DataFrame, DataFrame]]


def scan_in_order(spark: SparkSession, readings: DataFrame, step: Step, memory_schema: str, output_schema: str,
                  root: str, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Process what has arrived on ``readings``; the same folder ``root`` resumes a stopped run.

    Output is added to ``root``/output while the stream runs. The result also has what the readings that still
    wait would give if the input ended here.
    """
    def progress(batch_id: int) -> tuple[int | None, int | None]:
        if batch_id < 0:
            return None, None
        return spark.read.schema("latest BIGINT, released BIGINT").parquet(f"{root}/progress/batch={batch_id}").first()

    def memory(batch_id: int) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], memory_schema)
        return spark.read.schema(memory_schema).parquet(f"{root}/memory/batch={batch_id}")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        latest, before = progress(batch_id - 1)
        rows = batch.where(F.col("temperature").isNotNull()).select("seq", "id", "timestamp", "temperature")
        write_batch(rows.repartitionByRange("timestamp"), f"{root}/log", batch_id)
        # A replayed micro-batch does not see what later ones have added.
        log = read_batches(spark, f"{root}/log", READING_SCHEMA).where(F.col("batch").cast("long") <= batch_id)
        arrived = log.where(F.col("batch").cast("long") == batch_id).drop("batch")
        newest = arrived.agg(F.max("timestamp")).first()[0]
        latest = max((t for t in (latest, newest) if t is not None), default=None)
        upto = None if latest is None else latest - delay_seconds
        released = log.where(F.col("timestamp") <= upto).drop("batch")
        if before is not None:
            released = released.where(F.col("timestamp") > before)
            write_batch(arrived.where(F.col("timestamp") <= before), f"{root}/late", batch_id)
        output, remembered = step(released, memory(batch_id - 1), before, upto)
        write_batch(output, f"{root}/output", batch_id)
        write_batch(remembered, f"{root}/memory", batch_id)
        times = [F.lit(latest).cast("long").alias("latest"), F.lit(upto).cast("long").alias("released")]
        write_batch(spark.range(1).select(*times), f"{root}/progress", batch_id)

    run_until_done(readings.writeStream.foreachBatch(deliver), f"{root}/checkpoint")
    last = read_batches(spark, f"{root}/progress", "latest BIGINT").agg(F.max(F.col("batch").cast("long"))).first()[0]
    upto = progress(last)[1]
    waiting = read_batches(spark, f"{root}/log", READING_SCHEMA).drop("batch")
    if upto is not None:
        waiting = waiting.where(F.col("timestamp") > upto)
    output = read_batches(spark, f"{root}/output", output_schema).drop("batch")
    return output.unionByName(step(waiting, memory(last), upto, None)[0].select(*output.columns))
