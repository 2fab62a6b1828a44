"""One feed of alerts from the raw sensor topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.parsing import accepted_rows, rejected_rows, tag_sensor_messages
from tidepool.session import new_work_dir
from tidepool.streaming.jobs import LAST_READING_SCHEMA, jump_alerts_with_carry, state_before
from tidepool.streaming.runner import read_batches, run_until_done, stream_table, write_batch

MESSAGE = ["id", "timestamp", "temperature"]
SEEN_SCHEMA = "id STRING, timestamp BIGINT, temperature DOUBLE, slot BIGINT, batch BIGINT"
ALERT_SCHEMA = "msg_offset BIGINT, alert STRING, id STRING, temperature DOUBLE, prev_temperature DOUBLE"

# Messages seen are filed by the hour of their event time, in this many folders taken in turn.
SEEN_SLOTS = 512


def _unseen(spark: SparkSession, messages: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The first delivery of every message that no earlier batch had.

    Repeats share their event time, so only the folders of the hours in this batch are read.
    """
    slot = F.pmod(F.floor(F.col("timestamp") / 3600), F.lit(SEEN_SLOTS))
    first = F.min(F.struct("msg_offset", F.col("temperature").alias("as_delivered"))).alias("first")
    once = messages.groupBy(*MESSAGE).agg(first).withColumn("slot", slot)
    if batch_id > 0:
        slots = [row.slot for row in messages.select(slot.alias("slot")).distinct().collect()]
        earlier = (spark.read.schema(SEEN_SCHEMA).parquet(seen)
                   .where(F.col("slot").isin(slots) & (F.col("batch") < batch_id)))
        once = once.join(earlier.select(*MESSAGE), MESSAGE, "left_anti")
    return once.select("first.msg_offset", "id", "timestamp", F.col("first.as_delivered").alias("temperature"), "slot")


def sensor_alerts_job(spark: SparkSession, data_dir: str, freezing: float = 32.0, jump: float = 10.0,
                      root: str | None = None) -> DataFrame:
    """Freezing and jump alerts from the sensor topic, where repeated messages raise none.

    A reading below ``freezing`` degrees raises one alert, and one that differs from its sensor's previous
    reading by more than ``jump`` another. Messages that do not parse go to ``root``/quarantine. Naming the
    ``root`` of an earlier run resumes it; a batch that runs again replaces what it had written.
    """
    root = root or new_work_dir(spark, "sensor-alerts")
    out, seen, last = f"{root}/out", f"{root}/seen", f"{root}/last"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(rejected_rows(batch, "msg_offset"), f"{root}/quarantine", batch_id)
        fresh = _unseen(spark, accepted_rows(batch), seen, batch_id).persist()
        fresh.select(*MESSAGE, "slot").repartition("slot", "id").write.mode("overwrite").partitionBy(
            "slot").parquet(f"{seen}/batch={batch_id}")
        jumps, newest = jump_alerts_with_carry(
            fresh.withColumnRenamed("msg_offset", "seq"),
            state_before(spark, last, batch_id, LAST_READING_SCHEMA), threshold=jump, zero_seed=False)
        cold = fresh.where(F.col("temperature") < freezing).select(
            "msg_offset", F.lit("freezing").alias("alert"), "id", "temperature",
            F.lit(None).cast("double").alias("prev_temperature"))
        write_batch(cold.unionByName(jumps.select(
            F.col("seq").alias("msg_offset"), F.lit("jump").alias("alert"), "id", "temperature",
            "prev_temperature")), out, batch_id)
        newest.write.mode("overwrite").parquet(f"{last}/v={batch_id}")
        fresh.unpersist()
        batch.unpersist()

    tagged = tag_sensor_messages(stream_table(spark, data_dir, "sensor_messages"))
    run_until_done(tagged.writeStream.foreachBatch(deliver), f"{root}/checkpoint")
    return read_batches(spark, out, ALERT_SCHEMA).drop("batch")
