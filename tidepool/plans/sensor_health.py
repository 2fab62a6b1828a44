"""How well sensors report: silences, faulty values, and one temperature a minute in place of irregular ones.

Every job first reduces the readings to one row per sensor and short span of time. Spark does that in part
before the shuffle, so a sensor that sends a third of all readings costs no more than its share of the spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.plans.common import readings

# Bins of temperature in which the middle readings are looked for.
BINS_PER_DEGREE = 10


def sensor_silence_job(spark: SparkSession, data_dir: str, limit_seconds: int = 600) -> DataFrame:
    """Times without a reading of a sensor for more than ``limit_seconds``, and when it came back.

    Readings in one span of that length are no silence apart, so the first and last of each span suffice. A
    sensor that has not come back by the end of the log has no ``resumed_at``.
    """
    log = readings(spark, data_dir, with_nulls=True)
    spans = (log.groupBy("id", F.floor(F.col("timestamp") / limit_seconds).alias("span"))
             .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    resumed = F.lead("first").over(Window.partitionBy("id").orderBy("span"))
    log_end = log.agg(F.max("timestamp")).scalar()
    return (spans.withColumn("resumed", resumed)
            .withColumn("silent_seconds", F.coalesce("resumed", log_end) - F.col("last"))
            .where(F.col("silent_seconds") > limit_seconds)
            .select("id", F.timestamp_seconds("last").alias("last_seen"),
                    F.timestamp_seconds("resumed").alias("resumed_at"), "silent_seconds"))


def sensor_series_job(spark: SparkSession, data_dir: str, bridge_minutes: int = 9) -> DataFrame:
    """One temperature per sensor and minute: the last one read in it or in the ``bridge_minutes`` before it.

    ``readings`` counts those in the minute itself, so 0 marks a bridged minute.
    """
    minutes = (readings(spark, data_dir).groupBy("id", F.floor(F.col("timestamp") / 60).alias("minute"))
               .agg(F.max_by("temperature", F.struct("timestamp", "seq")).alias("temperature"),
                    F.count("*").alias("n")))
    following = F.lead("minute").over(Window.partitionBy("id").orderBy("minute"))
    last = F.least(F.col("minute") + bridge_minutes, following - 1)
    return (minutes.withColumn("last", last)
            .select("id", "minute", "temperature", "n", F.explode(F.sequence("minute", "last")).alias("covered"))
            .select("id", F.timestamp_seconds(F.col("covered") * 60).alias("minute_start"), "temperature",
                    F.when(F.col("covered") == F.col("minute"), F.col("n")).otherwise(0).alias("readings")))


def _bin(value: Column) -> Column:
    # Values far outside any sensor's range share the outermost bins.
    return F.floor(F.greatest(F.least(value, F.lit(1e9)), F.lit(-1e9)) * BINS_PER_DEGREE)


def sensor_outlier_job(spark: SparkSession, data_dir: str, distance: float = 10.0,
                       least_readings: int = 3) -> DataFrame:
    """Readings more than ``distance`` degrees from their sensor's exact median of the same UTC hour.

    Hours with fewer than ``least_readings`` are not judged. Temperatures are counted in narrow bins, and only
    the bins that hold an hour's middle readings are put in order. Readings are then looked up by bin as well,
    and only in bins that hold an outlier, so no task gets all readings of a busy sensor.
    """
    hour, group = F.floor(F.col("timestamp") / 3600), ["id", "hour"]
    finite = (readings(spark, data_dir).where(F.abs("temperature") < float("inf"))
              .select("seq", "id", "timestamp", "temperature", hour.alias("hour"), _bin(F.col("temperature")).alias("bin")))
    by_bin = Window.partitionBy(*group).orderBy("bin")
    bins = (finite.groupBy(*group, "bin")
            .agg(F.count("*").alias("n"), F.min("temperature").alias("low"), F.max("temperature").alias("high"))
            .withColumn("before", F.sum("n").over(by_bin) - F.col("n"))
            .withColumn("total", F.sum("n").over(Window.partitionBy(*group)))
            .where(F.col("total") >= least_readings))
    # Places of the two middle readings, which are the same one if their number is odd.
    middle = bins.select(*group, "bin", "before", F.expr("(total + 1) div 2").alias("left"),
                         F.expr("total div 2 + 1").alias("right")).where(
        (F.col("before") < F.col("right")) & (F.col("before") + F.col("n") >= F.col("left")))
    values = finite.groupBy(*group, "bin", "temperature").agg(F.count("*").alias("times"))
    upto = F.col("before") + F.sum("times").over(Window.partitionBy(*group, "bin").orderBy("temperature"))
    found = values.join(middle, [*group, "bin"]).withColumn("upto", upto)
    reached = [F.min(F.when(F.col("upto") >= F.col(place), F.col("temperature"))) for place in ("left", "right")]
    medians = found.groupBy(*group).agg((reached[0] / 2 + reached[1] / 2).alias("median_temperature"))
    far = F.greatest(*[F.abs(F.col(end) - F.col("median_temperature")) for end in ("low", "high")]) > distance
    suspect = bins.join(medians, group).where(far).select(*group, "bin", "median_temperature")
    return (finite.join(suspect, [*group, "bin"])
            .where(F.abs(F.col("temperature") - F.col("median_temperature")) > distance)
            .select("seq", "id", F.timestamp_seconds("timestamp").alias("event_time"), "temperature",
                    "median_temperature"))


SENSOR_SILENCE_SQL = """
WITH r AS (SELECT DISTINCT id, timestamp FROM sensor_readings),
n AS (SELECT id, timestamp AS last, lead(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS resumed,
             coalesce(resumed, (SELECT max(timestamp) FROM r)) - last AS silent_seconds FROM r)
SELECT id, make_timestamp(last * 1000000) AS last_seen, make_timestamp(resumed * 1000000) AS resumed_at,
       silent_seconds FROM n WHERE silent_seconds > 600
"""

SENSOR_SERIES_SQL = """
WITH r AS (SELECT *, timestamp // 60 AS minute FROM sensor_readings WHERE temperature IS NOT NULL)
SELECT id, make_timestamp((minute + step) * 60000000) AS minute_start,
       arg_max(temperature, (timestamp, seq)) AS temperature, count(*) FILTER (step = 0) AS readings
FROM r, range(10) AS steps(step) GROUP BY id, minute + step
"""

SENSOR_OUTLIER_SQL = """
WITH r AS (SELECT *, timestamp // 3600 AS hour FROM sensor_readings WHERE isfinite(temperature)),
m AS (SELECT id, hour, median(temperature) AS median_temperature FROM r GROUP BY ALL HAVING count(*) >= 3)
SELECT seq, id, make_timestamp(timestamp * 1000000) AS event_time, temperature, median_temperature
FROM r JOIN m USING (id, hour) WHERE abs(temperature - median_temperature) > 10
"""
