"""What shoppers do: hourly traffic of the shop, the page views behind each purchase, carts left without a
purchase, and which items are viewed one after the other.

A page view is a behaviour row whose ``behavior`` is exactly 'pv', a purchase one with exactly 'buy'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.keyed import time_chunk
from tidepool.operators.ranking import top_n_per_group
from tidepool.operators.scans import previous_values, range_chunk, running_totals
from tidepool.plans.common import behavior, page_views

# Seconds of one user's events with one item that a task holds at most.
CHUNK_SECONDS = 3600

# Page views that a task orders at most, even if one user made them all.
VIEWS_PER_TASK = 1 << 22


def shop_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, visitors, purchases and buyers of every UTC hour.

    Events are first counted per hour and user, so that a busy hour is spread over many tasks and each user
    is counted once.
    """
    views, purchases = F.count_if(F.col("behavior") == "pv"), F.count_if(F.col("behavior") == "buy")
    users = (behavior(spark, data_dir).where(F.col("behavior").isin("pv", "buy"))
             .groupBy(F.floor(F.col("timestamp") / 3600).alias("hour"), "user_id")
             .agg(views.alias("views"), purchases.alias("purchases")))
    return (users.groupBy("hour")
            .agg(F.sum("views").alias("views"), F.count_if(F.col("views") > 0).alias("visitors"),
                 F.sum("purchases").alias("purchases"), F.count_if(F.col("purchases") > 0).alias("buyers"))
            .select(F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"),
                    F.timestamp_seconds((F.col("hour") + 1) * 3600).alias("window_end"),
                    "views", "visitors", "purchases", "buyers"))


def view_to_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every purchase, how often its buyer had viewed the item before, and when last.

    Views and purchases of a user and item are put in one order and scanned together, so views are never
    multiplied by purchases. Views in the purchase's own second count.
    """
    events = behavior(spark, data_dir).where(F.col("behavior").isin("pv", "buy")).select(
        "seq", "user_id", "item_id", "timestamp", (F.col("behavior") == "buy").alias("bought"))
    # Only what some user bought matters, and many views in one second are one row.
    pair = ["user_id", "item_id"]
    purchases = events.where("bought").withColumn("n", F.lit(0).cast("bigint"))
    views = (events.where("not bought").join(purchases.select(*pair).distinct(), pair, "left_semi")
             .groupBy(*pair, "timestamp").agg(F.min("seq").alias("seq"), F.count("*").alias("n"))
             .withColumn("bought", F.lit(False)))
    scanned = running_totals(
        purchases.unionByName(views), pair, ["timestamp", "bought", "seq"], range_chunk("timestamp", CHUNK_SECONDS),
        sums={"views_before": F.col("n")}, maxes={"last_view": F.when(~F.col("bought"), F.col("timestamp"))})
    return scanned.where("bought").select(
        "seq", "user_id", "item_id", F.timestamp_seconds("timestamp").alias("purchase_time"), "views_before",
        F.timestamp_seconds("last_view").alias("last_view_time"))


def cart_abandonment_job(spark: SparkSession, data_dir: str, wait_seconds: int = 1800) -> DataFrame:
    """Items put in the cart and not bought by the same user within ``wait_seconds`` (30 minutes).

    Entries younger than that at the end of the log are left out, as they may still be bought. Time is cut
    into slots as long as the wait. A purchase that settles an entry is then either the last one of the entry's
    own slot or the first one of the next, so each entry meets one row, however often the item was bought.
    """
    events = behavior(spark, data_dir)
    slot = F.floor(F.col("timestamp") / wait_seconds)
    key = ["user_id", "item_id", "slot"]
    entries = (events.where("behavior = 'cart'").select("user_id", "item_id", "timestamp").distinct()
               .withColumn("slot", slot))
    bought = (events.where("behavior = 'buy'").groupBy("user_id", "item_id", slot.alias("slot"))
              .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")))
    nothing = F.lit(None).cast("bigint")
    purchases = (bought.select(*key, "last", nothing.alias("next"))
                 .unionByName(bought.select("user_id", "item_id", (F.col("slot") - 1).alias("slot"),
                                            nothing.alias("last"), F.col("first").alias("next")))
                 .groupBy(*key).agg(F.max("last").alias("last"), F.min("next").alias("next")))
    settled = (F.col("last") >= F.col("timestamp")) | (F.col("next") <= F.col("timestamp") + wait_seconds)
    log_end = events.agg(F.max("timestamp")).scalar()
    return (entries.where(F.col("timestamp") + wait_seconds <= log_end)
            .join(purchases, key, "left").where(~F.coalesce(settled, F.lit(False)))
            .select("user_id", "item_id", F.timestamp_seconds("timestamp").alias("cart_time")))


def next_items_job(spark: SparkSession, data_dir: str, n: int = 5, within_seconds: int = 1800) -> DataFrame:
    """For each item, the ``n`` items that users most often view directly after it.

    The next view counts if it is of another item and at most ``within_seconds`` (30 minutes) later. A busy
    user's views are ordered in many tasks.
    """
    views = page_views(spark, data_dir).select(
        "user_id", "timestamp", "seq", "item_id", F.struct("item_id", "timestamp").alias("view"))
    steps = previous_values(views, ["user_id"], ["timestamp", "seq"],
                            time_chunk(views, None, VIEWS_PER_TASK), "view")
    taken = steps.where((F.col("prev1.item_id") != F.col("item_id"))
                        & (F.col("timestamp") - F.col("prev1.timestamp") <= within_seconds))
    counts = (taken.groupBy(F.col("prev1.item_id").alias("item_id"), F.col("item_id").alias("next_item_id"))
              .agg(F.count("*").alias("steps")))
    return top_n_per_group(counts, ["item_id"], [F.desc("steps"), F.asc("next_item_id")], n)


SHOP_TRAFFIC_SQL = """
SELECT make_timestamp(timestamp // 3600 * 3600000000) AS window_start,
       make_timestamp((timestamp // 3600 + 1) * 3600000000) AS window_end,
       count(*) FILTER (behavior = 'pv') AS views, count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
       count(*) FILTER (behavior = 'buy') AS purchases, count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
FROM user_behavior WHERE behavior IN ('pv', 'buy') GROUP BY timestamp // 3600
"""

VIEW_TO_PURCHASE_SQL = """
WITH v AS (SELECT user_id, item_id, timestamp FROM user_behavior WHERE behavior = 'pv')
SELECT seq, user_id, item_id, make_timestamp(timestamp * 1000000) AS purchase_time,
       (SELECT count(*) FROM v WHERE v.user_id = b.user_id AND v.item_id = b.item_id
                                 AND v.timestamp <= b.timestamp) AS views_before,
       (SELECT make_timestamp(max(timestamp) * 1000000) FROM v
        WHERE v.user_id = b.user_id AND v.item_id = b.item_id AND v.timestamp <= b.timestamp) AS last_view_time
FROM user_behavior b WHERE behavior = 'buy'
"""

CART_ABANDONMENT_SQL = """
SELECT DISTINCT user_id, item_id, make_timestamp(timestamp * 1000000) AS cart_time
FROM user_behavior c
WHERE behavior = 'cart' AND timestamp + 1800 <= (SELECT max(timestamp) FROM user_behavior)
  AND NOT EXISTS (SELECT 1 FROM user_behavior b
                  WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
                    AND b.timestamp BETWEEN c.timestamp AND c.timestamp + 1800)
"""

NEXT_ITEMS_SQL = """
WITH v AS (SELECT item_id, timestamp, lead(item_id) OVER w AS next_item_id, lead(timestamp) OVER w AS next_time
           FROM user_behavior WHERE behavior = 'pv' WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, seq)),
n AS (SELECT item_id, next_item_id, count(*) AS steps FROM v
      WHERE next_item_id <> item_id AND next_time - timestamp <= 1800 GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY steps DESC, next_item_id) AS row_num
FROM n QUALIFY row_num <= 5
"""
