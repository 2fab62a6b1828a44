"""Shop behaviour jobs: sliding item counts, hot-item rankings, late views and user sessions.

A page view is a behaviour row whose ``behavior`` is exactly 'pv'. Sliding windows last one hour
and start every five minutes, epoch-aligned and half-open, so each event lies in 12 windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import ranking, sketches, windows
from tidepool.operators.parsing import tag_behavior_lines
from tidepool.operators.watermarks import AUDIT_CHUNK_ROWS, with_watermark_audit
from tidepool.plans.common import behavior, page_views
from tidepool.session import new_work_dir
from tidepool.sinks.files import read_outcome, write_by_outcome
from tidepool.sources.tables import read_table

WINDOW_SECONDS = 3600
SLIDE_SECONDS = 300
TOP_N = 5


def item_window_counts(views: DataFrame) -> DataFrame:
    """Page views per (item, window_end) over the sliding windows."""
    return windows.sliding_counts(views, ["item_id"], "timestamp", WINDOW_SECONDS, SLIDE_SECONDS)


def rank_windows_sql(spark: SparkSession, counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Register the windowed counts as a named view and rank each window's items in SQL."""
    counts.createOrReplaceTempView("item_window_counts")
    return spark.sql(f"""
        SELECT item_id, cnt, window_end, row_num FROM (
          SELECT item_id, cnt, window_end,
                 CAST(row_number() OVER (PARTITION BY window_end
                                         ORDER BY cnt DESC, item_id ASC) AS BIGINT) AS row_num
          FROM item_window_counts)
        WHERE row_num <= {int(n)}
    """)


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most viewed items of every sliding hour, ranked by view count."""
    return rank_windows_sql(spark, item_window_counts(page_views(spark, data_dir)))


def sliding_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per item in every sliding hour (advancing every five minutes), unranked."""
    return item_window_counts(page_views(spark, data_dir))


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most viewed items of each category in every sliding hour."""
    views = page_views(spark, data_dir).where(F.col("category_id").isNotNull())
    counts = windows.sliding_counts(views, ["category_id", "item_id"], "timestamp",
                                    WINDOW_SECONDS, SLIDE_SECONDS, together=["category_id"])
    ranked = ranking.rank_hot_items(counts, TOP_N, group_cols=("category_id", "stretch", "window_end"))
    return ranked.select("category_id", "window_end", "item_id", "cnt", "row_num")


def behavior_lines_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw behaviour lines once, writing accepted rows and the quarantine of rejected
    lines together, and return the accepted rows."""
    tagged = tag_behavior_lines(read_table(spark, data_dir, "behavior_lines"))
    path = new_work_dir(spark, "behavior_lines") + "/parsed"
    write_by_outcome(tagged, path)
    return read_outcome(tagged, path, True).select(
        "line_no", "user_id", "item_id", "category_id", "behavior", "timestamp")


def parse_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour records from raw CSV lines; rejected lines go to a quarantine."""
    return behavior_lines_parsed(spark, data_dir)


def hot_items_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw behaviour lines to hot items: parse, quarantine, count and rank."""
    parsed = behavior_lines_parsed(spark, data_dir)
    views = parsed.where(F.col("behavior") == "pv")
    return rank_windows_sql(spark, item_window_counts(views))


def _arrival_audit(spark: SparkSession, data_dir: str, chunk_rows: int) -> DataFrame:
    """Every behaviour row with the ascending-time watermark (greatest earlier event time minus
    1 ms) in force at its arrival."""
    return with_watermark_audit(behavior(spark, data_dir), 1000, chunk_rows=chunk_rows)


def watermark_ascending_audit(spark: SparkSession, data_dir: str,
                              chunk_rows: int = AUDIT_CHUNK_ROWS) -> DataFrame:
    """Events that arrive behind the greatest event time already seen."""
    audited = _arrival_audit(spark, data_dir, chunk_rows)
    late = audited.where(F.col("event_time") <= F.col("watermark"))
    lag_us = (F.unix_micros("watermark") + 1000 - F.unix_micros("event_time"))
    return late.select("seq", "item_id", "event_time", "watermark",
                       F.floor(lag_us / 1_000_000).cast("bigint").alias("lag_seconds"))


def with_first_open_window(audited: DataFrame, lateness_seconds: int = 0) -> DataFrame:
    """Page views with ``pane`` (the start of their slot) and ``first_open``: the index (1..12, 13
    when none) of the first of their sliding windows still open at arrival. Window j of a view in
    slot s ends at (s + j) * 300; it is closed when its last instant, end - 1 ms, is at least
    ``lateness_seconds`` before the watermark."""
    views = audited.where(F.col("behavior") == "pv")
    per_window = WINDOW_SECONDS // SLIDE_SECONDS
    slot = F.floor(F.col("timestamp") / SLIDE_SECONDS).cast("bigint")
    wm_us = F.unix_micros("watermark") - lateness_seconds * 1_000_000
    # closed iff (s + j) * 300e6 - 1000 <= wm_us  iff  j <= floor((wm_us + 1000) / 300e6) - s
    last_closed = F.floor((wm_us + 1000) / F.lit(SLIDE_SECONDS * 1_000_000)).cast("bigint") - slot
    first_open = F.when(F.col("watermark").isNull(), F.lit(1)).otherwise(
        F.least(F.greatest(last_closed + 1, F.lit(1)), F.lit(per_window + 1)))
    return views.withColumn("pane", slot * SLIDE_SECONDS).withColumn("first_open", first_open.cast("int"))


def open_window_panes(views: DataFrame) -> DataFrame:
    """Views per (item, pane, first open window), without views that come too late for all windows."""
    return (views.where(F.col("first_open") <= WINDOW_SECONDS // SLIDE_SECONDS)
            .groupBy("item_id", "pane", "first_open").agg(F.count(F.lit(1)).alias("n")))


def open_window_counts(panes: DataFrame) -> DataFrame:
    """Views per item and window from the result of ``open_window_panes``: each pane is fanned out
    to the windows it still counts in."""
    fanned = windows.spread_by_key(panes, ["item_id"]).select("item_id", "n", "pane", F.explode(F.sequence(
        F.col("first_open"), F.lit(WINDOW_SECONDS // SLIDE_SECONDS))).alias("j"))
    end = F.col("pane") + F.col("j") * SLIDE_SECONDS
    return (fanned.groupBy("item_id", end.alias("end")).agg(F.sum("n").cast("bigint").alias("cnt"))
            .select("item_id", "cnt", F.timestamp_seconds("end").alias("window_end")))


def hot_items_on_time(spark: SparkSession, data_dir: str,
                      chunk_rows: int = AUDIT_CHUNK_ROWS) -> DataFrame:
    """Hot items counting only the window memberships still open when each view arrived."""
    views = with_first_open_window(_arrival_audit(spark, data_dir, chunk_rows))
    counts = open_window_counts(open_window_panes(views))
    return ranking.rank_hot_items(counts, TOP_N).select("item_id", "cnt", "window_end", "row_num")


def hot_items_late_views(spark: SparkSession, data_dir: str,
                         chunk_rows: int = AUDIT_CHUNK_ROWS) -> DataFrame:
    """Page views that miss at least one of their sliding windows, with how many they miss."""
    views = with_first_open_window(_arrival_audit(spark, data_dir, chunk_rows))
    return views.where(F.col("first_open") > 1).select(
        "seq", "item_id", "event_time", "watermark",
        (F.col("first_open") - 1).cast("int").alias("dropped_windows"))


def hot_items_approx(spark: SparkSession, data_dir: str, counters: int = 499) -> DataFrame:
    """Approximate hot items in bounded memory.

    Each task keeps at most ``counters`` item counters per five-minute pane (a mergeable
    Misra-Gries summary), so memory does not grow with the number of distinct items. The small
    summaries of all tasks are summed per pane and then fanned out to the 12 windows each pane
    belongs to.
    Estimates never fall below the true count and exceed it by at most N / (counters + 1) for
    a window of N views.
    """
    per_window = WINDOW_SECONDS // SLIDE_SECONDS
    views = page_views(spark, data_dir).select(
        "item_id", F.floor(F.col("timestamp") / SLIDE_SECONDS).cast("bigint").alias("_slot"))
    panes = sketches.misra_gries(views, "item_id", counters, group_cols=["_slot"])
    merged = panes.groupBy("_slot", "item").agg(*[F.sum(c).alias(c) for c in ("mg", "dec", "n")])
    fanned = merged.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(per_window))).alias("_j")).select(
        ((F.col("_slot") + F.col("_j")) * SLIDE_SECONDS).alias("_end"),
        "item", "mg", "dec", "n")
    est = sketches.combine_summaries(fanned, ["_end"])
    ranked = ranking.top_n_per_group(
        est.select(F.col("_end"), F.col("item").alias("item_id"),
                   F.col("est").cast("bigint").alias("est_cnt")),
        ["_end"], [F.col("est_cnt").desc(), F.col("item_id")], TOP_N)
    return ranked.select(F.timestamp_seconds("_end").alias("window_end"), "item_id", "est_cnt",
                         "row_num")


def user_session_count(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Events and page views per user session (sessions end after 30 idle minutes)."""
    events = behavior(spark, data_dir).withColumn(
        "_view", (F.col("behavior") == "pv").cast("bigint"))
    sessions = windows.gap_sessions(
        events, ["user_id"], gap_seconds,
        {"cnt": F.count(F.lit(1)), "views": F.coalesce(F.sum("_view"), F.lit(0))})
    return sessions.select("user_id", "session_start", "session_end", "cnt", "views")


def sessions_per_category(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Page views per session of each user within one category (sessions end after 30 minutes
    without a view there). Views without a category are left out."""
    views = behavior(spark, data_dir).where("behavior = 'pv' AND category_id IS NOT NULL")
    sessions = windows.gap_sessions(views, ["user_id", "category_id"], gap_seconds,
                                    {"views": F.count(F.lit(1))})
    return sessions.select("user_id", "category_id", "session_start", "session_end", "views")


# Expected results as SQL (DuckDB dialect) over tables named like the project tables.

SLIDING_ITEM_COUNTS_SQL = """
SELECT item_id, make_timestamp(((timestamp // 300) + j) * 300 * 1000000) AS window_end,
       count(*) AS cnt
FROM user_behavior, range(1, 13) r(j)
WHERE behavior = 'pv'
GROUP BY item_id, window_end
"""

HOT_ITEMS_SQL = """
WITH counts AS (
  SELECT item_id, ((timestamp // 300) + j) * 300 AS e, count(*) AS cnt
  FROM user_behavior, range(1, 13) r(j)
  WHERE behavior = 'pv'
  GROUP BY item_id, e)
SELECT item_id, cnt, make_timestamp(e * 1000000) AS window_end, row_num FROM (
  SELECT item_id, cnt, e,
         row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS row_num
  FROM counts)
WHERE row_num <= 5
"""

HOT_ITEMS_PER_CATEGORY_SQL = """
WITH counts AS (
  SELECT category_id, item_id, ((timestamp // 300) + j) * 300 AS e, count(*) AS cnt
  FROM user_behavior, range(1, 13) r(j)
  WHERE behavior = 'pv' AND category_id IS NOT NULL
  GROUP BY category_id, item_id, e)
SELECT category_id, make_timestamp(e * 1000000) AS window_end, item_id, cnt, row_num FROM (
  SELECT category_id, item_id, cnt, e,
         row_number() OVER (PARTITION BY category_id, e ORDER BY cnt DESC, item_id) AS row_num
  FROM counts)
WHERE row_num <= 5
"""

PARSE_USER_BEHAVIOR_SQL = """
WITH f AS (
  SELECT line_no, string_split(value, ',') AS p FROM behavior_lines)
SELECT line_no, CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS item_id,
       CAST(p[3] AS INTEGER) AS category_id, p[4] AS behavior, CAST(p[5] AS BIGINT) AS timestamp
FROM f
WHERE len(p) >= 5
  AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[3], '[+-]?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
  AND regexp_full_match(p[5], '[+-]?[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL
"""

HOT_ITEMS_FROM_LINES_SQL = """
WITH f AS (SELECT string_split(value, ',') AS p FROM behavior_lines),
ok AS (
  SELECT CAST(p[2] AS BIGINT) AS item_id, p[4] AS behavior, CAST(p[5] AS BIGINT) AS timestamp
  FROM f
  WHERE len(p) >= 5
    AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[3], '[+-]?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
    AND regexp_full_match(p[5], '[+-]?[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL),
counts AS (
  SELECT item_id, ((timestamp // 300) + j) * 300 AS e, count(*) AS cnt
  FROM ok, range(1, 13) r(j) WHERE behavior = 'pv' GROUP BY item_id, e)
SELECT item_id, cnt, make_timestamp(e * 1000000) AS window_end, row_num FROM (
  SELECT item_id, cnt, e,
         row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS row_num
  FROM counts)
WHERE row_num <= 5
"""

WATERMARK_ASCENDING_AUDIT_SQL = """
WITH a AS (
  SELECT seq, item_id, timestamp,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM user_behavior)
SELECT seq, item_id, make_timestamp(timestamp * 1000000) AS event_time,
       make_timestamp(m * 1000000 - 1000) AS watermark, m - timestamp AS lag_seconds
FROM a WHERE m IS NOT NULL AND timestamp * 1000000 <= m * 1000000 - 1000
"""

HOT_ITEMS_ON_TIME_SQL = """
WITH a AS (
  SELECT seq, item_id, behavior, timestamp,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM user_behavior),
kept AS (
  SELECT item_id, ((timestamp // 300) + j) * 300 AS e
  FROM a, range(1, 13) r(j)
  WHERE behavior = 'pv'
    AND (m IS NULL OR ((timestamp // 300) + j) * 300 * 1000 - 1 > m * 1000 - 1)),
counts AS (SELECT item_id, e, count(*) AS cnt FROM kept GROUP BY item_id, e)
SELECT item_id, cnt, make_timestamp(e * 1000000) AS window_end, row_num FROM (
  SELECT item_id, cnt, e,
         row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS row_num
  FROM counts)
WHERE row_num <= 5
"""

# Views count in windows that closed at most five minutes before they arrived.
HOT_ITEMS_LATE_BOUND_SQL = HOT_ITEMS_ON_TIME_SQL.replace("* 300 * 1000 - 1 > m", "* 300 * 1000 - 1 + 300000 > m")

HOT_ITEMS_LATE_VIEWS_SQL = """
WITH a AS (
  SELECT seq, item_id, behavior, timestamp,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM user_behavior),
d AS (
  SELECT seq, item_id, timestamp, m,
         (SELECT count(*) FROM range(1, 13) r(j)
          WHERE ((timestamp // 300) + j) * 300 * 1000 - 1 <= m * 1000 - 1) AS dropped
  FROM a WHERE behavior = 'pv' AND m IS NOT NULL)
SELECT seq, item_id, make_timestamp(timestamp * 1000000) AS event_time,
       make_timestamp(m * 1000000 - 1000) AS watermark, CAST(dropped AS INTEGER) AS dropped_windows
FROM d WHERE dropped > 0
"""

USER_SESSION_COUNT_SQL = """
WITH flagged AS (
  SELECT seq, user_id, timestamp, behavior,
         CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp, seq)
                   <= 1800 THEN 0 ELSE 1 END AS opens
  FROM user_behavior),
numbered AS (
  SELECT user_id, timestamp, behavior,
         sum(opens) OVER (PARTITION BY user_id ORDER BY timestamp, seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM flagged)
SELECT user_id, make_timestamp(min(timestamp) * 1000000) AS session_start,
       make_timestamp((max(timestamp) + 1800) * 1000000) AS session_end,
       count(*) AS cnt, count(*) FILTER (WHERE behavior = 'pv') AS views
FROM numbered GROUP BY user_id, session
"""

SESSIONS_PER_CATEGORY_SQL = """
WITH flagged AS (
  SELECT user_id, category_id, timestamp, seq,
         CASE WHEN timestamp - lag(timestamp) OVER w <= 1800 THEN 0 ELSE 1 END AS opens
  FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id, category_id ORDER BY timestamp, seq)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id, category_id ORDER BY timestamp, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM flagged)
SELECT user_id, category_id, make_timestamp(min(timestamp) * 1000000) AS session_start,
       make_timestamp((max(timestamp) + 1800) * 1000000) AS session_end, count(*) AS views
FROM numbered GROUP BY user_id, category_id, session
"""
