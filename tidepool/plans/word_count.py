"""Word-count jobs over text lines cut at single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import sketches, wordcount
from tidepool.operators.scans import DEFAULT_CHUNK_ROWS
from tidepool.plans.common import text_lines


def word_count_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token over all lines counted, the empty token included."""
    return wordcount.word_count(text_lines(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every line, with its 1-based position, empty tokens included."""
    return wordcount.tokenize(text_lines(spark, data_dir))


def word_count_running(spark: SparkSession, data_dir: str,
                       chunk_lines: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every non-empty word occurrence with the word's count so far, in line order."""
    return wordcount.running_word_count(text_lines(spark, data_dir), chunk_lines)


def word_count_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most frequent non-empty words, ranked, ties by word."""
    return wordcount.top_words(text_lines(spark, data_dir), n)


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty word counts per source file."""
    return wordcount.word_count_per_file(text_lines(spark, data_dir))


def word_count_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final counts of non-empty words (what the streaming word count converges to)."""
    return wordcount.word_count(text_lines(spark, data_dir), drop_empty=True)


def word_count_approx(spark: SparkSession, data_dir: str, counters: int = 1999,
                      support: float = 0.001) -> DataFrame:
    """Frequent words with estimated counts from bounded-memory summaries.

    With ``counters`` = 1999 an estimate exceeds the true count by at most N / 2000, and every
    word estimated at ``support`` * N or more is reported, so every word whose true count reaches
    that share is reported and every reported word truly holds at least N / 2000.
    """
    words = wordcount.words(text_lines(spark, data_dir))
    est = sketches.frequent_items(words, "word", counters)
    return (est.where(F.col("est") >= F.lit(support) * F.col("N"))
            .select(F.col("item").alias("word"), F.col("est").cast("bigint").alias("est_cnt")))


# Expected results as SQL (DuckDB dialect). Tokens follow a JVM split(" "): an empty line is one empty
# token, a line of spaces none, otherwise trailing spaces are dropped before cutting.

_TOKENS_CTE = """
WITH t AS (
  SELECT line_id, file_name,
         CASE WHEN value = '' THEN [''::VARCHAR]
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines),
tok AS (
  SELECT line_id, file_name, u.pos::INTEGER AS pos, toks[u.pos] AS token
  FROM t, LATERAL (SELECT unnest(generate_series(1, len(toks))) AS pos) u)
"""

WORD_COUNT_BATCH_SQL = _TOKENS_CTE + """
SELECT token AS word, count(*) AS cnt FROM tok GROUP BY token
"""

WORD_COUNT_FINAL_SQL = _TOKENS_CTE + """
SELECT token AS word, count(*) AS cnt FROM tok WHERE token <> '' GROUP BY token
"""

TOKENIZE_SQL = _TOKENS_CTE + """
SELECT line_id, pos, token FROM tok
"""

WORD_COUNT_RUNNING_SQL = _TOKENS_CTE + """
SELECT line_id, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM tok WHERE token <> ''
"""

WORD_COUNT_TOP_N_SQL = _TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt FROM (
  SELECT token AS word, count(*) AS cnt FROM tok WHERE token <> '' GROUP BY token)
QUALIFY rank <= 10
"""

WORD_COUNT_PER_FILE_SQL = _TOKENS_CTE + """
SELECT file_name, token AS word, count(*) AS cnt FROM tok WHERE token <> ''
GROUP BY file_name, token
"""
