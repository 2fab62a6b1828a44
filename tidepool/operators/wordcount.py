"""Word counts over text lines, cut at single spaces (see ``functions.text.space_tokens``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import space_tokens
from tidepool.operators.scans import DEFAULT_CHUNK_ROWS, range_chunk, running_totals


def tokenize(lines: DataFrame, value_col: str = "value",
             keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: the kept line columns, ``pos`` (1-based, int) and ``token``.

    Empty tokens are kept; a line of spaces only yields no rows.
    """
    exploded = lines.select(*keep, F.posexplode(space_tokens(F.col(value_col))))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("pos"),
                           F.col("col").alias("token"))


def words(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-empty tokens as ``word`` (plus kept line columns), without positions."""
    return (lines.select(*keep, F.explode(space_tokens(F.col(value_col))).alias("word"))
            .where(F.length("word") > 0))


def word_count(lines: DataFrame, value_col: str = "value", drop_empty: bool = False) -> DataFrame:
    """Distinct tokens with their occurrence counts (``word``, ``cnt``).

    A grouped count: Spark counts per task before the shuffle, so frequent words cost one
    partial row per task."""
    tokens = lines.select(F.explode(space_tokens(F.col(value_col))).alias("word"))
    if drop_empty:
        tokens = tokens.where(F.length("word") > 0)
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """Non-empty word counts per source file."""
    return (words(lines, keep=("file_name",)).groupBy("file_name", "word")
            .agg(F.count(F.lit(1)).alias("cnt")))


def top_words(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n most frequent non-empty words (ties by word), ranked 1..n.

    ``orderBy().limit()`` runs as a per-task top-n followed by one merge of n rows per task."""
    top = word_count(lines, drop_empty=True).orderBy(F.col("cnt").desc(), F.col("word")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("cnt").desc(), F.col("word"))).cast("int"))
    return ranked.select("rank", "word", "cnt")


def running_word_count(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """For every non-empty word occurrence, in (line_id, pos) order, the word's count so far.

    A running count per word; frequent words are spread over chunks of ``line_id`` instead of
    being counted in a single task."""
    tokens = tokenize(lines).where(F.length("token") > 0).withColumnRenamed("token", "word")
    counted = running_totals(tokens, ["word"], ["line_id", "pos"],
                             range_chunk("line_id", chunk_lines), count_out="cnt")
    return counted.select("line_id", "pos", "word", F.col("cnt").cast("bigint"))
