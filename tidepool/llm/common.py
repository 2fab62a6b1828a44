"""Column expressions and helpers that several corpus operators share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import new_work_dir
from tidepool.sources.tables import table_path

# Everything but ASCII letters and digits and the characters above ASCII separates words.
WORD_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder in shared storage and read it from there.

    Later steps neither recompute it nor lose it with an executor.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so that the result never depends on language rules."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """Lower-cased words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), WORD_SEPARATORS), "")


def document_key(doc_id: Column, text: Column) -> Column:
    """``doc_id`` where there is one, else a negative number derived from the text."""
    drawn = F.bitwise_not(F.shiftrightunsigned(F.xxhash64(text), 1))
    return F.coalesce(doc_id.cast("long"), drawn)


def running_total(steps: Column, block: int = 512) -> Column:
    """Running sums of an integer array.

    Sums run within blocks and then over the blocks' totals, because growing one array element by
    element copies it each time.
    """
    def sums(values: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("seen"))
        return F.aggregate(
            values, start,
            lambda acc, x: F.struct((acc["at"] + x).alias("at"),
                                    F.array_append(acc["seen"], acc["at"] + x).alias("seen")),
            lambda acc: acc["seen"])

    starts = F.sequence(F.lit(1), F.size(steps), F.lit(block))
    blocks = F.transform(starts, lambda s: sums(F.slice(steps, s, F.lit(block))))
    ends = sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
    before = F.slice(F.concat(F.array(F.lit(0)), ends), F.lit(1), F.size(blocks))
    shifted = F.transform(
        F.arrays_zip(blocks.alias("b"), before.alias("before")),
        lambda z: F.transform(z["b"], lambda x: x + z["before"]))
    return F.when(F.size(steps) == 0, F.array().cast("array<int>")).otherwise(F.flatten(shifted))
