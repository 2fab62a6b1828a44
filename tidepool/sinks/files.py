"""File sinks: headerless CSV tables and outcome-partitioned Parquet folders.

Spark writes each task's output to a temporary attempt folder and commits it atomically, so a
retried or speculative task never leaves lost or duplicated lines in the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool import schemas

# Keep values exactly as written: no trimming of ids, empty strings quoted, nulls empty.
_CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def write_csv_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as a folder of headerless CSV part files."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str,
                   schema: str = schemas.READING_CSV_OUT) -> DataFrame:
    """Read a folder of headerless CSV files with a declared schema; malformed lines fail.

    An unquoted empty field reads as null and a quoted empty field as the empty string: the
    reader's null marker is a character that never occurs in the data, so only truly empty
    fields become null."""
    return (spark.read.schema(schema).options(**_CSV_OPTIONS).option("nullValue", "\u0000")
            .option("mode", "FAILFAST").csv(path))


def write_by_outcome(tagged: DataFrame, path: str, flag: str = "accepted") -> None:
    """Write a tagged frame once, partitioned by its boolean ``flag``: the accepted rows and the
    quarantine come out of one pass over the input, in ``flag=true`` and ``flag=false``."""
    tagged.write.mode("errorifexists").partitionBy(flag).parquet(path)


def read_outcome(tagged: DataFrame, path: str, outcome: bool, flag: str = "accepted") -> DataFrame:
    """One side of the folder that ``write_by_outcome`` wrote from ``tagged``; it may have no rows."""
    written = tagged.sparkSession.read.schema(tagged.schema).parquet(path)
    return written.where(F.col(flag) == outcome).drop(flag)
