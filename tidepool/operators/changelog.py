"""Changelogs: retract (withdraw old row, add new row) changes between two versions of a result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def retract_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows to withdraw (``is_add`` false: in old, not in new) and to add (true: in new, not in
    old), as multisets; applying them to ``old`` yields ``new``."""
    new = new.select(*old.columns)
    withdrawn = old.exceptAll(new).withColumn("is_add", F.lit(False))
    added = new.exceptAll(old).withColumn("is_add", F.lit(True))
    return withdrawn.unionByName(added)
