"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and works on what the stage before it kept. ``run`` writes each
result as Parquet below the session's checkpoint folder and reads it for the next stage, so a lost executor
never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import decontamination, line_dedup, near_duplicates, packing, queries
from tidepool.llm.common import read, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the quality classifier does not expect in the top grade."""
    return queries.rated_documents(spark, data_dir, docs).filter("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each line that several documents share in one of them only."""
    return (line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold passages of benchmark items."""
    found = decontamination.find_contamination(docs, read(spark, data_dir, "benchmark"))
    return found.filter("not contaminated").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and place their token ids into sequences of 4096."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the table ``documents`` and return the packed pieces with their ids."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
