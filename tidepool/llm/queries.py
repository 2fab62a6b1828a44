"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row for each row it judges, with checksums in
place of long texts and id lists.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (chat, decontamination, line_dedup, near_duplicates, packing, pii,
                          quality_classifier, quality_rules, token_files, url_filter)
from tidepool.llm.common import read
from tidepool.session import new_work_dir

# Sites to leave out and, within them, sections to keep, and the other way round.
URL_RULES = [
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def rated_documents(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """``docs`` with the quality rating of a classifier fitted on the labelled ones among them."""
    labels = read(spark, data_dir, "labels")
    grades = labels.select("doc_id", quality_classifier.grade(F.col("quality"), F.col("toxic")).alias("grade"))
    return quality_classifier.rate(docs, quality_classifier.fit_on_ratings(docs, grades))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade, probability of the top grade and selection of every document."""
    return (rated_documents(spark, data_dir, read(spark, data_dir, "documents"))
            .select("doc_id", "expected_grade", "tail_probability", "kept"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(read(spark, data_dir, "documents")).drop("ids")
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered conversations without those that are the beginning of a longer one."""
    return chat.format_chats(read(spark, data_dir, "conversations"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return url_filter.judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines dropped from every document, and a checksum of the text that stays."""
    return (line_dedup.drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and the verdict of the quality rules."""
    return quality_rules.judge_by_rules(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids and read back each document's place, length and checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), path)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].astype("<u4", copy=False).tobytes())
                    for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.array(sums, np.int64))],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_token_files(spark, path).mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that come from benchmark items, and which items those are."""
    found = decontamination.find_contamination(read(spark, data_dir, "documents").select("doc_id", "text"),
                                               read(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    base = [kind.name for kind in pii.BASE_KINDS]
    found = pii.find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, name))).cast("long").alias(f"n_{name}")
              for name in base]
    return found.select("doc_id", *counts,
                        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document, named by its smallest ``doc_id``."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_classes(docs).select("doc_id", "class_id")
