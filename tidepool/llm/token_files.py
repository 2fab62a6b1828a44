"""Token ids of a corpus in ORC files, and reading them back.

Files follow the order of ``doc_id``. ORC writes integers with run-length encoding in stripes that
can be read in parallel. Row indexes keep the smallest and largest ``doc_id`` of every few thousand
rows and Bloom filters the ids themselves, so a search for documents skips most stripes unread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tokens import END_ID, id_lists, shared_encoder, text_groups, tokenizer_json
from tidepool.session import ship_package

SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "5000",
    "orc.stripe.size": str(64 * 1024 * 1024),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode every whole text, end it with id 1 and write the ids to ORC files at ``path``.

    ``tokenizer`` is the path of a tokenizer file. Rows are in ascending order of ``doc_id`` within and
    across files; null ids come first, and rows that share an id are ordered by text. A null or empty
    text becomes the end id alone. ``part`` numbers the files in order, and ``start_in_part`` counts the
    ids before a document in its file. An empty table writes files without rows.
    """
    ship_package(docs.sparkSession)
    definition = tokenizer_json(tokenizer)
    end = np.array([END_ID], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = shared_encoder(definition), TaskContext.get().partitionId(), 0
        for batch in text_groups(batches):
            encoded = [x + end for x in encoder.encode(batch.column(1).to_pylist())]
            counts = np.array([len(x) // 4 for x in encoded], np.int64)
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(counts), part, np.int32)),
                 pa.array(starts), pa.array(counts), id_lists(encoded)],
                ["doc_id", "part", "start_in_part", "n_tokens", "ids"])

    # The texts are put in order before they are encoded, so that finding the ranges encodes nothing.
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(encode, SCHEMA)
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the ORC files at ``path`` with ``start``, the ids of all documents before each."""
    files = spark.read.schema(SCHEMA).orc(path)
    # One row for each file, from two narrow columns.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return (files.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))
