"""Removal of lines that many documents share.

Documents are exploded into normalised lines, each line is hashed, documents are counted per hash,
and the positions of surplus lines go back to their documents, which are joined again from the
lines that stay. Only hashes and positions are shuffled for the count. Hot lines are combined
before the shuffle, and the join that marks them has no aggregation above it in its stage, so
adaptive execution can split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import BLANKS, lower_ascii


def drop_repeated_lines(docs: DataFrame, min_documents: int = 2, min_length: int = 10) -> DataFrame:
    """Keep each line that ``min_documents`` or more documents share only in the smallest ``doc_id``.

    Lines are compared without surrounding blanks and with A-Z in lower case. Lines whose compared
    form is shorter than ``min_length`` characters always stay. Returns the columns of ``docs`` with
    the new ``text``, plus ``n_lines`` (before) and ``n_dropped``; columns of those names are
    replaced.

    A null text counts as an empty one, which has one empty line. A null ``doc_id`` sorts after all
    others, and rows that share an id are one document: they keep or lose a line together. A line
    repeated within a single document stays. No document is removed, even if no line is left.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # The tag tells apart rows that share an id: a text hash above, the line's position below.
    tag = F.shiftleft(F.hash(text).cast("long"), 32)
    marked = (docs.drop("n_lines", "n_dropped")
              .withColumn("__doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)))
              .withColumn("__tag", tag))
    lines = (marked.select("__doc", "__tag", F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
             .select("__doc", (F.col("__tag") + F.col("at")).alias("place"),
                     lower_ascii(F.trim("line", F.lit(BLANKS))).alias("key"))
             .filter(F.char_length("key") >= min_length)
             # Two hashes of 64 bits, because one would collide in a large corpus.
             .select("__doc", "place", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit(1), "key").alias("h2")))
    first, last = F.min("__doc"), F.max("__doc")
    shared = first < last if min_documents <= 2 else F.count_distinct("__doc") >= min_documents
    repeated = (lines.groupBy("h1", "h2").agg(first.alias("keeper"), shared.alias("shared"))
                .filter("shared").drop("shared"))
    surplus = (lines.join(repeated, ["h1", "h2"]).filter(F.col("__doc") != F.col("keeper"))
               .groupBy("__doc").agg(F.collect_list("place").alias("__drop")))

    split = F.split(text, "\n", -1)
    places = F.transform(F.sequence(F.lit(0), F.size("__lines") - 1), lambda i: F.col("__tag") + i)
    kept = F.transform(F.array_except(places, F.col("__drop")),
                       lambda p: F.get("__lines", (p - F.col("__tag")).cast("int")))
    return (marked.join(surplus, "__doc", "left").withColumn("__lines", split)
            .withColumn("__kept", F.when(F.col("__drop").isNull(), F.col("__lines")).otherwise(kept))
            .withColumns({"text": F.array_join("__kept", "\n"),
                          "n_lines": F.size("__lines").cast("long"),
                          "n_dropped": (F.size("__lines") - F.size("__kept")).cast("long")})
            .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")],
                    "n_lines", "n_dropped"))
