"""Search for passages of benchmark items in documents.

Each item is cut into windows of words. A document can only hold a window if it holds the window's rarest
word, so words are counted over all documents, and only the places of those anchor words are joined with
windows. Places where the window would run over the document's ends drop out at once. At the few that are
left, the words are compared one by one: right there if the benchmark was sent to every executor, so that only
hits return to their documents, or else after the places returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import stored, words

# Tables derived from the benchmark go to every executor up to this many characters.
BROADCAST_CHARACTERS = 32_000_000


def _sent_if_small(df: DataFrame, characters: int) -> DataFrame:
    """Broadcast ``df`` if its measured size allows it; otherwise Spark joins it by a shuffle."""
    return F.broadcast(df) if characters <= BROADCAST_CHARACTERS else df


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """All runs of ``window_words`` item words; an item with fewer is one window."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - window_words, F.lit(0)))
    return (benchmark.select("item_id", words(F.col("text")).alias("w")).filter(F.size("w") > 0)
            .select("item_id", "w", F.explode(starts).alias("s"))
            .select("item_id", F.slice("w", F.col("s") + 1, F.lit(window_words)).alias("window"))
            .distinct())


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 13,
                       min_percent: int = 5) -> DataFrame:
    """Add to every document how much of it comes from benchmark items.

    Words are runs of letters and digits (and of any character above ASCII) with A-Z in lower case. New
    columns, which replace columns of the same names: ``n_words``, ``n_hit`` (document words inside any
    window found), ``items`` (sorted ids of items with a window found) and ``contaminated``: there are hits,
    and they are at least ``min_percent`` percent of the words.

    Null, empty and wordless texts have no words and are clean; such items match nothing. An item without
    an id contributes hits but is not listed. Equal items and equal documents are handled each on its own.
    """
    windows = stored(_windows(benchmark, window_words).withColumn("window_id", F.monotonically_increasing_id()),
                     "windows")
    size = windows.agg(F.sum(F.char_length(F.concat_ws(" ", "window")))).first()[0] or 0
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()

    tokens = docs.select(words(F.col("text")).alias("w"))
    counts = (tokens.select(F.explode("w").alias("word")).join(_sent_if_small(vocabulary, size), "word")
              .groupBy("word").count())
    rarest = Window.partitionBy("window_id").orderBy("n", "word", "at")
    anchors = stored(
        windows.select("window_id", F.size("window").alias("length"), F.posexplode("window").alias("at", "word"))
        # A word that no document holds is the rarest of all.
        .join(counts, "word", "left").withColumn("n", F.coalesce("count", F.lit(0)))
        .withColumn("rank", F.row_number().over(rarest)).filter("rank = 1 and n > 0")
        .select("word", "window_id", "at", "length"), "anchors")

    def holds(w: Column, start: Column, window: Column) -> Column:
        return F.slice(w, start + 1, F.size(window)) == window

    in_place = size <= BROADCAST_CHARACTERS
    text = F.coalesce(F.col("text"), F.lit(""))
    # Rows that share an id are told apart by their texts.
    marked = (docs.drop("n_words", "n_hit", "items", "contaminated")
              .withColumn("__doc", F.xxhash64("doc_id", text)).withColumn("__more", F.xxhash64(text, "doc_id")))
    places = (marked.select("__doc", "__more", words(F.col("text")).alias("__w"))
              .select("__doc", "__more", "__w", F.size("__w").alias("n"), F.posexplode("__w").alias("place", "word"))
              .join(_sent_if_small(anchors, size), "word")
              .withColumn("start", F.col("place") - F.col("at"))
              .filter("start >= 0 and start + length <= n"))
    candidates = places.join(_sent_if_small(windows, size), "window_id")
    found = ["start", "length", "item_id"]
    if in_place:
        candidates = candidates.filter(holds(F.col("__w"), F.col("start"), F.col("window")))
    else:
        found.append("window")
    candidates = candidates.groupBy("__doc", "__more").agg(F.collect_set(F.struct(*found)).alias("__found"))

    # The array around a document's words names them, so that the text is split once and not for each window.
    compared = F.get(F.transform(F.array(words(F.col("text"))), lambda w: F.filter(
        "__found", lambda f: holds(w, f["start"], f["window"]))), F.lit(0))
    hits = F.col("__found") if in_place else F.when(F.col("__found").isNotNull(), compared)
    covered = F.flatten(F.transform("__hits", lambda f: F.sequence(f["start"], f["start"] + f["length"] - 1)))
    rest = [c for c in docs.columns if c not in ("n_words", "n_hit", "items", "contaminated")]
    # Words are counted ahead of the join, which then needs no texts unless the caller does.
    return (marked.withColumn("n_words", F.size(words(F.col("text"))).cast("long"))
            .join(candidates, ["__doc", "__more"], "left")
            .withColumn("__hits", hits)
            .withColumns({
                "n_hit": F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long"),
                "items": F.coalesce(F.array_sort(F.array_compact(F.array_distinct(
                    F.transform("__hits", lambda f: f["item_id"])))), F.array().cast("array<long>"))})
            .select(*rest, "n_words", "n_hit", "items",
                    ((F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * min_percent))
                    .alias("contaminated")))
