"""Near-duplicate documents by weighted MinHash signatures.

Signatures come from darts: every shingle owns a fixed, hashed stream of darts, each with a rank and a
coordinate, and a text keeps the earliest dart of each coordinate among those that land inside its
shingles' weights. The work follows the number of darts and shingles instead of their product. Equal
bands of signatures propose pairs, exact similarities confirm them, and connected texts form classes.

Copies are folded into one text first. Within a bucket every text is compared with the leader, the text
that shares most bands with others. Texts unlike their leader are compared with their neighbours in the order
of the remaining signature, where similar texts stand together. Where that leaves several classes in a bucket,
its texts are joined on their rarest shingles. Two similar texts always share one of those, while a passage
that a whole crowd shares is not among them. So no bucket is ever expanded into all pairs or gathered in one
task, and no similar pair in it is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import document_key, stored
from tidepool.session import ship_package

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(ord(chr(c).lower()) if c >= 128 or chr(c).isalnum() else 32 for c in range(128)) + bytes(
    range(128, 256))
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# Texts share each step of the arithmetic, in groups that mostly fit into a processor's cache.
TEXTS_AT_ONCE = 64
# Marks of wanted documents, and how many of them Spark keeps in one bitmap.
MARK_BITS, BLOCK_BITS = 2**26, 32768
# Counters for how common shingles are.
COUNTER_BITS = 20


@dataclass(frozen=True)
class Similarity:
    """When two texts are near-duplicates, and how signatures look for them.

    With 24 bands of 5 coordinates, a pair at similarity 0.8 shares a band with a probability of 0.9999.
    With ``weighted``, a shingle weighs as much as it occurs, otherwise 1.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_size: int = 5
    weighted: bool = False


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def shingles(texts: list[list[bytes]], size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text the sorted hashes of all runs of ``size`` words, and how often each occurs.

    A shorter text is a single run; one without words has none.
    """
    # No word is empty, so empty ones fill short texts up to a run of their own.
    filled = [words + [b""] * (size - len(words)) if words else words for words in texts]
    ends = np.cumsum([len(words) for words in filled])
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(filled)), np.uint64, ends[-1])
    runs = max(0, len(hashes) - size + 1)
    rolled = np.zeros(runs, np.uint64)
    for i in range(size):
        rolled = _mixed(rolled + hashes[i:runs + i] + GOLDEN)
    # Runs that would reach into the next text are left out.
    return [np.unique(rolled[end - len(words):end - size + 1 if words else end - len(words)], return_counts=True)
            for words, end in zip(filled, ends.tolist(), strict=True)]


def dart_signatures(elements: list[np.ndarray], weights: list[np.ndarray], size: int) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates for every one of some non-empty weighted sets.

    An element's weight is cut into unit regions. Each region owns a stream of darts whose ranks grow by
    exponential steps, all drawn from hashes, so equal regions of two sets hold equal darts. A dart counts
    if it lands below the weight, and its rank identifies it. Two sets agree in a coordinate with the
    probability of their weighted Jaccard similarity.
    """
    weight = np.concatenate(weights)
    regions = np.ceil(weight).astype(np.int64)
    level = np.arange(regions.sum()) - np.repeat(np.cumsum(regions) - regions, regions)
    region = _mixed(np.repeat(np.concatenate(elements), regions) + level.astype(np.uint64) * GOLDEN)
    inside = np.minimum(1.0, np.repeat(weight, regions) - level)
    owner = np.repeat(np.repeat(np.arange(len(elements)), [len(x) for x in elements]), regions)

    earliest = np.full(len(elements) * size, np.inf)
    # Enough darts to reach every coordinate, mostly; sets where they are not throw them further.
    reach = size * (np.log(size) + 2) / np.bincount(owner, inside)
    left = np.arange(len(owner))
    while len(left):
        stream, own, inner, limit = region[left], owner[left], inside[left], reach[owner[left]]
        rank, turn = np.zeros(len(left)), 0
        while len(stream):
            # Blocks grow with the turn alone, so that a dart's rank is rounded alike in every set.
            turns = np.arange(turn + 1, turn + 2 + turn // 4, dtype=np.uint64)
            turn += len(turns)
            darts = _mixed(stream + turns[:, None] * np.uint64(0xD1342543DE82EF95))
            at = rank + np.cumsum(-np.log(((darts >> np.uint64(11)) + 0.5) / 2.0**53), axis=0)
            near = np.flatnonzero(at < limit)
            fine, which = _mixed(darts.ravel()[near] ^ GOLDEN), near % len(stream)
            landed = (fine >> np.uint64(11)) / 2.0**53 < inner[which]
            place = own[which] * size + (fine % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest, place, np.where(landed, at.ravel()[near], np.inf))
            more = np.flatnonzero(at[-1] < limit)
            stream, own, inner, limit, rank = stream[more], own[more], inner[more], limit[more], at[-1][more]
        missed = np.isinf(earliest.reshape(-1, size)).any(axis=1)
        left = left[missed[owner[left]]]
        reach *= 2
    return _mixed(earliest.view(np.uint64)).reshape(-1, size)


def band_keys(texts: list[list[bytes]], like: Similarity) -> tuple[list[list[int]], list[bytes]]:
    """A key for each band of every text's signature, and the signatures at one byte a coordinate."""
    keys, sketches = [[] for _ in texts], [b"" for _ in texts]
    sets = {i: found for i, found in enumerate(shingles(texts, like.shingle_words)) if len(found[0])}
    if sets:
        weights = [counts.astype(float) if like.weighted else np.ones(len(counts)) for _, counts in sets.values()]
        signed = dart_signatures([x for x, _ in sets.values()], weights, like.bands * like.band_size)
        mixed = np.arange(like.bands, dtype=np.uint64)
        for place in range(like.band_size):
            mixed = _mixed(mixed + signed[:, place::like.band_size] + GOLDEN)
        for i, row, signature in zip(sets, mixed.view(np.int64).tolist(),
                                     (signed >> np.uint64(56)).astype(np.uint8), strict=True):
            keys[i], sketches[i] = row, signature.tobytes()
    return keys, sketches


def _signed(docs: DataFrame, like: Similarity) -> DataFrame:
    """For each row its id and document key, a fingerprint of its words and its signature."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, keys, sketches = [], [], []
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = [text_words(t) for t in batch.column(2).slice(start, TEXTS_AT_ONCE).to_pylist()]
                prints += [xxhash.xxh3_128_digest(b" ".join(words)) for words in texts]
                for every, some in zip((keys, sketches), band_keys(texts, like), strict=True):
                    every += some
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "doc", "words", "bands", "sketch"])

    key = document_key(F.col("doc_id"), F.col("text"))
    return docs.select(F.col("doc_id").cast("long"), key.alias("doc"), "text").mapInArrow(
        sign, "doc_id long, doc long, words binary, bands array<long>, sketch binary")


def _leaders(buckets: DataFrame) -> DataFrame:
    """The leader of every ``band`` with several texts: the one that meets most texts over all its bands."""
    sizes = buckets.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    met = stored(buckets.join(sizes, "band"), "buckets")
    central = met.groupBy("doc").agg(F.sum("n").alias("met"))
    first = met.join(central, "doc").groupBy("band").agg(F.min(F.struct(-F.col("met"), "doc")).alias("first"))
    return met.select("band", "doc", "sketch").join(first.select("band", F.col("first.doc").alias("leader")), "band")


def _neighbours(members: DataFrame) -> DataFrame:
    """Pairs of texts that follow each other within a ``band`` and of which one is unlike its leader.

    The order runs over all tasks, so a hot band is spread. The last text of a task is not compared with
    the first of the next.
    """
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if batch.num_rows:
                part = pa.Table.from_batches([batch] if before is None else [before, batch])
                band, doc, unlike = (part.column(c).to_numpy() for c in ("band", "doc", "unlike"))
                near = (band[1:] == band[:-1]) & (unlike[1:] | unlike[:-1])
                before = batch.slice(batch.num_rows - 1)
                yield pa.RecordBatch.from_pydict({"doc": doc[1:][near], "leader": doc[:-1][near]})

    ordered = members.repartitionByRange("band", "rest", "doc").sortWithinPartitions("band", "rest", "doc")
    return ordered.select("band", "doc", "unlike").mapInArrow(follow, "doc long, leader long")


def _probably_wanted(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """``keyed`` without most of the rows whose ``doc`` is not in ``wanted``, and with all others.

    Every wanted key sets one of 2^26 bits, so the bitmaps that go to every executor have 8 MB at most.
    """
    spot = F.pmod(F.xxhash64("doc"), F.lit(MARK_BITS))
    block, bit = (spot / BLOCK_BITS).cast("int"), (spot % BLOCK_BITS).cast("int")
    marks = wanted.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit.cast("long")).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.shiftright("bit", 3) + 1, 1)), 16, 10).cast("int")
    return (keyed.withColumns({"block": block, "bit": bit}).join(F.broadcast(marks), "block")
            .filter(F.getbit(byte, F.col("bit") % 8) == 1).select(*keyed.columns))


def _shingle_sets(docs: DataFrame, wanted: DataFrame, like: Similarity) -> DataFrame:
    """Shingles, with their counts, of the documents whose key is in ``wanted``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch.column(1).slice(start, TEXTS_AT_ONCE).to_pylist()
                sets += shingles([text_words(t) for t in texts], like.shingle_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s, _ in sets], pa.binary()),
                 pa.array([n.astype(np.int32).tobytes() for _, n in sets], pa.binary())],
                ["doc", "shingles", "counts"])

    keyed = docs.select(document_key(F.col("doc_id"), F.col("text")).alias("doc"), "text")
    # Texts are long, so most of those that nobody wants drop out before the join shuffles them.
    return _probably_wanted(keyed, wanted).join(wanted, "doc", "left_semi").mapInArrow(
        cut, "doc long, shingles binary, counts binary")


def _alike(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """Add to (``doc``, ``leader``) pairs whether their exact similarity reaches the threshold."""
    @F.pandas_udf("boolean")
    def reaches(a: pd.Series, n: pd.Series, b: pd.Series, m: pd.Series) -> pd.Series:
        found = []
        for x, x_counts, y, y_counts in zip(a, n, b, m, strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            if like.weighted:
                _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                x_counts, y_counts = np.frombuffer(x_counts, np.int32), np.frombuffer(y_counts, np.int32)
                both, total = np.minimum(x_counts[i], y_counts[j]).sum(), x_counts.sum() + y_counts.sum()
            else:
                both, total = len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)
            found.append(bool(both >= like.threshold * (total - both)))
        return pd.Series(found)

    other = sets.toDF("leader", "leader_shingles", "leader_counts")
    return (pairs.join(other, "leader").join(sets, "doc")
            .select("doc", "leader",
                    reaches("shingles", "counts", "leader_shingles", "leader_counts").alias("alike")))


def _crowd(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Texts (``doc``, ``class_id``) that share a ``band`` with a text of another class, leaders aside."""
    placed = members.filter("doc <> leader").join(classes, "doc", "left").select(
        "band", "doc", F.coalesce("smallest", "doc").alias("class_id"))
    # Two texts without any others have been compared.
    mixed = (placed.groupBy("band").agg(F.count("*").alias("n"), F.min("class_id").alias("a"),
                                        F.max("class_id").alias("b")).filter("n > 2 and a <> b"))
    return placed.join(mixed, "band", "left_semi").select("doc", "class_id").distinct()


def _elements(batch: pa.RecordBatch, like: Similarity) -> Iterator[np.ndarray]:
    """The shingles of each text; if they are weighted, one element for each time that a shingle occurs."""
    for shingle, count in zip(batch.column("shingles"), batch.column("counts"), strict=True):
        found = np.frombuffer(shingle.as_py(), np.uint64)
        if like.weighted:
            times = np.frombuffer(count.as_py(), np.int32)
            level = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            found = _mixed(np.repeat(found, times) + level.astype(np.uint64) * GOLDEN)
        yield found


def _commonness(sets: DataFrame, like: Similarity) -> np.ndarray:
    """How many texts hold the elements of each counter, which an element's highest bits choose."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2**COUNTER_BITS, np.int64)
        for batch in batches:
            for found in _elements(batch, like):
                np.add.at(seen, found >> np.uint64(64 - COUNTER_BITS), 1)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"counter": used, "n": seen[used]})

    counted = (sets.select("shingles", "counts").mapInArrow(count, "counter long, n long")
               .groupBy("counter").agg(F.sum("n").alias("n")).toPandas())
    common = np.zeros(2**COUNTER_BITS, np.int64)
    common[counted["counter"].to_numpy(np.int64)] = counted["n"]
    return common


def _sharing_rare_shingles(sets: DataFrame, like: Similarity) -> DataFrame:
    """Pairs of different ``class_id`` among ``sets``, with every pair that reaches the threshold.

    Elements are ordered from rare to common. The first one that two texts share has all others that they
    share behind it in both, so it stands early enough in both to leave room for as many as the threshold
    asks of texts of their sizes.
    """
    common = _commonness(sets, like)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                firsts, sizes = [], []
                for found in _elements(part, like):
                    order = np.lexsort((found, common[found >> np.uint64(64 - COUNTER_BITS)]))
                    # A smaller text than this cannot be similar.
                    least = int(np.ceil(like.threshold * len(found) - 1e-6))
                    firsts.append(found[order[:len(found) - max(least, 1) + 1]])
                    sizes.append(len(found))
                kept = np.array([len(x) for x in firsts])
                place = np.arange(kept.sum()) - np.repeat(np.cumsum(kept) - kept, kept)
                size = np.repeat(sizes, kept)
                columns = {c: np.repeat(part.column(c).to_numpy(), kept) for c in ("doc", "class_id")}
                yield pa.RecordBatch.from_pydict({**columns, "element": np.concatenate(firsts).view(np.int64),
                                                  "size": size, "room": size - place})

    rare = stored(sets.select("doc", "class_id", "shingles", "counts").mapInArrow(
        cut, "doc long, class_id long, element long, size long, room long"), "rare-shingles")
    mixed = (rare.groupBy("element").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b"))
             .filter("a <> b"))
    rare = rare.join(mixed, "element", "left_semi")
    share = like.threshold / (1 + like.threshold)
    small = rare.filter(F.col("room") >= 2 * share * F.col("size") - 1e-6)
    fits = (F.expr("a.element = b.element and a.class_id <> b.class_id and (a.size, a.doc) < (b.size, b.doc)")
            & (F.least("a.room", "b.room") >= share * (F.col("a.size") + F.col("b.size")) - 1e-6))
    return small.alias("a").join(rare.alias("b"), fits).select(
        F.greatest("a.doc", "b.doc").alias("doc"), F.least("a.doc", "b.doc").alias("leader")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest connected key (``smallest``) of every ``doc`` in the pairs (``doc``, ``leader``).

    Each round points all neighbours of a key to the smallest among them, first the larger neighbours and
    then the smaller ones. Rounds grow with the logarithm of the longest chain, and aggregates keep hot
    keys from gathering in one task.
    """
    edges = stored(links.select(F.greatest("doc", "leader").alias("a"), F.least("doc", "leader").alias("b"))
                   .filter("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter("a <> b").distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(edges.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b")
                       .filter("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("doc"), F.col("b").alias("smallest"))
        state = now


def near_duplicate_classes(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, its key ``doc``, and ``class_id``.

    Documents are in one class if a chain of texts, each similar to the next, connects them; the class id is
    the smallest ``doc_id`` in it. Texts are compared by their words, whatever their case and punctuation.
    Null, empty and wordless texts are copies of each other and of nothing else. A row without a ``doc_id``
    gets a negative key drawn from its text. Rows that share an id are one document.
    """
    ship_package(docs.sparkSession)
    signed = stored(_signed(docs, like), "signatures")
    texts = signed.groupBy("words").agg(F.min(F.struct("doc", "bands", "sketch")).alias("first"))
    width = like.band_size
    # What follows a band in the signature, read in a circle.
    rest = F.expr(f"substring(concat(first.sketch, first.sketch), (place + 1) * {width} + 1, {4 * width})")
    buckets = (texts.select("first", F.posexplode("first.bands").alias("place", "band"))
               .select("first.doc", "band", rest.alias("sketch")))
    members = stored(_leaders(buckets), "leaders")
    pairs = members.filter("doc <> leader").select("doc", "leader").distinct()
    wanted = stored(pairs.select(F.explode(F.array("doc", "leader")).alias("doc")).distinct(), "wanted")
    sets = stored(_shingle_sets(docs, wanted, like).dropDuplicates(["doc"]), "shingles")
    judged = stored(_alike(pairs, sets, like), "pairs")

    unlike = judged.filter("not alike").select("doc", "leader", F.lit(True).alias("unlike"))
    mixed = members.join(unlike, ["doc", "leader"], "left").select(
        "band", "doc", "leader", F.col("sketch").alias("rest"), F.coalesce("unlike", F.lit(False)).alias("unlike"))
    led = mixed.filter("doc <> leader")
    near = _neighbours(led).select(F.greatest("doc", "leader").alias("doc"), F.least("doc", "leader").alias("leader"))
    twos = (led.groupBy("band").agg(F.max("doc").alias("doc"), F.min("doc").alias("leader"), F.count("*").alias("n"),
                                    F.bool_or("unlike").alias("unlike"))
            .filter("n = 2 and unlike").select("doc", "leader"))
    more = _alike(near.union(twos).distinct(), sets, like)
    links = judged.union(more).filter("alike").select("doc", "leader")

    classes = connected(links)
    crowd = stored(_crowd(members, classes), "crowd")
    hidden = _alike(_sharing_rare_shingles(sets.join(crowd, "doc"), like), sets, like).filter("alike")
    classes = connected(hidden.select("doc", "leader").union(classes))
    firsts = (texts.select("words", F.col("first.doc").alias("doc")).join(classes, "doc", "left")
              .select("words", F.coalesce("smallest", "doc").alias("class_id")))
    return (signed.select("doc_id", "doc", "words").join(firsts, "words")
            .select("doc_id", "doc", "class_id"))


def drop_near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Keep one document of each class: the one whose key is the class id. Columns stay as they are."""
    firsts = (near_duplicate_classes(docs, like).filter("doc = class_id")
              .select(F.col("doc").alias("__doc")).distinct())
    return (docs.withColumn("__doc", document_key(F.col("doc_id"), F.col("text")))
            .join(firsts, "__doc", "left_semi").dropDuplicates(["__doc"]).drop("__doc"))
