"""Hard negatives: for an anchor and an example of its class, the closest examples of other classes.

Scores are inner products of integer vectors, so results don't depend on the order of additions. Anchors are
taken in groups of bounded size. Every task multiplies a group with its candidates tile by tile, by Strassen's
scheme, and keeps the best few for each anchor; these short lists merge across tasks. A first pass finds the
positives, a second one the negatives whose scores lie in a window below each positive's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import stored
from tidepool.session import ship_package

TILE = 1024
# Below this size numpy's own product is faster than another division into quarters.
LEAF = 8
NONE_YET = np.iinfo(np.int64).min


def quantized(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for vectors with a null or non-finite component."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices with seven products of quarters in place of eight.

    Odd sizes are padded with zeros. Sums may wrap around on the way; the result is exact where it fits in 64
    bits.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1, m2, m3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    m4, m5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    m6, m7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c], out[:r, c:] = m1 + m4 - m5 + m7, m3 + m5
    out[r:, :c], out[r:, c:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :columns]


class BestLists:
    """The ``size`` best (score, id) of each owner; higher scores come first, then smaller ids."""

    def __init__(self, owners: int, size: int):
        self.size = size
        self.owner, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        # A row must reach this score to enter its owner's list.
        self.least = np.full(owners, NONE_YET)

    def add(self, owner: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(owner):
            return
        owner, score = np.append(self.owner, owner), np.append(self.score, score)
        ids = np.append(self.id, ids)
        order = np.lexsort((ids, ~score, owner))
        owner, score, ids = owner[order], score[order], ids[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        keep = rank < self.size
        full = rank == self.size - 1
        self.least[owner[full]] = score[full]
        self.owner, self.score, self.id = owner[keep], score[keep], ids[keep]


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of Arrow lists, cut or filled with zeros to ``width`` columns."""
    lengths = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    row, column = np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values))
    column -= np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = column < width
    out[row[inside], column[inside]] = values[inside]
    return out


# Owners, candidates' columns and scores of the pairs in a tile that may enter a list.
Choice = Callable[[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _best(candidates: DataFrame, vectors: np.ndarray, owners: int, size: int, choose: Choice) -> DataFrame:
    """The best candidates of every owner: ``owner``, ``rank`` from 1, ``id`` and ``score``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestLists(owners, size)
        for whole in batches:
            for at in range(0, whole.num_rows, TILE):
                tile = whole.slice(at, TILE)
                ids, labels = tile.column(0).to_numpy(), tile.column(1).to_numpy()
                others = np.ascontiguousarray(_matrix(tile.column(2), vectors.shape[1]).T)
                for start in range(0, len(vectors), TILE):
                    part = slice(start, start + TILE)
                    owner, column, score = choose(part, strassen(vectors[part], others), ids, labels, best.least)
                    best.add(owner, score, ids[column])
        yield pa.RecordBatch.from_arrays([pa.array(best.owner), pa.array(best.id), pa.array(best.score)],
                                         ["owner", "id", "score"])

    order = Window.partitionBy("owner").orderBy(F.desc("score"), "id")
    return (candidates.mapInArrow(scan, "owner long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size))


def _mine(candidates: DataFrame, anchors: pa.Table, n_positives: int, n_negatives: int,
          window: tuple[int, int]) -> DataFrame:
    """Hard negatives of one group of anchors."""
    anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    lists = anchors["vector"].combine_chunks()
    vectors = _matrix(lists, max(np.diff(lists.offsets.to_numpy()).max(), 1))

    def same_class(part, scores, ids, labels, least):
        fits = ((scores >= least[part, None]) & (anchor_labels[part, None] == labels)
                & (anchor_ids[part, None] != ids))
        row, column = np.nonzero(fits)
        return row + part.start, column, scores[row, column]

    # At most n_positives rows for each anchor of the group.
    found = _best(candidates, vectors, len(vectors), n_positives, same_class).toArrow()
    place = found["owner"].to_numpy() * n_positives + found["rank"].to_numpy() - 1
    low, high = np.ones(len(vectors) * n_positives, np.int64), np.zeros(len(vectors) * n_positives, np.int64)
    high[place] = [s * window[1] // 100 for s in found["score"].to_pylist()]
    low[place] = [-(-s * window[0] // 100) for s in found["score"].to_pylist()]
    low, high = low.reshape(-1, n_positives), high.reshape(-1, n_positives)

    def other_class(part, scores, ids, labels, least):
        least = np.maximum(least.reshape(-1, n_positives)[part], low[part])
        # Few pairs reach any of an anchor's windows.
        top, bottom = high[part].max(1, keepdims=True), least.min(1, keepdims=True)
        row, column = np.nonzero((scores >= bottom) & (scores <= top) & (anchor_labels[part, None] != labels))
        score = scores[row, column]
        pair, positive = np.nonzero((score[:, None] >= least[row]) & (score[:, None] <= high[part][row]))
        return (row[pair] + part.start) * n_positives + positive, column[pair], score[pair]

    negatives = _best(candidates, vectors, low.size, n_negatives, other_class)
    positives = candidates.sparkSession.createDataFrame(
        pa.table({"pair": place, "anchor_id": anchor_ids[found["owner"].to_numpy()], "positive_id": found["id"],
                  "positive_score": found["score"]}))
    return (negatives.join(positives, F.expr("owner = pair"))
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def mine_hard_negatives(items: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5,
                        window: tuple[int, int] = (80, 100), anchors_at_once: int = 8192) -> DataFrame:
    """Hard negatives for the anchors among ``items`` (``vec_id``, ``label``, ``vector``, an array of integers).

    An anchor's positives are the ``n_positives`` other items of its label with the highest scores, fewer if
    there are fewer. For each of them, the result has the ``n_negatives`` best items of other labels that
    score between ``window`` percent of the positive's score: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``. Ties go to the smaller ``vec_id``.

    Items with a null in any of the three columns or in the vector take no part. Missing components of shorter
    vectors are zero. A repeated item counts as often as it occurs, but not as its own positive; of anchors
    that share an id, the one with the smallest label and vector is taken. An empty table gives an empty
    result. Scores must fit in 64 bits.

    Tasks hold ``anchors_at_once`` vectors, and the items are read twice for each such group.
    """
    ship_package(items.sparkSession)
    usable = (items.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           F.col("vector").cast("array<long>").alias("vector"), is_anchor.alias("is_anchor"))
              .filter("vec_id is not null and label is not null and vector is not null"
                      " and not exists(vector, x -> x is null)"))
    anchors = stored(usable.filter("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("one"))
                     .select("vec_id", "one.*"), "anchors")
    groups = -(-anchors.count() // anchors_at_once)
    candidates, mined = usable.drop("is_anchor"), []
    for number in range(max(groups, 1)):
        group = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(max(groups, 1))) == number).toArrow()
        if group.num_rows:
            mined.append(stored(_mine(candidates, group, n_positives, n_negatives, window), "hard-negatives"))
    if not mined:
        return items.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, "
                                                      "negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, mined)
