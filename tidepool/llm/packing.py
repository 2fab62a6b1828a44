"""Packing of documents into training sequences of a fixed number of tokens.

Only the number of pieces of each length matters for a good packing. That histogram has at most as
many rows as a sequence has tokens, however large the corpus is, and a bin-completion search over it
gives a short list of fillings with the number of times to use each. Every piece then finds its place
from its length and its rank among the pieces of that length, which Spark computes in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import stored
from tidepool.llm.tokens import END_ID, id_lists, shared_encoder, text_groups, tokenizer_json
from tidepool.session import ship_package

CAPACITY = 4096

# Lengths in one sequence, longest first, and how many sequences are filled like that.
Filling = tuple[tuple[int, ...], int]


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Encode whole texts, end each with id 1, and cut those over ``capacity`` tokens.

    Returns one row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids`` and their checksum ``ids_crc32``. All pieces of a document but the last have
    ``capacity`` tokens. A null or empty text becomes the end id alone.
    """
    ship_package(docs.sparkSession)
    definition = tokenizer_json(tokenizer)
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        for batch in text_groups(batches):
            rows, pieces = [], []
            for row, ids in enumerate(encoder.encode(batch.column(1).to_pylist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    rows.append((row, piece, start // 4))
                    pieces.append(ids[start:start + 4 * capacity])
            row, piece, start = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array([len(x) // 4 for x in pieces], pa.int64()),
                 id_lists(pieces), pa.array([zlib.crc32(x) for x in pieces], pa.int64())],
                ["doc_id", "piece", "start", "length", "ids", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long")


def fewest_bins(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing of ``counts`` can go below."""
    if not counts:
        return 0
    lengths = np.array(sorted(counts), np.int64)
    number = np.array([counts[x] for x in lengths.tolist()], np.int64)
    items = np.concatenate([[0], np.cumsum(number)])
    tokens = np.concatenate([[0], np.cumsum(number * lengths)])
    half = np.searchsorted(lengths, capacity // 2, "right")
    small = np.concatenate([[0], lengths[:half]])
    # Pieces over half a sequence need one each; those of at least `small` must fit beside them.
    beside = np.maximum(np.searchsorted(lengths, capacity - small, "right"), half)
    low = np.searchsorted(lengths, small, "left")
    room = (items[beside] - items[half]) * capacity - (tokens[beside] - tokens[half])
    more = np.maximum(0, -(-(tokens[half] - tokens[low] - room) // capacity))
    return int(max(-(-tokens[-1] // capacity), (items[-1] - items[half] + more).max()))


class _Lengths:
    """The pieces still to be packed, as sorted lengths and the number of each."""

    def __init__(self, counts: dict[int, int]):
        self.counts = Counter({length: n for length, n in counts.items() if n})
        self.sorted = sorted(self.counts)

    def change(self, filling: tuple[int, ...], times: int) -> None:
        for length, n in Counter(filling).items():
            before = self.counts[length]
            self.counts[length] = before + n * times
            if not before:
                insort(self.sorted, length)
            elif not self.counts[length]:
                self.sorted.pop(bisect_right(self.sorted, length) - 1)

    def fits(self, room: int, used: tuple[int, ...], many: int = 1) -> list[int]:
        """The ``many`` largest lengths that fit into ``room`` and are not used up by ``used``."""
        found, at = [], bisect_right(self.sorted, room) - 1
        while at >= 0 and len(found) < many:
            length = self.sorted[at]
            if self.counts[length] > used.count(length):
                found.append(length)
            at -= 1
        return found

    def repeats(self, filling: tuple[int, ...]) -> int:
        return min(self.counts[length] // n for length, n in Counter(filling).items())

    def best_fit(self, capacity: int) -> tuple[int, ...]:
        """The longest piece, followed by the longest that fits, until none does."""
        filling, room = (self.sorted[-1],), capacity - self.sorted[-1]
        while found := self.fits(room, filling):
            filling, room = filling + (found[0],), room - found[0]
        return filling

    def completions(self, capacity: int, breadth: int, steps: int) -> list[tuple[int, ...]]:
        """Undominated fillings around the longest piece, least waste first, then longest pieces first.

        A filling is dominated if another piece still fits, or if one of its pieces could make way for a
        longer one. ``breadth`` lengths are tried at each place and ``steps`` places in all.
        """
        longest = self.sorted[-1]
        open_, found = [((longest,), capacity - longest)], {self.best_fit(capacity)}
        while open_ and steps:
            steps -= 1
            filling, room = open_.pop()
            top = min(room, filling[-1])
            if self.counts[room] > filling.count(room) and room <= top:
                found.add(filling + (room,))
                continue
            following = self.fits(top, filling, breadth)
            if not following and not self.fits(room, filling):
                found.add(filling)
            open_ += [(filling + (x,), room - x) for x in reversed(following)]

        def dominated(filling: tuple[int, ...]) -> bool:
            waste = capacity - sum(filling)
            return waste > 0 and any(
                longer > x for x in set(filling[1:]) for longer in self.fits(x + waste, filling))

        kept = [f for f in found if not dominated(f)] or [self.best_fit(capacity)]
        return sorted(kept, key=lambda f: (sum(f), f), reverse=True)


def plan_fillings(counts: dict[int, int], capacity: int = CAPACITY, nodes: int = 20_000,
                  breadth: int = 4, steps: int = 60) -> list[Filling]:
    """Fill as few sequences of ``capacity`` as the search finds for ``counts`` pieces of each length.

    A best-fit packing is the first incumbent. The branch-and-bound search completes one bin after the
    other around the longest piece left, uses each filling as often as the pieces allow, and turns back
    once the waste so far rules out an improvement. It ends at the lower bound, when the search space is
    exhausted, or after ``nodes`` fillings with the best packing found. Its work depends on the number of
    different lengths and not on the number of pieces.
    """
    left, best = _Lengths(counts), []
    while left.sorted:
        filling = left.best_fit(capacity)
        best.append((filling, left.repeats(filling)))
        left.change(filling, -best[-1][1])
    fewest, total = fewest_bins(counts, capacity), sum(x * n for x, n in counts.items())
    bins = sum(n for _, n in best)

    left, path, waste = _Lengths(counts), [], 0
    branches = [iter(left.completions(capacity, breadth, steps) if left.sorted else ())]
    while branches and bins > fewest and nodes:
        filling = next(branches[-1], None)
        if filling is None:
            branches.pop()
            if path:
                filling, times = path.pop()
                left.change(filling, times)
                waste -= times * (capacity - sum(filling))
            continue
        nodes -= 1
        times = left.repeats(filling)
        more = times * (capacity - sum(filling))
        if total + waste + more > (bins - 1) * capacity:
            continue
        left.change(filling, -times)
        path.append((filling, times))
        waste += more
        if left.sorted:
            branches.append(iter(left.completions(capacity, breadth, steps)))
        else:
            best, bins = list(path), sum(n for _, n in path)
            branches.append(iter(()))
    return best


def _places(fillings: list[Filling]) -> tuple[np.ndarray, ...]:
    """For runs of ranks of one length: first key, first sequence, sequences, and offsets in them.

    A key is a length and a rank in one integer, so that a single search finds a piece's run.
    """
    rank: Counter[int] = Counter()
    rows, sequence = [], 0
    for filling, times in fillings:
        offset = 0
        for length in filling:
            rows.append(((length << 44) + rank[length], sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    rows.sort()
    return tuple(np.array(rows, np.int64).reshape(-1, 3).T)


def pack(pieces: DataFrame, capacity: int = CAPACITY, nodes: int = 20_000) -> DataFrame:
    """Place pieces of at most ``capacity`` tokens into as few sequences as the search finds.

    ``pieces`` needs a column ``length``, from 1 to ``capacity``. Its columns return with ``sequence_id``
    and ``offset`` (columns of those names are replaced); the pieces of a sequence follow each other
    without gaps from offset 0. Equal rows are packed as often as they occur.
    """
    ship_package(pieces.sparkSession)
    numbered = stored(pieces.drop("sequence_id", "offset")
                      .withColumn("__row", F.monotonically_increasing_id()), "packing")
    # The upper bits of the row number tell which task wrote the row, so each group here is bounded.
    rows = numbered.select("__row", "length", F.shiftright("__row", 33).alias("part"))
    groups = rows.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = (Window.partitionBy("length").orderBy("part")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = groups.select("part", "length",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    firsts, sequences, offsets = _places(plan_fillings(counts, capacity, nodes))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy() << 44) + rank.to_numpy()
        run = np.searchsorted(firsts, key, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + key - firsts[run], "offset": offsets[run]})

    inside = Window.partitionBy("part", "length").orderBy("__row")
    placed = (rows.withColumn("rank", F.row_number().over(inside) - 1)
              .join(before, ["part", "length"])
              .select("__row", place("length", F.col("rank") + F.col("before")).alias("at")))
    return (numbered.join(placed, "__row")
            .select(*[c for c in numbered.columns if c != "__row"], "at.sequence_id", "at.offset"))
