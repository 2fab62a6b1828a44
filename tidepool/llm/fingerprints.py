"""Fingerprints of texts that stay alike when a text is edited.

A hash that rolls over eight bytes cuts a text into chunks, wherever its last bits are zero. An edit changes
only the chunks it touches, because the cuts depend on nothing but the bytes around them. The more zero bits a
cut must have, the larger the chunks; each step doubles their mean size. The same bytes cut a text a few times
at most, so a phrase repeated many times leaves room for the rest. A fingerprint names its chunk size and lists
a short code for each chunk at this and the next larger sizes. Fingerprints with a size in common are compared
by the edit distance of their codes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from string import ascii_letters, digits

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

REACH = 8
# The smallest chunks have 4 bytes on average, and longer texts have larger ones in place of more.
SMALLEST, FEWEST, MOST = 2, 32, 128
# Places where the same eight bytes may cut a text.
REPEATS = 8
# Chunk sizes in a fingerprint; each has about half as many chunks as the one before.
SIZES = 5
LETTERS = ascii_letters + digits + "+/"
CODES = [a + b for a in LETTERS for b in LETTERS]
BYTES_AT_ONCE = 1 << 20


def _cuts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the smallest chunks, and the hash of the bytes before each."""
    ends, hashes = [], []
    for start in range(0, len(data), BYTES_AT_ONCE):
        begin = max(start - REACH + 1, 0)
        rolling = np.frombuffer(data, np.uint8, min(start + BYTES_AT_ONCE, len(data)) - begin, begin).astype(np.uint32)
        # The sum over two bytes gives that over four, and this the one over eight.
        for width, factor in (1, 0x9E3779B1), (2, 0x9E3779B1**2 % 2**32), (4, 0x9E3779B1**4 % 2**32):
            rolling[width:] += rolling[:-width] * np.uint32(factor)
        rolling ^= rolling >> 15
        rolling *= np.uint32(0x2C1B3C6D)
        rolling ^= rolling >> 13
        found = np.flatnonzero(rolling & (2**SMALLEST - 1) == 0)
        found = found[found >= start - begin]
        ends.append(found + begin + 1)
        hashes.append(rolling[found])
    return np.concatenate(ends), np.concatenate(hashes)


def _codes(text: bytes, ends: list[int]) -> str:
    """A code for each chunk; if there are too many, the last one covers the rest."""
    edges = [0, *ends[:MOST - 1], len(text)]
    return "".join(CODES[zlib.crc32(text[a:b]) % 4096] for a, b in zip(edges, edges[1:]) if a < b)


def fingerprints(texts: list[str | None]) -> Iterator[str]:
    """Fingerprint of each text; null counts as empty."""
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode())
        size += len(group[-1])
        if size > BYTES_AT_ONCE:
            yield from _group_fingerprints(group)
            group, size = [], 0
    if group:
        yield from _group_fingerprints(group)


def _group_fingerprints(texts: list[bytes]) -> Iterator[str]:
    # Zeros between the texts keep each one's cuts from depending on the text before it.
    gap = bytes(REACH)
    ends, hashes = _cuts(b"".join(gap + t for t in texts))
    start = 0
    for text in texts:
        start += REACH
        a, b = np.searchsorted(ends, (start, start + len(text)), "right")
        order = np.argsort(hashes[a:b], kind="stable")
        alike = hashes[a:b][order]
        kept = np.sort(order[np.arange(b - a) - np.searchsorted(alike, alike) < REPEATS])
        own, value = ends[a:b][kept] - start, hashes[a:b][kept].astype(np.int64) | 2**31
        zeros, level = np.log2(value & -value), SMALLEST
        start += len(text)
        if len(own) >= FEWEST:
            level = int(np.partition(zeros, -FEWEST)[-FEWEST])
        sizes = [_codes(text, own[zeros >= size].tolist()) for size in range(level, level + SIZES)]
        yield ":".join([str(level), *sizes])


def _common(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, with one bit for each code of ``a``."""
    places: dict[str, int] = {}
    for i, code in enumerate(a):
        places[code] = places.get(code, 0) | 1 << i
    free = whole = (1 << len(a)) - 1
    for code in b:
        hit = free & places.get(code, 0)
        free = (free + hit | free - hit) & whole
    return len(a) - free.bit_count()


def compare(one: str | None, other: str | None) -> float | None:
    """Likeness of two fingerprints from 0 to 1: the share of codes that need no insertion or deletion.

    It is 0 if they have no chunk size in common, and null if either is null.
    """
    if one is None or other is None:
        return None
    if one == other:
        return 1.0
    sizes = []
    for fingerprint in (one, other):
        level, *codes = fingerprint.split(":")
        sizes.append({int(level) + i: c for i, c in enumerate(codes)})
    shared = sizes[0].keys() & sizes[1].keys()
    if not shared:
        return 0.0
    a, b = ([s[min(shared)][i:i + 2] for i in range(0, len(s[min(shared)]), 2)] for s in sizes)
    return 2 * _common(a, b) / (len(a) + len(b)) if a or b else 0.0


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Fingerprint of a text column. Equal texts have equal fingerprints; a null text counts as empty."""
    return pd.Series(list(fingerprints(text.tolist())), dtype=object)


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Likeness of two columns of fingerprints; see ``compare``."""
    return pd.Series([compare(a, b) for a, b in zip(one, other, strict=True)], dtype="float64")
