"""Fingerprints of texts made up for the tests."""

import zlib
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import TEXTS
from tidepool.llm import fingerprints


def prose(seed, n):
    draw = Random(seed)
    return " ".join("".join(draw.choices("aeinorstlé", k=draw.randrange(2, 9))) for _ in range(n))


def test_equal_texts_have_equal_fingerprints_wherever_they_stand(spark, documents):
    got = documents.select("text", fingerprints.fingerprint("text").alias("f")).collect()
    plain = {t: next(fingerprints.fingerprints([t])) for _, t in TEXTS}
    assert all(r.f == plain[r.text] for r in got)
    assert plain[None] == plain[""] and len(set(plain.values())) == len(set(plain)) - 1


def test_cuts_do_not_depend_on_where_the_text_is_read(monkeypatch):
    texts = [prose(i, 300 * i) for i in range(6)]
    whole = list(fingerprints.fingerprints(texts))
    monkeypatch.setattr(fingerprints, "BYTES_AT_ONCE", 1001)
    assert list(fingerprints.fingerprints(texts)) == whole


def test_codes_cover_the_whole_text():
    text = prose(1, 500).encode()
    _, *sizes = next(fingerprints.fingerprints([text.decode()])).split(":")
    changed = next(fingerprints.fingerprints([text.decode() + "!"])).split(":")[1:]
    assert all(a[:-4] == b[:len(a) - 4] and a != b for a, b in zip(sizes, changed))
    assert fingerprints._codes(b"abc", []) == fingerprints.CODES[zlib.crc32(b"abc") % 4096]


@pytest.mark.parametrize("words", [40, 400, 4000, 40_000])
def test_likeness_follows_the_shared_part(words):
    text, other = prose(2, words), prose(3, words)
    begun = text[:len(text) * 3 // 4] + other[:len(text) // 4]
    amid = text[:len(text) // 2] + " a few new words " + text[len(text) // 2:]
    a, b, c, d = fingerprints.fingerprints([text, other, begun, amid])
    assert fingerprints.compare(a, a) == 1 and fingerprints.compare(a, b) < 0.2
    assert 0.5 < fingerprints.compare(a, c) < 0.95 and fingerprints.compare(a, d) > 0.8
    assert fingerprints.compare(a, c) == fingerprints.compare(c, a)


def test_a_repeated_phrase_does_not_hide_the_rest():
    spam = "buy now cheap " * 2000
    a, b, c = fingerprints.fingerprints([prose(4, 500) + spam, prose(4, 500) + spam[:9000], prose(5, 500) + spam])
    assert fingerprints.compare(a, b) > 0.7 > fingerprints.compare(a, c)


def test_longest_common_subsequence():
    draw = Random(6)
    for _ in range(50):
        a, b = (draw.choices("abcd", k=draw.randrange(12)) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next_row(row, x, b)
        assert fingerprints._common(a, b) == row[-1]


def _next_row(row, x, b):
    new = [0]
    for j, y in enumerate(b):
        new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
    return new


def test_likeness_column(spark):
    far, near = (next(fingerprints.fingerprints([prose(7, n)])) for n in (5, 60_000))
    rows = spark.createDataFrame([(far, far), (far, near), (None, far)], "a string, b string")
    got = [r[0] for r in rows.select(fingerprints.likeness("a", "b")).collect()]
    assert got == [1.0, 0.0, None]
    assert rows.limit(0).select(fingerprints.fingerprint(F.col("a"))).count() == 0
