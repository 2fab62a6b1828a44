"""Chunked keyed scans against brute-force Python, with chunks small enough that keys span many
of them, a hot key holding a large share of the rows, and duplicate timestamps."""

import random

import pytest

from tidepool.operators import keyed, scans, wordcount
from tidepool.operators.watermarks import with_watermark_audit


def _readings(n=400, seed=7):
    rng = random.Random(seed)
    rows, t = [], 1000
    for seq in range(1, n + 1):
        sensor = "hot" if rng.random() < 0.4 else f"s{rng.randint(1, 6)}"
        t += rng.choice([0, 0, 1, 2, 5])
        ts = t - (rng.randint(1, 40) if rng.random() < 0.1 else 0)
        rows.append((seq, sensor, ts, float(rng.choice([10, 15, 20, 25, 30, 35, 40, 20.5]))))
    return rows


SCHEMA = "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE"


@pytest.fixture(scope="module")
def rows():
    return _readings()


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _by_key(rows, order):
    out = {}
    for r in sorted(rows, key=order):
        out.setdefault(r[1], []).append(r)
    return out


@pytest.mark.parametrize("chunk", [1, 7, 50, 10_000])
def test_previous_values_two_back(df, rows, chunk):
    got = {r.seq: (r.p1, r.p2) for r in scans.previous_values(
        df, ["id"], ["timestamp", "seq"], scans.range_chunk("timestamp", chunk), "temperature",
        k=2, prefix="p").collect()}
    want = {}
    for seq_rows in _by_key(rows, lambda r: (r[2], r[0])).values():
        for i, r in enumerate(seq_rows):
            want[r[0]] = (seq_rows[i - 1][3] if i >= 1 else None,
                          seq_rows[i - 2][3] if i >= 2 else None)
    assert got == want


@pytest.mark.parametrize("chunk", [1, 13, 10_000])
def test_running_totals(df, rows, chunk):
    from pyspark.sql import functions as F
    got = {r.seq: (r.n, float(r.s), r.first_ts) for r in scans.running_totals(
        df, ["id"], ["seq"], scans.range_chunk("seq", chunk), count_out="n",
        sums={"s": F.col("temperature").cast("decimal(38,18)")},
        firsts={"first_ts": "timestamp"}).collect()}
    want = {}
    for seq_rows in _by_key(rows, lambda r: r[0]).values():
        total = 0.0
        for i, r in enumerate(seq_rows):
            total += r[3]
            want[r[0]] = (i + 1, total, seq_rows[0][2])
    assert got == want


@pytest.mark.parametrize("chunk", [1, 9, 10_000])
def test_watermark_running_max(df, rows, chunk):
    got = {r.seq: r.watermark for r in with_watermark_audit(df, 1_000_000,
                                                             chunk_rows=chunk).collect()}
    _assert_running_max(rows, got)


@pytest.mark.parametrize("chunk,fanout", [(1, 2), (3, 5), (7, 1)])
def test_running_max_carry_in_two_levels(df, rows, chunk, fanout):
    from pyspark.sql import functions as F
    got = {r.seq: r.m for r in scans.running_max_before(
        df, "seq", scans.range_chunk("seq", chunk), F.col("timestamp"), "m",
        fanout=fanout).collect()}
    best = None
    for r in sorted(rows):
        assert got[r[0]] == best
        best = r[2] if best is None else max(best, r[2])


def _assert_running_max(rows, got):
    best = None
    for r in sorted(rows):
        wm = None if best is None else best - 1
        assert (got[r[0]].timestamp() if got[r[0]] else None) == wm
        best = r[2] if best is None else max(best, r[2])


def _rising_fold(rows, horizon):
    """A direct per-sensor fold in (timestamp, seq) order."""
    out = []
    for sensor, seq_rows in _by_key(rows, lambda r: (r[2], r[0])).items():
        prev, deadline = None, None
        for r in seq_rows:
            ts, t = r[2], r[3]
            if deadline is not None and deadline < ts:
                out.append((sensor, deadline))
                deadline = None
            if prev is not None:
                if t > prev and deadline is None:
                    deadline = ts + horizon
                elif t < prev:
                    deadline = None
            prev = t
        if deadline is not None:
            out.append((sensor, deadline))
    return sorted(out)


@pytest.mark.parametrize("horizon,chunk", [(1, 3), (5, 1), (20, 100), (3, 10_000)])
def test_rising_alerts_match_fold(df, rows, horizon, chunk):
    got = sorted((r.id, r.deadline) for r in keyed.rising_alerts(
        df, horizon=horizon, chunk_seconds=chunk).collect())
    assert got == _rising_fold(rows, horizon)


def test_running_word_count_spans_chunks(spark):
    # Lines made up for the test, with a frequent word and empty tokens.
    lines = spark.createDataFrame(
        [(i, f"the x{i % 3}  the" if i % 4 else "") for i in range(1, 60)],
        "line_id BIGINT, value STRING")
    got = wordcount.running_word_count(lines, chunk_lines=4).collect()
    seen = {}
    for r in sorted(got, key=lambda r: (r.line_id, r.pos)):
        seen[r.word] = seen.get(r.word, 0) + 1
        assert r.cnt == seen[r.word]


def test_rising_alerts_with_runs_spanning_arrow_batches(spark, df, rows):
    # Tiny Arrow batches make runs continue from batch to batch within a task.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = sorted((r.id, r.deadline) for r in keyed.rising_alerts(
            df, horizon=4, chunk_seconds=5).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == _rising_fold(rows, 4)
