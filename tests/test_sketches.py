"""Bounded-memory frequent-item summaries keep their guarantees against exact counts."""

import random
from collections import Counter


from tidepool.operators import sketches


def test_estimates_bound_true_counts(spark):
    rng = random.Random(3)
    # A skewed stream: one item holds a third of the rows, then a long Zipf-like tail.
    items = ["hot"] * 3000 + [f"w{int(rng.paretovariate(1.1))}" for _ in range(6000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(i,) for i in items], "item STRING").repartition(6)
    k = 49
    est = sketches.frequent_items(df, "item", k).collect()
    true = Counter(items)
    n = len(items)
    reported = {r.item: r.est for r in est}
    for r in est:
        assert r.lower <= true[r.item] <= r.est
        assert r.est - true[r.item] <= n / (k + 1)
    for item, c in true.items():
        if c > n / (k + 1):
            assert item in reported


def test_grouped_summaries(spark):
    rows = [(g, f"i{(i * 7 + g) % 13}") for g in range(3) for i in range(500)]
    df = spark.createDataFrame(rows, "g INT, item STRING").repartition(4)
    est = sketches.frequent_items(df, "item", 5, group_cols=["g"]).collect()
    true = Counter(rows)
    for r in est:
        assert r.lower <= true[(r.g, r.item)] <= r.est
        assert r.est - true[(r.g, r.item)] <= r.N / 6


def test_word_count_approx_guarantees(spark, data_root):
    from tidepool.operators.wordcount import word_count
    from tidepool.plans import word_count as wc
    data_dir = f"{data_root}/sf0.01"
    exact = {r.word: r.cnt for r in word_count(
        spark.read.parquet(f"{data_dir}/text_lines.parquet"), drop_empty=True).collect()}
    n = sum(exact.values())
    got = {r.word: r.est_cnt for r in wc.word_count_approx(spark, data_dir).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
    for w, e in got.items():
        assert e >= exact[w]
        assert e <= exact[w] + 0.0005 * n


def test_hot_items_approx_guarantees(spark, data_root):
    from tidepool.plans import hot_items
    data_dir = f"{data_root}/sf0.01"
    exact = {(int(r.window_end.timestamp()), r.item_id): r.cnt
             for r in hot_items.sliding_item_counts(spark, data_dir).collect()}
    totals = Counter()
    for (end, _), c in exact.items():
        totals[end] += c
    top = {}
    for r in hot_items.hot_items_job(spark, data_dir).collect():
        top.setdefault(int(r.window_end.timestamp()), set()).add(r.item_id)
    got = hot_items.hot_items_approx(spark, data_dir).collect()
    out = {}
    for r in got:
        end = int(r.window_end.timestamp())
        out.setdefault(end, set()).add(r.item_id)
        assert r.est_cnt >= exact[(end, r.item_id)]
        assert r.est_cnt <= exact[(end, r.item_id)] + 0.01 * totals[end]
    for end, items in top.items():
        for item in items:
            if exact[(end, item)] >= 0.05 * totals[end]:
                assert item in out.get(end, set())
