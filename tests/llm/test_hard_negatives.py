"""Hard negatives against a plain search over all pairs."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, score string, owner int"


def expected(rows, anchor_ids, n=5):
    usable = [(i, y, v) for i, y, v in rows if None not in (i, y, v) and None not in v]
    anchors = {}
    for i, y, v in usable:
        if i in anchor_ids:
            anchors[i] = min(anchors.get(i, (y, v)), (y, v))
    found = []
    for anchor, (label, vector) in anchors.items():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, y) for i, y, v in usable)
        positives = [(i, -s) for s, i, y in scored if y == label and i != anchor][:n]
        for positive, top in positives:
            hard = [(i, -s) for s, i, y in scored if y != label and 80 * top <= -100 * s <= 100 * top][:n]
            found += [(anchor, positive, r, i, top, s) for r, (i, s) in enumerate(hard, 1)]
    return Counter(found)


@pytest.fixture(scope="module")
def rows():
    draw = Random(3)
    made = [(i, draw.randrange(4), [draw.randrange(-9, 30) for _ in range(draw.choice([9, 9, 9, 4, 11]))])
            for i in range(1500)]
    made += [(5000 + i, 1, [7] * 9) for i in range(40)]  # many ties
    return made + [(10, 2, made[10][2]), made[20], made[21], (None, 1, [1]), (3, None, [1]), (4, 1, None),
                   (30, 1, [1, None]), (40, 1, [])]


@pytest.mark.parametrize("anchors_at_once", [8192, 7])
def test_all_hard_negatives(spark, rows, anchors_at_once):
    items = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    got = hard_negatives.mine_hard_negatives(items, F.col("vec_id") % 50 == 0, anchors_at_once=anchors_at_once)
    assert Counter(map(tuple, got.collect())) == expected(rows, range(0, 6000, 50))
    assert got.count()


def test_nothing_to_mine(spark, rows):
    items = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    assert hard_negatives.mine_hard_negatives(items.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(items, F.lit(False)).count() == 0


def test_product_of_any_shape_is_exact():
    draw = np.random.default_rng(1)
    for rows, inner, columns in [(70, 33, 41), (1, 9, 9), (64, 64, 64), (17, 0, 20)]:
        a, b = draw.integers(-2**28, 2**28, (rows, inner)), draw.integers(-2**28, 2**28, (inner, columns))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_components_become_integers(spark):
    given = [([0.5, -0.001, 1.0],), ([float("nan")],), ([1.0, float("-inf")],), ([None],), (None,), ([],)]
    got = spark.createDataFrame(given, "v array<float>").select(hard_negatives.quantized(F.col("v"))).collect()
    assert [r[0] for r in got] == [[128, -1, 256], None, None, None, None, []]
