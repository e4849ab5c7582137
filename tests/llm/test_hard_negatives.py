"""Hard negatives against brute force over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 50), (64, 64, 64), (75, 21, 130), (0, 20, 20)])
def test_products_are_exact(shape):
    m, d, n = shape
    rng = np.random.default_rng(1)
    for size in (300, 1 << 28):
        a, b = rng.integers(-size, size, (m, d)), rng.integers(-size, size, (d, n))
        assert (hard_negatives.multiply(a, b) == a @ b).all()


def brute_force(rows, is_anchor, k):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows]
    found = set()
    for a, label, v in whole:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in whole)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:k]:
            window = [(s, i) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p][:k]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(window, 1)}
    return found


def test_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    v = rng.normal(size=(240, 20)) + 0.5
    v[150:190] = v[3]  # many equal vectors, of both labels
    rows = [(i, [float(x) for x in np.float32(w)], int(rng.integers(3)) if i % 3 else 0, "x") for i, w in enumerate(v)]
    odd = [(900, None, 1, None), (901, [1.0] * 20, None, None), (902, [float("nan")] * 20, 1, None), (903, [1.0, None] * 10, 1, None),
           (904, [1.0], 1, None), (905, [], 1, None), (None, [1.0] * 20, 1, None), (906, [float("-inf")] * 20, 1, None), (910, [3e38] * 20, 1, None)]
    table = spark.createDataFrame(rows + rows[:20] + odd, SCHEMA)  # some rows twice
    # Small blocks, so that heaps of several blocks are merged.
    got = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0, anchors_per_block=7, rows_per_block=50).collect()
    expected = brute_force(rows, lambda i: i % 10 == 0, 5)
    assert len(got) == len(expected) > 200 and {tuple(r) for r in got} == expected


def test_tables_without_negatives(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_negatives(none, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, [1.0, 0.0], 1, None), (2, [1.0, 0.0], 2, None), (3, [0.0, 0.0], 2, None)], SCHEMA)
    assert hard_negatives.mine_negatives(alone, F.lit(True)).count() == 1  # zero lies between zero and zero
