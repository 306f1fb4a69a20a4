"""Hard negatives against brute force on made-up vectors."""

import math
import random

import pytest

from pyspark.sql import functions as F

from smogline.llm import hard_negatives

FIELDS = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, is_anchor, k=5):
    whole = {}
    for i, v, label, _ in sorted((r for r in rows if None not in r[:3]), key=lambda r: r[0]):
        if all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(256 * x) for x in v])
            whole[i] = min(whole.get(i, row), row)
    out = []
    for a, (label, v) in whole.items():
        if is_anchor(a):
            ranked = sorted((-sum(map(int.__mul__, v, w)), i, other) for i, (other, w) in whole.items() if i != a)
            for p, i in [(-s, i) for s, i, other in ranked if other == label][:k]:
                hard = [(j, -s) for s, j, other in ranked if other != label and 80 * p <= -100 * s <= 100 * p][:k]
                out += [(a, i, rank, j, p, s) for rank, (j, s) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("size, n_parts", [(1.0, 1), (1.0, 3), (4000.0, 1)])
def test_hard_negatives(spark, monkeypatch, size, n_parts):
    rng = random.Random(5)
    f32 = lambda x: round(x * 64) / 64 * size
    vector = lambda: [f32(rng.gauss(0.05, 0.3)) for _ in range(40)]
    common = vector()
    rows = [(i, common if i % 3 == 0 else vector(), rng.randrange(4), "x") for i in range(900)]
    rows += [(5, vector(), 1, "x"), rows[7], (None, vector(), 1, "x"), (1001, None, 1, "x"), (1002, vector(), None, "x")]
    rows += [(1010, [math.nan] * 40, 1, "x"), (1020, [math.inf, 0.0], 1, "x"), (1030, [None, 1.0], 1, "x"), (1040, [], 1, "x"), (1050, [1.0] * 7, 1, "x"), (1060, common, 77, "x")]
    if n_parts > 1:
        monkeypatch.setattr(hard_negatives, "ANCHORS", 40)
    got = hard_negatives.mine(spark.createDataFrame(rows, FIELDS), F.col("vec_id") % 10 == 0).collect()
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(want) > 1000 and sorted(map(tuple, got)) == want


def test_no_vectors(spark):
    assert hard_negatives.mine(spark.createDataFrame([], FIELDS), F.lit(True)).count() == 0
    assert hard_negatives.mine(spark.createDataFrame([(1, [1.0], 2, "x")], FIELDS), F.lit(True)).count() == 0
