"""Hard negatives against scores of all pairs in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import hard_negatives as mining

VECTORS = "vec_id long, embedding array<float>, label int"


def expected(rows: list[tuple]) -> list[tuple]:
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if i is not None and label is not None and v is not None
             and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in whole:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in whole if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, j) for s, j, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(i, positive, rank, j, -p, -s) for rank, (s, j) in enumerate(near[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("anchors", [3, 8192])
def test_all_pairs(spark, monkeypatch, anchors):
    """Random vectors around a few centres, with copies, odd values and a label that occurs once."""
    monkeypatch.setattr(mining, "ANCHORS", anchors)
    rng = np.random.default_rng(anchors)
    centres = rng.normal(size=(6, 20)) / 4
    rows = [(i, (centres[i % 6] + rng.normal(size=20) * rng.choice([0.02, 0.2])).astype(np.float32).tolist(), i % 4)
            for i in range(240)]
    rows += [(240 + i, rows[10][1], i % 3) for i in range(20)]
    rows += [(300, [float("nan")] * 20, 1), (310, None, 1), (320, rows[0][1], None), (None, rows[0][1], 0),
             (330, [None] + rows[0][1][1:], 0), (340, [float("inf")] * 20, 0), (350, [], 2), (360, [0.5, 0.25], 1),
             (370, rows[3][1], 99), (380, [-x for x in rows[0][1]], 0), (390, [1e6] * 20, 1), (391, [1e6] * 20, 2),
             (392, [1e6] * 19 + [1e6 + 1], 1)]
    found = mining.hard_negatives(spark, spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_pruning_keeps_every_pair_that_reaches_its_limit():
    rng = random.Random(2)
    for width in (1, 8, 9, 64):
        a, b = (np.array([[rng.randrange(-90, 90) for _ in range(width)] for _ in range(n)]) for n in (20, 70))
        scores = a @ b.T
        limits = np.quantile(scores, 0.9, axis=1)
        i, j, score = mining.reaching(a, limits, b)
        assert sorted(zip(i, j, score)) == sorted((i, j, scores[i, j]) for i, j in np.argwhere(scores >= limits[:, None]))


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert mining.hard_negatives(spark, empty, F.col("vec_id") % 10 == 0).count() == 0
    rows = [(0, [1.0, 0.0], 1), (1, [0.9, 0.0], 1), (2, [0.8, 0.0], 2), (2, [0.8, 0.0], 2), (0, [1.0, 0.0], 2)]
    vectors = spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 AS anchor", "2 AS vector", "3 AS x", "4 AS score")
    found = mining.hard_negatives(spark, vectors, F.col("vec_id") == 0).collect()
    # The second row with id 0 has label 2, and its positives are the two rows with id 2.
    assert sorted(r[:4] for r in found) == [(0, 1, 1, 2), (0, 1, 2, 2)]
