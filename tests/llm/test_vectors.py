"""Top-k search against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from cobble.llm import vectors


def brute(rows, k):
    def usable(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and usable(v)]
    out = []
    for q, a in whole:
        if q % 100 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 60)
    monkeypatch.setattr(vectors, "ROW_BLOCK", 150)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 4)
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(12, 8))
    rows = [(i, (centers[i % 12] + rng.normal(size=8) * 0.1).astype(np.float32).tolist()) for i in range(1500)]
    rows += [(i, rows[7][1]) for i in range(2000, 2500)]  # one vector in a quarter of all rows
    rows += [(3000, None), (3100, [1.0, None]), (3200, [float("nan")] * 8), (3300, [float("inf")] * 8), (None, rows[0][1]),
             (3400, [0.0] * 8), (3500, []), (3600, [1e5] * 8), (3700, [-0.25, 0.5])]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<float>, id int, cell string")
    got = vectors.nearest(table, F.col("id") % 100 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows, 10)


def test_few_rows_and_none(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, 4.0]), (100, [3.0, 4.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, vectors.nearest(table, F.col("id") % 100 == 0).collect())) == brute(rows, 10)
    assert vectors.nearest(table.limit(0), F.col("id") % 100 == 0).count() == 0
