import math

import numpy as np

from landfall.llm import top_products as t


def plain_top(rows, asked, k):
    """All products by brute force."""
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, v in dict(usable).items():
        if asked(q):
            best = sorted((-sum(a * b for a, b in zip(v, u)), i) for i, u in usable if i != q)[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    return out


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(t, "BLOCK", 64)
    draw = np.random.default_rng(4)
    centres = draw.normal(0, 1, (5, 24))
    data = centres[draw.integers(0, 5, 700)] + draw.normal(0, 0.3, (700, 24))
    data *= draw.lognormal(0, 0.7, (700, 1))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(i + 700, list(rows[i][1])) for i in range(40)]  # ties
    rows += [(800, None), (810, [float("nan")] * 24), (820, [None] + [1.0] * 23), (None, [1.0] * 24), (830, [0.0] * 24)]
    rows += [(840, [float("inf")] * 24), (850, [1.0, -2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = [tuple(r) for r in t.top_products(df, lambda i: i % 10 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_top(rows, lambda i: i % 10 == 0, 10)


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in t.top_products(df, lambda i: i == 0).collect())
    assert got == [(0, 1, 1, 2048 * 1024), (0, 2, 2, -1024 * 1024)]
    assert t.top_products(df.limit(0), lambda i: i == 0).count() == 0
