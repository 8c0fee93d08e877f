import math

import numpy as np
import pytest

from chirpline.llm import nearest
from chirpline.llm.nearest import nearest_neighbours, quantised, rough_distances


def brute_force(rows, is_query, k):
    good = {i: np.array(v, float) for i, v in rows if i is not None and v
            and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in filter(is_query, good):
        near = sorted((float(np.sqrt(((good[c] - good[q]) ** 2).sum())), c)
                      for c in good if c != q and len(good[c]) == len(good[q]))
        out[q] = near[:k]
    return out


def test_bounds_hold():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(50, 33)), rng.normal(size=(70, 33)) * 5
    rough, error = rough_distances(quantised(a), quantised(b))
    exact = np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2))
    assert (np.abs(rough - exact) <= error).all()


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 97)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 11)
    monkeypatch.setattr(nearest, "TILE", 40)
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 460)]  # many ties
    rows += [(500, None), (501, []), (502, [0.0] * 8), (503, [1.0, None] * 4), (504, [float("nan")] * 8),
             (505, [float("inf")] * 8), (None, [1.0] * 8), (510, [1.0, 2.0]), (520, [1.0, 2.5]), (3, rows[3][1])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, score string")
    found = {}
    for r in nearest_neighbours(frame, frame.where("vec_id % 10 = 0"), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
        assert r["rank"] == len(found[r["query_id"]])
    expected = brute_force(rows, lambda i: i % 10 == 0, 7)
    assert {q: [i for _, i in near] for q, near in found.items()} == {
        q: [i for _, i in near] for q, near in expected.items()}
    for q, near in found.items():
        assert [d for d, _ in near] == pytest.approx([d for d, _ in expected[q]], rel=1e-12)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(frame, frame).collect() == []
