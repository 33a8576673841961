"""Vector search against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np

from touchline.llm import near_vectors, top_k


def test_top_k_matches_brute_force(spark):
    x = np.random.default_rng(0).integers(-50, 50, (400, 8))
    x[100:160] = x[7]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(None, [1] * 8), (999, None)],
                                 "vec_id long, vector array<long>")
    got = {}
    for r in top_k.top_k(rows, rows.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    for q in range(0, 400, 20):
        want = sorted(((int(x[q] @ x[i]), i) for i in range(400) if i != q), key=lambda t: (-t[0], t[1]))[:5]
        assert got[q] == want
    assert top_k.top_k(rows.limit(0), rows).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    x = np.repeat(rng.normal(size=(60, 16)), 5, axis=0) + 0.12 * rng.normal(size=(300, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1_000, None), (1_001, [0.0] * 16), (1_002, [None] * 16), (1_003, [float("nan")] * 16), (1_004, rows[0][1])]
    got = near_vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, vector array<double>"))
    got = {r.vec_id: r for r in got.collect()}
    u = np.vstack([x, x[:1]])
    u /= np.linalg.norm(u, axis=1)[:, None]
    links = (u @ u.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in [*range(300), 1_004]])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert got[1_004].component_id == got[0].component_id and not got[1_004].kept
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1_000, 1_004))
