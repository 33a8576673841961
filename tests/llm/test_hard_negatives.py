"""Hard negatives against brute force, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from touchline.llm import hard_negatives as hn


def _by_hand(rows, is_anchor, n_pos=5, n_neg=10):
    x = {i: (label, [math.floor(256 * c) for c in v]) for i, label, v in rows}
    out = set()
    for a, (label, v) in x.items():
        if not is_anchor(a):
            continue
        s = sorted(((-sum(p * q for p, q in zip(v, w)), i) for i, (_, w) in x.items() if i != a))
        for p, pos in [t for t in s if x[t[1]][0] == label][:n_pos]:
            hard = [t for t in s if x[t[1]][0] != label and 30 * -p <= 100 * -t[0] <= 90 * -p][:n_neg]
            out |= {(a, pos, r, i, -p, -n) for r, (n, i) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("part_rows,block", [(8_192, 2_048), (70, 7)])
def test_matches_brute_force(spark, monkeypatch, part_rows, block):
    monkeypatch.setattr(hn, "PART_ROWS", part_rows)
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", block)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 11)) * 0.2
    x[50:90] = x[3]                                   # many ties
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(x)]
    odd = [(None, 1, [0.1] * 11), (900, None, [0.1] * 11), (910, 1, None), (920, 1, [None] * 11),
           (930, 1, [float("nan")] * 11), (940, 1, [float("inf")] * 11), rows[10]]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<double>")
    got = hn.hard_negatives(df, "vec_id % 10 = 0").collect()
    want = _by_hand(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want


def test_every_part_is_searched_when_tasks_are_not_merged(spark, monkeypatch):
    monkeypatch.setattr(hn, "PART_ROWS", 40)
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 7)
    rng = np.random.default_rng(6)
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(rng.normal(size=(300, 5)))]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        got = {tuple(r) for r in hn.hard_negatives(df, "vec_id % 10 = 0").collect()}
    finally:
        spark.conf.set(merge, before)
    assert got == _by_hand(rows, lambda i: i % 10 == 0)


def test_large_scores_are_exact(spark):
    rng = np.random.default_rng(7)
    rows = [(i, i % 2, (v * 2e6).tolist()) for i, v in enumerate(rng.normal(size=(60, 4)))]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>")
    got = {tuple(r) for r in hn.hard_negatives(df, "vec_id % 10 = 0").collect()}
    assert got == _by_hand(rows, lambda i: i % 10 == 0) and max(r[4] for r in got) > 2 ** 63 // 100


def test_empty_table_and_single_label(spark):
    df = spark.createDataFrame([(0, 1, [0.5]), (1, 1, [0.5])], "vec_id long, label int, vector array<double>")
    assert hn.hard_negatives(df, "vec_id = 0").count() == 0
    assert hn.hard_negatives(df.limit(0), "vec_id = 0").count() == 0


def test_lookups_give_exact_inner_products():
    x, a = np.random.default_rng(0).integers(-2_000, 2_000, (2, 50, 13))
    planes = hn.pack_planes(x, 12)
    assert (hn.scores(planes, hn.subset_sums(a)) == x @ a.T).all()
