"""The prefix trie against one built turn by turn, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from touchline.llm.prefix_trie import SlotTable, prefix_trie


def _by_hand(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for p, ids in members.items():
        under = [q for q in members if q[:len(p)] == p]
        kids = [q for q in under if len(q) == len(p) + 1]
        leaves = [q for q in under if not any(r[:-1] == q for r in members if r)]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in under if q)
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(p))
        out.add((min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), len(kids), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [100_000, 40, 3])
def test_trie_matches_one_built_by_hand(spark, shard_turns):
    rng = random.Random(3)
    convs = {c: [(rng.choice("us"), rng.choice(["", "one", "two words", "a b c"]))
                 for _ in range(rng.randint(1, 6))] for c in range(80)}
    convs |= {c: [("u", "hot start"), ("s", "same answer"), ("u", "thanks a lot")] for c in range(100, 160)}
    convs |= {200: [("u", "long")] * 30, 201: [("u", "long")] * 29}
    rows = [(c, None if t == 0 else t, r if r != "s" else "s", x or None, "extra")
            for c, turns in convs.items() for t, (r, x) in enumerate(turns)] + [(None, 1, "u", "nobody's", "extra")]
    rng.shuffle(rows)
    convs[300] = []
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(4)
    ids = spark.createDataFrame([(300,), (5,), (None,)], "conv_id long")
    got = prefix_trie(turns, ids, shard_turns=shard_turns).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _by_hand(convs)


def test_without_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(turns).count() == 0


def test_slots_are_minimal_and_strangers_are_noticed():
    rng = np.random.default_rng(0)
    a, b, c = rng.integers(-2**63, 2**63, (3, 5_000))
    table = SlotTable(a, b)
    assert sorted(table.slots(a, b)) == list(range(5_000))
    assert (table.slots(a, c) == -1).all() and len(SlotTable(a[:0], b[:0]).slots(a, b)) == 5_000
    with pytest.raises(ValueError):
        SlotTable(np.array([7, 7]), np.array([1, 1]))
