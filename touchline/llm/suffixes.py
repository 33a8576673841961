"""Suffix arrays of integer sequences in numpy, sized for one shard."""

from __future__ import annotations

import numpy as np


def sort_suffixes(keys: np.ndarray, width: int, depth: int) -> np.ndarray:
    """Positions in the order of their suffixes' first ``depth`` symbols.

    ``keys[i]`` orders the ``width`` symbols from i on.  Larsson-Sadakane
    refinement: each pass orders the suffixes still tied by the rank of the
    suffix ``width`` further on, which doubles the compared length, and leaves
    those already alone in their group untouched."""
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    rank = np.zeros(n, dtype=np.int64)
    tied, first = np.arange(n), keys[order]
    while n:
        starts = np.concatenate([[True], first[1:] != first[:-1]])
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(starts, np.arange(len(tied)), 0))]
        alone = starts & np.concatenate([starts[1:], [True]])
        tied = tied[~alone]
        if width >= depth or not len(tied):
            break
        at = order[tied]
        later = at + width
        after = np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0)
        first = rank[at] * (n + 1) + after
        turn = np.argsort(first, kind="stable")
        order[tied], first = at[turn], first[turn]
        width *= 2
    return order


def common_prefixes(values: np.ndarray, order: np.ndarray, cap: int, lanes: int = 4096) -> np.ndarray:
    """For each position, how many symbols (at most ``cap``) its suffix shares
    with the suffix sorted just before it.

    Kasai's walk in text order, where a prefix shrinks by at most one from one
    position to the next, taken over many blocks of the text at once."""
    n = len(values)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, dtype=np.int32)
    block = -(-n // lanes) if n else 0
    starts = np.arange(0, n, block) if n else np.zeros(0, dtype=np.int64)
    h = np.zeros(len(starts), dtype=np.int64)
    for step in range(block):
        i = np.minimum(starts + step, n - 1)
        j = before[i]
        h = np.where(j >= 0, np.maximum(h - 1, 0), 0)
        run = np.flatnonzero(j >= 0)
        while len(run):
            a, b = i[run] + h[run], j[run] + h[run]
            more = (h[run] < cap) & (np.maximum(a, b) < n)
            run, a, b = run[more], a[more], b[more]
            run = run[values[a] == values[b]]
            h[run] += 1
        shared[i] = h
    return shared
