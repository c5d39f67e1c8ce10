"""Suffix arrays and common prefixes, computed with NumPy inside tasks."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray, tables: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``symbols`` in order, and the rank of each suffix.

    Larsson and Sadakane's refinement: suffixes are grouped by their first symbol,
    then every group that still has several members is sorted by the group of what
    follows, which doubles the compared length each time. A group's rank is the place
    of its first member. ``tables`` receives the ranks by the first 1, 2, 4, ... symbols,
    each with a closing -1 for the empty suffix.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable").astype(np.int32)
    rank = np.full(n + 1, -1, np.int32)
    waiting, keys, length = np.arange(n, dtype=np.int32), symbols[order], 1
    while len(waiting):
        new = np.ones(len(waiting), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        rank[order[waiting]] = waiting[np.maximum.accumulate(np.where(new, np.arange(len(waiting)), 0))]
        if tables is not None:
            tables.append(rank.copy())
        waiting = waiting[~(new & np.append(new[1:], True))]
        suffixes = order[waiting]
        keys = rank[suffixes].astype(np.int64) << 32 | rank[np.minimum(suffixes + length, n)] + np.int64(1)
        by_key = np.argsort(keys)
        order[waiting], keys = suffixes[by_key], keys[by_key]
        length *= 2
    return order, rank[:n]


def common_lengths(tables: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes ``a`` and ``b`` have in common, pair by pair.

    ``tables`` are those of a complete ``suffix_array``.
    """
    last, common = len(tables[0]) - 1, np.zeros(len(a), np.int32)
    for level in reversed(range(len(tables))):
        same = tables[level][np.minimum(a + common, last)] == tables[level][np.minimum(b + common, last)]
        common += same.astype(np.int32) << level
    return common


def common_prefixes(symbols: np.ndarray, order: np.ndarray, limit: int, strip: int = 512) -> np.ndarray:
    """For each suffix in ``order`` after the first, its common prefix with the one before, up to ``limit`` symbols.

    Kasai's method: from one text position to the next, the common prefix loses at
    most one symbol, so only what follows is compared. The text is cut into strips
    that advance side by side.
    """
    n = len(symbols)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate((symbols, np.zeros(1, symbols.dtype)))
    found = np.zeros(n, np.int32)
    firsts = np.arange(0, n, strip)
    common = np.zeros(len(firsts), np.int64)
    for step in range(min(strip, n)):
        at = firsts + step
        at = at[at < n]
        common = np.maximum(common[: len(at)] - 1, 0)
        active = np.flatnonzero((before[at] >= 0) & (common < limit))
        common[before[at] < 0] = 0
        while len(active):
            a, b = at[active] + common[active], before[at[active]] + common[active]
            same = (a < n) & (b < n) & (padded[np.minimum(a, n)] == padded[np.minimum(b, n)])
            active = active[same]
            common[active] += 1
            active = active[common[active] < limit]
        found[at] = common
    return found[order[1:]]
