"""Interpolated Kneser-Ney probabilities of grams of four units from their counts.

A unit is a byte or a 16-bit character. Grams are whole numbers whose last unit is the predicted
one. Counts are a matrix with one column per model, so several models are built over one sorted
list of grams.
"""

from __future__ import annotations

import numpy as np


def discounts(counts: np.ndarray, modified: bool) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, one column per model."""
    n = np.array([(counts == k).sum(0) for k in (1, 2, 3, 4)], float)
    y = np.where(n[0] + 2 * n[1] > 0, n[0] / np.maximum(n[0] + 2 * n[1], 1), 0.5)
    off = [k - (k + 1) * y * n[k] / np.maximum(n[k - 1], 1) for k in (1, 2, 3)] if modified else [y, y, y]
    return np.array([0 * y, *(np.clip(d, 0.1, k) for k, d in enumerate(off, 1))])


def order_tables(grams: np.ndarray, counts: np.ndarray, order: int, lowest: int = 1,
                 modified: bool = False, bits: int = 8) -> list[tuple[np.ndarray, ...]]:
    """For each order from ``order`` down to ``lowest``: sorted grams with their probabilities,
    and sorted contexts with the weight they give to the next lower order.

    ``grams`` are sorted and distinct. Lower orders count in how many contexts a gram occurs.
    Below the lowest order, all units of ``bits`` bits are equally likely.
    """
    if order == lowest:
        tables, below = [], 0.5 ** bits
    else:
        shorter, place = np.unique(grams & ((1 << bits * (order - 1)) - 1), return_inverse=True)
        contexts = np.stack([np.bincount(place, c > 0, len(shorter)) for c in counts.T], 1)
        tables = order_tables(shorter, contexts, order - 1, lowest, modified, bits)
        below = tables[0][1][place]
    context, start, place = np.unique(grams >> bits, return_index=True, return_inverse=True)
    off = np.take_along_axis(discounts(counts, modified), np.minimum(counts, 3).astype(int), 0)
    total = np.add.reduceat(counts, start).astype(float)
    rest = np.where(total > 0, np.add.reduceat(off, start) / np.maximum(total, 1), 1.0)
    seen = (counts - off) / np.maximum(total, 1)[place]
    return [(grams, seen + rest[place] * below, context, rest), *tables]


def log_probabilities(tables: list[tuple[np.ndarray, ...]], grams: np.ndarray, bits: int = 8) -> np.ndarray:
    """Base-2 logarithms of the probability of each gram under each model.

    ``tables`` hold logarithms already. A gram that no model has seen backs off order by order.
    """
    out = np.zeros((len(grams), tables[0][1].shape[1]), np.float32)
    left = np.arange(len(grams))
    for k, (known, values, context, rest) in enumerate(tables):
        wanted = grams[left] & ((1 << bits * (len(tables) - k)) - 1)
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        hit = known[at] == wanted
        out[left[hit]] += values[at[hit]]
        left, wanted = left[~hit], wanted[~hit] >> bits
        at = np.minimum(np.searchsorted(context, wanted), len(context) - 1)
        hit = context[at] == wanted
        out[left[hit]] += rest[at[hit]]
    out[left] -= bits
    return out
