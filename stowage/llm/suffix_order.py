"""Suffix sorting with a difference cover.

Suffixes that start at two of every three positions are sorted first: their first
three symbols get names in sorted order, and where names repeat, the sequence of
names is sorted the same way.  Each other suffix is one symbol followed by a sorted
one, so the rest is sorted by pairs and merged in.
"""

from __future__ import annotations

import numpy as np


def _tuples(*columns: np.ndarray) -> np.ndarray:
    """One number per row, ordered like the rows.  Values are below 2**31."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        size = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) >= (1 << 62) // size:
            key = np.unique(key, return_inverse=True)[1]
        key = key * size + column
    return key


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The start of every suffix of a sequence of non-negative numbers, in sorted order."""
    n = len(symbols)
    text = np.zeros(n + 4, np.int32)
    text[:n] = symbols
    text[:n] += 1

    # The names of the second half must not run on from the first, so a cover position at the very end is added if needed.
    first, second = np.arange(1, n + (n % 3 == 1), 3, np.int32), np.arange(2, n, 3, np.int32)
    cover = np.concatenate([first, second])
    distinct, names = np.unique(_tuples(text[cover], text[cover + 1], text[cover + 2]), return_inverse=True)
    names = names.astype(np.int32)
    order = suffix_order(names) if len(distinct) < len(cover) else np.argsort(names)
    del distinct, names
    rank = np.zeros(n + 4, np.int32)
    rank[cover[order]] = np.arange(1, len(cover) + 1)

    other, first = np.arange(0, n, 3, np.int32), first[first < n]
    pairs = np.concatenate([other, first])
    pairs = _tuples(text[pairs], rank[pairs + 1])
    triples = np.concatenate([other, second])
    triples = _tuples(text[triples], text[triples + 1], rank[triples + 2])
    k = len(other)
    by_pair = np.argsort(pairs[:k])
    before = np.searchsorted(np.sort(pairs[k:]), pairs[:k][by_pair]) + np.searchsorted(np.sort(triples[k:]), triples[:k][by_pair])

    merged = np.full(n, -1, np.int32)
    merged[before + np.arange(k)] = other[by_pair]
    covered = cover[order]
    merged[merged < 0] = covered[covered < n]
    return merged
