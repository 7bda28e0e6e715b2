"""Suffix arrays in numpy, for finding long common strings in a block of bytes."""

from __future__ import annotations

import numpy as np


def words_at_each_byte(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each place on as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    out = np.empty(len(data) + 7 & ~7, np.uint64)
    for i in range(8):
        out[i::8] = padded[i : i + len(out)].view(f"{order}u8")
    return out[: len(data)]


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Places in the order of the strings that start there and run to the end of the data.

    Larsson-Sadakane refinement: places with equal starts form a group, whose number is its first
    rank. The number of the group ``h`` bytes further on sorts a group by twice as many bytes.
    """
    n = len(data)
    first = words_at_each_byte(data, ">")
    order = n - 1 - np.argsort(first[::-1], kind="stable")  # of equal starts the shorter string first
    value = first[order]
    rank = np.zeros(n + 1, np.int64)  # the end of the data comes before all else
    # Fewer than eight bytes before the end, padding makes strings look alike that are not.
    new = np.r_[True, (value[1:] != value[:-1]) | (order[:-1] > n - 8)] if n else np.zeros(0, bool)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    h = 8
    while h < n:
        group = rank[order]
        same = np.r_[group[1:] == group[:-1], False]
        open_at = np.flatnonzero(same | np.r_[False, same[:-1]])
        if not len(open_at):
            break
        places = order[open_at]
        key = group[open_at] << 32 | rank[np.minimum(places + h, n)]
        by = np.argsort(key, kind="stable")
        order[open_at] = places[by]
        key = key[by]
        starts = np.r_[True, key[1:] != key[:-1]]
        rank[places[by]] = open_at[np.maximum.accumulate(np.where(starts, np.arange(len(by)), 0))] + 1
        h *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each rank, how many bytes (up to ``most``) the string there shares with the one before.

    Kasai's rule: one place further on in the text, at most one byte of a common prefix is lost.
    Every eighth place is compared from its first byte on, the ones behind it from what is left.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    length = np.zeros(n + 1, np.int64)
    for i in range(8):
        at = np.arange(i, n, 8)
        at = at[before[at] >= 0]
        if i:
            length[at] = np.maximum(length[at - 1] - 1, 0)
        while len(at):
            a, b = at + length[at], before[at] + length[at]
            at = at[(length[at] < most) & (a < n) & (b < n)]
            a, b = at + length[at], before[at] + length[at]
            at = at[data[a] == data[b]]
            length[at] += 1
    return length[order]


def first_owners(data: np.ndarray, starts: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups of equal strings of ``size`` bytes among those at ``starts``, and each group's smallest
    owner. Groups are numbered in the order of their strings."""
    order = suffix_array(data)
    group = np.zeros(len(data), np.int64)
    group[order] = np.cumsum(common_prefixes(data, order, size) < size)
    _, group = np.unique(group[starts], return_inverse=True)
    least = np.full(int(group.max()) + 1 if len(group) else 0, np.iinfo(np.int64).max)
    np.minimum.at(least, group, owner)
    return group, least
