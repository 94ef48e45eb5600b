"""Finding 64-bit fingerprints within a few bits, through a hierarchical index in Gray order.

Sorted by Gray rank, neighbours differ in few bits.  Every FAN consecutive
fingerprints form a node, every FAN nodes a node above.  A node keeps the bits
that all fingerprints below it share.  Going down from the top, the differences
between a query and a node's shared bits can only grow, so a node with too many
of them drops its whole group.
"""

from __future__ import annotations

import numpy as np

FAN = 8
#: Pairs of query and node worked on at a time.
_PAIRS = 1 << 20


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence."""
    rank = codes.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives everything that the links a-b connect its smallest label, in place."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low < high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels[:] = up


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(shared bits, their values) of the nodes of each level, leaves first."""
    both, any_ = codes, codes
    out = [(np.full(len(codes), ~np.uint64(0)), codes)]
    while len(both) > 1:
        cuts = np.arange(0, len(both), FAN)
        both, any_ = np.bitwise_and.reduceat(both, cuts), np.bitwise_or.reduceat(any_, cuts)
        shared = ~(both ^ any_)
        out.append((shared, both & shared))
    return out


def connect(group: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For codes sorted by group and Gray rank: labels that link codes of one group within `distance` bits.

    Returns each code's label, the position of a code it is connected to through
    links, and never lists all pairs of a dense group: a node that already has
    the query's label is dropped as well.
    """
    count = len(codes)
    labels = np.arange(count)
    near = np.flatnonzero((group[1:] == group[:-1]) & (np.bitwise_count(codes[1:] ^ codes[:-1]) <= distance))
    merge(labels, near, near + 1)
    levels = _levels(codes)
    edges = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), count)
    end = np.repeat(edges[1:], np.diff(edges))
    at = 0
    step = 256
    while at < count:
        ask = np.arange(at, min(count, at + step))
        at += step
        ask = ask[end[ask] > ask + 1]
        if not len(ask):
            continue
        # labels only ever merge, so what a node had in common at the start of this batch stays in common
        tops = [labels]
        lows = [labels]
        for _ in levels[1:]:
            cuts = np.arange(0, len(tops[-1]), FAN)
            tops.append(np.maximum.reduceat(tops[-1], cuts))
            lows.append(np.minimum.reduceat(lows[-1], cuts))
        level = min(len(levels) - 1, int(np.ceil(np.log(max(2, (end[ask] - ask).max())) / np.log(FAN))))
        width = FAN ** level
        first, last = (ask + 1) // width, (end[ask] - 1) // width
        query = np.repeat(ask, last - first + 1)
        node = np.arange(len(query)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1) - first, last - first + 1)
        stack = [(level, query, node)]
        while stack:
            level, query, node = stack.pop()
            if len(query) > _PAIRS:
                half = len(query) // 2
                stack += [(level, query[half:], node[half:]), (level, query[:half], node[:half])]
                continue
            shared, value = levels[level]
            same = (lows[level][node] == tops[level][node]) & (tops[level][node] == labels[query])
            stay = ~same & (np.bitwise_count((codes[query] ^ value[node]) & shared[node]) <= distance)
            query, node = query[stay], node[stay]
            if not level:
                merge(labels, query, node)
                continue
            below = FAN ** (level - 1)
            query, node = np.repeat(query, FAN), (node[:, None] * FAN + np.arange(FAN)).ravel()
            inside = ((node + 1) * below > query + 1) & (node * below < end[query])
            stack.append((level - 1, query[inside], node[inside]))
        step = 256 if count < 1 << 14 else 1024
    return labels, np.flatnonzero(labels != np.arange(count))
