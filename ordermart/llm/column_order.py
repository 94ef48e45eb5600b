"""Which fixed-length strings occurred earlier, by building suffix order column by column.

All strings of a group hold the same anchor.  Lined up at it, they form a table
of one string per row and one symbol per column.  From the last column to the
first, each round puts one more symbol in front of every string's suffix and
updates the suffixes' order with one stable sort by that symbol, as the
Burrows-Wheeler transform of a collection is built, and the common prefix of
neighbours from that of the round before.  Suffixes that start at different
distances from the anchor never hold equal windows, so each column keeps an
order of its own and earlier columns' orders need not be kept.
"""

from __future__ import annotations

import numpy as np

from ordermart.llm.strings import Judge, Strings


def seen_before(s: Strings, window: int) -> np.ndarray:
    """seen[c, i]: whether the window that starts at column c of string i also starts in an earlier string.

    Strings come sorted by key, document and start.  Column 0 lies as far left
    of the anchor as any string reaches.
    """
    count, lengths = len(s), np.diff(s.offsets)
    left = int(s.lead.max())
    width = int((left - s.lead + lengths).max())
    table = np.zeros((count, width), np.uint16)
    at = np.repeat(np.arange(count) * width + left - s.lead - s.offsets[:-1], lengths)
    at += np.arange(len(s.data))
    table.ravel()[at] = s.data.astype(np.uint16) + 1  # 0: no symbol there
    columns = np.ascontiguousarray(table.T)
    seen = np.zeros((max(0, width - window + 1), count), bool)

    group = np.zeros(count, np.int64)
    np.cumsum(s.key[1:] != s.key[:-1], out=group[1:])
    inside = np.zeros(count, bool)  # not the first of its group
    inside[1:] = group[1:] == group[:-1]
    anchor = s.start + s.lead
    order = np.arange(count)
    common = np.zeros(count, np.int16)  # symbols shared with the suffix before it in order
    for c in range(width - 1, -1, -1):
        symbol = columns[c][order]
        same = np.zeros(count, bool)
        same[1:] = (symbol[1:] == symbol[:-1]) & inside[1:] & (symbol[1:] > 0)
        wrong = np.flatnonzero((symbol[1:] < symbol[:-1]) & inside[1:])
        if len(wrong):
            touched = np.zeros(group[-1] + 1, bool)
            touched[group[wrong]] = True
            rows = np.flatnonzero(touched[group])
            old = rows[np.argsort(group[rows] * 512 + symbol[rows], kind="stable")]
            moved, now = order[old], symbol[old]
            alike = (now[1:] == now[:-1]) & inside[rows[1:]] & (now[1:] > 0)
            a, b = old[:-1][alike] + 1, old[1:][alike] + 1
            # the least common prefix between the two old places; the last entry only ends the last range
            least = np.minimum.reduceat(np.append(common, 0), np.stack([a, b], 1).ravel())[::2] if len(a) else a
            order[rows] = moved
            new = np.zeros(len(rows), np.int16)
            new[1:][alike] = least + 1
            common = np.where(same, common + 1, 0).astype(np.int16)
            common[rows] = new
        else:
            common = np.where(same, common + 1, 0).astype(np.int16)
        if c < len(seen):
            equal = common >= window
            if equal.any():
                runs = np.flatnonzero(~equal)
                first = np.minimum.reduceat(order, runs)
                first = np.repeat(first, np.diff(np.append(runs, count)))
                rows = np.flatnonzero(first != order)
                a, b = first[rows], order[rows]
                elsewhere = (s.doc[a] != s.doc[b]) | (anchor[a] != anchor[b])  # a repeated row is no repeat
                seen[c, b[elsewhere]] = True
    return seen


def spans_seen(s: Strings, seen: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(string, first byte, end) of every maximal run of windows seen before."""
    edge = np.zeros((seen.shape[0] + 2, seen.shape[1]), np.int8)
    edge[1:-1] = seen
    step = np.diff(edge, axis=0).T
    row, begin = np.nonzero(step == 1)
    _, end = np.nonzero(step == -1)
    base = s.start[row] - (int(s.lead.max()) - s.lead[row])
    return row, base + begin, base + end - 1 + window


def repeated_by_columns(window: int) -> Judge:
    """Judges strings of bytes by their suffixes' order."""
    def judge(s: Strings):
        seen = seen_before(s, window)
        row, begin, end = spans_seen(s, seen, window)
        return row, begin, end, np.flatnonzero(seen.sum(0) < np.diff(s.offsets) - window + 1)

    return judge
