"""Slices of documents that share an anchor, settled one sorted chunk after another."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from ordermart.llm.flat import gather

#: Strings held in memory at a time.
CHUNK = 1 << 16


@dataclass
class Strings:
    """Anchor hash, document, first symbol, symbols before the anchor, and the text of all slices."""

    key: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    lead: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.key)

    def part(self, lo: int, hi: int) -> Strings:
        cut = self.offsets[lo:hi + 1]
        return Strings(self.key[lo:hi], self.doc[lo:hi], self.start[lo:hi], self.lead[lo:hi],
                       cut - cut[0], self.data[cut[0]:cut[-1]])

    def pick(self, rows: np.ndarray) -> Strings:
        data, offsets = gather(self.data, self.offsets[rows], np.diff(self.offsets)[rows])
        return Strings(self.key[rows], self.doc[rows], self.start[rows], self.lead[rows], offsets, data)


def joined(parts: list[Strings]) -> Strings:
    if len(parts) == 1:
        return parts[0]
    shift = np.cumsum([0] + [len(p.data) for p in parts])
    offsets = np.concatenate([p.offsets[:-1] + s for p, s in zip(parts, shift)] + [shift[-1:]])
    return Strings(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("key", "doc", "start", "lead")),
                   offsets, np.concatenate([p.data for p in parts]))


#: For strings sorted by anchor, document and start: (string, first symbol, end) of every span whose
#: windows all started in earlier strings, and the strings that hold a window seen for the first time.
Judge = Callable[[Strings], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def resolve(chunks: Iterable[Strings], judge: Judge, keep: bool = False) -> Iterator[tuple]:
    """(document, first symbol, end) of spans seen before, chunk after chunk, and with `keep` the strings to keep.

    Chunks come sorted by anchor, document and start, as Spark's shuffle files
    give them.  Of a group larger than a chunk, only the strings that hold a
    first occurrence go on to its next chunk, so memory doesn't follow its size.
    """
    held: list[Strings] = []
    size = known = 0  # known: strings at the front that an earlier chunk has settled

    def settle(part: Strings):
        row, begin, end, first = judge(part)
        new = row >= known
        return first, (part.doc[row[new]], begin[new], end[new], part.pick(first[first >= known]) if keep else None)

    for chunk in chunks:
        for lo in range(0, len(chunk), CHUNK):
            held.append(chunk.part(lo, min(len(chunk), lo + CHUNK)))
            size += len(held[-1])
            if size - known < CHUNK:
                continue
            whole = joined(held)
            cut = int(np.searchsorted(whole.key, whole.key[-1], "left"))  # the last group may go on
            first, found = settle(whole.part(0, cut) if cut else whole)
            yield found
            held, known = ([whole.part(cut, size)], 0) if cut else ([whole.pick(first)], len(first))
            size = len(held[0])
    if size > known:
        yield settle(joined(held))[1]
