"""Anchors: a few positions of each text that every repeated passage must share.

A window is `window` consecutive symbols (bytes or words) of one document.  Its
anchor is the gram of `gram` symbols inside it with the smallest hash, the
leftmost on ties.  The choice depends on the window's symbols alone, so equal
windows have equal anchors at equal distances from their starts.  Consecutive
windows mostly share one anchor and form a run; only about one position in
(window - gram) / 2 is an anchor.

Finding what repeats therefore needs no shuffle of every position: the anchors'
hashes are counted over the whole corpus, and only runs whose anchor occurs
twice or more are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_BLOCK = 1 << 20
_PLACE = np.uint64((1 << 22) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Runs:
    """Runs of windows with one anchor: first window, number of windows, anchor position, anchor hash."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


def _gram_hashes(values: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of every `gram` consecutive values, by doubling."""
    hashes, size, done, out = values, 1, 0, None
    with np.errstate(over="ignore"):
        while True:
            if gram & size:
                if out is None:
                    out = hashes
                else:
                    n = len(hashes) - done
                    out = out[:n] * (_STEP * np.uint64(2 * size + 1)) + hashes[done:]
                done += size
            if done == gram:
                break
            hashes = hashes[:-size] * (_STEP * np.uint64(2 * size + 1)) + hashes[size:]
            size *= 2
        out = out ^ (out >> np.uint64(32))
        out *= _STEP
    return out


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values, by doubling."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_runs(values: Callable[[int, int], np.ndarray], offsets: np.ndarray, window: int, gram: int) -> Runs:
    """The runs of all documents that lie one after another.

    `values(lo, hi)` gives the symbols' 64-bit values; `offsets` says where each
    document starts.  Works in blocks, so memory does not follow a text's length.
    """
    found = []
    total = int(offsets[-1])
    for lo in range(0, max(0, total - window + 1), _BLOCK):
        count = min(_BLOCK, total - window + 1 - lo)
        hashes = _gram_hashes(values(lo, lo + count + window - 1), gram)
        placed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        place = (_smallest(placed, window - gram + 1) & _PLACE).astype(np.int64)
        first, last = np.searchsorted(offsets, [lo, lo + count + window], "left")
        for end in offsets[first:last + 1].tolist():  # windows that would reach beyond their document
            place[max(0, end - window + 1 - lo):max(0, end - lo)] = -1
        cuts = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1, [count]])
        starts, sizes = cuts[:-1], np.diff(cuts)
        real = place[starts] >= 0
        starts, sizes = starts[real], sizes[real]
        at = place[starts]
        found.append((starts + lo, sizes, at + lo, hashes[at].view(np.int64)))
    if not found:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none)
    return Runs(*(np.concatenate(x) for x in zip(*found)))


def repeated_anchors(docs: DataFrame, runs_of: Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """(doc_id, keys): the anchor hashes of each document that occur more than once in the corpus.

    `runs_of(texts)` yields (document index, anchor hash) arrays.  An anchor that
    a batch of documents holds several times is known to repeat: the batch sends
    one row to the global count and passes its documents' rows on, each in a
    group of its own, so that a passage in very many documents makes no hot group.
    """

    def emit(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            parts = list(runs_of(batch.column("text")))
            doc = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, np.int64)
            key = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, np.int64)
            order = np.lexsort((doc, key))
            doc, key = ids[doc[order]], key[order]
            new_key = np.ones(len(key), bool)
            new_key[1:] = key[1:] != key[:-1]
            new_pair = new_key.copy()
            new_pair[1:] |= doc[1:] != doc[:-1]
            sizes = np.diff(np.append(np.flatnonzero(new_key), len(key)))
            several = np.repeat(sizes > 1, sizes)
            counted = new_key  # one row of each anchor is counted over all batches
            own = several & new_pair
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([key[counted], key[own]])),
                 pa.array(np.concatenate([np.where(several[counted], -1, 0), np.arange(1, own.sum() + 1)])),
                 pa.array(np.concatenate([doc[counted], doc[own]]))],
                names=["key", "part", "doc_id"])

    rows = docs.select("doc_id", "text").mapInArrow(emit, "key long, part long, doc_id long")
    # part 0: once in its batch; -1: several times there; above 0: known to repeat, no count needed
    alike = Window.partitionBy("key", F.greatest("part", F.lit(0)))
    known = rows.withColumn("seen", F.sum(F.when(F.col("part") == 0, 1).otherwise(2)).over(alike)).filter("seen > 1")
    return known.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
