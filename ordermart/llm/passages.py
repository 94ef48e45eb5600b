"""Finding every passage that occurred before in the corpus, whatever its symbols are.

`anchors` finds the anchor hashes that repeat in the corpus.  Each document then
sends the strings around its repeated anchors to that anchor's partition, where
a judge says which windows started earlier: in a document with a smaller id, or
further ahead in the same one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm.anchors import Runs, repeated_anchors
from ordermart.llm.flat import binary_column, flat_bytes, gather, value_ranges
from ordermart.llm.strings import CHUNK, Judge, Strings, resolve

#: Bytes of text worked on at a time.
PIECE = 1 << 23

#: An anchor held this often by one piece is settled there first, so that only first occurrences travel.
_OFTEN = 8


@dataclass
class View:
    """Documents one after another as symbols: their text, where each document and each symbol starts, the runs."""

    text: np.ndarray
    documents: np.ndarray
    byte_at: Callable[[np.ndarray], np.ndarray]
    runs: Runs


#: Makes the view of some texts from their bytes and offsets.
Reader = Callable[[np.ndarray, np.ndarray], View]


def _sorted_strings(view: View, ids: np.ndarray, wanted: np.ndarray, window: int):
    """What `Strings` needs of the strings whose anchor is wanted, sorted; texts are gathered later."""
    runs = view.runs
    hit = np.flatnonzero(np.isin(runs.key, wanted))
    start = runs.start[hit]
    doc = np.searchsorted(view.documents, start, "right") - 1
    order = np.lexsort((start, ids[doc], runs.key[hit]))
    hit, start, doc = hit[order], start[order], doc[order]
    stop = start + runs.windows[hit] + window - 1
    return runs.key[hit], ids[doc], start - view.documents[doc], runs.anchor[hit] - start, \
        view.byte_at(start), view.byte_at(stop)


def _send(read: Reader, judge: Judge, window: int):
    def row_batch(doc, start, stop, s=None):
        """Strings, or settled spans, which travel along in partitions by their document."""
        return pa.RecordBatch.from_arrays(
            [pa.array(doc if s is None else s.key), pa.array(doc), pa.array(start), pa.array(stop),
             pa.nulls(len(doc), pa.int32()) if s is None else pa.array(s.lead.astype(np.int32)),
             pa.nulls(len(doc), pa.binary()) if s is None else binary_column(s.data, s.offsets)],
            names=["key", "doc_id", "start", "stop", "lead", "body"])

    def emit(batches):
        for batch in batches:
            batch = batch.filter(batch.column("keys").is_valid())  # nothing else repeats
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            wanted = np.unique(batch.column("keys").flatten().to_numpy(zero_copy_only=False))
            data, offsets = flat_bytes(batch.column("text"))
            for lo, hi in value_ranges(offsets, PIECE):
                cut = offsets[lo:hi + 1]
                view = read(data[cut[0]:cut[-1]], cut - cut[0])
                key, doc, start, lead, begin, end = _sorted_strings(view, ids[lo:hi], wanted, window)
                edges = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
                sizes = np.diff(np.append(edges, len(key)))
                often = np.repeat(sizes >= _OFTEN, sizes)

                def strings(rows):
                    for at in range(0, len(rows), CHUNK):
                        r = rows[at:at + CHUNK]
                        body, ends = gather(view.text, begin[r], end[r] - begin[r])
                        yield Strings(key[r], doc[r], start[r], lead[r], ends, body)

                for s in strings(np.flatnonzero(~often)):
                    yield row_batch(s.doc, s.start, s.start, s)
                for d, first, last, kept in resolve(strings(np.flatnonzero(often)), judge, keep=True):
                    yield row_batch(d, first, last)
                    yield row_batch(kept.doc, kept.start, kept.start, kept)

    return emit


def _settle(judge: Judge):
    """Spans of sorted strings; spans that were settled before pass through."""
    def emit(batches):
        passed = []

        def chunks():
            for batch in batches:
                lead = batch.column("lead")
                passed.append(batch.filter(lead.is_null()).select(["doc_id", "start", "stop"]))
                batch = batch.filter(lead.is_valid())
                if batch.num_rows:
                    key, doc, start, lead = (batch.column(c).to_numpy(zero_copy_only=False)
                                             for c in ("key", "doc_id", "start", "lead"))
                    data, offsets = flat_bytes(batch.column("body"))
                    yield Strings(key, doc, start, lead.astype(np.int64), offsets, data)

        for doc, begin, end, _ in resolve(chunks(), judge):
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(begin), pa.array(end)],
                                             names=["doc_id", "start", "stop"])
            yield from passed
            passed.clear()
        yield from passed

    return emit


def repeated_spans(docs: DataFrame, read: Reader, judge: Judge, window: int) -> DataFrame:
    """(doc_id, start, stop) in symbols: spans whose every window occurred before; they may overlap.

    Other columns of `docs` are shuffled along, so that a caller who joins the
    same columns to the result reuses that shuffle.
    """
    def keys(texts):
        data, offsets = flat_bytes(texts)
        for lo, hi in value_ranges(offsets, PIECE):
            cut = offsets[lo:hi + 1]
            view = read(data[cut[0]:cut[-1]], cut - cut[0])
            yield np.searchsorted(view.documents, view.runs.start, "right") - 1 + lo, view.runs.key

    anchors = repeated_anchors(docs.filter("doc_id is not null"), keys)
    marked = docs.join(anchors, "doc_id", "left")
    strings = marked.mapInArrow(_send(read, judge, window),
                                "key long, doc_id long, start long, stop long, lead int, body binary")
    return (strings.repartition("key").sortWithinPartitions("key", "doc_id", "start")
            .mapInArrow(_settle(judge), "doc_id long, start long, stop long"))


def union_of(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order, with those merged that meet or overlap."""
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[new], reach[np.append(new[1:] - 1, len(reach) - 1)]


def spans_by_row(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """For each row of a column of (start, stop) lists, its merged spans, or None."""
    ends = np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))).astype(np.int64)
    flat = column.flatten()
    starts, stops = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    return [union_of(starts[a:b], stops[a:b]) if b > a else None for a, b in zip(ends[:-1], ends[1:])]
