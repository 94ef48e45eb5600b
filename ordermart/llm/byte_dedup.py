"""Removing every byte of a passage that already occurred elsewhere in the corpus.

A passage is any string of `length` bytes (UTF-8) inside one document.  Of equal
passages the first stays: the one in the document with the smaller doc_id, or
the earlier one in the same document.  Passages may overlap and are judged on
the texts as they came, not on what removal leaves.

Steps: `anchors` finds the anchor hashes that repeat in the corpus; each
document sends the strings around its repeated anchors to that anchor's
partition; there `column_order` builds the strings' suffix order column by
column and reports windows that occurred before.

Edge cases: a null text counts as empty; texts shorter than `length` lose
nothing; a null doc_id takes no part and loses nothing; rows that repeat an id
count as one document and all lose the spans found under that id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.anchors import find_runs
from ordermart.llm.column_order import repeated_by_columns
from ordermart.llm.flat import flat_bytes
from ordermart.llm.passages import Reader, View, repeated_spans, spans_by_row
from ordermart.llm.tables import packed, unpacked

#: A 64-bit value for each byte, so that hashes of short grams spread.
_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64)


def _as_bytes(length: int) -> Reader:
    """Reads texts as bytes."""
    def read(data: np.ndarray, offsets: np.ndarray) -> View:
        runs = find_runs(lambda lo, hi: _BYTE_VALUES[data[lo:hi]], offsets, length, max(1, length // 3))
        return View(data, offsets, lambda at: at, runs)

    return read


def _spans(docs: DataFrame, length: int) -> DataFrame:
    return (repeated_spans(docs, _as_bytes(length), repeated_by_columns(length), length)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))


def _kept(batch: pa.RecordBatch):
    """For each row, what is left of its text, how many bytes went and in how many runs."""
    data, offsets = flat_bytes(batch.column("text"))
    for i, spans in enumerate(spans_by_row(batch.column("spans"))):
        text = data[offsets[i]:offsets[i + 1]]
        starts, stops = spans or (np.zeros(0, np.int64),) * 2
        left = b"".join(text[a:b].tobytes() for a, b in zip(np.append(0, stops), np.append(starts, len(text))))
        yield left, len(text) - len(left), len(starts)


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """`doc_id, n_removed, n_spans, kept` (binary): each document without its repeated passages."""
    def cut(batches):
        for batch in batches:
            kept, gone, runs = zip(*_kept(batch)) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(gone, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_removed", "n_spans", "kept"])

    docs = docs.select("doc_id", "text")
    return docs.join(_spans(docs, length), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_removed long, n_spans long, kept binary")


def cut_documents(docs: DataFrame, length: int = 100) -> DataFrame:
    """The documents with their repeated passages cut out of `text`; characters that a cut splits go too."""
    def cut(batches):
        for batch in batches:
            texts = [kept.decode("utf-8", "ignore") for kept, _, _ in _kept(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("rest")],
                                             names=["doc_id", "text", "rest"])

    whole = packed(docs, "doc_id", "text")
    rows = whole.join(_spans(whole, length), "doc_id", "left").mapInArrow(cut, whole.schema)
    return unpacked(rows, docs, "doc_id", "text")


def digest_without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per document, its size, how much of it was removed and the SHA-256 of what is left."""
    return without_repeats(docs, length).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
