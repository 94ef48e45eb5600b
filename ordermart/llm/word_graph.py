"""Removing every word of a passage that already occurred elsewhere, through a de Bruijn graph of words.

Every `length` consecutive words of a document are an edge of the graph; it leads
from its first `length - 1` words to its last.  Edges that occur once are of no
interest, so only text around repeated anchors (see `anchors`) becomes edges at
all.  In an anchor's partition, equal edges meet, and repeated edges that follow
one another both in a document and where they occurred first form a path without
branches, which is kept as one row of coordinates: where it is, and where its
source is.  The source's words at those coordinates are compared with the path's
own before anything is removed.  Joined to the documents, paths that share a
node close up into spans of any length.

Words are runs of anything but the six ASCII white-space characters.  Of equal
passages the first stays: smaller doc_id, or earlier in the same document;
passages are judged on the texts as they came.

Edge cases: a null text has no words; texts of fewer than `length` words lose
nothing; a null doc_id takes no part and loses nothing; rows that repeat an id
count as one document and all lose the spans found under that id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.anchors import find_runs
from ordermart.llm.flat import SPACES, flat_bytes, gather
from ordermart.llm.passages import Reader, View, repeated_spans, spans_by_row
from ordermart.llm.strings import Judge, Strings

_BASE = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each document."""
    solid = ~SPACES[data]
    cut = np.zeros(len(data) + 1, bool)  # a word never crosses from one document into the next
    cut[offsets] = True
    before, after = np.append(False, solid[:-1]), np.append(solid[1:], False)
    starts = np.flatnonzero(solid & (~before | cut[:-1])) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(solid & (~after | cut[1:])) + 1 if len(data) else starts
    return starts, ends, np.searchsorted(starts, offsets, "left")


def _word_hashes(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a text that lies in slices."""
    if len(offsets) < 2:
        return np.zeros(0, np.uint64)
    longest = int(np.diff(offsets).max())
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(longest, _BASE))
        place = np.arange(len(text)) - np.repeat(offsets[:-1], np.diff(offsets))
        value = (text.astype(np.uint64) + np.uint64(1)) * _MIX
        out = np.add.reduceat((value ^ (value >> np.uint64(29))) * powers[place], offsets[:-1])
        return (out ^ (out >> np.uint64(32))) * _MIX


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word between the given places."""
    return _word_hashes(*gather(data, starts, ends - starts))


def _as_words(length: int) -> Reader:
    """Reads texts as words, each followed by one blank."""
    def read(data: np.ndarray, offsets: np.ndarray) -> View:
        starts, ends, documents = words_of(data, offsets)
        text, at = gather(np.append(data, np.uint8(32)), starts, ends - starts + 1)
        text[at[1:] - 1] = 32
        hashes = _word_hashes(text, at)
        runs = find_runs(lambda lo, hi: hashes[lo:hi], documents, length, max(1, length // 3))
        return View(text, documents, lambda x: at[x], runs)

    return read


def repeated_by_paths(length: int) -> Judge:
    """Judges strings of words by the paths that their repeated edges form."""
    def judge(s: Strings):
        ends = np.flatnonzero(s.data == 32) + 1
        at = np.append(0, ends)
        words = np.searchsorted(at, s.offsets)  # words before each string
        edges = np.diff(words) - length + 1
        first = np.repeat(words[:-1] - np.append(0, np.cumsum(edges)[:-1]), edges) + np.arange(edges.sum())
        string = np.repeat(np.arange(len(s)), edges)
        hashes = _word_hashes(s.data, at)
        with np.errstate(over="ignore"):
            edge = np.zeros(len(first), np.uint64)
            for i in range(length):
                edge = edge * _MIX + hashes[first + i]
        # equal edges meet; they came in order, so the first of each is its source
        _, source, which = np.unique(edge, return_index=True, return_inverse=True)
        source = source[which]
        place = s.start[string] + first - words[string]
        moved = (source != np.arange(len(edge))) & ((s.doc[string] != s.doc[string[source]]) | (place != place[source]))
        # follow-ups in a string whose sources follow one another as well lie on one path
        repeated = np.flatnonzero(moved)
        new = np.ones(len(repeated), bool)
        new[1:] = ((np.diff(repeated) != 1) | (np.diff(source[repeated]) != 1)
                   | (np.diff(string[repeated]) != 0) | (np.diff(string[source[repeated]]) != 0))
        head = repeated[new]
        size = np.diff(np.append(np.flatnonzero(new), len(repeated)))
        true = _same_words(s.data, at, first[head], first[source[head]], size + length - 1)
        if not true.all():  # two edges share a hash; this does not happen but by a rare chance
            bad = np.repeat(~true, size)
            moved[repeated[bad]] = _seen_exactly(s.data, at, first, length, repeated[bad])
            repeated, head, size = np.flatnonzero(moved), np.flatnonzero(moved), np.ones(moved.sum(), np.int64)
        fresh = np.bincount(string[~moved], minlength=len(s)) > 0
        return string[head], place[head], place[head] + size + length - 1, np.flatnonzero(fresh)

    return judge


def _same_words(text, at, a, b, count) -> np.ndarray:
    """Whether `count` words from word a on read the same as those from word b on."""
    sizes = at[a + count] - at[a]
    same = sizes == at[b + count] - at[b]
    rows = np.flatnonzero(same)
    left, offsets = gather(text, at[a[rows]], sizes[rows])
    right, _ = gather(text, at[b[rows]], sizes[rows])
    if len(rows):
        same[rows] = np.logical_and.reduceat(left == right, offsets[:-1])
    return same


def _seen_exactly(text, at, first, length, edges) -> np.ndarray:
    """For edges of doubtful hash, whether an earlier edge has the same words."""
    read = lambda e: text[at[first[e]]:at[first[e] + length]].tobytes()
    earliest: dict[bytes, int] = {read(e): e for e in edges[::-1].tolist()}
    for e in range(len(first) - 1, -1, -1):
        if (words := read(e)) in earliest:
            earliest[words] = e
    return np.array([earliest[read(e)] != e for e in edges.tolist()])


def without_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """`doc_id, n_words, n_removed, kept` (words joined by one blank): each document without its repeated passages."""
    def cut(batches):
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            starts, ends, documents = words_of(data, offsets)
            text, at = gather(np.append(data, np.uint8(32)), starts, ends - starts + 1)
            text[at[1:] - 1] = 32
            kept, gone = [], []
            for i, spans in enumerate(spans_by_row(batch.column("spans"))):
                lo, hi = documents[i], documents[i + 1]
                begin, end = spans or (np.zeros(0, np.int64),) * 2
                left = b"".join(text[at[a]:at[b]].tobytes() for a, b in zip(np.append(lo, end + lo), np.append(begin + lo, hi)))
                kept.append(left[:-1])
                gone.append(int((end - begin).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(documents)), pa.array(gone, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    docs = docs.select("doc_id", "text")
    paths = (repeated_spans(docs, _as_words(length), repeated_by_paths(length), length)
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    return docs.join(paths, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def digest_without_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Per document, how many words were removed and the SHA-256 of what is left."""
    return without_repeats(docs, length).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
