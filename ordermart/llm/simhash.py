"""Near-duplicate documents by SimHash: fingerprints of word shingles, linked within a few bits.

A text in lower case (A-Z only) is cut into words, its shingles are hashed with
XXH64, and a bit of the fingerprint is 1 if it is set in over half the hashes.
Equal fingerprints count once.  Two that differ in at most `distance` bits agree
in one of `distance + 1` bands; within each band's value, a hierarchical index in
Gray order (`gray_index`) links what is near.  Chains of links make a component.
A band's value that very many fingerprints share is split by the same rule, applied
to the other bits, so a group stays small however many documents there are.

Edge cases: texts of fewer words than a shingle have one shingle of all their
words; empty and null texts have fingerprint 0 and link like any other; a null
doc_id gets the component of its fingerprint, if others share it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import components, ready_to_checkpoint
from ordermart.llm.flat import flat_bytes, gather, value_ranges
from ordermart.llm.gray_index import connect, gray_rank
from ordermart.llm.word_graph import words_of

#: Lower case for A to Z only.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Shingles whose bits are counted at a time.
_AT_ONCE = 1 << 17

#: Fingerprints that may share a band's value before their group is split.
CROWD = 1 << 18


def _fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    starts, ends, documents = words_of(data, offsets)
    text, at = gather(np.append(_LOWER[data], np.uint8(32)), starts, ends - starts + 1)
    text[at[1:] - 1] = 32
    words = np.diff(documents)
    shingles = np.where(words > 0, np.maximum(1, words - shingle + 1), 0)
    document = np.repeat(np.arange(len(words)), shingles)
    first = documents[document] + np.arange(len(document)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    last = np.minimum(first + shingle, documents[document + 1])
    ones = np.zeros((len(words), 64), np.int64)
    whole, digest = text.tobytes(), xxhash.xxh64_intdigest
    for lo in range(0, len(first), _AT_ONCE):
        part = slice(lo, lo + _AT_ONCE)
        hashes = np.array([digest(whole[a:b], 42) for a, b in zip(at[first[part]].tolist(), (at[last[part]] - 1).tolist())],
                          np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        of = document[part]
        cuts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        ones[of[cuts]] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view(np.int64).ravel()


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """`doc_id, code`: each document's fingerprint as a long."""
    def run(batches):
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            codes = [_fingerprints(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], shingle)
                     for lo, hi in value_ranges(offsets, 1 << 22)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(codes or [np.zeros(0, np.int64)]))], names=["doc_id", "code"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, code long")


def _piece(bits: str, size: int, number: int, pieces: int) -> Column:
    """One of `pieces` nearly equal parts of the lowest `size` bits of a column."""
    lo, hi = size * number // pieces, size * (number + 1) // pieces
    return F.shiftrightunsigned(bits, lo).bitwiseAND((1 << (hi - lo)) - 1)


def _groups(codes: DataFrame, distance: int, crowd: int) -> DataFrame:
    """`part, code, first`: each fingerprint in groups, one of which it shares with every other within `distance` bits."""
    bands, places = distance + 1, []
    for i in range(bands):
        end = 64 * (i + 1) // bands
        turned = F.shiftrightunsigned("code", end % 64).bitwiseOR(F.shiftleft("code", -end % 64))  # the band's bits lead
        places.append(F.struct(F.xxhash64(F.lit(i), _piece("code", 64, i, bands)).alias("part"), turned.alias("turned")))
    rows = codes.select("code", "first", F.inline(F.array(*places)))
    # one row for every `crowd` fingerprints of a band at most
    crowded = rows.groupBy("part").count().filter(F.col("count") > crowd).select("part", F.lit(True).alias("crowded"))
    rest = 64 - -(-64 // bands)  # the lowest bits, all outside the band
    split = F.array(*(F.xxhash64("part", F.lit(i), _piece("turned", rest, i, bands)) for i in range(bands)))
    return (rows.join(F.broadcast(crowded), "part", "left")
            .select(F.explode(F.when(F.col("crowded"), split).otherwise(F.array("part"))).alias("part"), "code", "first"))


def _links(codes: DataFrame, distance: int, crowd: int) -> DataFrame:
    """(a, b): links between the first documents (`first`) of fingerprints, enough to connect all that are near."""
    gray = F.col("code")
    for shift in (1, 2, 4, 8, 16, 32):
        gray = gray.bitwiseXOR(F.shiftrightunsigned(gray, shift))
    rows = _groups(codes, distance, crowd).repartition("part").withColumn("gray", gray).sortWithinPartitions("part", "gray")

    def run(batches):
        held = []

        def solve(batch):
            part, code, first = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "code", "first"))
            label, moved = connect(part, code.view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(first[moved]), pa.array(first[label[moved]])], names=["a", "b"])

        for batch in batches:
            held.append(batch)
            part = batch.column("part").to_numpy(zero_copy_only=False)
            start = int(np.flatnonzero(np.append(True, part[1:] != part[:-1]))[-1]) if len(part) else 0
            if start:  # the last group may go on in the next batch
                held[-1] = batch.slice(0, start)
                yield solve(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                held = [batch.slice(start)]
        if sum(b.num_rows for b in held):
            yield solve(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    return rows.select("part", "code", "first").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, crowd: int = CROWD) -> DataFrame:
    """`doc_id, fingerprint, component_id`: the smallest doc_id that each document reaches through links."""
    ready_to_checkpoint(docs)
    marked = fingerprints(docs, shingle).checkpoint()  # hashing the texts is the dear part: do it once
    codes = marked.groupBy("code").agg(F.min("doc_id").alias("first"))
    reached = components(_links(codes.filter("first is not null"), distance, crowd))
    of_code = codes.join(reached, F.col("first") == F.col("node"), "left").select(
        "code", F.coalesce("component", "first").alias("component_id"))
    return marked.join(of_code, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents without those whose component has one with a smaller doc_id."""
    copies = near_duplicates(docs, shingle, distance).filter("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
