"""Drawing documents so that the draw resembles a set of target texts.

Texts become words and pairs of neighbouring words, counted in hashed buckets.  A
bucket's gain is how much more often the targets use it than the documents do, and a
document's weight the mean gain of its features.  Adding a Gumbel number to each
weight and taking the highest sums draws without replacement, in proportion to the
weights' exponentials.

A pre-tokenizer (a split by a pattern, nothing trained) finds the words in lower-cased
text and tells their places; windows over these places give the features, whose
CRC-32 is computed for all at once.  Each document's buckets are stored once, so
counting and weighing read numbers, not texts.

Edge cases: null and empty texts have no features and weight 0; a null doc_id draws
like an empty one; rows that repeat an id count as documents of their own and draw
alike; without target texts, gains follow from the documents alone; columns other
than `doc_id` and `text` play no part.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermart.llm.flat import binary_column, flat_bytes
from ordermart.session import run_folder

#: What lies between words: all of ASCII but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000

_PIECE = 1 << 14
_BATCH = 1 << 22
_LONG = 64
_SPACE = np.frombuffer(b" ", np.uint8)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """The CRC-32 of each slice of `data`, continued from those in `before`."""
    sizes = ends - starts
    order = np.argsort(-np.minimum(sizes, _LONG + 1), kind="stable")
    state = ~(np.zeros(len(starts), np.uint32) if before is None else before)[order]
    at, sizes = starts[order], sizes[order]
    long = int(np.searchsorted(-sizes, -_LONG, "left"))  # the longest slices come first
    for i in range(long):
        state[i] = ~np.uint32(zlib.crc32(data[at[i]:at[i] + sizes[i]], int(~state[i])))
    for step in range(int(sizes[long:].max(initial=0))):
        live = slice(long, int(np.searchsorted(-sizes, -step, "left")))
        state[live] = _CRC[(state[live] ^ data[at[live] + step]) & 0xFF] ^ (state[live] >> np.uint32(8))
    out = np.empty_like(state)
    out[order] = ~state
    return out


def _pieces(data: np.ndarray, gaps: np.ndarray):
    """Ranges of about _PIECE bytes that end between words."""
    lo = 0
    while lo < len(data):
        i = np.searchsorted(gaps, min(lo + _PIECE, len(data) - 1), "right")
        hi = int(gaps[i - 1]) + 1 if i and gaps[i - 1] >= lo else int(gaps[i]) + 1 if i < len(gaps) else len(data)
        yield lo, hi
        lo = hi


def _word_places(data: np.ndarray, split) -> np.ndarray:
    """Start and end of every word, as the pre-tokenizer finds them."""
    from tokenizers import PreTokenizedString
    gaps = np.flatnonzero((data < 0x80) & ~_IN_WORDS[data])
    found = [np.zeros((0, 2), np.int64)]
    for lo, hi in _pieces(data, gaps):
        text = PreTokenizedString(str(data[lo:hi], "utf-8"))
        split.pre_tokenize(text)
        places = [place for _, place, _ in text.get_splits(offset_type="byte")]
        found.append(np.array(places, np.int64).reshape(-1, 2) + lo)
    return np.concatenate(found)


_IN_WORDS = np.zeros(256, bool)
_IN_WORDS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _buckets(texts: pa.Array, split, buckets: int):
    """Every text's number of words, the buckets of its words and word pairs, and where each text's begin."""
    data, offsets = flat_bytes(texts)
    # one blank after each text, so that no word reaches into the next
    gaps = np.arange(1, len(offsets)) + offsets[1:] - 1
    lower = np.full(len(data) + len(gaps), 32, np.uint8)
    kept = np.ones(len(lower), bool)
    kept[gaps] = False
    lower[kept] = np.where((data >= 0x41) & (data <= 0x5A), data + 32, data)
    places = _word_places(lower, split)
    starts, ends = places[:, 0], places[:, 1]
    first = np.searchsorted(starts, np.append(0, gaps))
    words = np.diff(first)
    single = crc32(lower, starts, ends)
    pair = np.flatnonzero(np.repeat(np.arange(len(words)), words)[1:] == np.repeat(np.arange(len(words)), words)[:-1])
    blank = np.zeros(len(pair), np.int64)
    double = crc32(lower, starts[pair + 1], ends[pair + 1], crc32(_SPACE, blank, blank + 1, single[pair]))
    sizes = np.maximum(2 * words - 1, 0)
    at = np.append(0, np.cumsum(sizes))
    place = np.repeat(at[:-1] - 2 * first[:-1], words) + 2 * np.arange(len(starts))
    out = np.empty(at[-1], np.uint32)
    out[place], out[place[pair] + 1] = single % buckets, double % buckets
    return words, out, at


def features(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """`doc_id, n_words, n_features, buckets`: the bucket of each feature as four bytes in a binary column."""

    def run(batches):
        from tokenizers import Regex
        from tokenizers.pre_tokenizers import Split
        split = Split(Regex(BETWEEN), "removed")
        for batch in batches:
            for lo in range(0, len(batch), 2000):
                part = batch.slice(lo, 2000)
                words, found, at = _buckets(part.column("text"), split, buckets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words), pa.array(np.diff(at)),
                     binary_column(found.astype(np.uint32).view(np.uint8), at * 4)],
                    names=["doc_id", "n_words", "n_features", "buckets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, buckets binary")


def _numbers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(batch.column("buckets"))
    return np.ascontiguousarray(data).view(np.uint32), offsets // 4


def histogram(featured: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs: `buckets` numbers, whatever the number of rows."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_numbers(batch)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in featured.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").sum("n").collect():
        out[row[0]] = row[1]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more often each bucket occurs in the target, rounded down."""
    count = len(source)
    ratio = (target + 1.0) * (float(source.sum()) + count) / ((source + 1.0) * (float(target.sum()) + count))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def _weigh(featured: DataFrame, gain: np.ndarray) -> DataFrame:
    def run(batches):
        for batch in batches:
            found, at = _numbers(batch)
            total = np.diff(np.append(0, np.cumsum(gain[found]))[at])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_words", "n_features")), pa.array(total // np.maximum(np.diff(at), 1))],
                names=["doc_id", "n_words", "n_features", "weight"])

    kind = featured.schema["doc_id"].dataType.simpleString()
    return featured.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, targets: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS) -> DataFrame:
    """`doc_id, n_features, weight, score, rank` for each row of `docs`.

    Of the documents with `least_words` or more, `percent` are drawn: those with the
    highest scores, ties to the smaller doc_id.  `rank` counts them from 1 and is null
    for the rest.  `targets` needs a `text`.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "importance")
    features(docs, buckets).write.parquet(f"{folder}/features")
    featured = spark.read.parquet(f"{folder}/features")
    aims = features(targets.select(F.lit(0).cast("long").alias("doc_id"), "text"), buckets)
    gain = gains(histogram(featured, buckets), histogram(aims, buckets))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn)))
    _weigh(featured, gain).withColumn("score", score).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores").withColumn("able", F.col("n_words") >= least_words)

    # scores are thousandths of logarithms: some ten thousand different ones, however many the documents
    falling = Window.orderBy(F.desc("score"))
    per_score = scored.filter("able").groupBy("score").agg(F.count("*").alias("held"))
    above = per_score.select("score", F.lit(True).alias("able"), (F.sum("held").over(falling) - F.col("held")).alias("above"))
    wanted = scored.filter("able").count() * percent // 100
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", "able").orderBy("doc_id"))
    return scored.join(above, ["score", "able"], "left").select(
        "doc_id", "n_features", "weight", "score", F.when(place <= wanted, place).alias("rank"))
