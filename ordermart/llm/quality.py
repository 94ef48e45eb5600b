"""Scoring documents for quality with an additive model over surface features.

The model learns from labelled documents outside the held-out part: at most
FIT_ROWS of them, chosen by a hash.  A document is held out if the CRC-32 of its
id's text leaves 2 when divided by 4.  Labels, language, source and id are never
features.

Edge cases: null and empty texts are scored like any other; without labels every
score is 0.5; a null doc_id is not held out; labels that are null teach nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.additive_model import AdditiveModel, fit
from ordermart.llm.flat import flat_bytes, value_ranges
from ordermart.llm.text_features import NAMES, features

FIT_ROWS = 40_000
THRESHOLD = 0.7

_PIECE = 1 << 22


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _feature_rows(texts: pa.Array):
    data, offsets = flat_bytes(texts)
    for lo, hi in value_ranges(offsets, _PIECE):
        yield features(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> AdditiveModel:
    """Fits the model to `label` of `labels` (`doc_id` and 0 or 1)."""
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS))

    def run(batches):
        for batch in batches:
            for rows in _feature_rows(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(NAMES))
                                                  .cast(pa.list_(pa.float64()))], names=["row"])

    # at most FIT_ROWS ids travel to the documents, and as many rows of figures to the driver
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    parts = {label: texts.filter(F.col("label") == label).mapInArrow(run, "row array<double>").toPandas()["row"]
             for label in (0, 1)}
    rows = np.array([r for part in parts.values() for r in part]).reshape(-1, len(NAMES))
    return fit(rows, np.repeat([0.0, 1.0], [len(p) for p in parts.values()]))


def _scores(batch: pa.RecordBatch, model: AdditiveModel) -> np.ndarray:
    return np.concatenate([model.score(rows) for rows in _feature_rows(batch.column("text"))] or [np.zeros(0)])


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches THRESHOLD, with all their columns."""
    model = train(docs, labels)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch, model) >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`doc_id, held_out, score, predicted`: each document's score, and 1 if it reaches THRESHOLD."""
    model = train(docs, labels)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(batch, model))], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
