"""Vector tables in blocks: cleaning, and meeting of query rows with candidate rows inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Query rows compared with a block of candidates at a time.
QUERIES_AT_ONCE = 256


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def of_usual_length(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The vectors (`vec_id`, `vector`) of the most frequent length, and that length; others can't be compared."""
    most = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = most["n"] if most else 1
    return vectors.filter(F.size("vector") == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def meet(candidates: DataFrame, queries: DataFrame, length: int,
         search: Callable[[np.ndarray, np.ndarray], Callable], schema: str) -> DataFrame:
    """Runs `search` for every query row with the candidates of the same `block`.

    Both tables have `block`, `vec_id` and `vector`, queries also `limit`, a number
    of their own.  `search(ids, vectors)` is called once a block and returns a
    function that takes the ids, vectors and limits of at most QUERIES_AT_ONCE
    queries and returns the result's columns.  A task holds one
    block of candidates and a batch of queries, however many queries there are.
    """
    rows = (candidates.select("block", F.lit(0).alias("asks"), "vec_id", "vector", F.lit(0.0).alias("limit"))
            .unionByName(queries.select("block", F.lit(1).alias("asks"), "vec_id", "vector", "limit"))
            .repartition("block").sortWithinPartitions("block", "asks"))
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, ask = None, [], None
        for batch in batches:
            of, asks, ids, limits = (batch.column(c).to_numpy(zero_copy_only=False)
                                     for c in ("block", "asks", "vec_id", "limit"))
            vectors = matrix(batch.column("vector"), length)
            cuts = np.flatnonzero((np.diff(of) != 0) | (np.diff(asks) != 0)) + 1
            for lo, hi in zip(np.append(0, cuts), np.append(cuts, len(of))):
                if lo == hi:
                    continue
                if of[lo] != block:
                    block, held, ask = of[lo], [], None
                if not asks[lo]:
                    held.append((ids[lo:hi], vectors[lo:hi]))
                    continue
                if not held:
                    continue
                if ask is None:
                    ask = search(*(np.concatenate(x) for x in zip(*held)))
                for at in range(lo, hi, QUERIES_AT_ONCE):
                    end = min(hi, at + QUERIES_AT_ONCE)
                    found = ask(ids[at:end], vectors[at:end], limits[at:end])
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=names)

    return rows.mapInArrow(run, schema)


def best(found: DataFrame, k: int) -> DataFrame:
    """The k best candidates of each query over all blocks: largest score, then smallest id."""
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))  # repeated ids count once
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
