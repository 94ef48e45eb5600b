"""Approximate nearest neighbours by largest inner product, with an adaptive scan of dimensions.

One more component, sqrt(largest norm^2 - norm^2), puts all vectors on a sphere;
there the largest inner product is the smallest distance.  A random rotation
spreads a vector's content evenly over its dimensions, so the distance over a
few of them estimates the whole.  Vectors lie in lists around k-means centres,
and long lists are cut into blocks.  Within each probed list, distances grow by
one block of columns at a time, and a hypothesis test abandons a candidate as
soon as its partial distance is too large for the query's k-th best so far.
Survivors are scored exactly on the original vectors.

The centres are fitted on at most FIT_ROWS vectors; every vector is indexed.

Edge cases: vectors that are null, zero, of unusual length or hold null or
non-finite components take no part; repeated ids count once; an empty table
gives an empty result; equal scores go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.vectors import best, matrix, meet, of_usual_length, usable

FIT_ROWS = 50_000
MOST_LISTS = 4096
BLOCK_ROWS = 4096
#: Columns added to the partial distances between two tests.
COLUMNS = 16
#: Width of the test: larger values abandon fewer true neighbours.
WIDTH = 2.0
#: Sampled vectors whose k-th smallest distance from a query is its first limit; they give no results.
LIMIT_ROWS = 16_384


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))[0]


def _lifted(vectors: np.ndarray, top: float, rotation: np.ndarray) -> np.ndarray:
    """Vectors on the sphere of radius `top`, rotated."""
    rest = np.sqrt(np.maximum(0, top * top - (vectors ** 2).sum(1)))
    return np.column_stack([vectors, rest]) @ rotation


def _centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.random.default_rng(13).choice(len(points), count, replace=False)]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=count)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T


def _first_limits(asked: np.ndarray, some: np.ndarray, lists: np.ndarray, probed: np.ndarray, k: int) -> np.ndarray:
    """The distance from each query to its k-th nearest sampled point in the lists it probes; no limit with fewer points."""
    if len(some) < k:
        return np.full(len(asked), np.inf)
    return np.partition(np.where(probed[:, lists], _distances(asked, some), np.inf), k - 1, 1)[:, k - 1]


def _scan(asked: np.ndarray, points: np.ndarray, k: int, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, candidate) pairs that no test abandons."""
    size = points.shape[1]
    partial = _distances(asked[:, :COLUMNS], points[:, :COLUMNS])
    if len(points) > k:  # the k-th distance can't be larger than that of any k points
        seeds = np.argpartition(partial, k - 1, 1)[:, :k]
        limit = np.minimum(limit, ((points[seeds] - asked[:, None]) ** 2).sum(2).max(1))
    scale = lambda done: done / size * (1 + WIDTH / math.sqrt(done)) ** 2 if done < size else 1 + 1e-9
    query, point = np.nonzero(partial <= (limit * scale(min(COLUMNS, size)))[:, None] + 1e-9)
    reached = partial[query, point]
    for done in range(COLUMNS, size, COLUMNS):
        columns = slice(done, done + COLUMNS)
        reached = reached + ((asked[query, columns] - points[point, columns]) ** 2).sum(1)
        stay = reached <= limit[query] * scale(min(done + COLUMNS, size)) + 1e-9
        query, point, reached = query[stay], point[stay], reached[stay]
    return query, point


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.7) -> DataFrame:
    """`query_id, rank, vec_id, score`: for each query the k candidates found with the largest inner product.

    Both tables have `vec_id` and `vector`.  A query looks into the `share`
    of lists nearest to it, and goes on while these hold fewer than 10 k vectors.
    Clustered data need a small share only; directions spread evenly, as in random
    vectors, need most of it for a recall of 0.9.
    """
    clean = [t.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
             .filter(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)) for t in (vectors, queries)]
    vectors, size = of_usual_length(clean[0])
    queries = clean[1].filter(F.size("vector") == size)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    count, top = vectors.agg(F.count("*"), F.max(norm)).first()
    chosen = vectors.orderBy(F.xxhash64("vec_id")).limit(FIT_ROWS).select("vec_id", "vector").toArrow()
    chosen_vectors = matrix(chosen["vector"].combine_chunks(), size)
    rotation = _rotation(size + 1)
    lists = max(1, min(MOST_LISTS, round(math.sqrt(count))))
    sample = _lifted(chosen_vectors, top, rotation) if count else np.zeros((0, size + 1))
    centres = _centres(sample, min(lists, len(sample))) if count else np.zeros((1, size + 1))
    # a quarter of the vectors at most: then several times k lie within the limit, and a few abandoned ones leave k
    lists, some = len(centres), sample[:min(LIMIT_ROWS, count // 4)]
    some_lists = _distances(some, centres).argmin(1)

    def place(batches):
        for batch in batches:
            points = _lifted(matrix(batch.column("vector"), size), top, rotation)
            near = [_distances(points[i:i + 4096], centres).argmin(1) for i in range(0, len(points), 4096)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"),
                                              pa.array(np.concatenate(near or [np.zeros(0, np.int64)]))],
                                             names=["vec_id", "vector", "list"])

    placed = vectors.mapInArrow(place, "vec_id long, vector array<double>, list long")
    held = np.zeros(lists, np.int64)  # one entry a list, at most MOST_LISTS
    for row in placed.groupBy("list").count().collect():
        held[row["list"]] = row["count"]
    blocks = np.maximum(1, -(-held // BLOCK_ROWS))
    before = np.append(0, np.cumsum(blocks))

    def probe(batches):
        for batch in batches:
            points = matrix(batch.column("vector"), size)
            asked = np.column_stack([points, np.zeros(len(points))]) @ rotation
            order = np.argsort(_distances(asked, centres), 1)
            reach = np.cumsum(held[order], 1) - held[order]
            looks = (np.arange(lists)[None] < share * lists) | (reach < 10 * k)
            query, rank = np.nonzero(looks & (held[order] > 0))
            chosen = order[query, rank]
            times = blocks[chosen]
            block = np.repeat(before[chosen] - np.append(0, np.cumsum(times)[:-1]), times) + np.arange(times.sum())
            probed = np.zeros(looks.shape, bool)
            np.put_along_axis(probed, order, looks, 1)
            limit = np.concatenate([_first_limits(asked[i:i + 256], some, some_lists, probed[i:i + 256], k + 1)
                                    for i in range(0, len(asked), 256)] or [asked[:, 0]])
            rows = pa.array(np.repeat(query, times))
            yield pa.RecordBatch.from_arrays([pa.array(block), batch.column("vec_id").take(rows),
                                              batch.column("vector").take(rows), pa.array(limit).take(rows)],
                                             names=["block", "vec_id", "vector", "limit"])

    first, number = (F.array(*(F.lit(int(x)) for x in values)) for values in (before[:-1], blocks))
    at = F.col("list").cast("int") + 1
    candidates = placed.withColumn("block", F.element_at(first, at)
                                   + F.pmod(F.xxhash64("vec_id"), F.element_at(number, at)))

    def search(ids, originals):
        points = _lifted(originals, top, rotation)

        def ask(query_ids, asked, limits):
            query, point = _scan(np.column_stack([asked, np.zeros(len(asked))]) @ rotation, points, k + 1, limits)
            other = query_ids[query] != ids[point]
            query, point = query[other], point[other]
            score = np.einsum("ij,ij->i", asked[query], originals[point])
            order = np.lexsort((ids[point], -score, query))
            query, point, score = query[order], point[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            few = place < k
            return query_ids[query[few]], ids[point[few]], score[few]

        return ask

    asked = queries.mapInArrow(probe, "block long, vec_id long, vector array<double>, limit double")
    result = "query_id long, vec_id long, score double"
    return best(meet(candidates, asked, size, search, result), k)


def nearest_of_table(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The k nearest others of every row whose vec_id is divisible by `every`."""
    vectors = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
