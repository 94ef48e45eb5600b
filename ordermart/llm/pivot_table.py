"""Exact top-k search by inner product, with a table of distances to pivots.

One more component puts all candidates on a sphere, where a larger inner product
is a smaller distance.  Each block of candidates keeps its distances to PIVOTS
pivot vectors.  By the triangle inequality, |d(query, pivot) - d(candidate,
pivot)| never exceeds d(query, candidate); the largest over all pivots bounds a
candidate's score from above.  Candidates are scored in the order of their
bounds until the next bound falls below the query's k-th best score, so the
result is exact.

Edge cases: vectors that are null, empty, of unusual length or hold null or
non-finite components take no part; repeated ids count once; an empty table
gives an empty result; equal scores go to the smaller id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.vectors import best, meet, of_usual_length, usable

PIVOTS = 32
BLOCK_ROWS = 16_384


def _in_order(ids, points, query, bound, name, k):
    """The k best of a block, scored from the largest bound down until no bound reaches the k-th score."""
    left, step = np.flatnonzero(ids != name), 64 * k
    rows, scores = left[:0], np.zeros(0)
    while len(left):
        if len(left) > step:  # the `step` largest bounds of those left
            order = np.argpartition(-bound[left], step - 1)
            new, left = left[order[:step]], left[order[step:]]
        else:
            new, left = left, left[:0]
        rows, scores = np.append(rows, new), np.append(scores, points[new] @ query)
        keep = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
        keep = keep[np.lexsort((ids[rows[keep]], -scores[keep]))[:k]]
        rows, scores = rows[keep], scores[keep]
        if len(rows) == k:
            left = left[bound[left] >= scores[-1]]
        step *= 8
    return ids[rows], scores.astype(np.int64)


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """`query_id, rank, vec_id, score`: each query's k largest inner products over whole-number vectors."""
    clean = [t.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
             .filter(usable(F.col("vector"))) for t in (vectors, queries)]
    vectors, size = of_usual_length(clean[0])
    queries = clean[1].filter(F.size("vector") == size)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    count, top = vectors.agg(F.count("*"), F.max(square)).first()
    top = top or 0.0
    chosen = [r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()]
    pivots = np.array(chosen).reshape(-1, size)
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(0, top - (pivots ** 2).sum(1)))])
    blocks = max(1, -(-count // BLOCK_ROWS))
    candidates = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    asked = queries.withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).withColumn("limit", F.lit(0.0))

    def to_pivots(points):
        squares = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1)[None] - 2 * points @ pivots.T
        return np.sqrt(np.maximum(0, squares))

    def search(ids, points):
        order = np.argsort(ids, kind="stable")
        ids, points = ids[order], points[order]
        table = to_pivots(np.column_stack([points, np.sqrt(np.maximum(0, top - (points ** 2).sum(1)))])).T.astype(np.float32)

        def ask(query_ids, asked, _):
            own = to_pivots(np.column_stack([asked, np.zeros(len(asked))])).astype(np.float32)
            found = []
            for name, query, near in zip(query_ids, asked, own):
                np.abs(np.subtract(table[0], near[0], out=gap), out=least)
                for column, distance in zip(table[1:], near[1:]):
                    np.subtract(column, distance, out=gap)
                    np.maximum(least, np.abs(gap, out=gap), out=least)
                bound = (query @ query + top + slack) / 2 - least * least / 2
                found.append(_in_order(ids, points, query, bound, name, k))
            return (np.repeat(query_ids, [len(f[0]) for f in found]), np.concatenate([f[0] for f in found]),
                    np.concatenate([f[1] for f in found]))

        gap, least = np.empty_like(table[0]), np.empty_like(table[0])
        slack = 1e-4 * (1 + top)  # more than single precision can lose
        return ask

    return best(meet(candidates, asked, size, search, "query_id long, vec_id long, score long"), k)


def top_scores_of_table(embeddings: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """Top scores over components floor(scale x), for every row whose vec_id is divisible by `every`."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.when(usable(F.col("embedding")), whole)
    vectors = embeddings.select("vec_id", sound.alias("vector"))
    return top_scores(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
