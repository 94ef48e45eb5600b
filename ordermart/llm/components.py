"""Connected components of a table of links, by stars that shrink from round to round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import shared_folder


def ready_to_checkpoint(df: DataFrame) -> None:
    """Checkpoints go to the shared folder that the session names."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Links every node's larger (or its other) neighbours to the smallest node it knows."""
    if large:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = near.join(least, "a")
    if large:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of the links `a, b` reaches; nodes without links are left out.

    Each round links nodes to ever smaller ones, so their number of links never
    grows; hot centres are summed before the shuffle and their joins can be
    split.  Rounds end when nothing moves, after about log(nodes) of them.
    """
    ready_to_checkpoint(links)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    links, before = links.checkpoint(), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        links = _stars(_stars(links, large=True), large=False).checkpoint()
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
