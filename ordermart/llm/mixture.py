"""Mixing sources to target weights by a low-discrepancy schedule of equal-token blocks.

A source's target is its share by weight of all words, at most `most` times the
words it has; what is above is shared out again by weight.  The schedule has a
power of two of slots.  A van der Corput point (a slot's number with its bits
reversed) falls into one source's stretch of the cumulative targets, so every
stretch of the schedule, long or short, holds the sources in nearly the target
proportions.  Each source's documents are shuffled by a hash and laid end to end,
and cut into blocks of equally many words; the source's first slot takes its first
block, and so on, starting over when all are taken.

All steps are DataFrame functions.  Ranks and running totals are taken in small
buckets and added up, so one source may hold most of the corpus.

Edge cases: a null text has no words; a null source is a source of its own, the
last one; an empty source has target 0; rows that repeat an id and source count as
one document with the words of all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordermart.llm.components import ready_to_checkpoint
from ordermart.llm.tables import packed, unpacked

WORD = r"[^\x20\x09-\x0D]+"
#: Slots for each document, on average: more make the mix finer.
SLOTS = 16
#: Rows of a bucket in which ranks are taken.
BUCKET = 4096


def targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """`source, source_size, target, start`: each source's words, its target, and the targets before it.

    `sizes` has `source` and `size`.  Sources in code-point order, null last,
    weigh 1, 2, 3 and so on again.
    """
    row = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", row).withColumn("weight", (F.col("place") - 1) % 3 + 1)
               .withColumn("top", most * F.col("source_size")))
    # from the source that reaches its limit first: what each would get for a weight of 1 if all before it are full
    order = Window.orderBy(F.col("top") / F.col("weight"), "place")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("top").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(all_rows))
            .withColumn("target", F.least("top", F.col("level") * F.col("weight")))
            .withColumn("start", F.coalesce(F.sum("target").over(
                Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .select("place", "source", "source_size", "target", "start"))


def _running(rows: DataFrame, bucket: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Adds the total of `value` over all rows of the same `place` that come earlier, bucket by bucket."""
    rows = rows.withColumn("bucket", bucket)
    sums = rows.groupBy("place", "bucket").agg(F.sum(value).alias("sum"))
    ahead = Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("place", "bucket", F.coalesce(F.sum("sum").over(ahead), F.lit(0)).alias("ahead"))
    here = Window.partitionBy("place", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # the size of rows made by explode() is underrated, so joins here must not choose to broadcast them
    return (rows.withColumn("here", F.coalesce(F.sum(value).over(here), F.lit(0)))
            .join(sums.hint("merge"), ["place", "bucket"])
            .withColumn(name, F.col("here") + F.col("ahead")).drop("here", "ahead", "bucket"))


def _reversed(number: Column, bits: int) -> Column:
    """The number with its lowest `bits` bits in reverse order."""
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("long")


def schedule(docs: DataFrame, most: int = 3) -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents it draws from.

    Mix: `doc_id, source, slot, pass, first, last`: at its slot, the mix takes the
    document's words from number `first` to before number `last`; `pass` counts
    how often the source has started over.  Documents: `doc_id, source, size,
    source_size, target`.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    ready_to_checkpoint(docs)
    sized = sized.checkpoint()  # counting words is the dear part: do it once
    count, words = sized.agg(F.count("*"), F.sum("size")).first()
    bits = max(1, (SLOTS * max(1, count) - 1).bit_length())
    block = max(1, -(-(words or 0) // (1 << bits)))

    source = targets(sized, most)
    sized = (sized.alias("d").join(source.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
             .select("d.*", "place", "source_size", "target"))
    mixed = F.xxhash64("doc_id", F.lit("shuffle"))
    buckets = max(1, -(-count // BUCKET))
    laid = _running(sized.withColumn("order", mixed), F.pmod("order", F.lit(buckets)), ["order", "doc_id"], "size", "offset")
    pieces = (laid.filter("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("offset") / block),
                                                        F.floor((F.col("offset") + F.col("size") - 1) / block))))
              .select("place", "block", "doc_id", "source",
                      F.greatest(F.lit(0), F.col("block") * block - F.col("offset")).alias("first"),
                      F.least("size", (F.col("block") + 1) * block - F.col("offset")).alias("last")))

    begin, end = F.round(F.col("start") / block).cast("long"), F.round((F.col("start") + F.col("target")) / block).cast("long")
    runs = (source.select("place", begin.alias("begin"), end.alias("end"), F.ceil(F.col("source_size") / block).alias("blocks"))
            .filter("end > begin")
            .withColumn("part", F.explode(F.sequence(F.floor(F.col("begin") / BUCKET), F.floor((F.col("end") - 1) / BUCKET)))))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = (runs.repartition(tasks, "place", "part")
             .withColumn("point", F.explode(F.sequence(F.greatest("begin", F.col("part") * BUCKET),
                                                       F.least("end", (F.col("part") + 1) * BUCKET) - 1)))
             .select("place", "blocks", _reversed(F.col("point"), bits).alias("slot"), F.lit(1).alias("one")))
    slots = (_running(slots, F.floor(F.col("slot") / BUCKET), ["slot"], "one", "rank")
             .select("place", "slot", F.floor(F.col("rank") / F.col("blocks")).alias("pass"),
                     (F.col("rank") % F.col("blocks")).alias("block"))
             .filter(F.col("pass") < most))  # rounding may give a full source one slot too many
    mix = slots.join(pieces.hint("merge"), ["place", "block"]).select("doc_id", "source", "slot", "pass", "first", "last")
    return mix, sized.select("doc_id", "source", "size", "source_size", "target")


def words_taken(docs: DataFrame, most: int = 3) -> DataFrame:
    """`doc_id, size, source_size, target, taken`: how many words the mix takes of each document, repeats counted."""
    mix, sized = schedule(docs, most)
    taken = mix.groupBy("doc_id", "source").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    same = F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & F.col("d.source").eqNullSafe(F.col("t.source"))
    return sized.alias("d").join(taken.alias("t"), same, "left").select(
        "d.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, most: int = 3) -> DataFrame:
    """The mix as documents with the columns of `docs`: a row for each pass over a document, with the words it takes.

    White space between words stays as it is.
    """
    mix, _ = schedule(docs, most)
    parts = mix.groupBy("doc_id", "source", "pass").agg(F.min("first").alias("from"), F.max("last").alias("to"))
    same = F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")) & F.col("d.source").eqNullSafe(F.col("p.source"))
    rows = packed(docs, "doc_id", "source", "text").alias("d").join(parts.alias("p"), same).select("d.*", "from", "to")
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    whole = (F.col("from") == 0) & (F.col("to") == F.regexp_count("text", F.lit(WORD)))
    cut = F.array_join(F.slice(words, F.col("from").cast("int") + 1, (F.col("to") - F.col("from")).cast("int")), "")
    rows = rows.withColumn("text", F.when(whole, F.col("text")).otherwise(cut))
    return unpacked(rows, docs, "doc_id", "source", "text")
