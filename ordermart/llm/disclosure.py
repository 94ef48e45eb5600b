r"""Finding personal data in texts, and the words around it that would still give it away.

Patterns find the protected entities: e-mail and IP addresses, card and phone numbers.
Removing these alone may not be enough: a word that the corpus uses almost only together
with one entity still tells who is meant, wherever in the text it stands.  How much it
tells follows from co-occurrence.  An entity that c(e) of N documents mention holds
log(N / c(e)) of information; a term that c(t) documents use, c(t, e) of which mention the
entity, reveals log(N c(t, e) / (c(t) c(e))) of it.  The quotient is the term's
disclosure: 1 if it is never used without the entity, 0 if it says nothing.  Terms above a
first threshold are generalised to the kind of word they are, those above a second one are
removed, at every place in the documents that mention the entity.  At least `least`
different surroundings (the REACH terms on either side) must bear a term out, so that
copies of one text prove nothing.

As c(t, e) is at most c(e), a term that more than N (c(e) / N)^threshold documents use can
not reach the threshold, and an entity in fewer than `least` documents has no revealing
terms.  Both are left out before terms and entities are paired.

Terms are runs of digits, letters and non-ASCII characters, in lower case.  Terms and
entities are counted by their hashes.

Patterns, leftmost first and without overlaps within a kind; a match that fails its
check is dropped, and the search goes on behind it:

    email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    ip     four numbers of at most 255 with dots between
    card   16 to 19 digits that pass Luhn's check, with single blanks or hyphens between
    phone  + and 8 to 15 digits, with blanks, brackets, dots or hyphens between

Edge cases: null and empty texts hold nothing; a null doc_id and rows that repeat an id
are documents of their own; columns other than `doc_id` and `text` play no part in what
is found.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ordermart.llm.flat import flat_bytes, value_ranges
from ordermart.llm.wide_characters import WideCharacters
from ordermart.llm.word_graph import hash_words, words_of
from ordermart.session import run_folder

KINDS = ("email", "ip", "card", "phone")
#: What spans of revealing words are called.
TERM = "term"
REACH = 5
GENERALISE, REMOVE, LEAST = 0.75, 0.95, 3

#: What a generalised term becomes, by its class.
CLASSES = ("[word]", "[name]", "[number]")

_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = np.zeros(256, bool)
_LOCAL[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")] = True
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = bytes(set(range(256)) - set(b"0123456789"))

#: Every byte's lower-case form inside terms, and a blank elsewhere.
_TERMS = np.full(256, 32, np.uint8)
for _byte in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
    _TERMS[_byte] = _byte
_TERMS[0x41:0x5B] = np.arange(0x61, 0x7B)

_PIECE = 1 << 22


def _emails(text: bytes):
    done = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > done and _LOCAL[text[start - 1]]:
            start -= 1
        if start < match.start():
            done = match.end()
            yield start, done


def _passes_luhn(digits: bytes) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(d - 48 for d in odd) + sum((2 * (d - 48)) % 10 + (d - 48) // 5 for d in even)) % 10 == 0


def _found(text: bytes) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every protected entity, in bytes, by kind and start."""
    spans = [(0, *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or b"0") <= 255 for part in (p.lstrip(b"0") for p in match[0].split(b"."))):
            spans.append((1, *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].translate(None, _NOT_DIGITS)
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                spans.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(match[0].translate(None, _NOT_DIGITS)) <= 15:
            spans.append((3, *match.span()))
    return spans


def _entity(kind: int, value: bytes) -> int:
    """A hash of the entity that does not depend on how it is written."""
    value = value.lower() if kind < 2 else value.translate(None, _NOT_DIGITS)
    return int.from_bytes(hashlib.blake2b(b"%d:%s" % (kind, value), digest_size=8).digest(), "big", signed=True)


def _class_of(word: bytes) -> int:
    return 2 if any(48 <= c < 58 for c in word) else 1 if 65 <= word[0] < 91 else 0


def _free_terms(text: bytes, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, start and end of every term of a text outside the `spans` (start, end) of its entities, in bytes."""
    terms = _TERMS[np.frombuffer(text, np.uint8)]
    starts, ends, _ = words_of(terms, np.array([0, len(terms)]))
    taken = np.zeros(len(starts) + 1, np.int64)
    np.add.at(taken, np.searchsorted(ends, spans[:, 0], "right"), 1)
    np.add.at(taken, np.searchsorted(starts, spans[:, 1]), -1)
    free = np.cumsum(taken)[:-1] <= 0
    starts, ends = starts[free], ends[free]
    return hash_words(terms, starts, ends).view(np.int64), starts, ends


_BASE = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("kind", "start", "end")]))
_FOUND = [T.StructField("base", _BASE), T.StructField("entities", T.ArrayType(T.LongType())), T.StructField("text", T.StringType())]
_PLACES = T.ArrayType(T.StructType([*(T.StructField(n, T.IntegerType()) for n in ("start", "end", "class")),
                                    T.StructField("disclosure", T.DoubleType())]))


def _entities(docs: DataFrame, kept: list[str]) -> DataFrame:
    """The columns `kept` of each document inside `row`, with the entities of its text; and the text, if it has any."""
    types = [to_arrow_type(f.dataType) for f in _FOUND]

    def run(batches):
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            whole, base, entities, texts = data.tobytes(), [], [], []
            for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                text = whole[lo:hi]
                spans = _found(text)
                places = WideCharacters(data[lo:hi]).to_characters(np.array(spans)[:, 1:]).tolist() if spans else []
                base.append([{"kind": kind, "start": a, "end": b} for (kind, _, _), (a, b) in zip(spans, places)])
                entities.append(sorted({_entity(kind, text[a:b]) for kind, a, b in spans}))
                texts.append(text.decode() if spans else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(v, t) for v, t in zip((base, entities, texts), types))],
                names=["row", "base", "entities", "text"])

    packed = docs.select(F.struct(*(docs[f"`{c}`"] for c in kept)).alias("row"), "text")
    return packed.mapInArrow(run, T.StructType([packed.schema["row"], *_FOUND]))


def _texts_with_entities(batch: pa.RecordBatch):
    """Each text of a batch, its multibyte characters, and the places of its entities in bytes."""
    data, offsets = flat_bytes(batch.column("text"))
    for lo, hi, base in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column("base").to_pylist()):
        wide = WideCharacters(data[lo:hi])
        yield data[lo:hi].tobytes(), wide, wide.to_bytes(np.array([(s["start"], s["end"]) for s in base]))


def _terms_beside(found: DataFrame) -> DataFrame:
    """`at, term, around`: each term of a document once, and a hash of what surrounds it where it first stands."""
    def run(batches):
        for batch in batches:
            for at, (text, _, spans) in zip(batch.column("at").to_pylist(), _texts_with_entities(batch)):
                hashes, _, _ = _free_terms(text, spans)
                before = np.append(0, np.bitwise_xor.accumulate(hashes)) if len(hashes) else np.zeros(1, np.int64)
                terms, first = np.unique(hashes, return_index=True)
                around = before[np.minimum(first + REACH + 1, len(hashes))] ^ before[np.maximum(first - REACH, 0)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), at)), pa.array(terms), pa.array(around)],
                                                 names=["at", "term", "around"])

    return found.select("at", "text", "base").mapInArrow(run, "at long, term long, around long")


def _places(marked: DataFrame) -> DataFrame:
    """`at, places`: where the terms in `telling` (term, disclosure) stand in each document."""
    def run(batches):
        for batch in batches:
            found = []
            for (text, wide, spans), telling in zip(_texts_with_entities(batch), batch.column("telling").to_pylist()):
                hashes, starts, ends = _free_terms(text, spans)
                disclosure = {t["term"]: t["disclosure"] for t in telling}
                here = np.flatnonzero(np.isin(hashes, np.array(list(disclosure))))
                places = wide.to_characters(np.column_stack([starts[here], ends[here]])).tolist()
                found.append([{"start": a, "end": b, "class": _class_of(text[starts[i]:ends[i]]), "disclosure": disclosure[int(hashes[i])]}
                              for i, (a, b) in zip(here, places)])
            yield pa.RecordBatch.from_arrays([batch.column("at"), pa.array(found, to_arrow_type(_PLACES))], names=["at", "places"])

    return marked.select("at", "text", "base", "telling").mapInArrow(
        run, T.StructType([T.StructField("at", T.LongType()), T.StructField("places", _PLACES)]))


def _term_counts(docs: DataFrame) -> DataFrame:
    """`term, used`: how many documents use each term, by its hash."""
    def run(batches):
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            seen = []
            for lo, hi in value_ranges(offsets, _PIECE):
                part = _TERMS[data[offsets[lo]:offsets[hi]]]
                starts, ends, documents = words_of(part, offsets[lo:hi + 1] - offsets[lo])
                hashes = hash_words(part, starts, ends)
                of = np.repeat(np.arange(hi - lo, dtype=np.uint64), np.diff(documents))
                order = np.lexsort((of, hashes))
                hashes, of = hashes[order], of[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
                seen.append(hashes[new])
            terms, used = np.unique(np.concatenate(seen or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(used)], names=["term", "used"])

    return docs.select("text").mapInArrow(run, "term long, used long").groupBy("term").agg(F.sum("used").alias("used"))


def _revealing(found: DataFrame, docs: DataFrame, folder: str, generalise: float, least: int) -> DataFrame:
    """`at, telling`: the terms (term, disclosure) of each document that reveal one of its entities.

    A term counts if it reaches `generalise`, with `least` different surroundings to show for it.
    """
    spark, documents = docs.sparkSession, max(1, found.count())
    mentions = found.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("mentioned")) \
        .where(F.col("mentioned").between(least, documents - 1)) \
        .withColumn("most", documents * F.pow(F.col("mentioned") / documents, F.lit(generalise)) + 0.5)
    mentions.write.parquet(f"{folder}/mentions")
    mentions = spark.read.parquet(f"{folder}/mentions")
    most = mentions.agg(F.max("most")).first()[0] or 0.0
    _term_counts(docs if most else docs.limit(0)).where(F.col("used") >= least).write.parquet(f"{folder}/used")
    used = spark.read.parquet(f"{folder}/used")

    beside = found.select("at", F.explode("entities").alias("entity")).join(mentions, "entity")
    terms = _terms_beside(found.where("text IS NOT NULL").join(beside.select("at").distinct(), "at", "left_semi"))
    # the few terms that are everywhere go first, so that no task has to join all their rows
    terms = terms.join(used.where(F.col("used") > most), "term", "left_anti").join(used.where(F.col("used") <= most), "term")
    terms.join(beside, "at").where(F.col("used") <= F.col("most")) \
        .select("at", "entity", "term", "around", "used", "mentioned").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    together = pairs.groupBy("entity", "term", "around").agg(F.count("*").alias("n"), F.first("used").alias("used"), F.first("mentioned").alias("mentioned")) \
        .groupBy("entity", "term").agg(F.sum("n").alias("both"), F.count("*").alias("surroundings"),
                                       F.first("used").alias("used"), F.first("mentioned").alias("mentioned")).where(F.col("surroundings") >= least)
    told = F.log(documents * F.col("both") / (F.col("used") * F.col("mentioned"))) / F.log(documents / F.col("mentioned"))
    telling = together.select("entity", "term", told.alias("disclosure")).where(F.col("disclosure") >= generalise)
    return pairs.select("at", "entity", "term").join(telling, ["entity", "term"]) \
        .groupBy("at", "term").agg(F.max("disclosure").alias("disclosure")) \
        .groupBy("at").agg(F.collect_list(F.struct("term", "disclosure")).alias("telling"))


def find(docs: DataFrame, kept: list[str], generalise: float = GENERALISE, remove: float = REMOVE, least: int = LEAST) -> DataFrame:
    """For each document, its columns `kept` inside `row`, and its `base` and `added` spans.

    Both are arrays of `kind, start, end, becomes` in code points, sorted by kind and start.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "disclosure")
    _entities(docs, kept).withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    marked = _places(found.join(_revealing(found, docs, folder, generalise, least), "at"))
    added = marked.select("at", F.transform("places", lambda p: F.struct(
        F.lit(TERM).alias("kind"), p["start"].alias("start"), p["end"].alias("end"),
        F.when(p["disclosure"] >= remove, "").otherwise(F.element_at(F.array(*map(F.lit, CLASSES)), p["class"] + 1)).alias("becomes"))).alias("added"))
    kinds = F.array(*map(F.lit, KINDS))
    base = F.transform("base", lambda s: F.struct(F.element_at(kinds, s["kind"] + 1).alias("kind"), s["start"].alias("start"),
                                                  s["end"].alias("end"), F.concat(F.lit("["), F.element_at(kinds, s["kind"] + 1), F.lit("]")).alias("becomes")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,becomes:string>>")
    return found.join(added, "at", "left").select("row", base.alias("base"), F.coalesce("added", none).alias("added"))


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """`docs` with personal data and the words that reveal it replaced in `text`; overlapping spans become one."""
    def run(batches):
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                parts, done = [], 0
                for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
                    if span["start"] >= done:
                        parts += [text[done:span["start"]], span["becomes"]]
                    done = max(done, span["end"])
                texts.append("".join(parts) + text[done:] if spans else text)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    found = find(docs, docs.columns, **thresholds)
    rows = found.select("row", "row.text", F.concat("base", "added").alias("spans"))
    clean = rows.mapInArrow(run, T.StructType([rows.schema["row"], rows.schema["text"]]))
    return clean.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _is_of(kind: str):
    return lambda span: F.when(span["kind"] == kind, 1)


def digest_found(docs: DataFrame) -> DataFrame:
    """For each document, how many entities of each kind it holds, a digest of their spans, and all spans."""
    found = find(docs, ["doc_id"])
    counts = [F.size(F.array_compact(F.transform("base", _is_of(kind)))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("row.doc_id", *counts, F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.concat("base", "added")).alias("spans"))
