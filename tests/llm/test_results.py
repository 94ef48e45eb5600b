"""The digests that queries return, recomputed by hand, and the whole corpus pipeline on a small, odd table."""

import base64
import hashlib
import zlib

from pyspark.sql import functions as F

import corpus_pipeline
from ordermart.llm import archives, byte_dedup, chat, mixture, quality, word_graph
from ordermart.session import run_folder
from tests.llm.test_documents import WORD, units_left
from tests.llm.test_others import ODD
from tests.llm.texts import rows, table, words


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_chat_digests(spark):
    turns = {1: [("user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(ODD)], 2: [("assistant", "a"), ("assistant", "")], 3: [("user", None)]}
    data = [(c, i, role, text) for c, chats in turns.items() for i, (role, text) in enumerate(chats)]
    made = chat.digest_chats(chat.format_chats(spark.createDataFrame(data, "conv_id long, turn long, role string, text string")))
    got = {r.conv_id: r for r in made.collect()}
    assert set(got) == set(turns)
    for conv, chats in turns.items():
        replies = "".join(t or "" for role, t in chats if role == "assistant")
        assert got[conv].n_turns == len(chats)
        assert got[conv].turns_sha256 == sha("".join(f"{role}\n{t or ''}\n" for role, t in chats))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(replies), sha(replies))


def test_what_is_left_of_repeats(spark):
    kept = {r.doc_id: r for r in byte_dedup.digest_without_repeats(table(spark)).collect()}
    for doc, (units, gone) in units_left(rows(), 100, lambda t: list(t.encode())).items():
        left = bytes(u for u, g in zip(units, gone) if not g)
        assert (kept[doc].n_bytes, kept[doc].n_removed, kept[doc].kept_sha256) == (len(units), sum(gone), sha(left))
    kept = {r.doc_id: r for r in word_graph.digest_without_repeats(table(spark)).collect()}
    for doc, (units, gone) in units_left(rows(), 20, WORD.findall).items():
        assert kept[doc].kept_sha256 == sha(" ".join(u for u, g in zip(units, gone) if not g))


def test_held_out_documents_payload_digests_and_source_sizes(spark):
    docs = table(spark)
    held = {r.doc_id: r.h for r in docs.select("doc_id", quality.held_out(docs.doc_id).alias("h")).collect()}
    assert held == {d: d is not None and zlib.crc32(str(d).encode()) % 4 == 2 for d in held} and True in held.values()
    pages = spark.createDataFrame([(1, "http://a", "é same"), (2, "http://b", "é same"), (3, "http://c", None)], "page_id long, url string, html string")
    for r in archives.read_archives(archives.write_archives(pages, run_folder(spark, "digests"))).collect():
        payload = b"" if r.page_id == 3 else "é same".encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    sizes = {}
    for r in rows():
        sizes[r[2]] = sizes.get(r[2], 0) + len(WORD.findall(r[1] or ""))
    source = {r[0]: r[2] for r in rows()}
    assert all(r.source_size == sizes[source[r.doc_id]] for r in mixture.words_taken(table(spark)).collect())


def test_columns_of_the_same_name_as_a_length_stay(spark):
    docs = table(spark).withColumn("n_chars", F.lit("own"))
    for result in (byte_dedup.cut_documents(docs), mixture.mixed_documents(docs)):
        assert {r.n_chars for r in result.collect()} == {"own"}


def test_documents_become_tokens(spark):
    folder = run_folder(spark, "corpus-test")
    shared = words(900, 60)
    docs = [(i, f"{words(i, 60)}. {shared if i % 5 == 0 else ''}", "en", f"s{i % 3}", 1) for i in range(60)]
    docs += [(100 + i, docs[1][1], "en", "s1", 1) for i in range(5)] + [(200 + i, "### $$$ &&& !!! " * 9, None, None, None) for i in range(20)]
    docs += [(300, None, None, None, None), (301, "", "en", "s0", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(d[0], int(d[0] < 200)) for d in docs], "doc_id long, quality int")
    labels.write.parquet(f"{folder}/labels.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert got and not any(200 <= d < 220 for d in got) and not any(100 <= d < 105 for d in got)
    assert all(r.restored and len(r.tokens) == r.n_tokens for r in got.values())
