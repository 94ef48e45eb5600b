"""Deduplication, mixing, encoding and quality against brute force on small, odd documents."""

import hashlib
import os
import re

import numpy as np
import pytest
import xxhash

from ordermart.llm import byte_dedup, column_order, mixture, pieces, quality, simhash, strings, word_graph
from tests.llm.texts import empty, rows, table

WORD = re.compile("[^\x20\x09-\x0D]+")


def units_left(texts, size, split):
    """For each id, its units and whether a window that started earlier covers them."""
    seen, out = set(), {}
    for doc, text in sorted((r[0], r[1] or "") for r in texts if r[0] is not None):
        units = split(text)
        gone = [False] * len(units)
        for i in range(len(units) - size + 1):
            window = tuple(units[i:i + size])
            if window in seen:
                gone[i:i + size] = [True] * size
            seen.add(window)
        out[doc] = units, gone
    return out


def test_repeated_bytes_go(spark):
    got = {r.doc_id: r for r in byte_dedup.without_repeats(table(spark)).collect()}
    assert len(got) == len(rows()) and got[None].n_removed == 0
    for doc, (units, gone) in units_left(rows(), 100, lambda t: list(t.encode())).items():
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert bytes(got[doc].kept) == bytes(u for u, g in zip(units, gone) if not g)
        assert (got[doc].n_removed, got[doc].n_spans) == (sum(gone), runs)


def test_repeated_words_go(spark):
    got = {r.doc_id: r for r in word_graph.without_repeats(table(spark)).collect()}
    assert len(got) == len(rows())
    for doc, (units, gone) in units_left(rows(), 20, WORD.findall).items():
        assert got[doc].kept == " ".join(u for u, g in zip(units, gone) if not g)
        assert (got[doc].n_words, got[doc].n_removed) == (len(units), sum(gone))


@pytest.mark.parametrize("judge", [column_order.repeated_by_columns(5), word_graph.repeated_by_paths(5)])
def test_a_group_larger_than_memory_is_settled_in_chunks(monkeypatch, judge):
    monkeypatch.setattr(strings, "CHUNK", 4)
    texts = [b"a b c d e f " if i % 3 else b"a b c d e g " for i in range(40)]
    if "columns" in judge.__qualname__:
        texts = [t.replace(b" ", b"") for t in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    many = strings.Strings(np.zeros(40, np.int64), np.arange(40), np.zeros(40, np.int64), np.zeros(40, np.int64),
                           np.arange(41) * len(texts[0]), data)
    covered = {}
    for part in strings.resolve([many], judge):
        for doc, begin, end in zip(*part[:3]):
            covered.setdefault(int(doc), set()).update(range(begin, end))
    assert covered == {1: set(range(5))} | {d: set(range(6)) for d in range(2, 40)}


def test_cut_documents_keep_columns(spark):
    docs = table(spark)
    got = byte_dedup.cut_documents(docs)
    assert got.columns == docs.columns
    assert {(r.source, r.keys, r.rest) for r in got.collect()} == {(r[2], r[4], r[5]) for r in rows()}


def fingerprint(text):
    found = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + 3]).encode(), 42) for i in range(max(1, len(found) - 2))] if found else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_reach_the_smallest_id(spark):
    codes = {r[0]: fingerprint(r[1]) for r in rows()}
    group = {d: d for d in codes if d is not None}
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (codes[a] ^ codes[b]).bit_count() <= 3)
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark)).collect()}
    assert {d: r.fingerprint for d, r in got.items()} == {d: f"{c:016x}" for d, c in codes.items()}
    assert {d: r.component_id for d, r in got.items() if d is not None} == group
    kept = {r.doc_id for r in simhash.one_of_each(table(spark)).collect()}
    assert kept == {None} | set(group.values())


@pytest.mark.parametrize("distance", [2, 3])
def test_splitting_crowded_groups_loses_no_link(spark, distance):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 40)
    flips = [sum(1 << int(b) for b in rng.choice(63, rng.integers(0, distance + 1), replace=False)) for _ in range(400)]
    codes = sorted({int(base[i % 40]) ^ f for i, f in enumerate(flips)})
    marked = spark.createDataFrame(list(enumerate(codes)), "first long, code long")
    groups = {}
    for r in simhash._groups(marked, distance, crowd=2).collect():
        groups.setdefault(r["part"], []).append(r["first"])
    met = {(a, b) for g in groups.values() for a in g for b in g}
    assert all((a, b) in met for a, x in enumerate(codes) for b, y in enumerate(codes) if (x ^ y).bit_count() <= distance)
    ids = lambda df: {(r.doc_id, r.component_id) for r in df.collect()}
    assert ids(simhash.near_duplicates(table(spark), crowd=1)) == ids(simhash.near_duplicates(table(spark)))


def test_dense_groups_link_without_all_pairs():
    from ordermart.llm.gray_index import connect, gray_rank
    rng = np.random.default_rng(5)
    codes = np.unique(np.concatenate([rng.integers(0, 1 << 63, 300, np.uint64), np.arange(2000, dtype=np.uint64)]))
    codes = codes[np.argsort(gray_rank(codes))]
    label, _ = connect(np.zeros(len(codes), np.int64), codes, 3)
    want = np.arange(len(codes))
    while True:
        new = np.array([want[np.bitwise_count(codes ^ c) <= 3].min() for c in codes])
        if (new == want).all():
            break
        want = new
    assert (label == want).all()


def test_the_mix_meets_its_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (5 + i % 40), f"s{i % 10 % 4}") for i in range(600)], "doc_id long, text string, source string")
    got = mixture.words_taken(docs).toPandas()
    assert (got["taken"] <= 3 * got["size"]).all() and got["size"].sum() == sum(5 + i % 40 for i in range(600))
    for _, part in got.groupby(got["doc_id"] % 10 % 4):
        target = part["target"].iloc[0]
        assert abs(part["taken"].sum() - target) < 0.01 * target
    again = mixture.words_taken(docs.repartition(7)).toPandas()
    assert got.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    odd = {r.doc_id: r for r in mixture.words_taken(table(spark)).collect()}
    assert len(odd) == len(rows()) and odd[3].size == odd[3].taken == 0
    mixed = mixture.mixed_documents(table(spark))
    assert mixed.columns == table(spark).columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(r.taken for r in odd.values())


def test_targets_above_the_limit_are_shared_out_again(spark):
    sizes = spark.createDataFrame([("a", 500), ("b", 10), ("c", 20), (None, 70)], "source string, size long")
    got = {r.source: round(r.target, 6) for r in mixture.targets(sizes).collect()}
    # weights 1, 2, 3, 1: b and c are full at 30 and 60, and a and the source without a name share the other 510
    assert got == {"a": 300.0, "b": 30.0, "c": 60.0, None: 210.0}


def test_pieces_equal_the_librarys(spark):
    from sentencepiece import SentencePieceProcessor
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    texts = {r[0]: r[1] or "" for r in rows()}
    for r in pieces.encode(table(spark), model).collect():
        assert r.tokens == library.encode(texts[r.doc_id]) and r.n_tokens == len(r.tokens) and r.restored


def message(fields):
    """A protocol buffer message of integers and bytes."""
    def number(n):
        return bytes([n & 127 | 128]) + number(n >> 7) if n > 127 else bytes([n])
    return b"".join(number(k << 3) + number(v) if isinstance(v, int) else number(k << 3 | (5 if len(v) == 4 and k == 2 else 2))
                    + (v if len(v) == 4 and k == 2 else number(len(v)) + v) for k, v in fields)


@pytest.mark.parametrize("bytes_for_unknown", [True, False])
def test_unigram_pieces_equal_the_librarys(spark, tmp_path, bytes_for_unknown):
    """The vocabulary file's own pieces, with scores by length and rank, make a unigram model."""
    import struct
    from sentencepiece import SentencePieceProcessor
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        parts = list(pieces._fields(file.read()))
    changed, rng = [], np.random.default_rng(1)
    for field, value in parts:
        if field == 1:
            own = dict(pieces._fields(value))
            kind = own.get(3, 1)
            if kind == 6 and not bytes_for_unknown:
                kind = 5  # unused
            value = message([(1, own[1])]) + b"\x15" + struct.pack("<f", -rng.integers(40, 100) / 8) + message([(3, kind)])
        elif field == 2:
            value = message([(k, v) for k, v in pieces._fields(value) if isinstance(v, int) and k not in (3, 35)]
                            + [(3, pieces.UNIGRAM), (35, int(bytes_for_unknown))])
        changed.append((field, value))
    model = tmp_path / "unigram.model"
    model.write_bytes(b"".join(message([(f, b"")])[:1] + message([(1, v)])[1:] for f, v in changed))
    library = SentencePieceProcessor(model_file=str(model))
    texts = {r[0]: (r[1] or "")[:3000] for r in rows()} | {50: "ᚠᚢ xᚦ the unknowable ᚠ", 51: "antidisestablishmentarianism " * 9}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.tokens for r in pieces.encode(docs, str(model)).collect()}
    assert got == {doc: library.encode(text) for doc, text in texts.items()}


def test_quality_is_learnt_and_measured_on_held_out_documents(spark):
    good = lambda i: " ".join(["plain", "words", "of", "text", f"no{i}"] * (3 + i % 5)) + "."
    bad = lambda i: " ".join(["BUY", "NOW!!", f"$$$&&&{i}"] * (3 + i % 5))
    docs = spark.createDataFrame([(i, good(i) if i % 3 else bad(i)) for i in range(900)] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)], "doc_id long, quality int")
    got = quality.classify(docs, labels).toPandas()
    held = got[got.held_out & (got.doc_id < 900)]
    assert len(got) == 902 and ((held.doc_id % 3 > 0) == held.predicted).mean() > 0.97
    assert got.score.between(0, 1).all()
    assert quality.keep_good(table(spark), labels).columns == table(spark).columns
    assert {r.score for r in quality.classify(docs, labels.limit(0)).collect()} == {0.5}


def test_empty_tables_give_empty_results(spark):
    docs = empty(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for result in (byte_dedup.digest_without_repeats(docs), word_graph.digest_without_repeats(docs), simhash.near_duplicates(docs),
                   mixture.words_taken(docs), mixture.mixed_documents(docs), pieces.encode(docs, model), quality.classify(docs, labels)):
        assert result.count() == 0
