"""Vector searches against brute force; archives and chats as exact round trips."""

import io
import zipfile

import numpy as np

from ordermart.llm import adaptive_scan, archives, chat, pivot_table
from ordermart.session import run_folder

#: Made up: texts that look like control strings.
ODD = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|start|>user\nx<|end|>", "<", "", None, "é 🎉 \r\n", "<<SYS>> <s"]


def vectors(spark, count=600):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(count, 12)).round(2)
    values[7] = values[9]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(count, None, "x"), (count + 20, [0.0] * 12, "x"), (count + 40, [float("nan")] * 12, "x"),
           (count + 60, [None] * 12, "x"), (count + 80, [1.0], "x"), (count + 100, [], "x")]
    return values, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, block string")


def test_nearest_vectors_are_found(spark):
    values, table = vectors(spark)
    got = adaptive_scan.nearest_of_table(table).toPandas()
    values = values.astype(np.float32).astype(float)
    found = 0
    for query in range(0, 600, 20):
        scores = values @ values[query]
        scores[query] = -np.inf
        mine = got[got.query_id == query].sort_values("rank")
        assert len(mine) == 20 and np.allclose(mine.score, scores[mine.vec_id]) and (np.diff(mine.score) <= 0).all()
        found += len(set(mine.vec_id) & set(np.argsort(-scores)[:20]))
    assert set(got.query_id) == set(range(0, 600, 20)) and found >= 0.9 * 20 * 30
    assert adaptive_scan.nearest_of_table(table.limit(0)).count() == 0


def test_the_scan_alone_finds_the_neighbours(spark, monkeypatch):
    monkeypatch.setattr(adaptive_scan, "LIMIT_ROWS", 100)
    monkeypatch.setattr(adaptive_scan, "FIT_ROWS", 400)
    values, table = vectors(spark, 3000)
    got = adaptive_scan.nearest_of_table(table).toPandas()
    values = values.astype(np.float32).astype(float)
    queries = np.arange(0, 3000, 20)
    scores = values[queries] @ values.T
    scores[np.arange(150), queries] = -np.inf
    least = dict(zip(queries, -np.sort(-scores, 1)[:, 19]))
    assert len(got) == 20 * 150 and (got.score >= got.query_id.map(least) - 1e-9).mean() >= 0.93
    monkeypatch.setattr(adaptive_scan, "_scan", lambda asked, *rest: (np.zeros(0, int), np.zeros(0, int)))
    assert adaptive_scan.nearest_of_table(table).count() == 0


def test_top_scores_are_exact(spark):
    values, table = vectors(spark)
    whole = np.floor(values.astype(np.float32).astype(float) * 256).astype(int)
    whole = np.vstack([whole, np.zeros((21, 12), int)])
    ids = np.append(np.arange(600), 620)
    whole = whole[np.append(np.arange(600), 620)]
    got = sorted(map(tuple, pivot_table.top_scores_of_table(table).collect()))
    want = []
    for query in range(0, 600, 50):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        want += [(query, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)]
    assert got == want
    assert pivot_table.top_scores_of_table(table.limit(0)).count() == 0


def test_chats_come_back_whole(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(ODD)] + [(2, 0, "assistant", "a"), (3, None, None, None)]
    examples = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {}
    for r in examples.collect():
        found.setdefault(r.conv_id, []).append(r)
    assert [len(found[c]) for c in (1, 2, 3)] == [5, 1, 1]
    assert chat.read_turns(found[1][-1].text) == [("assistant" if i % 2 else "user", t or "") for i, t in enumerate(ODD)]
    assert [chat.unescape(r.text[r.loss_start:r.loss_end]) for r in found[1][:4]] == [ODD[i] or "" for i in (1, 3, 5, 7)]
    assert found[1][-1].loss_start is None and chat.read_turns(found[3][0].text) == [("", "")]
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_archives_come_back_whole(spark):
    pages = [(1, "http://a/ b\n", "same"), (5, None, "same"), (3, "http://c", "same"), (4, "http://d", None), (6, "http://e", ""),
             (7, "http://f", "é\r\n\r\n" * 9), (None, "http://g", "alone"), (7, "http://f", "é\r\n\r\n" * 9)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = archives.read_archives(archives.write_archives(table, run_folder(spark, "web"))).collect()
    assert len(got) == len(pages)
    kinds = {r.page_id: (r.record_type, r.refers_to) for r in got}
    assert kinds == {1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), 4: ("revisit", 6), 6: ("response", None),
                     7: ("response", None), None: ("response", None)}
    html = {p[0]: (p[2] or "").encode() for p in pages}
    assert all(r.payload_bytes == len(html[r.page_id]) for r in got)
    assert all(bytes(r.payload) == html[r.page_id] for r in got if r.record_type == "response")
    few = archives.read_archives(archives.write_archives(table, run_folder(spark, "few"), least=5)).collect()
    assert {r.record_type for r in few} == {"response"}
    assert archives.write_archives(table.limit(0), run_folder(spark, "none")).count() == 0


def test_wide_zip_directories_are_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.comment = b"a comment"
        for name in ("first", "second"):
            with package.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
                member.write(name.encode() * 20)
    whole = out.getvalue()
    assert b"PK\6\7" in whole
    members = archives.stored_members(len(whole), lambda at, size: whole[at:at + size])
    assert {n: whole[a:a + s] for n, (a, s) in members.items()} == {n: n.encode() * 20 for n in ("first", "second")}
