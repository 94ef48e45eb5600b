"""Personal data, importance resampling and rearranged texts against brute force on small, odd documents."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ordermart.llm import disclosure, importance, infill
from tests.llm.texts import SCHEMA, empty, rows, table, words

# Made up: addresses, cards and phones that belong to no one, some of them malformed on purpose.
PRIVATE = ["é write to a.b+c@d-e.co.uk. or x@y", "@b.c@d.e a@b@c.d", "1.2.3.4.5.6.7.8 256.1.1.1 007.0000.1.255 1.2.3",
           "card 4532 0151-1283 0366 and 4532015112830367, 12  34", "ring +44 (20) 7946-0958. or +12 3 or ++1 555 010 9999--",
           "日本 4532015112830366@x.y +1 555 0100", "0" * 17 + " " + "9" * 40, "a" * 3000 + "@" + "b" * 3000]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def sound(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(map(int, str(2 * d))) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def private(spark):
    return table(spark).unionByName(spark.createDataFrame([(100 + i, t, "a", 0, "", "", "") for i, t in enumerate(PRIVATE)], SCHEMA))


def test_personal_data_is_found_where_the_patterns_match(spark):
    texts = {r.doc_id: r.text or "" for r in private(spark).collect()}
    got = disclosure.digest_found(private(spark)).collect()
    assert len(got) == len(texts) == len({r.doc_id for r in got})
    kinds = Counter()
    for r in got:
        spans = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, texts[r.doc_id]) if sound(k, m[0])]
        base = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        count = Counter(k for k, _, _ in spans)
        kinds += count
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(count[k] for k in PATTERNS)
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest() and r.spans == base
    assert set(kinds) == set(PATTERNS)


def test_words_that_reveal_an_entity_are_replaced(spark):
    # made up: "Zorblatt" and "unit77" are only ever used beside one address, "office" everywhere
    texts = [f"{words(i, 9)} office {words(50 + i, 2)} Zorblatt at z@corp.example unit77 {words(90 + i, 3)}" for i in range(8)]
    texts += [f"{words(200 + i, 12)} office {'Zorblatt' if i == 0 else ''}" for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = {r.doc_id: r.spans.split(",") for r in disclosure.digest_found(docs).collect()}
    for i, text in enumerate(texts[:8]):
        found = {text[int(a):int(b)] for kind, a, b in (s.split(":") for s in spans[i]) if kind == disclosure.TERM}
        assert {"Zorblatt", "unit77"} <= found and "office" not in found
    assert all(spans[i] == [""] for i in range(8, 68))
    clean = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert all("[name]  [email]  " in clean[i] and "office" in clean[i] for i in range(8))
    assert all(clean[i] == texts[i] for i in range(8, 68))
    copies = docs.filter("doc_id = 1").crossJoin(spark.range(9)).select("doc_id", "text").unionByName(docs.filter("doc_id > 8"))
    assert not any("term" in r.spans for r in disclosure.digest_found(copies).collect())


def test_revealing_words_are_found_anywhere_in_the_text(spark):
    # made up: "Quuxley" opens and closes texts that mention one address in their middle
    texts = [f"{words(i, 3)} Quuxley {words(20 + i, 30)} office y@corp.example {words(60 + i, 30)} é Quuxley {words(90 + i, 2)}" for i in range(8)]
    texts += [f"{words(200 + i, 12)} office" for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in disclosure.digest_found(docs).where("doc_id < 8").collect():
        found = [texts[r.doc_id][int(a):int(b)] for kind, a, b in (s.split(":") for s in r.spans.split(",")) if kind == disclosure.TERM]
        assert found.count("Quuxley") == 2 and "office" not in found
    assert not any("Quuxley" in r.text for r in disclosure.sanitise(docs).collect())


def test_sanitised_documents_keep_columns(spark):
    got = disclosure.sanitise(private(spark))
    assert got.columns == table(spark).columns
    before = {r.doc_id: r for r in private(spark).collect()}
    after = {r.doc_id: r for r in got.collect()}
    assert set(before) == set(after) and after[3].text is None and "[email]" in after[100].text
    assert all(after[d] == before[d] for d in before if d is None or d < 100)


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_the_draw_follows_the_weights(spark):
    def features(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        return len(found), [zlib.crc32(f.encode()) % 100 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]

    texts = {r[0]: features(r[1]) for r in rows()} | {200: features("日" * 200 + " B" + "a" * 90 + " c")}
    docs = table(spark).unionByName(spark.createDataFrame([(200, "日" * 200 + " B" + "a" * 90 + " c", "", 0, "", "", "")], SCHEMA))
    aims = [words(3, 50), None, "One, TWO words"]
    here, there = Counter(b for _, f in texts.values() for b in f), Counter(b for a in aims for b in features(a)[1])
    gain = [math.floor(1000 * math.log((there[b] + 1) * (here.total() + 100) / ((here[b] + 1) * (there.total() + 100)))) for b in range(100)]
    want = {}
    for doc, (_, found) in texts.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        want[doc] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))
    able = sorted((d for d in texts if texts[d][0] >= 20), key=lambda d: (-want[d][2], d is not None, d))
    ranks = {d: i for i, d in enumerate(able[:len(able) * 50 // 100], 1)}
    targets = spark.createDataFrame([(a,) for a in aims], "text string")
    got = importance.resample(docs, targets, percent=50, buckets=100).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == {d: (*w, ranks.get(d)) for d, w in want.items()}
    assert len(ranks) > 3 and len(got) == len(texts)


@pytest.mark.parametrize("by_word", [True, False])
def test_rearranged_texts_come_back_whole(spark, by_word):
    marks = ["a <P> b", "<S>", "<M", "x<", "é<P", "日本 ab-cd " * 9]
    docs = table(spark).unionByName(spark.createDataFrame([(300 + i, t, "", 0, "", "", "") for i, t in enumerate(marks * 5)], SCHEMA))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    made = infill.rearrange(docs, by_word=by_word)
    back = {r.doc_id: (r, r.text) for r in made.select("*", infill.restored(made.output, made.form).alias("text")).collect()}
    assert set(back) == set(texts) and {r.form for r, _ in back.values()} == {"plain", "psm", "spm"}
    for doc, text in texts.items():
        row, restored = back[doc]
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text) if by_word else list(text)
        digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
        drawn = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        first, last = sorted(x % (len(units) + 1) for x in drawn[:2])
        prefix, middle, suffix = "".join(units[:first]), "".join(units[first:last]), "".join(units[last:])
        assert restored == text and row.n == len(units)
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or drawn[2] % 100 >= 90:
            assert (row.form, row.output, row.prefix_chars, row.middle_chars) == ("plain", text, None, None)
        else:
            assert (row.prefix_chars, row.middle_chars) == (len(prefix), len(middle))
            want = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if drawn[3] % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
            assert (row.form, row.output) == want


def test_empty_tables_give_empty_results(spark):
    docs = empty(spark)
    for result in (disclosure.digest_found(docs), disclosure.sanitise(docs), importance.resample(docs, docs), infill.digest_rearranged(docs)):
        assert result.count() == 0
