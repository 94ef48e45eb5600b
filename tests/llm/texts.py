"""Made-up documents that hold the odd cases: nulls, empty and long texts, ties, copies, clashing column names."""

import random

SCHEMA = "doc_id long, text string, source string, n_chars long, keys string, rest string, spans string"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(count))


def rows() -> list[tuple]:
    shared, long = words(1, 40), words(2, 4000)
    texts = [words(3, 120), f"{words(4, 30)} {shared}\n{words(5, 20)}", f"{shared} {words(6, 15)}", None, "", " \t\n", "one",
             "two words", long, f"{long} {words(7, 5)}", words(3, 120), "a" * 700, "ab " * 400, f"{words(8, 25)}\x0b\x0c{shared}",
             "日本語 " * 60, "x" * 99, "x" * 100]
    return [(i, t, [None, "b", "a", "a"][i % 4], 0, "k", "r", "s") for i, t in enumerate(texts)] + [(None, words(9, 30), "a", 0, "", "", "")]


def table(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
