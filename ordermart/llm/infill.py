"""Rearranging texts so that a model learns to fill in their middle.

A text is cut twice into prefix, middle and suffix.  The pieces follow in one of two
orders, each behind a mark of its own:

    psm   <P> prefix <S> suffix <M> middle
    spm   <S> suffix <P> prefix <M> middle

Cuts fall between units: words of A-Z and a-z and single other characters, or single
characters throughout.  Cuts and orders are drawn from a hash of the seed and doc_id,
so that reruns agree.  Places in bytes and in code points are converted through an
index of the multibyte characters only.

Edge cases: null and empty texts, and texts that hold a mark themselves, stay plain
(null as an empty text); a null doc_id draws like an empty one; rows that repeat an id
draw alike; columns other than `doc_id` and `text` play no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.flat import flat_bytes, value_ranges
from ordermart.llm.wide_characters import WideCharacters

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_PIECE = 1 << 22
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2^32, from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where runs of letters and single other characters start; none crosses into the next text."""
    letters = _LETTERS[data]
    inside = np.append(False, letters[:-1]) & letters
    inside[offsets[:-1][offsets[:-1] < len(data)]] = False
    return np.flatnonzero(~inside & ((data & 0xC0) != 0x80))


def _cuts(data: np.ndarray, offsets: np.ndarray, drawn: np.ndarray, by_word: bool):
    """For each text, its number of units, and where its middle starts and ends: in bytes, then in code points."""
    wide = WideCharacters(data)
    first = wide.to_characters(offsets[:-1])
    if by_word:
        starts = np.append(_unit_starts(data, offsets), len(data))
        before = np.searchsorted(starts[:-1], offsets)
        count = np.diff(before)
        cuts = np.sort(drawn[:, :2] % (count + 1)[:, None], 1)
        places = np.where(cuts < count[:, None], starts[before[:-1, None] + np.minimum(cuts, count[:, None])], offsets[1:, None])
        return count, places, wide.to_characters(places) - first[:, None]
    count = wide.to_characters(offsets[1:]) - first
    cuts = np.sort(drawn[:, :2] % (count + 1)[:, None], 1)
    return count, wide.to_bytes(cuts + first[:, None]), cuts


def rearrange(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
              by_word: bool = True) -> DataFrame:
    """`doc_id, n, form, prefix_chars, middle_chars, output` for each row of `docs`.

    `n` counts the text's units; `form` is plain, psm or spm.  `plain_percent` of the
    texts stay as they are, and `suffix_first_percent` of the others become spm.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches):
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            drawn = np.column_stack([batch.column(f"h{i}").to_numpy() for i in range(4)])
            for lo, hi in value_ranges(offsets, _PIECE):
                part, own = data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
                draw = drawn[lo:hi]
                count, places, characters = _cuts(part, own, draw, by_word)
                whole, forms, outputs = part.tobytes(), [], []
                for i, (start, end) in enumerate(zip(own[:-1].tolist(), own[1:].tolist())):
                    text = whole[start:end]
                    if not text or draw[i, 2] % 100 >= 100 - plain_percent or any(m in text for m in marks):
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    a, b = places[i] - start
                    prefix, suffix = marks[0] + text[:a], marks[1] + text[b:]
                    spm = draw[i, 3] % 100 < suffix_first_percent
                    forms.append("spm" if spm else "psm")
                    outputs.append((suffix + prefix if spm else prefix + suffix) + marks[2] + text[a:b])
                plain = np.array([f == "plain" for f in forms])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), pa.array(count), pa.array(forms, pa.string()),
                     pa.array(characters[:, 0], mask=plain), pa.array(characters[:, 1] - characters[:, 0], mask=plain),
                     pa.array(outputs, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select("doc_id", "text", *(h.alias(f"h{i}") for i, h in enumerate(draws(F.col("doc_id"), seed))))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    def pieces(first: str, second: str) -> tuple[Column, Column]:
        body = F.substring_index(F.substring(output, len(first) + 1, 2**31 - 1), MIDDLE, 1)
        return F.substring_index(body, second, 1), F.substring_index(body, second, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    prefix, suffix = pieces(PREFIX, SUFFIX)
    last, start = pieces(SUFFIX, PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(start, middle, last)).otherwise(output)


def digest_rearranged(docs: DataFrame) -> DataFrame:
    """What `rearrange` makes of each text, with digests of the output and of the text read back from it."""
    made = rearrange(docs)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
