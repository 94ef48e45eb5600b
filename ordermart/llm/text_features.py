"""Figures about a text's surface, for all texts of a batch at once."""

from __future__ import annotations

import numpy as np

from ordermart.llm.flat import SPACES
from ordermart.llm.word_graph import hash_words, words_of

NAMES = ("length", "words", "word_length", "upper", "digits", "marks", "stops", "foreign", "lines", "distinct",
         "echoes", "short", "bare", "shouting")


def _kind(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_UPPER, _DIGITS, _STOPS, _LINES = _kind("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _kind("0123456789"), _kind(".,;:?'\"-"), _kind("\n")
_FOREIGN = np.arange(256) > 127
_LETTERS = _UPPER | _kind("abcdefghijklmnopqrstuvwxyz") | _FOREIGN
_MARKS = ~(_LETTERS | _DIGITS | _STOPS | SPACES)


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row for each text, with the figures that NAMES lists; shares are of bytes or words."""
    def per_text(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[cuts])

    starts, ends, documents = words_of(data, offsets)
    size, words = np.diff(offsets), np.diff(documents)
    lengths = ends - starts
    hashes = hash_words(data, starts, ends)
    of = np.repeat(np.arange(len(words)), words)
    order = np.lexsort((hashes, of))
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[order][1:] != hashes[order][:-1]) | (of[1:] != of[:-1])
    echo = np.zeros(len(hashes), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    letters = np.append(0, np.cumsum(_LETTERS[data]))
    small = np.append(0, np.cumsum(_LETTERS[data] & ~_UPPER[data]))
    own = letters[ends] - letters[starts]
    per_byte, per_word = np.maximum(size, 1), np.maximum(words, 1)
    share = [per_text(kind[data], offsets) / per_byte for kind in (_UPPER, _DIGITS, _MARKS, _STOPS, _FOREIGN, _LINES)]
    return np.column_stack([
        np.log1p(size), np.log1p(words), per_text_mean(lengths, documents, per_word), *share,
        per_text(first, documents) / per_word, per_text(echo, documents) / per_word,
        per_text(lengths <= 3, documents) / per_word, per_text(own == 0, documents) / per_word,
        per_text((own > 1) & (small[ends] == small[starts]), documents) / per_word])


def per_text_mean(values: np.ndarray, cuts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[cuts]) / counts
