"""Code points and bytes of UTF-8 text, converted through the few characters that take several bytes."""

from __future__ import annotations

import numpy as np


class WideCharacters:
    """Where multibyte characters lie in a text, and how many bytes more than characters come before.

    ASCII characters take no entry: between two multibyte ones, a byte's place and a
    code point's differ by a constant.  Places count from the start of the text.
    """

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.append(0, np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0)))
        self.characters = self.bytes - self.excess[:-1]

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        """How many code points lie before each byte place (the start of a character, or the text's end)."""
        return places - self.excess[np.searchsorted(self.bytes, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """How many bytes lie before each code point."""
        return places + self.excess[np.searchsorted(self.characters, places)]
