"""Encoding whole texts through a cache of their space-separated words.

The split pattern of byte-level BPE always starts a new piece at a space that follows
or precedes another character than white space. So a text can be cut there first, and
the ids of each word with the space before it be looked up instead of computed again.
"""

from __future__ import annotations

import regex

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
_SPACE_RUN = regex.compile(r"\p{White_Space} \p{White_Space}|  ")
#: Words that a worker remembers, and the longest of them; beyond that it computes them again.
REMEMBERED = 400_000
LONGEST = 100


class WordIds(dict):
    """Ids (little-endian unsigned 32-bit) of words that follow a space, computed when first met."""

    def encode(self, text: str) -> bytes:
        """The ids of a string that pieces don't cross at either end."""
        raise NotImplementedError

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        """The ids of a whole text."""
        if _SPACE_RUN.search(text):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))
