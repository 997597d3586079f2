"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# The pattern gives up on a million white-space characters in a row, since it looks ahead from each.
LONG_SPACE = 100_000
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_RUN = re.compile(f"(?<!{_SPACE}){_SPACE}{{{LONG_SPACE},}}")


class Tokenizer:
    """Encodes texts with the vocabulary of a rank file (``token rank`` lines, tokens in base 64).

    A text's END_OF_TEXT strings become that token, whose id follows the ranks; the ``markers``
    are tokens of their own after it.
    """

    def __init__(self, path: str, markers: tuple[str, ...] = ()):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._special = {token: len(ranks) + i for i, token in enumerate((END_OF_TEXT, *markers))}
        self._encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self._special
        )
        self._space = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self._bytes = np.zeros(len(ranks) + len(self._special), np.int64)
        for token, rank in ranks.items():
            self._bytes[rank] = len(token)
        for token, rank in self._special.items():
            self._bytes[rank] = len(token.encode())

    def ids(self, text: str) -> array:
        found, at = array("I"), 0
        if len(text) >= LONG_SPACE:
            for run in _LONG_RUN.finditer(text):
                # The pattern leaves the last white space before a word to that word.
                word_follows = run.end() < len(text) and not text.startswith(tuple(self._special), run.end())
                end = run.end() - word_follows
                found += self._ids(text[at : run.start()])
                found += array("I", self._space.encode_ordinary(text[run.start() : end]))
                at = end
        return found + self._ids(text[at:])

    def _ids(self, text: str) -> array:
        if any(token in text for token in self._special):
            return array("I", self._encoding.encode(text, allowed_special="all"))
        return array("I", self._encoding.encode_ordinary(text))

    def ids_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids, and the first and the end character of each; parts of a character cover all of it."""
        ids = np.frombuffer(self.ids(text), np.uint32).astype(np.int32)
        ends = np.cumsum(self._bytes[ids])
        starts = ends - self._bytes[ids]
        if not text.isascii():
            begins = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
            before = np.append(0, np.cumsum(begins))
            starts, ends = before[starts + 1] - 1, before[ends]
        return ids, starts.astype(np.int32), ends.astype(np.int32)


@lru_cache(maxsize=2)
def tokenizer(path: str, markers: tuple[str, ...] = ()) -> Tokenizer:
    """One tokenizer for each file and Python process."""
    return Tokenizer(path, markers)
