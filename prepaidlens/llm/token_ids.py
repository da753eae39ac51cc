"""Token ids of whole texts from a tokenizer file, with a cache of pieces.

Cutting a text at single spaces or line breaks never changes its ids: the
vocabularies used here never join characters across the gap between two words. Most pieces recur
often, so each worker encodes a piece once and then looks it up.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from array import array
from functools import lru_cache

import numpy as np

END_ID = 2
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Letters, then ASCII punctuation but for the apostrophe, which can bind letters to it.
_WORD_AND_SIGNS = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")
CACHED_PIECES = 600_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes texts to bytes of little-endian ids, 2 or 4 bytes wide.

    Two generations of cached pieces bound the memory: when the newer one is
    full it becomes the older one, and pieces still in use move over.
    """

    def __init__(self, path: str, cached: int = CACHED_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype("<u2" if self.code == "H" else "<u4")
        self.cached = cached
        # Vocabularies mark either the first token of a word or the last one.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.marks_last = any(t.endswith("</w>") for t in vocabulary)
        self.mark = np.zeros(max(vocabulary.values()) + 1, bool)
        self.mark[[i for t, i in vocabulary.items()
                   if (t.endswith("</w>") if self.marks_last else t.startswith("\u0120"))]] = True
        self.signs: dict[str, bytes] = {}
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _pack(self, ids: list[int]) -> bytes:
        packed = array(self.code, ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def _learn(self, pieces: list[str]) -> None:
        if len(self.new) > self.cached:
            self.new, self.old = {}, self.new
        new, recall = self.new, self.old.get
        words, tailed, rest = set(), [], []
        for p in set(pieces).difference(new):
            known = recall(p)
            if known is not None:
                new[p] = known
            elif p.isalpha():
                words.add(p)
            elif found := _WORD_AND_SIGNS.fullmatch(p):
                tailed.append((p, *found.groups()))
            else:
                rest.append(p)
        words.update(word for _, word, _ in tailed if word not in new)
        # Words of letters can share one call; signs behind a word are encoded apart from it.
        new.update(self._encode_words(sorted(words)))
        rest += words.difference(new)
        # A leading space is part of a piece's ids; a line break stands in its place.
        found = self.tokenizer.encode_batch_fast([p if p[:1] == "\n" else " " + p for p in rest], add_special_tokens=False)
        new.update((p, self._pack(e.ids)) for p, e in zip(rest, found))
        new.update((p, new[word] + self._signs(signs)) for p, word, signs in tailed)

    def _signs(self, signs: str) -> bytes:
        """Ids of punctuation right behind a word."""
        known = self.signs.get(signs)
        if known is None:
            if len(self.signs) > self.cached:
                self.signs.clear()
            known = self.signs[signs] = self._ids("a" + signs)[len(self._ids("a")):]
        return known

    def _ids(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters, each as if after a space; empty if they can't be told apart."""
        if not words:
            return {}
        packed = self._ids(" " + " ".join(words))
        marks = np.flatnonzero(self.mark[np.frombuffer(packed, self.dtype)]) * self.dtype.itemsize
        if len(marks) != len(words):
            return {}
        edges = [0, *(marks + self.dtype.itemsize).tolist()] if self.marks_last else [*marks.tolist(), len(packed)]
        return {w: packed[a:b] for w, a, b in zip(words, edges, edges[1:])}

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        pieces = text.replace("\n", " \n").split(" ")
        words = text.split()
        # If each piece is a word and there is no other white space, none touches other white space or an end.
        if len(words) != len(pieces) or len("".join(words)) + len(words) - 1 != len(text):
            pieces = _SINGLE_SPACE.split(text)
        first = self._ids(pieces[0])
        rest = pieces[1:]
        try:
            return first + b"".join(map(self.new.__getitem__, rest))
        except KeyError:
            self._learn(rest)
            return first + b"".join(map(self.new.__getitem__, rest))

    def document(self, text: str | None, end_id: int = END_ID) -> np.ndarray:
        """The ids of a whole document with the end id appended."""
        return np.frombuffer(self.encode(text) + self._pack([end_id]), self.dtype)


@lru_cache(maxsize=4)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and tokenizer file; tasks share its cache."""
    return PieceEncoder(path)


def ids_checksum(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids written as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
