"""Encodes texts piece by piece, and each distinct piece once.

Byte-level tokenizers split a text before tokens are merged: always before a space that a word or
sign follows, and between letters, digits and signs. So a text can be cut there, and what stands
between the cuts can be encoded alone. Only what single bytes tell is used, so some pieces stay together.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from topicflow.llm.texts import mix, range_hashes

_BYTES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)

#: Bytes after a space that start no white space: visible ASCII, and first bytes of longer characters
#: but for those that also start spaces (U+0085, U+00A0, U+1680, U+2000 and on, U+3000).
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = _VISIBLE[0xC3:0xF5] = True
_VISIBLE[0xE1:0xE4] = False

_ANY, _LETTER, _DIGIT, _SIGN, _APOSTROPHE = range(5)
_KIND = np.array([_LETTER if c.isalpha() else _DIGIT if c.isdigit() else _APOSTROPHE if c == "'" else _SIGN if 32 < ord(c) < 127 else _ANY
                  for c in map(chr, range(128))] + [_ANY] * 128, np.uint8)
#: Whether a text can be cut between two kinds. An apostrophe may belong to what follows, or to signs before it.
_BETWEEN = np.zeros((5, 5), bool)
_BETWEEN[_LETTER, [_DIGIT, _SIGN, _APOSTROPHE]] = True
_BETWEEN[_DIGIT, [_LETTER, _SIGN, _APOSTROPHE]] = True
_BETWEEN[_SIGN, [_LETTER, _DIGIT]] = True
_BETWEEN = _BETWEEN.ravel()


class PieceCache:
    """Known pieces as sorted arrays. `encode_new` gives the token ids of some texts in a row, and their counts."""

    def __init__(self, encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_pieces: int = 500_000):
        self.encode_new, self.max_pieces = encode_new, max_pieces
        self.forget()

    def forget(self) -> None:
        self.keys, self.first, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of UTF-8 texts that stand back to back, and how many each text has."""
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & _VISIBLE[data[1:]]
        cut[bounds[1:][bounds[1:] > 0] - 1] = False
        kind = _KIND[data]
        cut[1:-1] |= _BETWEEN[kind[:-1] * np.uint8(5) + kind[1:]]
        cut[bounds] = True
        start = np.flatnonzero(cut[:-1])
        end = np.append(start[1:], len(data)) if len(start) else start
        keys = range_hashes(_BYTES[data], start, end) ^ (end - start).astype(np.uint64)
        keys, one, which = np.unique(keys, return_index=True, return_inverse=True)
        place = self._learn(keys, data, start[one], end[one])
        first, sizes = self.first[place][which], self.sizes[place][which]
        done = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(done[-1]) + np.repeat(first - done[:-1], sizes)]
        return ids, np.diff(done[np.searchsorted(start, bounds)])

    def _learn(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the pieces stand among the known ones, after encoding those that are new."""
        if len(self.keys) + len(keys) > self.max_pieces:
            self.forget()
        place = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, np.uint64(0))[place] != keys
        new |= place == len(self.keys)
        if not new.any():
            return place
        ids, sizes = self.encode_new([data[a:b].tobytes().decode() for a, b in zip(start[new].tolist(), end[new].tolist())])
        self.keys = np.insert(self.keys, place[new], keys[new])
        self.first = np.insert(self.first, place[new], len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, place[new], sizes)
        self.ids = np.append(self.ids, ids.astype(np.uint32))
        return place + np.cumsum(new) - new
