"""Byte-level BPE: encoding by a lazily built transducer, and streaming decoding.

BPE merges the pair of neighbours with the lowest rank until none can merge. The result has
a local property: a row of tokens is the encoding of its bytes exactly if every two
neighbours stay as they are when encoded together. So an encoding can be extended byte by
byte, from left to right. The last token that ends at a position is fixed by the tokens
that end at earlier ones.

`Transducer` reads bytes. Its state is the set of vocabulary entries that are under way,
which the longest of them determines. States and transitions are made when first met, and
there are never more than the vocabulary has prefixes. A later token can start no further
back than the longest entry under way. Tokens on which the paths to all those places agree
are emitted while reading, so memory does not grow with a piece.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession, functions as F

from topicflow.llm.pieces import PieceCache
from topicflow.llm.texts import give_back_memory, range_hashes, text_slices

#: Splits a text into pieces that are encoded one by one (the published pattern of the rank files).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_LETTER, _NUMBER, _SPACE, _OTHER = range(4)


@cache
def _kinds() -> np.ndarray:
    """Of every code point: letter, number, white space or anything else."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    everything = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    for kind, name in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(name, everything):
            kinds[ord(found[0][0]):ord(found[0][-1]) + 1] = kind
    return kinds


def piece_starts(codes: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Where PATTERN's matches start in texts that stand back to back; `stops` has the end of each."""
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    kind = _kinds()[codes]
    first = np.zeros(n + 1, bool)  # of a text
    first[0] = True
    first[stops] = True
    last, first = first[1:], first[:-1]
    before = np.roll(kind, 1)
    new = first | (kind != before)
    # White space before a word: its last character stands alone, or joins the word if it is a space.
    space = kind == _SPACE
    ahead = _next_is(~space, last)
    new |= space & ahead
    joins = np.roll(space & ahead & (codes == 32), 1)
    new &= ~joins
    # A contraction is a piece if the apostrophe starts one.
    mark = np.flatnonzero(new & (codes == 39) & _next_is(kind == _LETTER, last))
    if len(mark):
        room = np.searchsorted(stops, mark, "right")
        left = stops[room] - mark
        one = codes[mark + 1]
        two = np.where(left > 2, codes[np.minimum(mark + 2, n - 1)], 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(mark), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        size = np.where(short, 2, 3)
        take = short | long
        new[mark[take] + 1] = False
        after = (mark + size)[take & (size < left)]
        new[after[kind[after] == _LETTER]] = True
    return np.flatnonzero(new)


def _next_is(what: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether the next character of the same text is of a kind."""
    return np.roll(what, -1) & ~last


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class _State:
    """The longest start of a token that the bytes read so far end with, and the tokens that end here."""

    __slots__ = ("prefix", "tokens", "next")

    def __init__(self, prefix: bytes, tokens: list[tuple[int, int]]):
        self.prefix, self.tokens = prefix, tokens
        self.next: dict[int, _State] = {}


class Transducer:
    """Encodes piece by piece. The limits bound the tables' memory and have no effect on results."""

    def __init__(self, ranks: dict[bytes, int], max_pairs: int = 300_000, max_pieces: int = 500_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.max_pairs = max_pairs
        self.prefixes = {token[:n] for token in ranks for n in range(1, len(token) + 1)}
        self.pieces = PieceCache(self._encode_new, max_pieces)
        self.forget()

    def forget(self) -> None:
        """Free what was learnt from texts."""
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.pairs: dict[int, bool] = {}
        self.start = _State(b"", [])
        self.states = {b"": self.start}
        self.pieces.forget()

    def merge(self, data: bytes, below: int = 1 << 62) -> list[int]:
        """The definition: merge the lowest-ranked pair until none is left. For a few bytes."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def split(self, token: int) -> tuple[int, ...] | None:
        """The two tokens that merge into this one (more, if merging never makes it); None for single bytes."""
        if token not in self.halves:
            data = self.tokens[token]
            self.halves[token] = None if len(data) == 1 else tuple(self.merge(data, token))
        return self.halves[token]

    def stays(self, before: int, token: int) -> bool:
        """Whether two neighbours stay as they are: nothing merges across their border while they form.

        Going back in time, the later of the two parts at the border falls into its halves.
        What the parts at the border could merge into must come later than the part they
        belong to next.
        """
        left, right, tokens, ranks = before, token, self.tokens, self.ranks
        left_until = right_until = 1 << 62
        while True:
            both = ranks.get(tokens[left] + tokens[right])
            # Of equal ranks, the leftmost pair merges first.
            if both is not None and both < left_until and both <= right_until:
                return False
            halves, others = self.split(left), self.split(right)
            if halves is None and others is None:
                return True
            if others is None or halves is not None and left > right:
                left, left_until = halves[1], left
            else:
                right, right_until = others[0], right

    def _step(self, state: _State, byte: int) -> _State:
        """Make the state that follows, or find it."""
        prefix = state.prefix + bytes((byte,))
        while prefix not in self.prefixes:
            prefix = prefix[1:]
        if (after := self.states.get(prefix)) is None:
            ends = [(len(prefix) - i, self.ranks.get(prefix[i:])) for i in range(len(prefix))]
            after = self.states[prefix] = _State(
                prefix, [(n, token) for n, token in ends if token is not None and len(self.split(token) or "ab") == 2])
        state.next[byte] = after
        return after

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece; a piece that is a token itself is that token."""
        if (whole := self.ranks.get(piece)) is not None:
            return (whole,)
        state, pairs, out = self.start, self.pairs, []
        path = [-1]  # the last token of what was read up to each position
        add, read, step = path.append, 0, 4096
        while True:
            for byte in piece[read:read + step]:
                state = state.next.get(byte) or self._step(state, byte)
                for size, token in state.tokens:
                    if (before := path[-size]) < 0:
                        break
                    key = before << 32 | token
                    if (stays := pairs.get(key)) is None:
                        if len(pairs) >= self.max_pairs:
                            pairs.clear()
                        stays = pairs[key] = self.stays(before, token)
                    if stays:
                        break
                add(token)
            read += step
            if read >= len(piece):
                return (*out, *self._follow(path, len(path) - 1))
            cut = self._settled(path, len(state.prefix))
            out += self._follow(path, cut)
            del path[:cut]
            step = len(path) + 4096

    def _settled(self, path: list[int], open_bytes: int) -> int:
        """Up to where the tokens are final: all places where a later token may start share them."""
        places = set(range(len(path) - 1 - open_bytes, len(path)))
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - self.sizes[path[last]])
        return places.pop()

    def _follow(self, path: list[int], end: int) -> list[int]:
        """The tokens that lead to a position, in order."""
        out, sizes = [], self.sizes
        while end > 0:
            token = path[end]
            out.append(token)
            end -= sizes[token]
        out.reverse()
        return out

    def encode(self, texts: pa.Array, size: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the position where each text's ids end."""
        parts = [self.pieces.encode(data, bounds) for _, data, bounds in text_slices(texts, size)]
        ids = np.concatenate([np.zeros(0, np.uint32), *(x for x, _ in parts)]).view(np.int32)
        return ids, np.cumsum(np.concatenate([np.zeros(0, np.int64), *(n for _, n in parts)]))

    def _encode_new(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into the pattern's matches, and encode each distinct one once."""
        text, stops = "".join(texts), np.cumsum([len(x) for x in texts])
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        start = piece_starts(codes, stops)
        end = np.append(start[1:], len(codes))
        _, one, which = np.unique(range_hashes(codes.astype(np.uint64) + np.uint64(1 << 40), start, end),
                                  return_index=True, return_inverse=True)
        found = [self.encode_piece(text[a:b].encode()) for a, b in zip(start[one].tolist(), end[one].tolist())]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
        n = sizes[which]
        done = np.append(0, np.cumsum(n))
        ids = flat[np.arange(done[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - done[:-1], n)]
        return ids, np.diff(done[np.searchsorted(start, stops)], prepend=0)


class StreamDecoder:
    """Turns tokens back into text as they come; a character cut between tokens waits for its end."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids, final: bool = False) -> str:
        return self.machine.decode(b"".join(map(self.tokens.__getitem__, ids)), final)


_transducers: dict[str, Transducer] = {}


class ByteBpe:
    """Column functions for one rank file, which the driver reads and Spark sends to the tasks."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            data = file.read()
        self._name = f"{os.path.basename(path)}-{hash(data)}"
        self._data = spark.sparkContext.broadcast(data)

    def encode(self, text: Column) -> Column:
        """Token ids of a text column, as array<int>; a null text has none.

        Texts are encoded in slices of about a megabyte, longer ones each in one go. Workers live on
        after a task, so it leaves them the vocabulary alone.
        """
        name, data = self._name, self._data

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            transducer = _transducer(name, data)
            try:
                for texts in batches:
                    ids, ends = transducer.encode(texts)
                    yield pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32()))
            finally:
                transducer.forget()
                give_back_memory()

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The text that token ids stand for; bytes that are no UTF-8 become U+FFFD."""
        name, data = self._name, self._data

        @F.arrow_udf("string")
        def decode(column: pa.Array) -> pa.Array:
            tokens = _transducer(name, data).tokens
            return pa.array([StreamDecoder(tokens).feed(x.values.to_numpy().tolist() if x.is_valid else (), True)
                             for x in column], pa.string())

        return decode(ids)


def _transducer(name: str, data) -> Transducer:
    if name not in _transducers:
        _transducers.clear()
        _transducers[name] = Transducer(parse_ranks(data.value))
    return _transducers[name]
