"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

A text is cut by the split pattern into pre-tokens, and each is encoded on
its own.  Two tiers do that: a minimal perfect hash finds pre-tokens that are
themselves in the vocabulary, and the others are merged from single bytes,
lowest rank first, with a heap over a linked list, which takes n log n steps
even for one pre-token of a million letters.

Null and empty texts have no tokens.  Token ids are packed as little-endian
unsigned 32-bit integers in a binary column, so that a text's ids are one value.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words a task keeps; others are encoded again when they return.
KEPT_WORDS = 400_000
#: Texts whose ids a task holds at once when it hands them on in slices.
SLICE = 500
_MASK = (1 << 64) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PerfectHash:
    """A minimal perfect hash: n keys have the slots 0 to n-1, one each.

    Keys fall into buckets; each bucket stores the seed that sends its keys
    to free slots, or, for a single key, minus the slot and one.
    """

    def __init__(self, keys: list[bytes]):
        self.size = max(1, len(keys))
        self.seeds = [0] * (self.size // 2 + 1)
        buckets: dict[int, list[int]] = {}
        for h in map(xxhash.xxh3_64_intdigest, keys):
            buckets.setdefault(h % len(self.seeds), []).append(h)
        free = bytearray(b"\x01") * self.size
        single = []
        for bucket, members in sorted(buckets.items(), key=lambda x: (-len(x[1]), x[0])):
            if len(members) == 1:
                single.append(bucket)
                continue
            seed = 1
            while True:
                slots = {self._place(h, seed) for h in members}
                if len(slots) == len(members) and all(free[s] for s in slots):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for s in slots:
                free[s] = 0
        for bucket, slot in zip(single, (s for s in range(self.size) if free[s])):
            self.seeds[bucket] = -slot - 1

    def _place(self, h: int, seed: int) -> int:
        return (((h ^ (seed * 0x9E3779B97F4A7C15)) * 0xFF51AFD7ED558CCD & _MASK) >> 32) % self.size

    def __getitem__(self, key: bytes) -> int:
        """The key's slot; a key the hash was not built for gets any slot."""
        h = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[h % len(self.seeds)]
        return -seed - 1 if seed < 0 else self._place(h, seed)


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token: adjacent parts merge, lowest rank and then leftmost first."""
    n = len(piece)
    end = list(range(1, n + 1))     # end of the part that starts here
    before = list(range(-1, n))     # start of the part to the left
    pair = [-1] * n                 # heap entry of the part that starts here and its neighbour, if they can merge
    rank = ranks.get
    heap = []
    for i in range(n - 1):
        if (r := rank(piece[i:i + 2])) is not None:
            pair[i] = r << 32 | i
            heap.append(pair[i])
    heapify(heap)
    while heap:
        entry = heappop(heap)
        left = entry & 0xFFFFFFFF
        if pair[left] != entry:
            continue                # one of the two parts has changed since
        right = end[left]
        stop = end[left] = end[right]
        pair[left] = pair[right] = -1
        if stop < n:
            before[stop] = left
            if (r := rank(piece[left:end[stop]])) is not None:
                pair[left] = r << 32 | left
                heappush(heap, pair[left])
        if left:
            start = before[left]
            pair[start] = -1
            if (r := rank(piece[start:stop])) is not None:
                pair[start] = r << 32 | start
                heappush(heap, pair[start])
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Tokenizer:
    """Encodes and decodes texts by a vocabulary of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks the single bytes {missing[:5]}")
        self.ranks = ranks
        self.slots = PerfectHash(list(ranks))
        self.entries: list = [None] * self.slots.size
        for token, r in ranks.items():
            self.entries[self.slots[token]] = (token, r)

    def __getstate__(self):
        return self.ranks, self.slots, self.entries

    def __setstate__(self, state):
        self.ranks, self.slots, self.entries = state

    def piece_ids(self, piece: bytes) -> list[int]:
        token, r = self.entries[self.slots[piece]]
        return [r] if token == piece else merge(piece, self.ranks)

    @functools.cached_property
    def _pieces(self):
        piece_ids = self.piece_ids

        class Pieces(dict):
            """Packed ids of a pre-token."""

            def __missing__(self, piece: str) -> bytes:
                packed = pack(piece_ids(piece.encode("utf-8", "replace")))
                if len(self) < KEPT_WORDS and len(piece) < 100:
                    self[piece] = packed
                return packed

        return Pieces()

    def _packed(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self.split(text)))

    @functools.cached_property
    def split(self):
        return regex.compile(SPLIT).findall

    @functools.cached_property
    def _words(self):
        packed, piece_ids = self._packed, self.piece_ids

        class Words(dict):
            """Packed ids of a word with the space before it; KeyError where white space touches the word's ends."""

            def __missing__(self, word: str) -> bytes:
                if word.isascii() and word.isalpha():   # one pre-token
                    ids = pack(piece_ids(b" " + word.encode()))
                    if len(self) < KEPT_WORDS and len(word) < 100:
                        self[word] = ids
                    return ids
                if not word or word[0].isspace() or word[-1].isspace():
                    raise KeyError(word)
                ids = packed(" " + word)
                if len(self) < KEPT_WORDS and len(word) < 100:
                    self[word] = ids
                return ids

        return Words()

    def encode(self, text: str | None) -> bytes:
        """Packed ids.

        A single space between two other characters always starts a
        pre-token, so words between such spaces are encoded separately and
        kept; a text with other white space around a word is split as a whole.
        """
        if not text:
            return b""
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self._packed(first) + b"".join(map(self._words.__getitem__, rest))
            except KeyError:
                pass
        return self._packed(text)

    @functools.cached_property
    def _tokens(self) -> list[bytes]:
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, r in self.ranks.items():
            tokens[r] = token
        return tokens

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


class Codec:
    """Column functions of one vocabulary, which is broadcast once (its size is the file's)."""

    def __init__(self, spark: SparkSession, path: str):
        shared = spark.sparkContext.broadcast(Tokenizer(read_ranks(path)))

        @F.pandas_udf(BinaryType())
        def encode(texts: pd.Series) -> pd.Series:
            return texts.map(shared.value.encode)

        @F.pandas_udf(BinaryType())
        def decode(ids: pd.Series) -> pd.Series:
            return ids.map(shared.value.decode)

        @F.arrow_udf(BinaryType())
        def encode_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for start in range(0, len(texts), SLICE):
                    yield pa.array(map(shared.value.encode, texts.slice(start, SLICE).to_pylist()), pa.binary())

        self._encode, self._decode, self._encode_slices = encode, decode, encode_slices

    def encode(self, text: Column) -> Column:
        """Packed token ids of a text column."""
        return self._encode(F.coalesce(text, F.lit("")))

    def encode_slices(self, text: Column) -> Column:
        """As ``encode``, in less memory: ids leave the task a slice at a time, not with all texts of a batch.

        For ids that are written; ``decode`` on top of it would take Python processes of its own.
        """
        return self._encode_slices(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The UTF-8 bytes that packed ids stand for."""
        return self._decode(ids)

    @staticmethod
    def count(ids: Column) -> Column:
        """Number of packed ids."""
        return F.shiftright(F.octet_length(ids), 2).cast("long")
