"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens. A minimal perfect hash finds those that are vocabulary entries
as a whole; the others start as single bytes, and the pair of lowest rank is merged until no
neighbours form a vocabulary entry. Long pre-tokens keep their bytes in a linked list and their
pairs in a heap; for short ones, looking through a plain list of ranks is quicker. The ranks come
from a ``.tiktoken`` file, which only the driver reads.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.llm.columns import text_or_empty, without

#: How texts are cut into pre-tokens before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens, and parts between spaces, whose ids a worker remembers, and their length at most.
#: Together they bound what a worker holds, whatever the texts: usually to some 150 MB.
REMEMBERED = 300_000
REMEMBERED_LENGTH = 64
#: Bytes up to which a pre-token's lowest pair is looked for in a list instead of a heap.
SHORT = 32
_NO_PAIR = 1 << 31
_MASK = (1 << 64) - 1
_STEP, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class PerfectHash:
    """A minimal perfect hash of byte strings: n keys take the slots 0 to n - 1.

    Keys are hashed into small groups. Each group gets the first displacement that sends all
    its keys to free slots; groups of one key, placed last, are given a free slot directly.
    """

    def __init__(self, keys: list[bytes]):
        n = self.size = len(keys)
        hashes = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
        self.groups = n // 4 + 1
        self.shift = np.zeros(self.groups, np.int64)
        self.slots = np.full(n, -1, np.int64)
        group = (hashes % np.uint64(self.groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        sizes = np.bincount(group, minlength=self.groups)
        ends = np.cumsum(sizes)
        tries = np.arange(1024, dtype=np.uint64)
        for g in np.argsort(-sizes, kind="stable"):
            members = order[ends[g] - sizes[g]:ends[g]]
            if len(members) < 2:
                break
            first = 0
            while True:
                at = self._mixed(hashes[members][None, :], tries[:, None] + np.uint64(first))
                free = (self.slots[at] < 0).all(1)
                rows = np.sort(at, axis=1)
                hit = np.flatnonzero(free & (rows[:, 1:] != rows[:, :-1]).all(1))
                if len(hit):
                    self.shift[g], self.slots[at[hit[0]]] = first + hit[0], members
                    break
                first += len(tries)
        left = iter(np.flatnonzero(self.slots < 0))
        for g in np.flatnonzero(sizes == 1):
            slot = next(left)
            self.shift[g], self.slots[slot] = -1 - slot, order[ends[g] - 1]
        self.shift, self.slots = self.shift.tolist(), self.slots.tolist()

    def _mixed(self, h: np.ndarray, shift: np.ndarray) -> np.ndarray:
        mixed = (h ^ (shift * np.uint64(_STEP))) * np.uint64(_MIX)
        return ((mixed >> np.uint64(32)) % np.uint64(self.size)).astype(np.int64)

    def __call__(self, key: bytes) -> int:
        """The number of ``key`` if it is one of the keys, else the number of some key."""
        h = xxhash.xxh64_intdigest(key)
        shift = self.shift[h % self.groups]
        if shift < 0:
            return self.slots[-1 - shift]
        return self.slots[(((h ^ (shift * _STEP & _MASK)) * _MIX & _MASK) >> 32) % self.size]


class ByteBpe:
    """Encoder and decoder for one vocabulary: ``tokens[i]`` is the byte string of id ``i``."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.find = PerfectHash(tokens)
        ids = {t: i for i, t in enumerate(tokens)}
        self.single = [ids[bytes([b])] for b in range(256)]
        self.merged = {a << 32 | b: i for t, i in ids.items() for k in range(1, len(t))
                       if (a := ids.get(t[:k])) is not None and (b := ids.get(t[k:])) is not None}
        # The rank of every pair of bytes, by first and second byte.
        self.byte_pairs = [self.merged.get(a << 32 | b, _NO_PAIR) for a in self.single for b in self.single]
        self.bytes_of = _Strings(tokens)
        self.decimals = _Strings([b"%d " % i for i in range(len(tokens))])
        self.pieces = _Recent(self.encode_piece)
        self.parts = _Recent(self._encode_part)

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        """Read a ``.tiktoken`` file: base64 token and rank per line, ranks from 0 without gaps."""
        with open(path, "rb") as lines:
            ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        return cls([ranked[i] for i in range(len(ranked))])

    def _merge_short(self, piece: bytes) -> tuple[int, ...]:
        """As ``_merge``, in time that grows with the square of the length, but quicker up to ``SHORT``."""
        pairs, merged, none = self.byte_pairs, self.merged.get, _NO_PAIR
        # The id -1 marks both ends: it follows the last id, and Python's ids[-1] precedes the first.
        ids = [*map(self.single.__getitem__, piece), -1]
        # Rank of the pair that starts at each position; the last id starts none.
        ranks = [pairs[a << 8 | b] for a, b in zip(piece, piece[1:])]
        ranks.append(none)
        while (rank := min(ranks)) != none:
            i = ranks.index(rank)
            ids[i] = rank
            del ids[i + 1], ranks[i]
            ranks[i] = merged(rank << 32 | ids[i + 1], none)
            ranks[i - 1] = merged(ids[i - 1] << 32 | rank, none)
        return tuple(ids[:-1])

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        """Merge neighbours, lowest rank first and leftmost on ties, until none can be merged."""
        ids, n = [self.single[b] for b in piece], len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merged = self.merged.get
        # Rank of the pair that starts at each position, and the heap of rank * n + position.
        ranks = [merged(a << 32 | b, -1) for a, b in zip(ids, ids[1:])]
        heap = [rank * n + i for i, rank in enumerate(ranks) if rank >= 0]
        ranks.append(-1)
        heapq.heapify(heap)
        pop, push = heapq.heappop, heapq.heappush
        while heap:
            rank, i = divmod(pop(heap), n)
            if ranks[i] != rank:
                continue
            j = after[i]
            ids[i], ids[j], ranks[j], k = rank, -1, -1, after[j]
            after[i] = k
            if k < n:
                before[k] = i
                ranks[i] = up = merged(rank << 32 | ids[k], -1)
                if up >= 0:
                    push(heap, up * n + i)
            else:
                ranks[i] = -1
            h = before[i]
            if h >= 0:
                ranks[h] = up = merged(ids[h] << 32 | rank, -1)
                if up >= 0:
                    push(heap, up * n + h)
        return tuple([i for i in ids if i >= 0])

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """The ids of one pre-token."""
        raw = piece.encode("utf-8", "surrogatepass")
        i = self.find(raw)
        if self.tokens[i] == raw:
            return (i,)
        return self._merge_short(raw) if len(raw) <= SHORT else self._merge(raw)

    def _encode_split(self, text: str) -> bytes:
        ids = []
        for found in map(self.pieces.__getitem__, _split(text)):
            ids += found
        return array("i", ids).tobytes()

    def _encode_part(self, part: str) -> bytes:
        """The packed ids of a space and what follows it; empty if white space follows."""
        if not part or part[0].isspace():
            return b""
        # A part of one pre-token, as letters are, is remembered itself; others share their pre-tokens.
        if part.isalpha() or len(pieces := _split(" " + part)) == 1:
            return array("i", self.encode_piece(" " + part)).tobytes()
        return array("i", [i for piece in pieces for i in self.pieces[piece]]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The token ids of a text; control strings are ordinary text, null is empty.

        A pre-token never reaches across a space that is followed by something else than white
        space. Texts are therefore cut there first and the ids of each part are remembered. A
        text with a longer run of white space is split as a whole.
        """
        first, *rest = (text or "").split(" ")
        found = list(map(self.parts.__getitem__, rest))
        if b"" in found:
            return np.frombuffer(self._encode_split(text), np.int32)
        return np.frombuffer(self._encode_split(first) + b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return self.bytes_of.join(ids)

    def digest(self, ids: np.ndarray) -> str:
        """SHA-256 of the decimal ids joined by one space."""
        return hashlib.sha256(self.decimals.join(ids)[:-1]).hexdigest()


class _Recent(dict):
    """The ids of short texts seen lately. When it is full, it starts anew and keeps the entries
    so far for one more round, in which those seen again return."""

    def __init__(self, encode):
        self.encode, self.older = encode, {}

    def __missing__(self, text: str):
        ids = self.older.get(text)
        if ids is None:
            ids = self.encode(text)
        if len(text) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[text] = ids
        return ids


class _Strings:
    """Byte strings by number, stored end to end so that many are joined in one step."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.length = np.array([len(s) for s in strings], np.int64)
        self.start = np.cumsum(self.length) - self.length

    def join(self, ids: np.ndarray) -> bytes:
        length = self.length[ids]
        ends = np.cumsum(length)
        at = np.repeat(self.start[ids] - ends + length, length)
        at += np.arange(len(at))
        return self.data[at].tobytes()


_split = regex.compile(SPLIT_PATTERN).findall


def encode_texts(docs: DataFrame, bpe: ByteBpe, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``; null texts get an empty list. A column of that name is
    replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = array("i"), [0]
        for text in texts:
            ids.frombytes(shared.value.encode(text.as_py()).tobytes())
            ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    return without(docs.withColumn("_text", text_or_empty(text_col)), "token_ids").withColumn(
        "token_ids", encode("_text")).drop("_text")


def token_digests(docs: DataFrame, bpe: ByteBpe, ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``: the number of ids, and
    digests of the decimal ids joined by spaces and of the bytes they decode to. Null ids count
    as none. Columns of these names are replaced.

    The ids are handed on together with their digests. Ids that have just been encoded have no
    other reader then, so Spark doesn't encode the texts a second time for them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)
    none = np.zeros(0, np.int32)
    given = docs.select(ids_col).schema[0].dataType
    result = T.StructType([T.StructField("ids", given), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])

    @F.arrow_udf(result)
    def decode(rows: pa.Array) -> pa.Array:
        bpe, counts, digests, decoded = shared.value, [], [], []
        for row in rows:
            ids = row.values.to_numpy(zero_copy_only=False) if row.is_valid else none
            counts.append(len(ids))
            digests.append(bpe.digest(ids))
            decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
        return pa.StructArray.from_arrays(
            [rows, pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
            names=result.names)

    docs = without(docs.withColumn("_out", decode(F.col(ids_col))), "n_tokens", "ids_sha256", "decoded_sha256")
    kept = [F.col("_out.ids").alias(c) if c.lower() == ids_col.lower() else F.col(f"`{c}`")
            for c in docs.columns if c != "_out"]
    return docs.select(*kept, "_out.n_tokens", "_out.ids_sha256", "_out.decoded_sha256")


def decode_texts(docs: DataFrame, bpe: ByteBpe, ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text that ``ids_col`` stands for; null ids give none. Ids
    that end inside a character decode to a replacement character there."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series(["" if ids is None else shared.value.decode(ids).decode("utf-8", "replace") for ids in rows], dtype=object)

    return without(docs.withColumn("_ids", F.col(ids_col)), "decoded").withColumn("decoded", decode("_ids")).drop("_ids")
