"""Byte-pair encoding by token ranks, in length-bucketed padded matrices, and decoding.

A rank file lists the tokens of a byte-level vocabulary; a token's rank is its
id, and of two neighbouring tokens that join into a third, those of the lowest
rank merge first.  A pattern splits each text into pieces, and each distinct
piece of a batch is encoded once: pieces of similar length are the rows of a
padded numpy matrix, and in every round each row merges its leftmost pair of
minimum rank and closes up by one column.  Pair ranks come from a hash table.
Rows without a pair left drop out.  A piece too long for a matrix goes through
the same merges with a queue of its pairs, so its cost stays near its length.

Ids are kept packed, four bytes each (little-endian), in a binary column.  They
equal those of the ``tiktoken`` library without special tokens.  A null text
counts as empty and an empty one has no ids.
"""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.llm.bpe import runs
from tallyframe.llm.shingles import spread

#: Contractions, words, numbers and other signs, each with one blank before it; then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Widths of the matrices; a piece goes into the narrowest that holds it.
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
#: Most cells of a matrix.
CELLS = 1 << 20
_NONE = np.iinfo(np.int32).max


class PairRanks:
    """Pairs of ids to the id of the token they join into, in one hash table with linear probing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(len(left) * 2 + 1))))
        self.held = np.zeros(1 << self.bits, np.uint64)
        self.joined = np.full(1 << self.bits, _NONE, np.int32)
        keys = self._keys(left, right)
        slots = self._slots(keys)
        while len(keys):
            free = self.held[slots] == 0
            self.held[slots[free]] = keys[free]
            placed = self.held[slots] == keys
            self.joined[slots[placed]] = joined[placed]
            keys, joined, slots = keys[~placed], joined[~placed], self._next(slots[~placed])

    def _keys(self, left, right):
        return (left.astype(np.uint64) << np.uint64(32)) + right.astype(np.uint64) + np.uint64(1)

    def _slots(self, keys):
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slots):
        return (slots + 1) & ((1 << self.bits) - 1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joined ids; the largest number where a pair joins into no token."""
        keys = self._keys(left, right)
        slots = self._slots(keys)
        out = self.joined[slots]
        there = self.held[slots]
        open_ = np.flatnonzero((there != keys) & (there != 0))
        out[there != keys] = _NONE
        while len(open_):
            slots[open_] = self._next(slots[open_])
            there = self.held[slots[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self.joined[slots[open_[hit]]]
            open_ = open_[~hit & (there != 0)]
        return out


class RankCodec:
    """Encodes and decodes arrays of texts by one rank file."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        self.ranks = {b64decode(token): int(rank) for token, rank in map(str.split, rank_file.splitlines())}
        # "\s" of the pattern means Unicode white space, without the separators U+001C to U+001F.
        self.pieces = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self.first = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        joins = [
            (left, right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        ]
        self.joined = PairRanks(*np.array(joins, np.int64).reshape(-1, 3).T)
        self.padding = max(self.ranks.values()) + 1
        tokens = [b""] * self.padding
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_sizes = np.array([len(t) for t in tokens])
        self.token_ends = np.cumsum(self.token_sizes)
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge padded rows of ids; yields row numbers and their final ids as rows finish."""
        rows = np.arange(len(ids))
        joined = self.joined(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            at = joined.argmin(1)
            best = joined[np.arange(len(rows)), at]
            live = best != _NONE
            if not live.all():
                yield rows[~live], ids[~live]
                rows, ids, joined, at, best = rows[live], ids[live], joined[live], at[live], best[live]
            every = np.arange(len(rows))
            ids[every, at] = best
            ids = np.where(np.arange(ids.shape[1] - 1) <= at[:, None], ids[:, :-1], ids[:, 1:])
            if ids.shape[1] == 1:
                yield rows, ids
                return
            joined = np.where(np.arange(joined.shape[1] - 1) < at[:, None], joined[:, :-1], joined[:, 1:])
            for left in (at - 1, at):
                fits = (left >= 0) & (left < joined.shape[1])
                row, col = every[fits], left[fits]
                joined[row, col] = self.joined(ids[row, col], ids[row, col + 1])

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, lowest rank first and leftmost among equals."""
        tokens: list[bytes | None] = [piece[k : k + 1] for k in range(len(piece))]
        after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        rank_at = lambda k: self.ranks.get(tokens[k] + tokens[after[k]]) if after[k] < len(piece) else None
        queue = [(rank, k, 2) for k in range(len(piece)) if (rank := rank_at(k)) is not None]
        heapq.heapify(queue)
        while queue:
            _, k, size = heapq.heappop(queue)
            right = after[k]
            if tokens[k] is None or right >= len(piece) or len(tokens[k]) + len(tokens[right]) != size:
                continue  # a merge has changed this pair since
            tokens[k] += tokens[right]
            tokens[right] = None
            after[k] = after[right]
            if after[k] < len(piece):
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and (rank := rank_at(left)) is not None:
                    heapq.heappush(queue, (rank, left, len(tokens[left]) + len(tokens[after[left]])))
        return [self.ranks[t] for t in tokens if t is not None]

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces end to end, and how many each has."""
        known = np.array([self.ranks.get(piece, -1) for piece in pieces], np.int64)
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        whole = np.flatnonzero(known >= 0)
        owners, found = [whole], [known[whole]]
        narrower = 0
        for width in WIDTHS:
            bucket = np.flatnonzero((known < 0) & (sizes > narrower) & (sizes <= width))
            narrower = width
            for k in range(0, len(bucket), CELLS // width):
                part = bucket[k : k + CELLS // width]
                codes = np.frombuffer(b"".join([pieces[i].ljust(width, b"\0") for i in part.tolist()]), np.uint8).reshape(len(part), width)
                ids = np.where(np.arange(width) < sizes[part, None], self.first[codes], self.padding)
                for rows, ends in self._merge_rows(ids):
                    kept = ends != self.padding
                    owners.append(np.repeat(part[rows], kept.sum(1)))
                    found.append(ends[kept])
        for i in np.flatnonzero((known < 0) & (sizes > narrower)).tolist():
            ids = self._merge_long(pieces[i])
            owners.append(np.full(len(ids), i))
            found.append(np.array(ids))
        owner, ids = np.concatenate(owners), np.concatenate(found)
        return ids[np.argsort(owner, kind="stable")].astype("<u4"), np.bincount(owner, minlength=len(pieces))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Packed ids of each text."""
        split = [self.pieces(text) if text else [] for text in texts.to_pylist()]
        pieces = pa.array([piece for pieces in split for piece in pieces], pa.string()).dictionary_encode()
        which = pieces.indices.to_numpy()
        ids, counts = self.encode_pieces(pieces.dictionary.cast(pa.binary()).to_pylist())
        lengths = counts[which]
        packed = ids[spread((np.cumsum(counts) - counts)[which], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum([len(pieces) for pieces in split])]).astype(np.int64)]
        return binary_array(packed, ends * 4)

    def decode(self, packed: pa.Array) -> pa.Array:
        """The bytes behind the packed ids of each row; null where they are null."""
        lists = [np.frombuffer(ids or b"", "<u4") for ids in packed.to_pylist()]
        ids = np.concatenate([*lists, np.zeros(0, np.uint32)]).astype(np.int64)
        sizes = self.token_sizes[ids]
        data = self.token_bytes[spread(self.token_ends[ids] - sizes, sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum([len(one) for one in lists])]).astype(np.int64)]
        decoded = binary_array(data, ends)
        return pa.compute.if_else(packed.is_valid(), decoded, None) if packed.null_count else decoded


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary array of the bytes in ``data`` between one bound and the next."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def encode_packed(rank_file: str, text: Column) -> Column:
    """Packed token ids of a text column.

    Declared nondeterministic so that Spark encodes once however often the ids are used.
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = RankCodec(rank_file)
        for texts in batches:
            yield pa.concat_arrays([*map(codec.encode, runs(texts)), pa.array([], pa.binary())])

    return encode.asNondeterministic()(text)


def decode_packed(rank_file: str, packed: Column) -> Column:
    """The bytes that packed token ids stand for."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = RankCodec(rank_file)
        for ids in batches:
            yield codec.decode(ids)

    return decode(packed)
