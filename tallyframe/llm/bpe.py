"""Byte-pair encoding by forced boundaries, and decoding.

A pair of bytes that occurs inside no vocabulary token can never be merged
over, so it marks a certain cut.  Together with the cuts of the tokenizer's own
pre-tokenisation these split a batch of texts into short fragments.  Each
distinct fragment is encoded once, all of them side by side in numpy, and the
ids are concatenated in text order.

Reads the JSON format of byte-level BPE tokenizers.  The ids equal those of the
``tokenizers`` library without added special tokens, truncation or padding;
strings of special tokens that stand in a text become their ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tallyframe.llm.shingles import SYMBOLS, first_and_group, hash_spans, spread, text_bytes

#: Texts are encoded in runs of about this many bytes.
RUN_BYTES = 4 << 20
_NONE = np.iinfo(np.int32).max
_LETTER, _NUMBER, _OTHER, _SPACE, _UNKNOWN = range(5)
#: English contractions that the pre-tokenisation splits off, without their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairTable:
    """Pairs of ids to the rank of their merge, for arrays: hashed, with further tables for clashes."""

    SLOTS = 18

    def __init__(self, left: np.ndarray, right: np.ndarray):
        keys, ranks = self._keys(left, right), np.arange(len(left), dtype=np.int32)
        self.levels = []
        while len(keys):
            slots = self._slots(keys, len(self.levels))
            held, rank = np.zeros(1 << self.SLOTS, np.uint64), np.full(1 << self.SLOTS, _NONE, np.int32)
            held[slots], rank[slots] = keys, ranks
            placed = held[slots] == keys
            self.levels.append((held, rank))
            keys, ranks = keys[~placed], ranks[~placed]

    def _keys(self, left, right):
        return (left.astype(np.uint64) << np.uint64(32)) + right.astype(np.uint64) + np.uint64(1)

    def _slots(self, keys, level):
        return ((keys * np.uint64(0x9E3779B97F4A7C15 + 2 * level)) >> np.uint64(64 - self.SLOTS)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._keys(left, right)
        out = np.full(len(keys), _NONE, np.int32)
        left_over = np.arange(len(keys))
        for level, (held, rank) in enumerate(self.levels):
            slots = self._slots(keys, level)
            there = held[slots]
            hit = there == keys
            out[left_over[hit]] = rank[slots[hit]]
            clash = ~hit & (there != 0)
            keys, left_over = keys[clash], left_over[clash]
        return out


class Codec:
    """Encodes and decodes arrays of texts by one tokenizer file's vocabulary and merges."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        alphabet = byte_alphabet()
        vocab = spec["model"]["vocab"]
        size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        tokens = [b""] * size
        for text, i in vocab.items():
            tokens[i] = bytes(alphabet[c] for c in text)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.pairs = PairTable(*(np.array([vocab[m[k]] for m in merges], np.int64) for k in (0, 1)))
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.first = np.zeros(256, np.int32)
        for text, b in alphabet.items():
            self.first[b] = vocab[text]
        self.first_ranks = self.pairs(np.repeat(self.first, 256), np.tile(self.first, 256))
        # Byte pairs that no token holds.
        self.forced = np.ones((256, 256), bool)
        for token in tokens:
            codes = np.frombuffer(token, np.uint8)
            self.forced[codes[:-1], codes[1:]] = False
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        for text, i in self.special.items():
            tokens[i] = text
        self.token_ends = np.cumsum([len(t) for t in tokens])
        self.token_sizes = np.array([len(t) for t in tokens])
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.kinds = np.full(0x110000, _UNKNOWN, np.uint8)

    def _kinds_of(self, points: np.ndarray) -> np.ndarray:
        """Letter, number, space or other, as the pre-tokenisation sees them; asked once per character."""
        for point in np.unique(points[self.kinds[points] == _UNKNOWN]).tolist():
            joins = lambda before: len(self.splitter.pre_tokenize_str(before + chr(point))) == 1
            self.kinds[point] = _LETTER if joins("a") else _NUMBER if joins("1") else _OTHER if joins("!") else _SPACE
        return self.kinds[points]

    def cuts(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, dict[int, int]]:
        """Where fragments begin, and the ids of those that are special tokens."""
        n = len(raw)
        edge = np.zeros(n + 1, bool)
        edge[bounds] = True
        edge[n] = True
        found: dict[int, int] = {}
        whole = raw.tobytes()
        for text, i in self.special.items():
            at = whole.find(text)
            while at >= 0:
                if not edge[at + 1 : at + len(text)].any():
                    found[at] = i
                    edge[at] = edge[at + len(text)] = True
                at = whole.find(text, at + len(text))
        kind = self._kinds_of(np.arange(128))[raw & 127]
        lead = np.flatnonzero(raw >= 0xC0)
        if len(lead):
            after = [raw[np.minimum(lead + k, n - 1)].astype(np.int64) & 63 for k in (1, 2, 3)]
            head = raw[lead].astype(np.int64)
            two, three = (head & 31) << 6 | after[0], (head & 15) << 12 | after[0] << 6 | after[1]
            points = np.where(head < 0xE0, two, np.where(head < 0xF0, three, (head & 7) << 18 | after[0] << 12 | after[1] << 6 | after[2]))
            kinds = self._kinds_of(points)
            for k, least in enumerate((0xC0, 0xC0, 0xE0, 0xF0)):
                kind[lead[head >= least] + k] = kinds[head >= least]
        inner = (raw & 0xC0) == 0x80
        space = kind == _SPACE
        cut = np.zeros(n + 1, bool)
        # A run of one kind belongs together, with one blank before it.
        cut[1:n] = (kind[1:] != kind[:-1]) & ~space[1:] & (raw[:-1] != 32)
        # Of white space before a word its last character stands alone.
        last = np.flatnonzero(space[:-1] & ~space[1:] & ~edge[1:n])
        while len(last) and inner[last].any():
            last = np.where(inner[last], last - 1, last)
        cut[last] = True
        cut[1:n] |= space[1:] & ~space[:-1]
        cut |= edge
        mark = np.flatnonzero((raw == 39) & cut[:n])
        if len(mark):
            padded = np.append(raw, np.zeros(3, np.uint8))
            open_to = np.append(edge, np.ones(3, bool))
            for ending in CONTRACTIONS:
                fits = np.ones(len(mark), bool)
                for k, c in enumerate(ending.encode(), 1):
                    fits &= (padded[mark + k] == c) & ~open_to[mark + k]
                cut[mark[fits] + 1] = False
                cut[mark[fits] + 1 + len(ending)] = True
        cut[1:n] |= self.forced[raw[:-1], raw[1:]]
        for at, i in found.items():
            cut[at + 1 : at + self.token_sizes[i]] = False
        return np.flatnonzero(cut[:n]), found

    def _merge(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to fragments laid end to end; returns their ids and how many each has."""
        ids = self.first[codes]
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(codes))))
        done_ids, done_owner = [], []
        rank = np.append(self.first_ranks[codes[:-1].astype(np.int64) << 8 | codes[1:]], np.int32(_NONE))
        rank[:-1][owner[1:] != owner[:-1]] = _NONE
        while len(ids):
            if rank is None:
                rank = np.full(len(ids), _NONE, np.int32)
                inside = np.flatnonzero(owner[1:] == owner[:-1])
                rank[inside] = self.pairs(ids[inside], ids[inside + 1])
            begins = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(begins, len(ids)))
            best = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            live = best != _NONE
            done_ids.append(ids[~live])
            done_owner.append(owner[~live])
            at = np.flatnonzero(live & (rank == best))
            if len(at) > 1:  # in runs such as "aaaa" every second pair merges
                fresh = np.concatenate([[True], at[1:] != at[:-1] + 1])
                run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            live[at + 1] = False
            ids, owner, rank = ids[live], owner[live], None
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(starts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin and end (null: empty)."""
        raw, bounds = text_bytes(texts)
        if not len(raw):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        starts, found = self.cuts(raw, bounds)
        ends = np.append(starts[1:], len(raw))
        hashes = hash_spans(raw, starts, ends, SYMBOLS)
        one, which = first_and_group(hashes)
        sizes = (ends - starts)[one]
        ids, counts = self._merge(raw[spread(starts[one], sizes)], np.cumsum(sizes) - sizes)
        begins = np.cumsum(counts) - counts
        if found:
            at = np.searchsorted(starts, np.fromiter(found, np.int64))
            first = len(counts)
            which[at] = first + np.arange(len(at))
            begins = np.append(begins, len(ids) + np.arange(len(at)))
            counts = np.append(counts, np.ones(len(at), np.int64))
            ids = np.append(ids, np.fromiter(found.values(), np.int32))
        lengths = counts[which]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        return ids[spread(begins[which], lengths)], totals[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The text behind each run of ids; bytes that are no UTF-8 become U+FFFD."""
        sizes = self.token_sizes[ids]
        data = self.token_bytes[spread(self.token_ends[ids] - sizes, sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        raw = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
        try:
            return raw.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace") for b in raw.to_pylist()], pa.large_string())


def runs(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of about ``RUN_BYTES``."""
    sizes = np.cumsum(np.diff(text_bytes(texts)[1]))
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(sizes, (sizes[i - 1] if i else 0) + RUN_BYTES, "right")))
        yield texts.slice(i, j - i)
        i = j


def read_definition(spark: SparkSession, path: str) -> str:
    """The tokenizer file's text, from any storage that Spark reads."""
    return spark.read.text(path, wholetext=True).first().value


def encode_column(definition: str, text: Column) -> Column:
    """Token ids of a text column as ``array<int>``; a null text has none.

    Declared nondeterministic so that Spark encodes once however often the ids are used.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(definition)
        for texts in batches:
            parts = []
            for part in runs(texts):
                ids, bounds = codec.encode(part)
                parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode.asNondeterministic()(text)


def decode_column(definition: str, ids: Column) -> Column:
    """The text behind an ``array<int>`` column of token ids; null where the array is null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(definition)
        for lists in batches:
            bounds = np.concatenate([[0], np.cumsum(np.diff(lists.offsets.to_numpy()) * lists.is_valid().to_numpy(zero_copy_only=False))])
            texts = codec.decode(lists.flatten().to_numpy(), bounds)
            if lists.null_count:
                texts = pa.compute.if_else(lists.is_valid(), texts, None)
            yield texts.cast(pa.string())

    return decode(ids)
