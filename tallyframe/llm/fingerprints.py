"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once.  The top bits of the hash pick one of ``BINS``
bins and the smallest hash of a bin stands for it.  An empty bin borrows from a
bin that a fixed sequence of hashes picks, the same for every document, until
it finds a filled one (Shrivastava, "Optimal Densification for Fast and Accurate
Minwise Hashing", 2017).  Of every bin only ``BITS`` low-order bits are kept,
and the likeness of two fingerprints is corrected for bits that agree by
chance (Li and König, "b-Bit Minwise Hashing", 2010).

A text without words has the empty fingerprint, which is like itself only.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.shingles import mix, shingle_lists, slices

BINS = 512
BITS = 4
#: Documents per range when documents are put in order.
RANGE_ROWS = 10_000


class Fingerprinter:
    """Turns the shingle hashes of a text into its packed fingerprint."""

    def __init__(self, bins: int = BINS):
        self.edges = np.arange(bins, dtype=np.uint64) << np.uint64(64 - bins.bit_length() + 1)
        self.draws = self._draws(0, 256)

    def _draws(self, start: int, stop: int) -> np.ndarray:
        """Rows ``start`` to ``stop`` of the sequence that tells each empty bin where to look next."""
        bins = len(self.edges)
        numbers = np.arange(start * bins + 1, stop * bins + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mix(numbers) % np.uint64(bins)).astype(np.int64).reshape(-1, bins)

    def __call__(self, hashes: np.ndarray) -> bytes:
        if not len(hashes):
            return b""
        ordered = np.append(np.sort(hashes), np.uint64(0))
        at = np.searchsorted(ordered[:-1], self.edges)
        filled = np.diff(at, append=len(hashes)) > 0
        codes = (ordered[at] & np.uint64((1 << BITS) - 1)).astype(np.uint8)
        empty = np.flatnonzero(~filled)
        start, stop = 0, 8
        while len(empty):
            while stop > len(self.draws):
                self.draws = np.concatenate([self.draws, self._draws(len(self.draws), 2 * len(self.draws))])
            looks = self.draws[start:stop, empty]
            hits = filled[looks]
            found = hits.any(axis=0)
            codes[empty[found]] = codes[looks[hits.argmax(axis=0), np.arange(len(empty))][found]]
            empty, start, stop = empty[~found], stop, 4 * stop
        return (codes[::2] << BITS | codes[1::2]).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated Jaccard similarity, from 0 to 1, of the shingle sets behind two fingerprints."""
    if not a or not b:
        return float(a == b)
    differ = np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)
    agree = (np.count_nonzero(differ >> BITS == 0) + np.count_nonzero(differ & ((1 << BITS) - 1) == 0)) / (2 * len(a))
    chance = 1 / (1 << BITS)
    return min(1.0, max(0.0, (agree - chance) / (1 - chance)))


def fingerprints(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """``docs`` with the base64 fingerprint of each text; other columns stay as they are."""

    @F.arrow_udf("string")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        make = Fingerprinter()
        for texts in batches:
            yield pa.array([base64.b64encode(make(s)).decode() for s in shingle_lists(texts)], pa.string())

    return docs.withColumn(out_col, fingerprint(F.col(text_col)))


_COMPARED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


_COMPARED_SQL = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(batches):
    """Compare each text with its edited form and with the next text; rows that close the chain only end it."""
    make = Fingerprinter()
    held = None
    for batch in batches:
        for part in slices(batch, "text"):
            ids = part.column("doc_id").to_pylist()
            texts = [t or "" for t in part.column("text").to_pylist()]
            closes = part.column("closes").to_pylist()
            prints = [make(s) for s in shingle_lists(part.column("text"))]
            if held:
                ids, texts, prints, closes = ([h, *rest] for h, rest in zip(held, (ids, texts, prints, closes)))
            held = ids[-1], texts[-1], prints[-1], closes[-1]
            emitted = max(0, len(ids) - 1 - sum(closes[:-1]))
            ids, texts, prints = ids[: emitted + 1], texts[: emitted + 1], prints[: emitted + 1]
            edited = [t[: len(t) - len(t) // 3] + n[: len(t) // 3] for t, n in zip(texts, texts[1:])]
            edited_prints = [make(s) for s in shingle_lists(pa.array(edited, pa.large_string()))]
            if edited:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[:-1], pa.int64()),
                        pa.array([len(t) for t in texts[:-1]], pa.int64()),
                        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                        pa.array([base64.b64encode(p).decode() for p in prints[:-1]]),
                        pa.array([base64.b64encode(p).decode() for p in edited_prints]),
                        pa.array([likeness(a, b) for a, b in zip(prints, edited_prints)], pa.float64()),
                        pa.array([likeness(a, b) for a, b in zip(prints, prints[1:])], pa.float64()),
                    ],
                    schema=_COMPARED,
                )


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far fingerprints follow an edit: each document against its edited text and its successor.

    Documents are taken by descending id; after the last comes the first.  The
    edited text has its last third replaced by the beginning of the next
    document.  A null text counts as empty, rows with equal ids follow each
    other by text, and rows without an id come last.

    Texts are shuffled once.  Ranges of ids start at ids that exist, so the
    first document of a range can also be sent to the end of the range before.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("key"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    count, top = rows.agg(F.count("*"), F.max("key")).first()
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // RANGE_ROWS)
    # About eight ids for each range, spread over all ids, give the limits of ranges of similar size.
    every = max(1, count // (8 * ranges))
    drawn = [r.key for r in rows.filter(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).select("key").distinct().orderBy(F.desc("key")).collect()]
    firsts = np.array(sorted({top, *drawn[8::8]} if count else {0}), np.int64)

    n = len(firsts)

    @F.arrow_udf("array<int>")
    def spots(keys: pa.Array) -> pa.Array:
        """Twice the range of each key; for the first of a range also that before it, plus one."""
        place = n - 1 - np.searchsorted(firsts, keys.to_numpy())
        opens = firsts[n - 1 - place] == keys.to_numpy()
        return pa.array([[2 * p, 2 * ((p - 1) % n) + 1] if o else [2 * p] for p, o in zip(place.tolist(), opens.tolist())], pa.list_(pa.int32()))

    placed = rows.withColumn("spot", F.explode(spots("key"))).withColumn("closes", F.col("spot") % 2)
    chained = placed.repartitionById(n, (F.col("spot") / 2).cast("int")).sortWithinPartitions("closes", F.desc("key"), "text")
    return chained.select("doc_id", "text", "closes").mapInArrow(_compare, _COMPARED_SQL)
