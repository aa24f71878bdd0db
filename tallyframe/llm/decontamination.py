"""Benchmark decontamination: finds benchmark items inside documents.

An item is in a document if some run of as many words (fewer where the document
begins or ends) is similar enough: the Jaccard similarity of the sets of
five-word shingles, each weighted by the length of its words, must reach the
threshold.

1. A passage that reaches the threshold ``t`` has all of an item's shingles but
   ``1 - t`` of their weight.  So of any shingles that weigh more than that
   together, it has at least one.  These anchors are looked up in the documents,
   and no passage is missed.
2. Every run of words around an anchor is compared exactly with the whole item.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.shingles import SHINGLE_WORDS, combine, hash_words, slices, spread

#: Items searched in one pass over the documents; more items take more passes.
ITEM_BLOCK = 20_000
#: Leading bits of a hash that tell most shingles from all anchors.
FILTER_BITS = 20


class ItemIndex:
    """Benchmark items by their anchors."""

    def __init__(self, texts: list[str | None], n: int, threshold: float):
        words = hash_words(pa.array(texts, pa.string()))
        sizes = (words.ends - words.starts).astype(np.int64)
        self.lengths, self.shingles = np.diff(words.bounds).tolist(), []
        anchors: dict[int, list[tuple[int, int]]] = {}
        for k, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            shingles = weighted_shingles(words.hashes[a:b], sizes[a:b], n)
            self.shingles.append(shingles)
            spare = (1 - threshold) * sum(shingles.values()) + 1e-6  # more than rounding can take away
            for h in sorted(shingles, key=shingles.get, reverse=True):
                anchors.setdefault(min(n, b - a), []).append((h, k))
                spare -= shingles[h]
                if spare < 0:
                    break
        #: By the number of words in a shingle, which is less than ``n`` for shorter items.
        self.anchors = {}
        for width, found in anchors.items():
            found.sort()
            hashes = np.array([h for h, _ in found], np.uint64)
            known = np.zeros(1 << FILTER_BITS, bool)
            known[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.anchors[width] = hashes, np.array([k for _, k in found]), known

    def search(self, runs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of anchors among the shingles ``runs``, and the items they belong to."""
        hashes, items, known = self.anchors[width]
        at = np.flatnonzero(known[runs >> np.uint64(64 - FILTER_BITS)])
        first = np.searchsorted(hashes, runs[at])
        counts = np.searchsorted(hashes, runs[at], "right") - first
        return np.repeat(at, counts), items[spread(first, counts)]


def weighted_shingles(words: np.ndarray, sizes: np.ndarray, n: int) -> dict[int, int]:
    """Hashes of the shingles with the number of bytes in their words; few words make one shingle."""
    n = min(n, len(words))
    if not n:
        return {}
    sums = np.concatenate([[0], np.cumsum(sizes)])
    return dict(zip(combine(words, n).tolist(), (sums[n:] - sums[:-n]).tolist()))


def most_alike(runs: np.ndarray, weights: np.ndarray, item: dict[int, int], span: int, starts: range, low: int, high: int) -> tuple[float, int]:
    """Similarity and position of the first of the best passages that begin at ``starts``.

    A passage has ``span`` shingles, less those outside ``low`` to ``high``, where
    the document begins and ends; at least one is left.
    """
    offset, total = max(starts[0], low), sum(item.values())
    hashes, sizes = (x[offset : min(starts[-1] + span, high)].tolist() for x in (runs, weights))
    inside: dict[int, int] = {}
    own = common = a = b = 0
    best = 0.0, 0
    for start in starts:
        while b < min(start + span, high) - offset:
            h = hashes[b]
            inside[h] = inside.get(h, 0) + 1
            if inside[h] == 1:
                own += sizes[b]
                common += item.get(h, 0)
            b += 1
        while a < start - offset:
            h = hashes[a]
            inside[h] -= 1
            if not inside[h]:
                own -= sizes[a]
                common -= item.get(h, 0)
            a += 1
        like = common / (total + own - common)
        if like > best[0]:
            best = like, offset + a
            if like == 1:
                break
    return best


def find_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """One row per document and item found in it: ``doc_id``, ``item_id``, ``similarity``, ``first_word``.

    Null and empty texts contain nothing, and empty items are in no document.
    Repeated documents are reported once for each row, repeated items once.
    """
    named = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    passes = max(1, -(-named.count() // ITEM_BLOCK))
    out = None
    for k in range(passes):
        part = named.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).distinct().collect()
        found = texts.mapInArrow(_scan([r.item_id for r in part], [r.text for r in part], threshold, shingle_words), _FOUND_SQL)
        out = found if out is None else out.unionByName(found)
    return out


_FOUND_SQL = "doc_id long, item_id long, similarity double, first_word long"


def _scan(ids, item_texts, threshold, n):
    def run(batches):
        index = ItemIndex(item_texts, n, threshold)
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part.column("text"))
                sizes = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
                doc_ids = part.column("doc_id").to_pylist()
                found = []
                for width in index.anchors:
                    runs = combine(words.hashes, width)
                    weights = sizes[width:] - sizes[:-width]
                    at, item = index.search(runs, width)
                    doc = np.searchsorted(words.bounds, at, "right") - 1
                    whole = at + width <= words.bounds[doc + 1]  # not over the end of a document
                    places: dict[tuple[int, int], list[int]] = {}
                    for d, k, p in zip(doc[whole].tolist(), item[whole].tolist(), at[whole].tolist()):
                        places.setdefault((d, k), []).append(p)
                    for (d, k), anchors in places.items():
                        low, high = int(words.bounds[d]), int(words.bounds[d + 1]) - width + 1
                        span = index.lengths[k] - width + 1
                        tried = (most_alike(runs, weights, index.shingles[k], span, starts, low, high) for starts in starts_around(anchors, span))
                        like, begin = max(tried, key=lambda x: x[0])
                        if like and like >= threshold:
                            found.append((doc_ids[d], ids[k], like, begin - low))
                if found:
                    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], ["doc_id", "item_id", "similarity", "first_word"])

    return run


def starts_around(anchors: list[int], span: int):
    """Where passages of ``span`` shingles that hold one of the ascending ``anchors`` can begin, each place once."""
    first = last = None
    for p in anchors:
        if last is not None and p - span > last:
            yield range(first, last + 1)
            first = None
        first, last = p - span + 1 if first is None else first, p
    yield range(first, last + 1)


def decontaminate(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no item; documents without an id are kept."""
    found = find_items(docs, items, id_col=id_col, **options).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)
