"""Phrases whose words keep company, mined with a sample and its negative border (Toivonen, 1996).

A phrase of two or three words can only be frequent if its shorter parts are.
A sample of the documents proposes which parts may be frequent.  One pass over
all documents then counts every phrase whose parts were proposed: the proposed
phrases and their negative border together.  Where the border holds a frequent
phrase that the sample had missed, a further pass counts the phrases that this
one admits, and so on until no pass finds anything new.

These passes count hashes and keep what is frequent as a bit table of fixed
size.  A clash of hashes in it only admits a phrase that need not have been
counted: a last pass counts the texts of the phrases in the table, so all counts
are exact, whatever the sample held.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.shingles import combine, first_and_group, hash_words, mix, slices, spread, text_bytes
from tallyframe.session import reliable_checkpoint

#: Share of the documents in the sample, and the count there that makes a proposal.
SAMPLE_SHARE = 0.1
SAMPLE_COUNT = 2
#: The bit table has 2 ** TABLE_BITS bits (16 MB).
TABLE_BITS = 27
#: Groups in which each language's phrases are ranked before its best ones meet.
RANK_GROUPS = 32

#: Bytes that end a piece of text, and those that end a word.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?\n\v\f\r"]] = True
WORD_ENDS = PIECE_ENDS.copy()
WORD_ENDS[[32, 9]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Exact for counts up to 10 ** 16.
SCORE = "1000000 * cast(a as decimal(19, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
COUNTS = "lang string, size int, phrase string, count long"


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(64 - TABLE_BITS)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


class Phrases:
    """The phrases of some texts; their hashes differ by language and have their number of words in the lowest two bits."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.words = hash_words(texts, WORD_ENDS)
        self.raw = LOWER[text_bytes(texts)[0]]
        doc = np.repeat(np.arange(len(texts)), np.diff(self.words.bounds))
        langs = langs.dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[doc]
        salts = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in self.langs.to_pylist()]
        single = mix(self.words.hashes ^ np.array(salts, np.uint64)[self.lang]) if len(doc) else self.words.hashes
        self.hashes = {size: (combine(single, size) if size > 1 else single) & ~np.uint64(3) | np.uint64(size) for size in (1, 2, 3)}
        piece = np.cumsum(PIECE_ENDS[self.raw])[self.words.starts]
        together = (piece[1:] == piece[:-1]) & (doc[1:] == doc[:-1])
        #: Where a phrase begins that no punctuation interrupts.
        self.fits = {1: np.ones(len(doc), bool), 2: together, 3: together[1:] & together[:-1]}

    def admitted(self, size: int, table: np.ndarray) -> np.ndarray:
        """Whether both parts of each phrase, without its last and without its first word, are in a table."""
        known = in_table(table, self.hashes[size - 1])
        return known[1:] & known[:-1]

    def text(self, first: np.ndarray, size: int) -> pa.Array:
        """The text of phrases by the number of their first word, one space between words."""
        columns = []
        for k in range(size):
            lengths = self.words.ends[first + k] - self.words.starts[first + k]
            data = self.raw[spread(self.words.starts[first + k], lengths)]
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            columns.append(pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(data)]))
        return pc.binary_join_element_wise(*columns, " ") if size > 1 else columns[0]


def distinct_counts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct hash, and how often it occurs."""
    one, which = first_and_group(hashes)
    return one, np.bincount(which, minlength=len(one))


def frequent_hashes(texts: DataFrame, sizes: tuple[int, ...], min_count: int, likely: np.ndarray | None = None, done: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bit tables of the frequent phrases: those shorter than three words, and all.

    Only phrases count whose parts are in ``likely`` but were not all in ``done``
    (without these tables, all phrases).  Two phrases with one hash may pass as a
    frequent one, but none is missed.  At most the bits of both tables reach the driver.
    """

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = Phrases(part.column("text"), part.column("lang"))
                for size in sizes:
                    fits = found.fits[size]
                    if size > 1 and likely is not None:
                        fits = fits & found.admitted(size, likely)
                    if size > 1 and done is not None:
                        fits = fits & ~found.admitted(size, done)
                    hashes = found.hashes[size][fits]
                    one, counts = distinct_counts(hashes)
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[one].view(np.int64)), pa.array(counts, pa.int64())], ["hash", "count"])

    counted = texts.mapInArrow(count, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count")).filter(F.col("count") >= min_count)
    slot = F.shiftrightunsigned("hash", 64 - TABLE_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - TABLE_BITS}) & 63 as int))")
    short = F.col("hash").bitwiseAND(F.lit(3)) < 3
    packed = counted.groupBy(F.shiftrightunsigned(slot, 6).alias("at")).agg(F.bit_or(F.when(short, bit).otherwise(0)).alias("short"), F.bit_or(bit).alias("all")).toArrow()
    tables = np.zeros((2, 1 << (TABLE_BITS - 6)), np.uint64)
    for table, name in zip(tables, ("short", "all")):
        table[packed["at"].to_numpy()] = packed[name].to_numpy().view(np.uint64)
    return tables[0], tables[1]


def frequent_phrases(texts: DataFrame, min_count: int, sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """Exact counts of all phrases of one to three words that occur ``min_count`` times in their language.

    The empty phrase (size 0) has the number of all words.
    """
    likely, _ = frequent_hashes(texts.sample(sample_share, seed=7), (1, 2), SAMPLE_COUNT)
    short, frequent = frequent_hashes(texts, (1, 2, 3), min_count, likely)
    while (short & ~likely).any():
        done, likely = likely, likely | short
        short, more = frequent_hashes(texts, (2, 3), min_count, likely, done)
        frequent |= more

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = Phrases(part.column("text"), part.column("lang"))
                totals = np.bincount(found.lang, minlength=len(found.langs))
                yield counts_of(found.langs, 0, pa.array([""] * len(totals), pa.string()), totals)
                for size, hashes in found.hashes.items():
                    at = np.flatnonzero(found.fits[size] & in_table(frequent, hashes))
                    one, counts = distinct_counts(hashes[at])
                    yield counts_of(found.langs.take(pa.array(found.lang[at[one]])), size, found.text(at[one], size), counts)

    counted = texts.mapInArrow(count, COUNTS).groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))
    return reliable_checkpoint(counted.filter((F.col("size") == 0) | (F.col("count") >= min_count)))


def counts_of(langs: pa.Array, size: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([langs, pa.array(np.full(len(langs), size), pa.int32()), phrases, pa.array(counts, pa.int64())], ["lang", "size", "phrase", "count"])


def collocations(docs: DataFrame, min_count: int = 10, covered_percent: int = 50, limit: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``limit`` best phrases of two or three words of each language.

    A phrase is cut in two where that scores lowest: its count squared, over the
    product of the counts of both parts (``l`` and ``r``), in millionths.  A
    phrase goes if a longer one that holds it has at least ``covered_percent`` of
    its count.  Words are compared in lower case (A-Z) and phrases never cross
    punctuation or line breaks.  A null language counts as ``und``; null and
    empty texts hold no words, and a language without phrases has no rows.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    found = frequent_phrases(texts, min_count)
    counts = found.select("lang", "phrase", "count")
    candidates = found.filter("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"))
    longer = candidates.filter("size = 3").selectExpr("lang", "explode(array(substring_index(phrase, ' ', 2), substring_index(phrase, ' ', -2))) phrase", "a longer")
    candidates = candidates.join(longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left")
    candidates = candidates.filter(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    cut = candidates.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.selectExpr("*", "substring_index(phrase, ' ', k) first", "substring_index(phrase, ' ', k - size) rest")
    cut = cut.join(counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"])
    cut = cut.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    lowest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    # Ranked in groups first, so that no task meets all phrases of a language.
    best = [F.desc("score"), F.desc("a"), "phrase"]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    grouped = lowest.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*best))).filter(F.col("rank") <= limit)
    ranked = grouped.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).filter(F.col("rank") <= limit)
    words = found.filter("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
