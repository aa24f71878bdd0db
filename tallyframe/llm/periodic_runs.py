"""Stretches of text that repeat themselves with a period, found in a grammar of the words.

A run is a stretch of words that equals itself some words further on, for at
least two periods and ``MIN_WORDS`` words, and that no neighbouring word
extends.  Each run is made of windows of half that many words that occur twice
in the text, so only stretches made of such windows are looked at.

Re-Pair compresses these stretches to a grammar: round by round, each pair of
neighbouring symbols that is more frequent than the pairs it overlaps with
becomes one symbol, until a stretch is a single one.  Every run crosses the
boundary between the two halves of exactly one smallest symbol around it.  The
runs across that boundary are computed once for each distinct symbol and
translated to all places where the grammar derives it.  Those that reach on
there are part of a longer run that a larger symbol has found, and merge into it.

Words and symbols are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.bpe import runs as text_slices
from tallyframe.llm.shingles import SPACE, SYMBOLS, combine, first_and_group, hash_words, mix, spread, text_bytes

MIN_WORDS = 12
#: Periods tried at once.
CELLS = 1 << 21


class Rules(NamedTuple):
    """Every place where two symbols became one: its symbol, and where its halves begin and end."""

    symbol: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


class Runs(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def repeated_words(windows: np.ndarray, doc: np.ndarray, size: int) -> np.ndarray:
    """Whether each word lies in a window of ``size`` words that occurs twice in its document."""
    inside = np.flatnonzero(doc[: len(windows)] == doc[size - 1 :]) if len(windows) else np.zeros(0, np.int64)
    _, which = first_and_group(mix(windows[inside] ^ mix(doc[inside].astype(np.uint64) + np.uint64(1))))
    twice = inside[np.bincount(which, minlength=1)[which] > 1]
    edges = np.bincount(twice, minlength=len(doc) + 1) - np.bincount(twice + size, minlength=len(doc) + 1)
    return np.cumsum(edges)[:-1] > 0


def pair_up(words: np.ndarray, stretch: np.ndarray) -> Rules:
    """The grammar of all stretches together, most frequent pairs first."""
    symbol, start, end = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    made = []
    while True:
        inner = np.flatnonzero(stretch[1:] == stretch[:-1])
        if not len(inner):
            break
        pairs = combine(symbol, 2)
        one, which = first_and_group(pairs[inner])
        order = np.lexsort((pairs[inner][one], np.bincount(which)))
        place = np.empty(len(one), np.int64)
        place[order] = np.arange(len(one))
        weight = np.full(len(symbol) + 1, -1)  # weight[i + 1]: of the pair that begins at i
        weight[inner + 1] = place[which]
        at = inner[(weight[inner + 1] >= weight[inner]) & (weight[inner + 1] >= weight[np.minimum(inner + 2, len(symbol))])]
        # In a row of equal symbols every second pair is taken.
        fresh = np.concatenate([[True], at[1:] != at[:-1] + 1])
        at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))) % 2 == 0]
        made.append((pairs[at], start[at], start[at + 1], end[at + 1]))
        symbol, end = symbol.copy(), end.copy()
        symbol[at], end[at] = pairs[at], end[at + 1]
        kept = np.ones(len(symbol), bool)
        kept[at + 1] = False
        symbol, start, end, stretch = symbol[kept], start[kept], end[kept], stretch[kept]
    return Rules(*(np.concatenate(column) for column in zip(*made))) if made else Rules(words[:0], start[:0], start[:0], start[:0])


class Windows:
    """Hashes of all windows of 1, 2, 4, ... words, to tell how far two places agree."""

    def __init__(self, words: np.ndarray, longest: int):
        self.levels = [words]
        while 1 << len(self.levels) < longest:
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(mix(last[:-step] * np.uint64(0x9E3779B97F4A7C15) + last[step:]))

    def agree(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``a`` on (or back from before it) equal those at ``b``, up to a limit."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            step, level = 1 << k, self.levels[k]
            on = np.flatnonzero(length + step <= limit)
            shift = -length[on] - step if back else length[on]
            length[on[level[a[on] + shift] == level[b[on] + shift]]] += step
        return length


def crossing_runs(words: np.ndarray, rules: Rules) -> Runs:
    """All runs of the stretches, found once for each distinct symbol."""
    long = rules.end - rules.start >= MIN_WORDS
    rules = Rules(*(column[long] for column in rules))
    if not len(rules.symbol):
        return Runs(*[np.zeros(0, np.int64)] * 3)
    one, which = first_and_group(rules.symbol)
    start, middle, end = rules.start[one], rules.middle[one], rules.end[one]
    windows = Windows(words, int((end - start).max()))
    pair = windows.levels[1]
    sums = np.cumsum((end - start) // 2)
    found = []
    i = 0
    while i < len(one):
        j = max(i + 1, int(np.searchsorted(sums, (sums[i - 1] if i else 0) + CELLS, "right")))
        tried = (end[i:j] - start[i:j]) // 2
        rule = np.repeat(np.arange(i, j), tried)
        period = spread(np.ones(j - i, np.int64), tried)
        for at in (middle[rule], middle[rule] - period):  # a whole period lies after the boundary, or before it
            first, last = start[rule], end[rule]
            fits = np.flatnonzero((at >= first) & (at + period <= last))
            a, b = at[fits], at[fits] + period[fits]
            # Two words at least agree on one side.
            ahead = (b + 2 <= last[fits]) & (pair[np.minimum(a, len(pair) - 1)] == pair[np.minimum(b, len(pair) - 1)])
            behind = (a - 2 >= first[fits]) & (pair[np.maximum(a - 2, 0)] == pair[np.maximum(b - 2, 0)])
            fits = fits[ahead | behind]
            a, q, r = at[fits], period[fits], rule[fits]
            right = windows.agree(a, a + q, end[r] - a - q)
            left = windows.agree(a, a + q, a - start[r], back=True)
            enough = left + right >= np.maximum(q, MIN_WORDS - q)
            found.append((r[enough], (a - left - start[r])[enough], (left + right + q)[enough], q[enough]))
        i = j
    rule, offset, length, period = (np.concatenate(column) for column in zip(*found))
    order = np.argsort(rule, kind="stable")
    counts = np.bincount(rule, minlength=len(one))
    # To every place that derives the symbol.
    every = order[spread((np.cumsum(counts) - counts)[which], counts[which])]
    begin = np.repeat(rules.start, counts[which]) + offset[every]
    return maximal(Runs(begin, begin + length[every], period[every]))


def maximal(runs: Runs) -> Runs:
    """Each run once: not the parts of it, and only with its smallest period."""
    order = np.lexsort((-runs.end, runs.start, runs.period))
    start, end, period = (column[order] for column in runs)
    reach = period * (end.max(initial=0) + 1) + end
    kept = np.ones(len(start), bool)
    kept[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    start, end, period = start[kept], end[kept], period[kept]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    kept = np.ones(len(start), bool)
    kept[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return Runs(start[kept], end[kept], period[kept])


def find_runs(texts: pa.Array) -> pa.Array:
    """For each text its runs by start and period, and the text without their repetitions."""
    words = hash_words(texts, SPACE, SYMBOLS)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    at = np.flatnonzero(repeated_words(combine(words.hashes, MIN_WORDS // 2), doc, MIN_WORDS // 2))
    breaks = (at[1:] != at[:-1] + 1) | (doc[at[1:]] != doc[at[:-1]])
    stretch = np.concatenate([[0], np.cumsum(breaks)])[: len(at)]
    found = crossing_runs(words.hashes[at], pair_up(words.hashes[at], stretch))
    start, length, period = at[found.start], found.end - found.start, found.period
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    listed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(start, words.bounds), pa.int32()),
        pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in (start - words.bounds[doc[start]], length, period)], ["start", "length", "period"]),
    )
    edges = np.bincount(start + period, minlength=len(doc) + 1) - np.bincount(start + length, minlength=len(doc) + 1)
    kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
    sizes = (words.ends - words.starts)[kept]
    data = text_bytes(texts)[0][spread(words.starts[kept], sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    strings = pa.Array.from_buffers(pa.string(), len(kept), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    by_text = pa.ListArray.from_arrays(pa.array(np.searchsorted(kept, words.bounds), pa.int32()), strings)
    return pa.StructArray.from_arrays([listed, pc.binary_join(by_text, " ")], ["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """``runs`` of a text column, numbered by words from 0, and the ``collapsed`` text.

    The collapsed text leaves out every word that a run holds after its first
    period, with one space between the others.  A null text counts as empty: it
    has no runs and collapses to an empty text.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [find_runs(part) for part in text_slices(texts)]
            yield pa.concat_arrays(parts) if parts else find_runs(texts)

    return find.asNondeterministic()(text)


def summarise_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document the number of its runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smaller period.
    Without a run its four columns are null.
    """
    found = docs.select(F.col(id_col), periodic_runs(F.col(text_col)).alias("found")).select(id_col, "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.select("*", longest.alias("longest")).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
