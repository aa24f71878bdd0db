"""Language identification by known words, backing off to character n-grams.

A word seen in training scores the logarithm of its relative frequency in each
language.  An unseen word is scored by its characters: at each position the
longest n-gram that training knows, from three characters down to one.  The
scores of all words of a text add up, and the best language wins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.shingles import first_and_group, hash_words, mix, slices
from tallyframe.llm.labelled import with_results
from tallyframe.session import reliable_checkpoint

#: Labelled documents that training reads of each language, spread over all of them.
TRAINING_DOCS = 3_000
#: Words and n-grams kept for each language and order, the most frequent first.
KNOWN_WORDS = 50_000
ORDERS = (3, 2, 1)
UNDETERMINED = "und"


class Model(NamedTuple):
    """``scores[i]`` holds the log frequency of ``keys[i]`` (ascending) in each language."""

    languages: list[str]
    keys: np.ndarray
    scores: np.ndarray
    unseen: np.ndarray


def _letters(texts: pa.Array) -> pa.Array:
    """Lower-cased words with single blanks between them; a word begins with a letter."""
    return pc.utf8_lower(pc.replace_substring_regex(texts.fill_null(""), r"^\pM+|[^\pL\pM]+\pM*", " "))


def _grams(words: list[str], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` characters of ``<word>``, the word of each and where it begins."""
    text = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    owner = np.repeat(np.arange(len(words)), sizes)
    last = len(text) - n + 1
    if last <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = np.full(last, n, np.uint64)
    for k in range(n):
        keys = keys << np.uint64(21) | text[k : k + last]
    inside = np.flatnonzero(owner[:last] == owner[n - 1 :])
    return mix(keys[inside]), owner[inside], inside


class _Words(NamedTuple):
    keys: np.ndarray  # of distinct words
    texts: list[str]
    which: np.ndarray  # the distinct word of every word
    doc: np.ndarray


def _words(texts: pa.Array) -> _Words:
    plain = _letters(texts)
    found = hash_words(plain)
    one, which = first_and_group(found.hashes) if len(found.hashes) else (np.zeros(0, np.int64),) * 2
    raw = b"".join(plain.cast(pa.binary()).to_pylist())
    spellings = [raw[a:b].decode() for a, b in zip(found.starts[one].tolist(), found.ends[one].tolist())]
    return _Words(found.hashes[one], spellings, which, np.repeat(np.arange(len(texts)), np.diff(found.bounds)))


def _count(batches):
    """Occurrences of words (order 0) and of character n-grams per language."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = _words(part.column("text"))
            names = part.column("lang").to_pylist()
            known = sorted(set(names))
            lang = np.array([known.index(n) for n in names])[words.doc] if len(words.doc) else words.doc
            counts = np.zeros((len(known), len(words.keys)), np.int64)
            np.add.at(counts, (lang, words.which), 1)
            tables = [(0, words.keys, np.arange(len(words.keys)))]
            tables += [(n, *_grams(words.texts, n)[:2]) for n in ORDERS]
            for order, keys, owner in tables:
                distinct, group = np.unique(keys, return_inverse=True)
                for k, name in enumerate(known):
                    total = np.bincount(group, counts[k, owner], len(distinct)).astype(np.int64)
                    used = np.flatnonzero(total)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(used), pa.string()), pa.array(np.full(len(used), order), pa.int32()), pa.array(distinct[used].view(np.int64)), pa.array(total[used])],
                        ["lang", "n", "key", "times"],
                    )


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", known_words: int | None = KNOWN_WORDS) -> Model:
    """Learn from documents with a language; of a frequent language, ``TRAINING_DOCS`` or so.

    The model keeps the ``known_words`` most frequent words and n-grams of each
    language and order, or all with None.  A word left out is scored by its n-grams.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("draw")).filter("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros(0, np.uint64), np.zeros((0, 0)), np.zeros(0))
    share = F.create_map(*(F.lit(x) for name, size in sizes.items() for x in (name, max(1, size // TRAINING_DOCS))))
    counts = reliable_checkpoint(
        labelled.filter(F.pmod("draw", share[F.col("lang")]) == 0)
        .select("text", "lang")
        .mapInArrow(_count, "lang string, n int, key long, times long")
        .groupBy("lang", "n", "key")
        .agg(F.sum("times").alias("times"))
    )
    totals = {(r.lang, r.n): r.total for r in counts.groupBy("lang", "n").agg(F.sum("times").alias("total")).collect()}
    languages = sorted(sizes)
    place = F.row_number().over(Window.partitionBy("lang", "n").orderBy(F.desc("times"), "key"))
    chosen = counts.withColumn("place", place).filter(F.col("place") <= known_words) if known_words else counts
    top = chosen.select("lang", "n", "key", "times").toPandas()
    kept = [(*group, rows) for group, rows in top.groupby(["lang", "n"])]
    every = np.unique(top["key"].to_numpy().view(np.uint64))
    scores = np.full((len(every), len(languages)), -np.inf, np.float32)
    unseen = np.array([-np.log(1 + totals.get((name, 0), 0)) for name in languages])
    order_of = np.zeros(len(every), np.int64)
    for name, n, table in kept:
        at = np.searchsorted(every, table["key"].to_numpy().view(np.uint64))
        order_of[at] = n
        scores[at, languages.index(name)] = np.log(table["times"].to_numpy() / max(1, totals.get((name, n), 1)))
    floor = np.array([[-np.log(2 + totals.get((name, n), 0)) for name in languages] for n in range(max(ORDERS) + 1)])
    return Model(languages, every, np.where(np.isfinite(scores), scores, floor[order_of]).astype(np.float32), unseen)


def score_texts(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The language of each text and its probability among the learned ones."""
    words = _words(texts)
    count = len(texts)
    if not model.languages or not len(words.keys):
        return [UNDETERMINED] * count, np.zeros(count)

    def look_up(keys):
        at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
        return at, model.keys[at] == keys

    at, known = look_up(words.keys)
    table = np.where(known[:, None], model.scores[at], 0.0)
    rest = np.flatnonzero(~known)
    if len(rest):
        spellings = [words.texts[i] for i in rest.tolist()]
        # An n-gram counts where no longer one that begins there is known.
        sums, places = np.zeros((len(rest), len(model.languages))), np.zeros(len(rest))
        open_at = np.ones(sum(len(w) + 2 for w in spellings), bool)
        for n in ORDERS:
            keys, owner, first = _grams(spellings, n)
            at, hit = look_up(keys)
            hit &= open_at[first]
            open_at[first[hit]] = False
            for k in range(len(model.languages)):
                sums[:, k] += np.bincount(owner[hit], model.scores[at[hit], k], len(rest))
            places += np.bincount(owner[hit], minlength=len(rest))
        table[rest] = np.where(places[:, None] > 0, sums / np.maximum(places, 1)[:, None], model.unseen)
    total = np.stack([np.bincount(words.doc, table[words.which, k], count) for k in range(len(model.languages))], axis=1)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    best = total.argmax(axis=1)
    found = np.bincount(words.doc, minlength=count) > 0
    chance = (odds / odds.sum(axis=1, keepdims=True))[np.arange(count), best]
    return [model.languages[b] if f else UNDETERMINED for b, f in zip(best.tolist(), found.tolist())], np.where(found, chance, 0.0)


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``lang_pred`` and ``score`` (0 to 1).

    A null text, or one without a letter, is ``und`` with score 0.  Columns of
    these two names that ``docs`` has are replaced.
    """
    return with_results(docs, text_col, lambda: lambda texts: score_texts(model, texts), "lang_pred string, score double")
