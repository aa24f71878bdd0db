"""Toxicity classifier whose scores do not hang on which group a text mentions.

A logistic model over the words of a text and their beginnings, which also
catch inflected and compound forms.  For every training text that names a
group, the same text with the group swapped for another is scored as well, and
training penalises the squared change of the score (counterfactual logit
pairing: Garg et al., "Counterfactual Fairness in Text Classification through
Robustness", 2019).  A group that happens to be named in toxic texts thus gains
no weight of its own.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.labelled import labelled_sample, minimise, with_results
from tallyframe.llm.shingles import FOLDED, NO_LETTER, distinct, hash_spans, hash_words, mix, slices, text_bytes
from tallyframe.session import reliable_checkpoint

#: Training texts of each label, features kept for how well they tell the labels apart, and texts that a feature must occur in.
TRAINING_DOCS = 4_000
FEATURES = 5_000
LEAST_TEXTS = 3
#: Lengths in bytes of word beginnings used as features.
BEGINNINGS = (4, 5, 6)
#: Weight of a changed score after a swap.
SWAP_PENALTY = 1.0
#: Terms that are swapped for the next one of their row.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)


class Model(NamedTuple):
    keys: np.ndarray  # ascending feature hashes
    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text of each."""
    raw, _ = text_bytes(texts)
    words = hash_words(texts, NO_LETTER)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    keys, docs = [words.hashes], [doc]
    for size in BEGINNINGS:
        long = words.ends - words.starts >= size
        starts = words.starts[long]
        keys.append(mix(hash_spans(raw, starts, starts + size, FOLDED) + np.uint64(size)))
        docs.append(doc[long])
    return np.concatenate(keys), np.concatenate(docs)


def swapper(groups=IDENTITY_TERMS):
    """A function that replaces every identity term of a text by the next one of its row."""
    following = {term: row[(k + 1) % len(row)] for row in groups for k, term in enumerate(row)}
    found = re.compile(r"\b(" + "|".join(sorted(map(re.escape, following), key=len, reverse=True)) + r")\b", re.IGNORECASE)
    return lambda text: found.sub(lambda m: following[m[0].lower()], text)


def _examples(groups):
    def run(batches):
        swap = swapper(groups)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                swapped = [swap(t) for t in texts]
                rows = []
                for group in (texts, swapped):
                    keys, doc = features(pa.array(group, pa.large_string()))
                    order = np.argsort(doc, kind="stable")
                    cuts = np.searchsorted(doc[order], np.arange(len(texts) + 1))
                    rows.append([distinct(keys[order[a:b]]).view(np.int64) for a, b in zip(cuts, cuts[1:])])
                changed = [s if a != b else None for s, a, b in zip(rows[1], texts, swapped)]
                kind = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(rows[0], kind), pa.array(changed, kind)], ["label", "seen", "swapped"])

    return run


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", groups=IDENTITY_TERMS, most_features: int = FEATURES, least_texts: int = LEAST_TEXTS) -> Model:
    """Learn from about ``TRAINING_DOCS`` documents of each label.

    The model keeps the ``most_features`` features that tell the labels apart
    best, of those seen in ``least_texts`` of its texts.
    """
    sample = labelled_sample(docs, labels, label_col, TRAINING_DOCS)
    examples = reliable_checkpoint(sample.mapInArrow(_examples(groups), "label int, seen array<long>, swapped array<long>"))
    sizes = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Model(np.zeros(0, np.uint64), np.zeros(0), 4.0 if toxic else -4.0)
    rate = (F.col("n1") + F.col("n0")) / (toxic + clean)
    apart = F.abs(F.col("n1") / toxic - F.col("n0") / clean) / F.sqrt(rate * (1 - rate) * (1 / toxic + 1 / clean) + 1e-9)
    chosen = (
        examples.select("label", F.explode("seen").alias("key"))
        .groupBy("key")
        .agg(F.sum("label").alias("n1"), F.sum(1 - F.col("label")).alias("n0"))
        .filter(F.col("n1") + F.col("n0") >= least_texts)
        .orderBy(apart.desc(), "key")
        .limit(most_features)
        .select("key")
        .toArrow()["key"]
    )
    terms, _ = features(pa.array([" ".join(row) for row in groups]))
    keys = np.union1d(chosen.to_numpy().view(np.uint64), terms)
    wanted = keys.view(np.int64)

    def reduce(batches):
        for batch in batches:
            out = [batch.column("label")]
            for name in ("seen", "swapped"):
                out.append(pa.array([None if v is None else np.flatnonzero(np.isin(wanted, v)) for v in batch.column(name).to_pylist()], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(out, ["label", "seen", "swapped"])

    rows = examples.mapInArrow(reduce, "label int, seen array<long>, swapped array<long>").toArrow().to_pylist()
    return fit(keys, rows)


def fit(keys: np.ndarray, rows: list[dict]) -> Model:
    """Weights that minimise log loss, the change of scores under swaps, and their own size."""

    def matrix(lists):
        return np.repeat(np.arange(len(lists)), [len(v) for v in lists]), np.concatenate([np.asarray(v, np.int64) for v in lists] or [np.zeros(0, np.int64)])

    label = np.array([r["label"] for r in rows], float)
    row, col = matrix([r["seen"] for r in rows])
    pairs = [r for r in rows if r["swapped"] is not None]
    row_a, col_a = matrix([r["seen"] for r in pairs])
    row_b, col_b = matrix([r["swapped"] for r in pairs])
    share = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))

    def gradient(w):
        logit = np.bincount(row, w[col], len(rows)) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label) * share
        out = np.append(np.bincount(col, error[row], len(keys)), error.sum()) + 1e-4 * np.append(w[:-1], 0)
        if pairs:
            change = np.bincount(row_a, w[col_a], len(pairs)) - np.bincount(row_b, w[col_b], len(pairs))
            change *= 2 * SWAP_PENALTY / len(pairs)
            out[:-1] += np.bincount(col_a, change[row_a], len(keys)) - np.bincount(col_b, change[row_b], len(keys))
        return out

    w = minimise(gradient, np.zeros(len(keys) + 1), 400, 0.05)
    return Model(keys, w[:-1], float(w[-1]))


def score_texts(model: Model, texts: pa.Array, hints: np.ndarray | None = None) -> np.ndarray:
    """Probability that each text is toxic; every feature counts once in a text."""
    keys, doc = features(texts)
    if len(keys) and len(model.keys):
        hints = first_bits(model) if hints is None else hints
        maybe = np.flatnonzero(hints[(keys >> np.uint64(44)).astype(np.int64)])
        keys, doc = keys[maybe], doc[maybe]
        at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
        hit = model.keys[at] == keys
        once = np.unique(doc[hit] * len(model.keys) + at[hit])
        total = np.bincount(once // len(model.keys), model.weights[once % len(model.keys)], len(texts))
    else:
        total = np.zeros(len(texts))
    return 1 / (1 + np.exp(-np.clip(total + model.bias, -30, 30)))


def first_bits(model: Model) -> np.ndarray:
    """Which values of a hash's first 20 bits any feature of the model has."""
    table = np.zeros(1 << 20, bool)
    table[(model.keys >> np.uint64(44)).astype(np.int64)] = True
    return table


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score", keep_text: bool = False) -> DataFrame:
    """``docs``, without the text unless it is kept, with a score from 0 to 1; null and empty texts get the score of no words."""

    def start():
        hints = first_bits(model)
        return lambda texts: (score_texts(model, texts, hints),)

    return with_results(docs, text_col, start, f"{score_col} double", keep_text)
