"""Quality classifier: a linear-chain conditional random field over the lines of a document.

Every line is good or bad.  What a line looks like, and what the lines before
and after it look like, speaks for either state, and so does the state of its
neighbours.  Forward-backward gives each line's probability of being good; the
document's score is their mean, weighted by line length.

Training takes documents with one label each, which all their lines share.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyframe.llm.labelled import labelled_sample, minimise, with_results
from tallyframe.llm.shingles import hash_words, slices, text_bytes

#: Training documents of each label.
TRAINING_DOCS = 2_000
_KINDS = {
    "letter": [*range(65, 91), *range(97, 123), *range(128, 256)],
    "upper": range(65, 91),
    "digit": range(48, 58),
    "blank": [9, 32],
    "stop": [ord(c) for c in ".,;:!?'\"-()"],
    "symbol": [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"],
}
_TABLE = np.zeros((len(_KINDS), 256), bool)
for _k, _codes in enumerate(_KINDS.values()):
    _TABLE[_k, list(_codes)] = True


class Lines(NamedTuple):
    looks: np.ndarray  # a row of numbers for each line
    sizes: np.ndarray  # bytes of each line
    bounds: np.ndarray  # the lines of text i are bounds[i] to bounds[i + 1]


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # for a good line, against a bad one
    moves: np.ndarray  # score of each state after each state


def lines_of(texts: pa.Array) -> Lines:
    """The lines of each text; an empty or null text has one empty line."""
    raw, bounds = text_bytes(texts)
    breaks = np.flatnonzero(raw == 10) + 1
    starts = np.sort(np.concatenate([bounds[:-1], breaks]))
    owner = np.sort(np.concatenate([np.arange(len(texts)), np.searchsorted(bounds, breaks - 1, "right") - 1]))
    line_bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    ends = np.append(starts[1:], len(raw))
    sizes = ends - starts
    words = hash_words(texts)
    word_line = np.searchsorted(starts, words.starts, "right") - 1
    count = np.bincount(word_line, minlength=len(starts))
    again = np.zeros(len(word_line), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (word_line[1:] == word_line[:-1])
    short = (words.ends - words.starts) <= 3
    total = np.maximum(sizes, 1)
    columns = [np.log1p(sizes), np.log1p(count), sizes / np.maximum(count, 1) / 10]
    for kind in _TABLE:
        sums = np.concatenate([[0], np.cumsum(kind[raw], dtype=np.int64)])
        columns.append((sums[ends] - sums[starts]) / total)
    columns.append(np.bincount(word_line, again, len(starts)) / np.maximum(count, 1))
    columns.append(np.bincount(word_line, short, len(starts)) / np.maximum(count, 1))
    return Lines(np.stack(columns, axis=1), sizes, line_bounds)


def with_neighbours(looks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's numbers, then those of the line before and of the line after (0 at the ends), then 1."""
    before, after = np.zeros_like(looks), np.zeros_like(looks)
    before[1:], after[:-1] = looks[:-1], looks[1:]
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    return np.hstack([looks, before, after, np.ones((len(looks), 1))])


def forward_backward(good: np.ndarray, moves: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being good, and how often each state is expected after each.

    All chains advance together, longest first, so a step handles only those
    that are long enough.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    heads, sizes = bounds[:-1][order], sizes[order]
    top = np.maximum(good, 0)
    own = np.stack([np.exp(-top), np.exp(good - top)], axis=1)
    step = np.exp(moves - moves.max())
    ahead, behind = own.copy(), np.ones_like(own)
    ahead[heads] /= ahead[heads].sum(axis=1, keepdims=True)
    active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
    for t in range(1, len(active)):
        at = heads[: active[t]] + t
        now = (ahead[at - 1] @ step) * own[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = heads[: active[t]] + t
        now = (behind[at] * own[at]) @ step.T
        behind[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = ahead * behind
    later = np.ones(len(good), bool)
    later[heads] = False
    at = np.flatnonzero(later)
    pair = ahead[at - 1][:, :, None] * step * (own[at] * behind[at])[:, None, :]
    pair /= pair.sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(axis=1), pair.sum(axis=0)


def fit(looks: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> Model:
    """Maximise the likelihood of the labels; both labels weigh the same."""
    mean, scale = looks.mean(axis=0), looks.std(axis=0) + 1e-6
    x = with_neighbours((looks - mean) / scale, bounds)
    lengths = np.diff(bounds)
    truth = np.repeat(labels, lengths).astype(float)
    seen = np.diag([((lengths - 1) * (labels == k)).sum() for k in (0, 1)]).astype(float)

    def gradient(at):
        weights, moves = at[:-4], at[-4:].reshape(2, 2)
        good, pairs = forward_backward(x @ weights, moves, bounds)
        return np.append(x.T @ (good - truth) / len(x) + 1e-4 * weights, (pairs - seen).ravel() / len(x) + 1e-2 * at[-4:])

    at = minimise(gradient, np.zeros(x.shape[1] + 4), 300, 0.05)
    return Model(mean, scale, at[:-4], at[-4:].reshape(2, 2))


def _measure(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            lines = lines_of(part.column("text"))
            rows = [lines.looks[a:b].astype(np.float32).tobytes() for a, b in zip(lines.bounds, lines.bounds[1:])]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(rows, pa.binary())], ["label", "lines"])


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> Model:
    """Learn from about ``TRAINING_DOCS`` documents of each label."""
    rows = labelled_sample(docs, labels, label_col, TRAINING_DOCS).mapInArrow(_measure, "label int, lines binary").toArrow()
    width = lines_of(pa.array([""])).looks.shape[1]
    looks = [np.frombuffer(b, np.float32).reshape(-1, width) for b in rows["lines"].to_pylist()]
    if not looks:
        return Model(np.zeros(width), np.ones(width), np.zeros(3 * width + 1), np.zeros((2, 2)))
    return fit(np.concatenate(looks).astype(float), np.cumsum([0, *map(len, looks)]), rows["label"].to_numpy())


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """Length-weighted mean, over its lines, of the probability of being good."""
    lines = lines_of(texts)
    if not len(texts):
        return np.zeros(0)
    good, _ = forward_backward(with_neighbours((lines.looks - model.mean) / model.scale, lines.bounds) @ model.weights, model.moves, lines.bounds)
    weight = lines.sizes + 1.0
    return np.add.reduceat(good * weight, lines.bounds[:-1]) / np.add.reduceat(weight, lines.bounds[:-1])


def score_quality(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score", keep_text: bool = False) -> DataFrame:
    """``docs``, without the text unless it is kept, with a score from 0 to 1; a null text scores like an empty one."""
    return with_results(docs, text_col, lambda: lambda texts: (score_texts(model, texts),), f"{score_col} double", keep_text)
