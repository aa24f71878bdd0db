"""Quality and toxicity on made-up texts: held-out accuracy, exact chain marginals, swapped groups."""

import itertools
import random

import numpy as np
import pyarrow as pa

from tallyframe.llm import quality, toxicity


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 1, 5, 7])
    good, moves = rng.normal(size=7), rng.normal(size=(2, 2))
    found, pairs = quality.forward_backward(good, moves, bounds)
    expected, expected_pairs = np.zeros(7), np.zeros((2, 2))
    for a, b in zip(bounds, bounds[1:]):
        total = 0.0
        mass, moved = np.zeros(b - a), np.zeros((2, 2))
        for states in itertools.product((0, 1), repeat=int(b - a)):
            p = np.exp(sum(good[a + k] for k, s in enumerate(states) if s) + sum(moves[x, y] for x, y in zip(states, states[1:])))
            total += p
            mass += p * np.array(states)
            for x, y in zip(states, states[1:]):
                moved[x, y] += p
        expected[a:b] = mass / total
        expected_pairs += moved / total
    assert np.allclose(found, expected) and np.allclose(pairs, expected_pairs)


def test_lines_belong_to_their_texts():
    texts = ["a\nbb", "", "\n", None, "x\n", "\n\ny z"]
    lines = quality.lines_of(pa.array(texts))
    assert np.diff(lines.bounds).tolist() == [len((t or "").split("\n")) for t in texts]
    assert lines.sizes.tolist() == [2, 2, 0, 1, 0, 0, 2, 0, 1, 1, 3]


def made_up_quality(spark, seed=8):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 9)))
    rows, labels = [], []
    for i in range(400):
        bad = rng.random() < 0.4
        line = lambda: " ".join(word() + (rng.choice(["%%", " |", "$$"]) if bad else "") for _ in range(rng.randint(3, 20))) + "."
        rows.append((i, "\n".join(line() for _ in range(rng.randint(1, 12)))))
        labels.append((i, int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_quality_on_held_out_texts(spark):
    docs, labels = made_up_quality(spark)
    model = quality.train(docs, labels.filter("doc_id % 5 != 0"))
    held = quality.score_quality(docs.filter("doc_id % 5 = 0"), model).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.5) == r.quality for r in held) >= 0.97 * len(held)
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "word " * 3000, None)], "doc_id long, text string, score int")
    out = quality.score_quality(odd, model)
    assert out.columns == ["doc_id", "score"] and all(0 <= r.score <= 1 for r in out.collect())
    assert quality.score_quality(odd.limit(0), model).count() == 0
    assert {r.score for r in quality.score_quality(odd, quality.train(docs, labels.limit(0))).collect()} == {0.5}


def test_naming_a_group_is_not_toxic(spark):
    """Made-up data in which toxic texts name one group far more often than clean ones do."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(6))
    rows, labels = [], []
    for i in range(800):
        bad = rng.random() < 0.5
        words = [word() for _ in range(20)]
        if rng.random() < (0.8 if bad else 0.1):
            words.append("muslims")
        if bad:
            words.append(rng.choice(["vile", "rotten", "rottenest", "scummy"]))
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, known.filter("doc_id % 5 != 0"))
    held = toxicity.score_toxicity(docs.filter("doc_id % 5 = 0"), model).join(known, "doc_id").collect()
    assert sum((r.score >= 0.5) == r.toxic for r in held) >= 0.97 * len(held)
    neutral, swapped = toxicity.score_texts(model, pa.array(["many muslims live here", "many christians live here"]))
    assert neutral < 0.5 and abs(neutral - swapped) < 0.1
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "VILE!")], "doc_id long, text string")
    assert {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(odd, model).collect()} == {1: False, 2: False, None: True}
    assert toxicity.score_toxicity(odd.limit(0), model).count() == 0
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(odd, toxicity.train(docs, known.filter("toxic = 0"))).collect())
