"""The join against a brute-force comparison of every pair of small made-up texts."""

import random
import re

import pyarrow as pa
import pytest

from tallyframe.llm import jaccard_join
from tallyframe.llm.jaccard_join import jaccard_components


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets}


def made_up_texts(seed=5):
    """Random word salad with copies, edited copies, chains of edits, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["w%d" % i for i in range(400)] + ["É", "ß", "日本"]
    salad = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage = salad(40)
    texts = []
    for _ in range(40):
        base = salad(rng.randint(1, 120))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                base = copy
            texts.append((" " if rng.random() < 0.5 else "\n").join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
        if rng.random() < 0.5:
            texts.append(" ".join(salad(20) + passage + salad(rng.randint(0, 15))))
    texts += [None, "", "  \n", "one", "One", "a b c", "a b c", "a b d", "x " * 500, "x " * 700]
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("tree_block", [jaccard_join.TREE_BLOCK, 400])
def test_components_equal_brute_force(spark, monkeypatch, tree_block):
    monkeypatch.setattr(jaccard_join, "TREE_BLOCK", tree_block)
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(df).collect()}
    assert got == brute_force(rows)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, "a b c d e f", 9, "x"), (1, "a b c d e f", 9, "x"), (2, "A b c d e f", 8, None), (None, "a b c d e f", 7, "y"), (3, None, 1, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int, digest string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in jaccard_components(df).collect())
    assert got == [(0, 2, None), (1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]
    assert jaccard_components(df.limit(0)).count() == 0


def test_what_is_sent_does_not_grow_with_the_number_of_buckets(monkeypatch):
    monkeypatch.setattr(jaccard_join.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    ids, texts = zip(*made_up_texts())
    batch = pa.RecordBatch.from_pydict({"doc_id": ids, "text": texts})
    sent = lambda buckets: [v for b in jaccard_join._send(5, buckets)([batch]) for r in b.to_pylist() for v in r.values() if isinstance(v, bytes)]
    assert sum(map(len, sent(5000))) == sum(map(len, sent(5)))
