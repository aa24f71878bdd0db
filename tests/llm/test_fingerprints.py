"""Fingerprints against true Jaccard similarities and a plain rebuild of the edited texts."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from tallyframe.llm import fingerprints as fp
from tallyframe.llm.shingles import shingle_lists


def test_likeness_estimates_jaccard():
    rng = random.Random(3)
    make = fp.Fingerprinter()
    errors = []
    for _ in range(200):
        words = [str(rng.random()) for _ in range(rng.randint(30, 1500))]
        other = words[: rng.randint(5, len(words))] + [str(rng.random()) for _ in range(rng.randint(0, 300))]
        a, b = shingle_lists(pa.array([" ".join(words), " ".join(other)]))
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        errors.append(fp.likeness(make(a), make(b)) - true)
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 0.04


def test_compare_with_next_equals_plain_rebuild(spark, monkeypatch):
    monkeypatch.setattr(fp, "RANGE_ROWS", 7)
    rng = random.Random(4)
    rows = [(i * i, " ".join(rng.choice("aé日bcdef") * 2 for _ in range(rng.randint(0, 60)))) for i in range(1, 150)]
    rows += [(5, None), (6, ""), (7, "word"), (2**62, "a b c d e f g"), (2**62 + 1, "a b c d e f g")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in fp.compare_with_next(df).collect()}
    assert len(got) == len(rows)
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[2**62].fingerprint == got[2**62 + 1].fingerprint
    assert got[2**62 + 1].near_next == 1.0
    assert got[5].fingerprint == got[6].fingerprint == ""


def test_odd_rows(spark):
    rows = [(1, "a b", 1), (1, "a b", 1), (None, "c d", 2), (None, None, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, closes int")
    assert fp.compare_with_next(df).count() == 4
    assert fp.compare_with_next(df.limit(1)).collect()[0].near_next == 1.0
    assert fp.compare_with_next(df.limit(0)).count() == 0
    added = fp.fingerprints(df)
    assert added.columns == ["doc_id", "text", "closes", "fingerprint"] and added.count() == 4
