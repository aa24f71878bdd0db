"""Planted items against a search that compares every window of every document."""

import random

import pyarrow as pa

from tallyframe.llm.decontamination import decontaminate, find_items, weighted_shingles
from tallyframe.llm.shingles import hash_words


def hashed(words):
    found = hash_words(pa.array([" ".join(words)]))
    return found.hashes, found.ends - found.starts


def similarity(a, b):
    common = sum(w for h, w in a.items() if h in b)
    return common / (sum(a.values()) + sum(b.values()) - common)


def made_up(seed=6):
    rng = random.Random(seed)
    salad = lambda n: [rng.choice("the of and river stone light window carpet engine marble sand violet".split()) + str(rng.choice(["", rng.randint(0, 99)])) for _ in range(n)]
    items = [salad(rng.randint(8, 60)) for _ in range(20)]
    docs = []
    for k in range(80):
        passage = list(items[k % 20])
        if k % 4 == 1:
            passage[len(passage) // 2] = "edited"
        docs.append(salad(rng.randint(0, 80)) + (passage if k % 4 < 2 else passage[: len(passage) // 2] if k % 4 == 2 else []) + salad(rng.randint(0, 80)))
    return items, docs


def full_search(items, docs):
    """For each document and item in it, the similarity of the best passage and where that begins."""
    expected = {}
    known = [weighted_shingles(*hashed(item), 5) for item in items]
    for d, doc in enumerate(docs):
        hashes, sizes = hashed(doc)
        shingles = weighted_shingles(hashes, sizes, 5)
        for i, item in enumerate(items):
            if not known[i].keys() & shingles.keys():
                continue
            windows = (slice(a, a + len(item)) for a in range(max(1, len(doc) - len(item) + 1)))
            best = max((similarity(weighted_shingles(hashes[w], sizes[w], 5), known[i]), -w.start) for w in windows)
            if best[0] >= 0.75:
                expected[d, i] = best[0], -best[1]
    return expected


def test_finds_what_a_full_search_finds(spark):
    items, docs = made_up()
    expected = set(full_search(items, docs))
    doc_rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string").repartition(3)
    item_rows = spark.createDataFrame([(i, "\n".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_items(doc_rows, item_rows).collect()}
    assert got == expected
    kept = {r.doc_id for r in decontaminate(doc_rows, item_rows).collect()}
    assert kept == set(range(len(docs))) - {d for d, _ in got}


def test_finds_every_edited_passage(spark):
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefgh") * rng.randint(1, 9) + str(rng.randint(0, 300))
    items = [[word() for _ in range(rng.randint(8, 60))] for _ in range(150)]
    docs = []
    for item in items * 2:
        passage = list(item)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(passage))
            passage[at : at + rng.randint(0, 1)] = [word() for _ in range(rng.randint(0, 1))]
        docs.append([word() for _ in range(70)] + passage + [word() for _ in range(70)])
    expected = full_search(items, docs)
    assert len(expected) > 100
    doc_rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    item_rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id): (r.similarity, r.first_word) for r in find_items(doc_rows, item_rows).collect()} == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (None, "x", 3), (3, "a b c d e f g h", 4), (3, "a b c d e f g h", 4)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, "a b c d e f g h"), (7, "a b c d e f g h"), (8, None), (9, "")], "item_id long, text string")
    assert [tuple(r) for r in find_items(docs, items).collect()] == [(3, 7, 1.0, 0)] * 2
    kept = decontaminate(docs, items)
    assert kept.columns == docs.columns and kept.count() == 3
    assert decontaminate(docs, items.limit(0)).count() == 5 and decontaminate(docs.limit(0), items).count() == 0
