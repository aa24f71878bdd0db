"""Runs and collapsed texts against a plain search by definition."""

import random
import re

import pyarrow as pa

from tallyframe.llm.periodic_runs import find_runs, summarise_runs


def plain(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    found, taken = {}, set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(12, 2 * period) and (start, length) not in found:
                    found[start, length] = period
                    taken.update(range(start + period, start + length))
                start = i + 1
    runs = sorted((start, period, length) for (start, length), period in found.items())
    return [{"start": s, "length": n, "period": p} for s, p, n in runs], " ".join(w for i, w in enumerate(words) if i not in taken)


def check(texts):
    for text, got in zip(texts, find_runs(pa.array(texts, pa.string())).to_pylist()):
        runs, collapsed = plain(text)
        assert (got["runs"], got["collapsed"]) == (runs, collapsed), repr((text or "")[:200])


def fibonacci(n):
    a, b = "a", "a b"
    for _ in range(n):
        a, b = b, f"{b} {a}"
    return b


def test_chosen_texts():
    thue_morse = " ".join("xy"[bin(i).count("1") % 2] for i in range(600))
    check([None, "", " \t\n", "a", "a " * 11, "a " * 12, "a " * 1000, "A a " * 6, "a\x1cb c\xa0d " * 6, "x " + "a b c d e f " * 2 + "a", fibonacci(12), thue_morse, " ".join("abcdef" * 2), "é 日本 " * 9 + "end"])


def test_random_texts():
    rng = random.Random(3)
    texts = []
    for _ in range(1500):
        letters = "abcdefghij"[: rng.choice([1, 2, 2, 3, 10])]
        text = []
        while len(text) < rng.randint(0, 150):
            piece = rng.choices(letters, k=rng.randint(1, 14))
            text += (piece * rng.randint(1, 6))[: rng.randint(1, 60)]
            if rng.random() < 0.3:
                text += text[: rng.randint(0, 40)]
        texts.append(" ".join(text))
    check(texts)


def test_summary(spark):
    rows = [(1, "so " * 20 + "it goes"), (1, "so " * 20 + "it goes"), (2, None), (None, "a b " * 6 + "x " + "c d e " * 4)]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, runs int")
    out = [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in summarise_runs(docs).collect()]
    assert sorted(out, key=str) == sorted([(1, 1, 0, 20, 1, 20000)] * 2 + [(2, 0, None, None, None, None), (None, 2, 0, 12, 2, 6000)], key=str)
    assert summarise_runs(docs.limit(0)).count() == 0
