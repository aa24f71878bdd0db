"""Phrases and their counts against a plain count of every phrase in Python."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallyframe.llm import collocations as mined


def plain(rows, min_count, limit):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[i : i + size]) for size in (1, 2, 3) for i in range(len(w) - size + 1))
    out = []
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= min_count}
        covered = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * c[q]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((1000000 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(60)] + ["Éa", "éA", "日本", "\xa0", "\x1c", "a-b"]
    odds = [1 / (k + 1) for k in range(len(words))]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", " ! "]
    rows = [(rng.choice(["en", "de", None]), "".join(x for w in rng.choices(words, odds, k=rng.randint(0, 80)) for x in (w.upper() if rng.random() < 0.2 else w, rng.choice(gaps)))) for _ in range(400)]
    return rows + [("en", None), ("en", ""), (None, " .,\t"), ("xx", "only once"), *[("fr", "tout à fait, tout à fait")] * 7]


def test_equals_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, size int").repartition(3)
    for limit in (2000, 25):
        assert sorted(map(tuple, mined.collocations(docs, limit=limit).collect())) == plain(rows, 10, limit)


def test_border_finds_what_the_sample_missed(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    for share in (0.0, 1.0):  # nothing proposed, everything proposed
        found = {(r.lang, r.phrase): r["count"] for r in mined.frequent_phrases(texts, 10, share).filter("size > 0").collect()}
        expected = {(r[0], r[2]): r[3] for r in plain(rows, 10, 10**6)}
        assert expected.items() <= found.items()


def test_score_beyond_64_bits(spark):
    values = [(9_999_999_999, 10_000_000_019, 123_456_789_012), (5 * 10**15, 5 * 10**15, 7 * 10**15), (10, 10, 10)]
    out = spark.createDataFrame(values, "a long, l long, r long").selectExpr(f"{mined.SCORE} score").collect()
    assert [r.score for r in out] == [1000000 * a * a // (l * r) for a, l, r in values]


def test_empty_table(spark):
    assert mined.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
