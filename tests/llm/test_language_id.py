"""Made-up languages that share letters but not words: accuracy on held-out texts."""

import math
import random
import re
from collections import Counter, defaultdict

from tallyframe.llm.language_id import identify, train


def made_up(spark, seed=7):
    rng = random.Random(seed)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ker", "lon", "mis", "tué"], "cc": ["ва", "ло", "ми"]}
    rows = []
    for i in range(600):
        lang = rng.choice(list(parts))
        word = lambda: "".join(rng.choice(parts[lang]) for _ in range(rng.randint(1, 4)))
        rows.append((i, " ".join(word().capitalize() if rng.random() < 0.2 else word() for _ in range(rng.randint(2, 30))) + ". 12", lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(spark):
    docs = made_up(spark)
    model = train(docs.filter("doc_id % 4 != 2"))
    held = identify(docs.filter("doc_id % 4 = 2"), model).collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_odd_rows(spark):
    model = train(made_up(spark))
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "12 % 3", 5), (4, "KALOMI kalo", 5), (6, "\u0301 \u0301\u0302 1\u0301", 5), (None, "ва", None)], "doc_id long, text string, score int")
    out = identify(odd, model)
    assert out.columns == ["doc_id", "lang_pred", "score"]
    assert {r.doc_id: r.lang_pred for r in out.collect()} == {1: "und", 2: "und", 3: "und", 6: "und", 4: "aa", None: "cc"}
    nothing = train(odd.select("doc_id", "text").selectExpr("*", "cast(null as string) lang"))
    assert {r.lang_pred for r in identify(odd, nothing).collect()} == {"und"}
    assert identify(odd.limit(0), model).count() == 0


def plain_scores(rows, text):
    """The definition word by word: log frequency, else that of the longest known n-gram at each position."""
    spell = lambda t: re.findall(r"[^\W\d_]+", t.lower())
    counts, totals = defaultdict(Counter), Counter()
    for _, learned, lang in rows:
        for word in spell(learned):
            keys = [(0, word)] + [(n, f"<{word}>"[i : i + n]) for n in (3, 2, 1) for i in range(len(word) + 3 - n)]
            counts[lang].update(keys)
            totals.update((lang, n) for n, _ in keys)
    languages = sorted(counts)
    known = set().union(*counts.values())

    def score(key, lang):
        return math.log(counts[lang][key] / totals[lang, key[0]]) if counts[lang][key] else -math.log(2 + totals[lang, key[0]])

    sums = dict.fromkeys(languages, 0.0)
    for word in spell(text):
        hits = [(0, word)] if (0, word) in known else []
        for i in range(0 if hits else len(word) + 2):
            hits += [key for n in (3, 2, 1) if len(key_text := f"<{word}>"[i : i + n]) == n and (key := (n, key_text)) in known][:1]
        for lang in languages:
            sums[lang] += sum(score(key, lang) for key in hits) / len(hits) if hits else -math.log(1 + totals[lang, 0])
    best = max(languages, key=sums.get)
    return best, 1 / sum(math.exp(sums[lang] - sums[best]) for lang in languages)


def test_equals_the_definition(spark):
    docs = made_up(spark)
    rows = [tuple(r) for r in docs.collect()]
    texts = ["kalo", "kalox miq", "zzz", "lonka", "ва zz", "mistué ker", "Ka. LOMI-tuka", "q", "lo lo lon"]
    out = identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), train(docs, known_words=None)).orderBy("doc_id").collect()
    for text, r in zip(texts, out):
        best, chance = plain_scores(rows, text)
        assert abs(r.score - chance) < 1e-4 and (r.lang_pred == best or chance < 0.51), text
