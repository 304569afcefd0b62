"""Phrase collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from callscope.llm import collocations

# Made-up texts: few words, so that phrases repeat; odd spaces, stops and letters.
WORDS = ["the", "The", "old", "red", "fox", "é", "É", "x y", "a.b", "don't", "\x1c", "of", "of", "of", "　", "new\u0085york"]


def rows_of_text(seed, count):
    rng = random.Random(seed)
    texts = ["".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "! "]) for _ in range(rng.randint(0, 40))) for _ in range(count)]
    langs = rng.choices(["en", "en", "de", "und", None], k=count)
    return [*zip(texts, langs), (None, "en"), ("", None), ("...", "fr"), ("of of of of " * 200, "en"), ("lone", "nl")]


def expected(rows, longest, least, top):
    counts, totals, result = {}, Counter(), []
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        chosen, n = {p: a for p, a in own.items() if len(p) > 1 and a >= least}, totals[lang]
        inside = {p[i:j] for p, a in chosen.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and own[p[i:j]] <= a}
        found = []
        for p, a in chosen.items():
            if p not in inside:
                score, k = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(result)


@pytest.mark.parametrize("parts, least, top", [(1, 15, 2000), (3, 9, 2000), (40, 5, 25)])
def test_collocations(spark, parts, least, top):
    rows = rows_of_text(3, 300)
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS count", "'x' AS phrase").repartition(parts)
    got = collocations.phrase_collocations(docs, min_count=least, top=top)
    want = expected(rows, 5, least, top)
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 50


def test_nothing_to_count(spark):
    for rows in ([], [(None, None)], [("one two", "en")]):
        assert collocations.phrase_collocations(spark.createDataFrame(rows, "text string, lang string")).collect() == []


def test_scores_past_64_bits(spark):
    assert spark.sql("SELECT (cast(10000000000000000 AS decimal(19, 0)) * cast(90000000000000000 AS decimal(19, 0))) div (cast(300000000000 AS decimal(19, 0)) * cast(700000000000 AS decimal(19, 0))) AS s").first()["s"] == 10**16 * 9 * 10**16 // (3 * 10**11 * 7 * 10**11)


def test_only_frequent_phrases_are_noted(spark):
    # Made-up words: 3,000 that stand twice each, and a phrase of two that stands 20 times.
    rows = [(f"w{i % 3000}", "en") for i in range(6000)] + [("often seen", "en")] * 20
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    assert np.unpackbits(collocations.note_phrases(docs, 5, 10)).sum() == 3
