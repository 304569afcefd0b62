"""Periodic runs against a search of every period."""

import random
import re

import pytest
from pyspark.sql import functions as F

from callscope.llm import periodic


def all_runs(words, shortest):
    """Every maximal stretch of each period; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def varied_words(rng):
    """Made-up words from a small alphabet, with stretches repeated in place."""
    words = []
    while rng.random() < 0.9:
        part = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 9))
        words += part * rng.choice([1, 1, 2, 3, 7])
    return words


@pytest.mark.parametrize("shortest", [1, 2, 5, 12])
def test_runs(shortest):
    rng = random.Random(shortest)
    cases = [varied_words(rng) for _ in range(1500)] + [[], ["a"], ["a"] * 300, list("ab") * 99 + ["a"], list("aabaab") * 30]
    assert sum(len(all_runs(c, shortest)) for c in cases) > 500
    for words in cases:
        assert periodic.find_runs(words, shortest) == all_runs(words, shortest)


def test_long_runs():
    rng = random.Random(1)
    part = [rng.choice("abcdefgh") for _ in range(7000)]
    runs = periodic.find_runs(part * 9 + ["x"] * 50_000)
    assert (0, 63_000, 7000) in runs and (63_000, 50_000, 1) in runs


def test_texts(documents):
    texts = [None, "", " \n ", "one", "la " * 20, "x y  z\t" * 5 + "x q", "é ü\u0085 " * 7, "no run in here at all, not one of them"]
    got = documents(texts).selectExpr("*", "'x' AS runs").select("doc_id", periodic.periodic_runs(F.col("text")).alias("d")).collect()
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or "")
        runs = all_runs(words, 12)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row["d"]["runs"]] == runs
        assert row["d"]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert documents([]).select(periodic.periodic_runs("text")).collect() == []
