"""Near-copy groups against a comparison of all pairs."""

import os
import random
import re

import numpy as np
import pytest

from callscope.llm import graph, near_copies
from callscope.llm.graph import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grouped(texts, size, percent):
    """doc_id: (set size, smallest doc_id reachable), by comparing all pairs."""
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for b in range(len(sets)):
        for a in range(b):
            if find(a) != find(b) and sets[a] and min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b])):
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    root[max(find(a), find(b))] = min(find(a), find(b))
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def found(docs, size, percent):
    rows = near_copies.near_copy_groups(docs, size, percent).collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: chains of edits, copies in other case, tiny texts, nulls."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    out = [None, "", " \t", "One two", "one TWO", "one", "one two three", "é É"]
    for _ in range(12):
        words = [word() for _ in range(rng.choice([9, 30, 120, 400]))]
        for _ in range(12):
            out.append(" ".join(words))
            for _ in range(rng.randint(0, max(1, len(words) // 60))):
                words[rng.randrange(len(words))] = word()
    return out + out[20:40]


@pytest.mark.parametrize("block", [2048, 5])
def test_groups_equal_all_pairs(documents, texts, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    docs = documents(texts).selectExpr("*", "'x' AS component_id", "NULL AS registers")
    assert found(docs, 3, 85) == grouped(texts, 3, 85)


def test_groups_of_stored_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    texts = [r["text"] for r in docs.orderBy("doc_id").collect()]
    assert found(docs, 5, 80) == grouped(texts, 5, 80)


def test_no_documents(documents):
    assert found(documents([]), 5, 80) == {}


def test_estimates_are_close():
    rng = np.random.default_rng(3)
    pool = np.sort(rng.integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2))
    errors = []
    for _ in range(40):
        a, b = pool[rng.random(3000) < 0.9], pool[rng.random(3000) < 0.9]
        truth = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        errors.append(near_copies.estimated_similarity(near_copies.registers_of(a), near_copies.registers_of(b)[None])[0] - truth)
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < near_copies.MARGIN


@pytest.mark.parametrize("hot_share", [0.001, 0.1])
def test_components_of_paths_and_stars(spark, monkeypatch, hot_share):
    monkeypatch.setattr(graph, "HOT_SHARE", hot_share)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 9)] + [(205, 203), (203, 205), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(9)} | {203: 203, 205: 203}
