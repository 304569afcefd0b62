"""Vector searches against a comparison of all pairs."""

import math
import os

import numpy as np
import pytest

from callscope.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up(seed, count=300):
    """Made-up vectors: clusters, copies, zero and broken vectors, missing labels, one of another length."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 16))
    rows = []
    for i in range(count):
        v = centres[i % 12] + rng.normal(size=16) * rng.choice([0.05, 0.25, 1.0])
        rows.append((i, [float(x) for x in v.astype(np.float32)], int(i % 12 % 4)))
    rows += [(count + i, rows[5][1], 1) for i in range(30)]
    odd = [[0.0] * 16, None, [1.0, None] * 8, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0], []]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[5][1], None)]


def good(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def linked(rows, threshold):
    use = [(i, np.array(v, dtype=float), label) for i, v, label in rows if good(v) and any(v) and label is not None]
    links = {i: set() for i, _, _ in rows}
    for a, v, x in use:
        for b, w, y in use:
            if a < b and x == y and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                links[a].add(b), links[b].add(a)
    root = {}
    for start in sorted(links):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in root:
                root[node] = start
                stack += links[node]
    return {i: (len(links[i]), root[i], root[i] == i) for i in links}


@pytest.mark.parametrize("block", [2048, 37])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rows = made_up(1)
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS key", "0 AS block").repartition(4)
    assert {r[0]: tuple(r)[1:] for r in vectors.link_close_vectors(df).collect()} == linked(rows, 0.93)


def ranked(rows, k):
    use = {i: np.floor(64 * np.array(v, dtype=float)).astype(int) for i, v, _ in rows if good(v)}
    want = set()
    for q in (i for i in use if i % 20 == 0):
        best = sorted((-int(use[q] @ v), i) for i, v in use.items() if i != q and len(v) == len(use[q]))[:k]
        want.update((q, n + 1, i, -score) for n, (score, i) in enumerate(best))
    return want


@pytest.mark.parametrize("block", [2048, 37])
def test_best_products_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rows = made_up(2)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert {tuple(r) for r in vectors.top_inner_products(df, df.where("vec_id % 20 = 0")).collect()} == ranked(rows, 20)


def test_stored_embeddings(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.01", "embeddings.parquet"))
    rows = [tuple(r) for r in df.select("vec_id", "embedding", "label").collect()]
    assert {r[0]: tuple(r)[1:] for r in vectors.link_close_vectors(df).collect()} == linked(rows, 0.93)
    assert {tuple(r) for r in vectors.top_inner_products(df, df.where("vec_id % 20 = 0")).collect()} == ranked(rows, 20)


def test_no_vectors(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert vectors.link_close_vectors(df).collect() == [] and vectors.top_inner_products(df, df).collect() == []
