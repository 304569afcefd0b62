"""Exact searches among embedding vectors: links between close vectors, and best inner products.

Vectors are compared in pairs of blocks, each a matrix product in a task of its
own, so no task holds a whole label or table. Vectors that are null or hold null
or non-finite components take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.corpus import map_arrow
from callscope.llm.graph import connected_components
from callscope.session import stored

#: Vectors in a block.
BLOCK = 2048
#: Vectors that the principal axes are taken from; any axes give right results.
AXES_SAMPLE = 5000
#: Leading dimensions after which pairs are given up where they can't reach the threshold.
LEADING = (8, 24)


def usable_vectors(vectors: pa.Array) -> list[np.ndarray | None]:
    """Each row as doubles; None where it is null, empty or holds null or non-finite components."""
    rows = (np.array(v, dtype=np.float64) if v else None for v in vectors.to_pylist())
    return [v if v is not None and np.isfinite(v).all() else None for v in rows]


def _principal_axes(vectors: list[np.ndarray]) -> np.ndarray:
    """Orthonormal axes, those of the greatest spread first."""
    matrix = np.stack(vectors)
    return np.linalg.eigh(matrix.T @ matrix)[1][:, ::-1]


def close_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs of rows whose cosine reaches the threshold.

    Along the principal axes leading dimensions are summed first. What the rest
    can add is bounded by the product of the remaining lengths; pairs that stay
    below the threshold even so are given up.
    """
    unit = [m / np.linalg.norm(m, axis=1, keepdims=True) for m in (left, right)]
    a, b = (m @ axes for m in unit)
    rest = lambda m, at: np.sqrt(np.maximum((m[:, at:] ** 2).sum(axis=1), 0))
    first, second = (min(at, a.shape[1]) for at in LEADING)
    partial = a[:, :first] @ b[:, :first].T
    i, j = np.nonzero(partial + np.outer(rest(a, first), rest(b, first)) >= threshold - 1e-9)
    if len(i) > partial.size // 20:
        partial += a[:, first:second] @ b[:, first:second].T
        i, j = np.nonzero(partial + np.outer(rest(a, second), rest(b, second)) >= threshold - 1e-9)
    found = []
    for at in range(0, len(i), 1 << 17):
        x, y = i[at : at + (1 << 17)], j[at : at + (1 << 17)]
        found.append(np.einsum("ij,ij->i", unit[0][x], unit[1][y]) >= threshold)
    close = np.concatenate([np.zeros(0, dtype=bool), *found])
    return i[close], j[close]


def _smallest_reachable(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of count nodes the smallest node that links lead to."""
    least = np.arange(count)
    while True:
        after = least.copy()
        np.minimum.at(after, a, least[b])
        np.minimum.at(after, b, least[a])
        after = after[after]
        if (after == least).all():
            return least
        least = after


def link_close_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of one label whose cosine is threshold or more.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id that links lead to, its own included) and kept (whether it is
    that vector). Vectors without a label, of length zero or not usable link with
    nothing; only vectors of equally many dimensions are compared. Equal vectors
    are compared once and counted as often as they occur. Rows without a vec_id
    are left out.
    """

    def prepare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys, data = [], []
        for label, vector in zip(batch.column("label").to_pylist(), usable_vectors(batch.column("embedding"))):
            good = label is not None and vector is not None and bool(np.linalg.norm(vector))
            data.append(vector.tobytes() if good else None)
            keys.append(blake2b(vector.tobytes() + repr((label, len(vector))).encode(), digest_size=16).digest() if good else None)
        arrays = [batch.column("vec_id"), pa.array([None if x is None else repr(x) for x in batch.column("label").to_pylist()], pa.string())]
        yield pa.record_batch([*arrays, pa.array(keys, pa.binary()), pa.array(data, pa.binary())], ["vec_id", "label", "key", "vector"])

    source = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "embedding", "label")
    rows = stored(map_arrow(source, prepare, "vec_id long, label string, key binary, vector binary"), "vectors")
    copies = rows.where("key IS NOT NULL").groupBy("key").agg(F.min(F.struct("vec_id", "label", "vector")).alias("first"), F.count("key").alias("copies"))
    distinct = stored(copies.select("key", "first.*", "copies", F.length("first.vector").alias("bytes")), "distinct-vectors")
    sample = distinct.orderBy(F.xxhash64("vec_id")).limit(AXES_SAMPLE).select("vector").collect()
    by_length: dict[int, list[np.ndarray]] = {}
    for row in sample:
        vector = np.frombuffer(row["vector"])
        by_length.setdefault(len(vector), []).append(vector / np.linalg.norm(vector))
    axes = {length: _principal_axes(found) for length, found in by_length.items()}

    def compare(table: pa.Table) -> pa.Table:
        ids, counts, blocks = (table.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
        matrix = np.stack([np.frombuffer(v) for v in table.column("vector").to_pylist()])
        left = np.flatnonzero(blocks == table.column("low")[0].as_py())
        right = np.flatnonzero(blocks == table.column("high")[0].as_py())
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        i, j = close_pairs(matrix[left], matrix[right], axes.get(matrix.shape[1], np.eye(matrix.shape[1])), threshold)
        i, j = left[i], right[j]
        keep = i < j if left[0] == right[0] else slice(None)
        i, j = i[keep], j[keep]
        links = np.zeros(len(ids), dtype=np.int64)
        np.add.at(links, i, counts[j])
        np.add.at(links, j, counts[i])
        at = np.flatnonzero(links)
        return pa.table({"a": ids[at], "b": ids[_smallest_reachable(len(ids), i, j)[at]], "links": links[at]})

    sizes = distinct.groupBy("label", "bytes").agg(F.ceil(F.count("key") / BLOCK).cast("int").alias("blocks"))
    dealt = distinct.join(sizes, ["label", "bytes"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = tiles.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    columns = ["label", "bytes", "low", "high", "vec_id", "copies", "block", "vector"]
    links = stored(tiles.select(*columns).groupBy("label", "bytes", "low", "high").applyInArrow(compare, "a long, b long, links long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    components = connected_components(links).withColumnRenamed("node", "vec_id")
    found = distinct.select("key", "vec_id", "copies").join(counts, "vec_id", "left").join(components, "vec_id", "left")
    found = found.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    result = rows.select("vec_id", "key").join(found, "key", "left").withColumn("component_id", F.coalesce("component", "vec_id"))
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", (F.col("component_id") == F.col("vec_id")).alias("kept"))


def best_products(queries: np.ndarray, items: np.ndarray, k: int, depth: float = 0.5) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the items that may be among its k best inner products, with their scores; ties at the end included.

    Each dimension is a list of the items in descending order of what they add
    to the score. The lists are read in order to the given depth. What is unread
    of an item lies between the last value read and the list's end, which bounds
    its score from both sides. Items whose upper bound is below the k-th best
    lower bound can't qualify; of the others the lists are read to the end.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(items).max(initial=0)) * items.shape[1]
    kind = np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64
    queries, items = queries.astype(kind), items.astype(kind)
    if len(items) <= 4 * k:
        scores = queries @ items.T
        yield from ((np.arange(len(items)), row) for row in scores)
        return
    weights = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1)
    ordered, stop = np.sort(items, axis=0), int(len(items) * (1 - depth))
    top, bottom = ordered[stop], ordered[len(items) - 1 - stop]
    upper = weights @ np.concatenate([np.where(items >= top, items, top), np.where(items <= bottom, items, bottom)], axis=1).T
    lower = weights @ np.concatenate([np.where(items >= top, items, ordered[0]), np.where(items <= bottom, items, ordered[-1])], axis=1).T
    limit = np.partition(lower, len(items) - k, axis=1)[:, len(items) - k]
    open_ = upper >= limit[:, None]
    some = np.flatnonzero(open_.any(axis=0))
    scores = queries @ items[some].T
    scores[~open_[:, some]] = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
    last = np.partition(scores, len(some) - k, axis=1)[:, len(some) - k]
    for row, least in zip(scores, last):
        at = np.flatnonzero(row >= least)
        yield some[at], row[at]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The k vectors with the greatest integer inner product for each query (both vec_id, embedding).

    Components become floor(scale * x). A vector is no answer to a query of its
    own vec_id; ties go to the smaller vec_id; vectors of another number of
    dimensions are no answers. Returns query_id, rank (from 1), vec_id and score.
    """

    def whole(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = [None if v is None else np.floor(scale * v).astype("<i8").tobytes() for v in usable_vectors(batch.column("embedding"))]
        yield pa.record_batch([batch.column("vec_id"), pa.array(rows, pa.binary())], ["vec_id", "vector"])

    def prepared(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        source = df.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "embedding")
        rows = stored(map_arrow(source, whole, "vec_id long, vector binary").where("vector IS NOT NULL"), name)
        blocks = -(-rows.count() // (2 * BLOCK)) or 1
        return rows.withColumns({"own": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "bytes": F.length("vector")}), blocks

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if len(left) and len(right):
            asked, items = (np.stack([np.frombuffer(v, "<i8") for v in t.column("vector").to_pylist()]) for t in (left, right))
            ids = right.column("vec_id").to_numpy()
            for query, (at, scores) in zip(left.column("vec_id").to_pylist(), best_products(asked, items, k + int(np.unique(ids, return_counts=True)[1].max()))):
                found = ids[at]
                order = np.lexsort((found, -scores))
                order = order[found[order] != query][:k]
                rows.append((query, found[order].tolist(), scores[order].astype(np.int64).tolist()))
        types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 3, types)], ["query_id", "vec_ids", "scores"])

    items, item_blocks = prepared(vectors, "items")
    asked, query_blocks = prepared(queries, "queries")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = asked.withColumnRenamed("own", "query_block").withColumn("item_block", every(item_blocks))
    right = items.withColumnRenamed("own", "item_block").withColumn("query_block", every(query_blocks))
    keys = ["bytes", "query_block", "item_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_ids array<long>, scores array<long>")
    flat = found.select("query_id", F.explode(F.arrays_zip("vec_ids", "scores")).alias("x")).select("query_id", F.col("x.vec_ids").alias("vec_id"), F.col("x.scores").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return flat.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
