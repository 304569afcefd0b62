"""Moving many small facts about documents between tasks in few, packed rows.

A corpus has billions of windows and anchors; one Spark row for each would cost
more than the fact itself. Tasks put the facts for one bucket into a row of
packed arrays instead, and Spark shuffles those rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Of each 64-bit code so many bytes travel; the bucket tells most of the rest.
CODE_BYTES = 7
#: UTF-8 bytes of text for each bucket.
PART_BYTES = 1 << 23


def shuffle_parts(spark: SparkSession) -> int:
    """Buckets to deal to: twice the session's shuffle partitions, made odd so that regular ids spread."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions")) | 1


def document_parts(docs: DataFrame) -> int:
    """Buckets of about PART_BYTES of text, so that tasks stay small as data grow; at least shuffle_parts()."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(shuffle_parts(docs.sparkSession), size // PART_BYTES | 1)


def pack(*columns: np.ndarray) -> bytes:
    """Integer arrays of one length, as differences split by byte position, which compress well."""
    steps = [np.diff(c.astype("<i8"), prepend=0).view(np.uint8).reshape(-1, 8).T for c in columns]
    return zstandard.compress(np.concatenate(steps).tobytes(), 1) if len(columns[0]) else b""


def unpack(packed: bytes, columns: int) -> np.ndarray:
    """The arrays given to pack(), one per row."""
    if not packed:
        return np.zeros((columns, 0), dtype=np.int64)
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(columns, 8, -1)
    return np.cumsum(planes.transpose(0, 2, 1).copy().view("<i8")[:, :, 0], axis=1)


def unpack_all(packed: pa.ChunkedArray, columns: int) -> np.ndarray:
    """The arrays of many packed rows, one after the other."""
    return np.concatenate([np.zeros((columns, 0), np.int64), *(unpack(p, columns) for p in packed.to_pylist())], axis=1)


def pack_codes(codes: np.ndarray, size: int = CODE_BYTES) -> bytes:
    """The last size bytes of each code."""
    return codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def unpack_codes(packed: pa.ChunkedArray, size: int = CODE_BYTES) -> np.ndarray:
    """The codes of many packed rows, without the bytes that were left out."""
    joined = np.frombuffer(b"".join(packed.to_pylist()), dtype=np.uint8).reshape(-1, size)
    whole = np.zeros((len(joined), 8), dtype=np.uint8)
    whole[:, :size] = joined
    return whole.view("<u8")[:, 0]


def buckets_of(codes: np.ndarray, buckets: int) -> np.ndarray:
    """Cut the range of codes into equal buckets."""
    return ((codes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def runs(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the indices of its rows, in their order."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for rows in np.split(order, cuts) if len(order) else ():
        yield int(keys[rows[0]]), rows


def least_of_equals(codes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry the smallest and the largest document with the same code."""
    order = np.argsort(codes)
    if not len(order):
        return docs, docs
    starts = np.flatnonzero(np.r_[True, np.diff(codes[order]) != 0])
    sizes = np.diff(np.r_[starts, len(order)])
    found = []
    for pick in (np.minimum, np.maximum):
        values = np.empty_like(docs)
        values[order] = np.repeat(pick.reduceat(docs[order], starts), sizes)
        found.append(values)
    return found[0], found[1]


def facts_by_document(docs: np.ndarray, facts: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """Facts about documents (doc_id and more integers) as one packed row for each part of the documents."""
    rows = [(part, pack(docs[at], *(f[at] for f in facts))) for part, at in runs(np.mod(docs, parts))]
    return pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["_part", "_facts"])


def with_facts(docs: DataFrame, facts: DataFrame, columns: int, parts: int,
               function: Callable[[pa.Table, dict[int, np.ndarray]], pa.Table], schema: str) -> DataFrame:
    """Bring documents together with the facts about them.

    The function gets the documents of one part and, by doc_id, an array of the
    facts about each document with one row per column; it returns a table.
    """

    def join(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = unpack_all(right.column("_facts"), columns)
        by_doc = {doc: found[1:, at] for doc, at in runs(found[0])}
        return function(left.drop_columns(["_part"]), by_doc)

    dealt = docs.withColumn("_part", F.pmod(F.col("doc_id").cast("long"), F.lit(parts)))
    return dealt.groupBy("_part").cogroup(facts.groupBy("_part")).applyInArrow(join, schema)
