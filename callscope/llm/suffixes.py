"""Remove strings of bytes that an earlier document holds too, by refining buckets of suffixes.

A suffix sorter needs the order of suffixes only as far as they can be equal,
and only for strings that can occur twice.

1. Of the q-grams in each string of the wanted length the one with the smallest
   hash is its anchor. Equal strings have equal anchors, so strings whose anchor
   stands in one document alone need no further look.
2. The strings around the other anchors are sorted by bucket-pointer refinement.
   Initial buckets hold the suffixes that start with the same 8 bytes. Buckets
   then split by the bucket of the suffix as many bytes later, and each round's
   buckets serve as the next round's pointers (8, 16, 32, 50 bytes), until they
   stand for whole strings. No hash decides which strings are equal.

Of a passage that very many documents share, each task sends on only the copy
of the first document it sees; the others have an earlier document already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm import exchange, wordhash
from callscope.llm.corpus import map_arrow

#: Bytes in a string that counts as repeated, and by which suffixes are first put into buckets (8 at most).
LENGTH = 50
BUCKET_BYTES = 8
#: Bytes of an anchor's hash that travel. Within a bucket they tell nearly all anchors apart; the rest is only sorted in vain.
ANCHOR_BYTES = 4
#: Documents are searched for anchors in pieces of this many bytes.
SEARCHED_BYTES = 1 << 19
#: Anchors that a task gathers before it sends them on.
SENT_ANCHORS = 1 << 19
#: Bytes of strings that a task refines at a time; small tables sort faster.
REFINED_BYTES = 1 << 17


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every size neighbouring values."""
    reach = 1
    while reach * 2 <= size:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (size - reach)], values[size - reach :]) if size > reach else values


def anchors(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The q-grams that stand for strings of the given length: places, hashes, and each string's least hash."""
    codes = wordhash.byte_gram_hashes(data, gram)
    least = _sliding(codes, length - gram + 1, np.minimum)
    edge = np.zeros(length - gram, dtype=np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), length - gram + 1, np.maximum) == codes)
    return at, codes[at], least


def anchor_facts(docs: DataFrame, length: int, gram: int, buckets: int) -> DataFrame:
    """Anchors by bucket of their hash: codes with their places, and places known to be shared."""

    def send(owners: np.ndarray, places: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        codes = wordhash.mix(codes)  # anchors have small hashes, which would crowd the first buckets
        least, most = exchange.least_of_equals(codes, owners)
        rows = []
        for bucket, own in exchange.runs(exchange.buckets_of(codes, buckets)):
            new = own[owners[own] == least[own]]
            shared = own[least[own] != most[own]]
            rows.append((bucket, exchange.pack_codes(codes[new], ANCHOR_BYTES), exchange.pack(owners[new], places[new]), exchange.pack(owners[shared], places[shared])))
        types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types)], ["bucket", "codes", "places", "shared"])

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found, count = [], 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
            for start in range(0, len(data) - length + 1, SEARCHED_BYTES):
                at, codes, _ = anchors(data[start : start + SEARCHED_BYTES + length - 1], length, gram)
                found.append((np.full(len(at), doc_id, dtype=np.int64), start + at, codes))
                count += len(at)
            if count > SENT_ANCHORS:
                yield send(*map(np.concatenate, zip(*found)))
                found, count = [], 0
        if count:
            yield send(*map(np.concatenate, zip(*found)))

    return map_arrow(docs, search, "bucket long, codes binary, places binary, shared binary")


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The number of each key among the distinct ones in order."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return ranks


def refine_buckets(data: np.ndarray, length: int, size: int = BUCKET_BYTES) -> np.ndarray:
    """A bucket number for each place; places where equal strings of the given length start share one.

    Buckets first hold strings of size bytes, 8 at most. Only places where a
    whole string starts get a number.
    """
    size = min(size, length)
    starts = max(0, len(data) - size + 1)
    keys = np.zeros(starts, dtype=np.uint64)
    for i in range(size):
        keys = keys << np.uint64(8) | data[i : i + starts]
    buckets = _ranks(keys)
    while size < length:
        later = min(size, length - size)
        buckets = _ranks(buckets[:-later] * (int(buckets.max(initial=0)) + 1) + buckets[later:])
        size += later
    return buckets


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Drop each UTF-8 byte covered by a string of length bytes that also starts in a document with a smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept
    (the other bytes, which may cut characters). Overlaps count, and strings are
    judged on the input. A null text is empty. Rows without a doc_id are left
    out. Rows that share a doc_id count as one document and must hold the same
    text. Other columns are ignored.
    """
    gram = length // 2
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    parts = exchange.document_parts(docs)

    def shared_anchors(table: pa.Table) -> pa.Table:
        owners, places = exchange.unpack_all(table.column("places"), 2)
        known = exchange.unpack_all(table.column("shared"), 2)
        least, most = exchange.least_of_equals(exchange.unpack_codes(table.column("codes"), ANCHOR_BYTES), owners)
        owners, places = np.concatenate([owners[least != most], known[0]]), np.concatenate([places[least != most], known[1]])
        return pa.Table.from_batches([exchange.facts_by_document(owners, [places], parts)])

    def strings_around(table: pa.Table, facts: dict[int, np.ndarray]) -> pa.Table:
        """Fragments that hold all strings with a shared anchor; of equal ones only the first document's text."""
        pieces, found = [np.zeros(0, np.uint8)], [np.zeros((4, 0), np.int64)]
        for doc_id, text in zip(table.column("doc_id").to_pylist(), table.column("text")):
            if doc_id not in facts:
                continue
            data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
            marks = np.zeros(len(data), dtype=bool)
            marks[facts[doc_id][0]] = True
            for start in range(0, len(data) - length + 1, SEARCHED_BYTES):
                piece = data[start : start + SEARCHED_BYTES + length - 1]
                at, hashes, least = anchors(piece, length, gram)
                edges = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
                counts = np.diff(edges, append=len(least))
                wanted = np.isin(least[edges], hashes[marks[start + at]])
                edges, counts = edges[wanted], counts[wanted]
                pieces.append(piece[_ranges(edges, counts + length - 1)])
                found.append(np.array([np.full(len(edges), doc_id), start + edges, counts, least[edges].view(np.int64)]))
        data, (owners, places, counts, codes) = np.concatenate(pieces), np.concatenate(found, axis=1)
        sizes = counts + length - 1
        stops = np.cumsum(sizes)
        bounds = np.r_[0, stops].astype(np.int64)
        fragments = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        same = fragments.dictionary_encode().indices.to_numpy()
        first = np.full(len(sizes), np.iinfo(np.int64).max)
        np.minimum.at(first, same, owners)
        new = owners == first[same]
        rows = []
        for bucket, own in exchange.runs(exchange.buckets_of(wordhash.mix(codes.view(np.uint64)), parts)):
            sent, old = own[new[own]], own[~new[own]]
            strings = zstandard.compress(data[_ranges(stops[sent] - sizes[sent], sizes[sent])].tobytes(), 1)
            rows.append((bucket, strings, exchange.pack(owners[sent], places[sent], counts[sent]),
                         exchange.pack_codes(codes[sent], ANCHOR_BYTES), exchange.pack(owners[old], places[old], counts[old])))
        types = (pa.int64(), *[pa.binary()] * 4)
        names = ["bucket", "strings", "places", "codes", "repeats"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], names)

    def repeats(table: pa.Table) -> pa.Table:
        owners, places, counts = exchange.unpack_all(table.column("places"), 3)
        codes = exchange.unpack_codes(table.column("codes"), ANCHOR_BYTES)
        data = np.frombuffer(b"".join(map(zstandard.decompress, table.column("strings").to_pylist())), dtype=np.uint8)
        stops = np.cumsum(counts + length - 1)
        found = [exchange.unpack_all(table.column("repeats"), 3)]
        # Equal strings have equal anchors, so fragments can be refined in groups of anchors.
        for _, own in exchange.runs((codes % np.uint64(len(data) // REFINED_BYTES + 1)).astype(np.int64)):
            size = counts[own] + length - 1
            strings = data[_ranges(stops[own] - size, size)]
            starts = _ranges(np.cumsum(size) - size, counts[own])
            whose, where = np.repeat(owners[own], counts[own]), _ranges(places[own], counts[own])
            equal = refine_buckets(strings, length)[starts]
            first = np.full(int(equal.max(initial=0)) + 1, np.iinfo(np.int64).max)
            np.minimum.at(first, equal, whose)
            late = np.flatnonzero(whose > first[equal])
            if len(late):
                whose, where = whose[late], where[late]
                edges = np.flatnonzero(np.r_[True, (np.diff(where) != 1) | (np.diff(whose) != 0)])
                found.append(np.array([whose[edges], where[edges], np.diff(np.r_[edges, len(late)])]))
        owners, places, counts = np.concatenate(found, axis=1)
        return pa.Table.from_batches([exchange.facts_by_document(owners, [places, counts], parts)])

    def keep(table: pa.Table, facts: dict[int, np.ndarray]) -> pa.Table:
        rows = []
        for doc_id, text in zip(table.column("doc_id").to_pylist(), table.column("text")):
            data, removed, spans = (text.as_py() or "").encode(), 0, 0
            kept = data
            if doc_id in facts:
                change = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(change, facts[doc_id][0], 1)
                np.subtract.at(change, facts[doc_id].sum(axis=0) + length - 1, 1)
                gone = np.cumsum(change)[:-1] > 0
                removed, spans = int(gone.sum()), int(gone[:1].sum() + np.count_nonzero(gone[1:] & ~gone[:-1]))
                kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
            rows.append((doc_id, len(data), removed, spans, kept))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], names)

    packed = "_part long, _facts binary"
    shared = anchor_facts(docs, length, gram, parts).groupBy("bucket").applyInArrow(shared_anchors, packed)
    around = exchange.with_facts(docs, shared, 2, parts, strings_around, "bucket long, strings binary, places binary, codes binary, repeats binary")
    found = around.groupBy("bucket").applyInArrow(repeats, packed)
    return exchange.with_facts(docs, found, 3, parts, keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
