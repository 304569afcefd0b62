"""Remove passages of words that an earlier document holds too.

Every window of a fixed number of words gets a Rabin-Karp hash. Spark brings
equal hashes together and keeps each window only in the document with the
smallest doc_id; elsewhere its words go, and overlapping windows merge into
maximal removed intervals.

A passage that very many documents share doesn't gather in one task: of the
equal windows in a batch of documents only those of its first document travel,
because the others have an earlier document already.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm import exchange, wordhash
from callscope.llm.corpus import map_arrow

#: Words in a window.
WINDOW = 13


def window_facts(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Windows by bucket of their hash: codes with their places, and places that are known to repeat."""

    def hashed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for row, data, offsets in wordhash.text_slices(batch.column("text"), 2 * wordhash.SLICE_BYTES):
            starts, ends, first = wordhash.word_bounds(data, offsets)
            codes, at = wordhash.window_hashes(wordhash.word_hashes(data, starts, ends), first, window)
            text = np.searchsorted(first, at, side="right") - 1
            owners, places = ids[row + text], at - first[text]
            repeated = owners > exchange.least_of_equals(codes, owners)[0]
            rows = []
            for bucket, own in exchange.runs(exchange.buckets_of(codes, buckets)):
                new, old = own[~repeated[own]], own[repeated[own]]
                rows.append((bucket, exchange.pack_codes(codes[new]), exchange.pack(owners[new], places[new]), exchange.pack(owners[old], places[old])))
            types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types)], ["bucket", "codes", "places", "repeats"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), hashed, "bucket long, codes binary, places binary, repeats binary")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop each word covered by a window that also starts in a document with a smaller doc_id.

    Returns the documents with the kept words joined by single spaces as text,
    and two more columns: n_words and n_removed. Windows are judged on the
    input, not on what is left. Words are runs of characters other than ASCII
    spaces. A null or empty text has no words and becomes empty. Rows without a
    doc_id have no place in the order and are left out. Rows that share a
    doc_id count as one document and must hold the same text.
    """
    docs = docs.where("doc_id IS NOT NULL").drop("n_words", "n_removed")
    parts = exchange.document_parts(docs)

    def repeats(table: pa.Table) -> pa.Table:
        owners, places = exchange.unpack_all(table.column("places"), 2)
        known = exchange.unpack_all(table.column("repeats"), 2)
        late = owners > exchange.least_of_equals(exchange.unpack_codes(table.column("codes")), owners)[0]
        owners, places = np.concatenate([owners[late], known[0]]), np.concatenate([places[late], known[1]])
        return pa.Table.from_batches([exchange.facts_by_document(owners, [places], parts)])

    def keep(table: pa.Table, facts: dict[int, np.ndarray]) -> pa.Table:
        texts, counts, removed = [], [], []
        for doc_id, text in zip(table.column("doc_id").to_pylist(), table.column("text")):
            words = (text.as_py() or "").encode().split()
            kept = words
            if doc_id in facts:
                covered = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(covered, facts[doc_id][0], 1)
                np.subtract.at(covered, np.minimum(facts[doc_id][0] + window, len(words)), 1)
                kept = list(compress(words, np.cumsum(covered)[:-1] == 0))
            texts.append(b" ".join(kept))
            counts.append(len(words))
            removed.append(len(words) - len(kept))
        table = table.set_column(table.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()).cast(pa.string()))
        return table.append_column("n_words", pa.array(counts, pa.int64())).append_column("n_removed", pa.array(removed, pa.int64()))

    facts = window_facts(docs, window, parts).groupBy("bucket").applyInArrow(repeats, "_part long, _facts binary")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", n_words long, n_removed long"
    return exchange.with_facts(docs, facts, 2, parts, keep, schema)
