"""Find near copies among documents by HyperMinHash sketches, confirmed on full sets.

A document is its set of word shingles. Its sketch deals the shingles' hashes to
registers and keeps of each register's smallest hash the number of leading
zeros and a few bits after them, so a register takes two bytes.

1. Documents with equal sets are one from here on, however many they are.
2. Runs of registers (bands) are hashed; documents that share a band meet.
3. Where documents meet, their registers estimate the similarity, corrected for
   registers that agree by chance. Documents well below the threshold part
   again; the rest form candidate groups.
4. Within a candidate group, links are confirmed on the full sets. Documents
   already connected aren't compared again, so a large group of copies costs
   about one comparison each.

Very large bands and groups are dealt to pairs of blocks, so no task holds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm import exchange, wordhash
from callscope.llm.corpus import map_arrow
from callscope.llm.graph import connected_components
from callscope.session import stored

#: Bands of registers: documents of similarity 0.85 miss each other in one of a million cases, of 0.8 in one of 4,000.
BANDS, BAND_REGISTERS = 36, 7
#: Bits after the leading zeros that a register keeps.
MANTISSA_BITS = 10
#: An estimate may lie this far below the threshold: five standard errors.
MARGIN = 0.13
#: Documents in a block; larger bands and groups are compared block by block.
BLOCK = 2048

REGISTERS = BANDS * BAND_REGISTERS
_EMPTY = np.uint16(0xFFFF)
_PROBES = wordhash.mix(np.arange(1, 64 * REGISTERS + 1, dtype=np.uint64)).reshape(64, REGISTERS) % np.uint64(REGISTERS)


def registers_of(hashes: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a set of hashes in ascending order."""
    edges = (np.arange(REGISTERS, dtype=np.uint64) << np.uint64(56)) // np.uint64(REGISTERS) << np.uint64(8)
    first = np.searchsorted(hashes, edges)
    filled = first < np.r_[first[1:], len(hashes)]
    rest = hashes[first[filled]] - edges[filled]
    mantissa, exponent = np.frexp(rest.astype(np.float64) + 1.0)
    kept = ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    registers = np.full(REGISTERS, _EMPTY)
    registers[filled] = (exponent.astype(np.uint16) << np.uint16(MANTISSA_BITS)) ^ kept
    # An empty register borrows from one that a fixed random sequence of its own names first.
    for probe in _PROBES:
        missing = np.flatnonzero(registers == _EMPTY)
        if not len(missing):
            break
        lent = probe[missing].astype(np.int64)
        registers[missing] = np.where(filled[lent], registers[lent], _EMPTY)
    return registers


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one sketch with others, corrected for registers that agree by chance."""
    chance = 1.0 / (1 << MANTISSA_BITS)
    return ((others == one).mean(axis=1) - chance) / (1 - chance)


def connect(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Link all members that similar(member, others) connects, comparing only with members not yet reached."""
    unreached = np.arange(count)
    while len(unreached):
        queue, unreached = [int(unreached[0])], unreached[1:]
        while queue and len(unreached):
            member = queue.pop()
            near = similar(member, unreached)
            for other in unreached[near].tolist():
                yield member, other
                queue.append(other)
            unreached = unreached[~near]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending. Fewer words than size form one shingle."""
    for _, data, offsets in wordhash.text_slices(texts):
        data = wordhash.lower_ascii(data)
        starts, ends, first = wordhash.word_bounds(data, offsets)
        words = wordhash.word_hashes(data, starts, ends)
        codes, at = wordhash.window_hashes(words, first, size)
        cuts = np.searchsorted(at, first)
        for i, count in enumerate(np.diff(first).tolist()):
            if 0 < count < size:
                yield wordhash.window_hashes(words[first[i] : first[i + 1]], np.array([0, count]), count)[0]
            else:
                yield np.unique(codes[cuts[i] : cuts[i + 1]])


def sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and registers (null for an empty set)."""

    def sketch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = [(len(s), blake2b(s.tobytes(), digest_size=16).digest(), registers_of(s).tobytes() if len(s) else None)
                for s in shingle_sets(batch.column("text"), size)]
        columns = zip(*sets) if sets else ((), (), ())
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))]
        yield pa.record_batch([batch.column("doc_id"), *arrays], ["doc_id", "n_shingles", "set_key", "registers"])

    return map_arrow(docs, sketch, "doc_id long, n_shingles long, set_key binary, registers binary")


def block_keys(group: int, doc_id: int, blocks: int) -> list[int]:
    """Where a member of a group meets the others: one key for each pair of blocks that holds its own."""
    if blocks == 1:
        return [group]
    own = hash((doc_id, 1)) % blocks
    return [hash((group, min(own, other), max(own, other))) >> 1 for other in range(blocks)]


def _meetings(keys: list[int], docs: list[int], sketches: list[bytes], parts: int) -> pa.Table:
    """Members with what is compared of them, one packed row per part of the keys."""
    codes = np.array(keys, dtype=np.int64)
    rows = []
    for part, own in exchange.runs(np.mod(codes, parts)):
        own = own[np.argsort(codes[own], kind="stable")]
        sizes = np.array([len(sketches[i]) for i in own.tolist()], dtype=np.int64)
        rows.append((part, exchange.pack(codes[own], np.array([docs[i] for i in own.tolist()], dtype=np.int64), sizes), b"".join(sketches[i] for i in own.tolist())))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 3, (pa.int64(), pa.binary(), pa.binary()))], ["part", "members", "data"])


def _links(table: pa.Table, kind: type, join: Callable[[list[np.ndarray]], Callable[[int, np.ndarray], np.ndarray]]) -> pa.Table:
    """Compare the members that share a key; return their links."""
    keys, docs, sizes = exchange.unpack_all(table.column("members"), 3)
    data = np.frombuffer(b"".join(table.column("data").to_pylist()), dtype=kind)
    stops = np.cumsum(sizes) // np.dtype(kind).itemsize
    starts = stops - sizes // np.dtype(kind).itemsize
    found = set()
    for _, own in exchange.runs(keys):
        if len(own) > 1:
            own = own[np.argsort(docs[own])]
            similar = join([data[starts[i] : stops[i]] for i in own.tolist()])
            found.update((int(docs[own[a]]), int(docs[own[b]])) for a, b in connect(len(own), similar))
    return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def candidate_links(sketches: DataFrame, lowest: float, parts: int) -> DataFrame:
    """Links between documents that share a band and whose registers estimate at least lowest."""

    def bands(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
        codes = band_codes(batch.column("registers"))
        owners = np.repeat(docs, BANDS)
        rows = [(b, exchange.pack_codes(codes[at]), exchange.pack(owners[at])) for b, at in exchange.runs(exchange.buckets_of(codes, parts))]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 3, (pa.int64(), pa.binary(), pa.binary()))], ["bucket", "codes", "docs"])

    def shared(table: pa.Table) -> pa.Table:
        codes, (docs,) = exchange.unpack_codes(table.column("codes")), exchange.unpack_all(table.column("docs"), 1)
        _, where, counts = np.unique(codes, return_inverse=True, return_counts=True)
        members = counts[where]
        at = np.flatnonzero(members > 1)
        return pa.Table.from_batches([exchange.facts_by_document(docs[at], [codes[at].view(np.int64), -(-members[at] // BLOCK)], parts)])

    def meet(table: pa.Table, facts: dict[int, np.ndarray]) -> pa.Table:
        keys, docs, data = [], [], []
        for doc_id, registers in zip(table.column("doc_id").to_pylist(), table.column("registers").to_pylist()):
            for code, blocks in facts[doc_id].T.tolist() if doc_id in facts else ():
                for key in block_keys(code, doc_id, blocks):
                    keys.append(key), docs.append(doc_id), data.append(registers)
        return _meetings(keys, docs, data, parts)

    def compare(table: pa.Table) -> pa.Table:
        def join(members: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
            matrix = np.stack(members)
            return lambda one, others: estimated_similarity(matrix[one], matrix[others]) >= lowest

        return _links(table, np.uint16, join)

    found = map_arrow(sketches, bands, "bucket long, codes binary, docs binary").groupBy("bucket").applyInArrow(shared, "_part long, _facts binary")
    met = exchange.with_facts(sketches, found, 3, parts, meet, "part long, members binary, data binary")
    return met.groupBy("part").applyInArrow(compare, "a long, b long")


def band_codes(registers: pa.Array) -> np.ndarray:
    """One hash for each band of each sketch."""
    bands = np.frombuffer(b"".join(registers.to_pylist()), dtype=np.uint16).reshape(-1, BANDS, BAND_REGISTERS)
    codes = np.arange(BANDS, dtype=np.uint64)[None, :]
    for i in range(BAND_REGISTERS):
        codes = wordhash.mix(codes * np.uint64(31) + bands[:, :, i] + np.uint64(1))
    return codes.ravel()


def confirmed_links(docs: DataFrame, groups: DataFrame, size: int, percent: int, parts: int) -> DataFrame:
    """Links within candidate groups (node, component) that hold on the full shingle sets."""
    blocks = groups.groupBy("component").agg(F.ceil(F.count("node") / BLOCK).alias("blocks"))

    def pack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        node, component, count = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        yield exchange.facts_by_document(node, [component, count], parts)

    def meet(table: pa.Table, facts: dict[int, np.ndarray]) -> pa.Table:
        table = table.filter(pa.array([d in facts for d in table.column("doc_id").to_pylist()], pa.bool_()))
        keys, ids, data = [], [], []
        for doc_id, chunk in zip(table.column("doc_id").to_pylist(), table.column("text")):
            own = next(shingle_sets(pa.array([chunk.as_py()], pa.string()), size)).tobytes()
            for key in block_keys(*facts[doc_id][:1, 0].tolist(), doc_id, int(facts[doc_id][1, 0])):
                keys.append(key), ids.append(doc_id), data.append(own)
        return _meetings(keys, ids, data, parts)

    def compare(table: pa.Table) -> pa.Table:
        def join(members: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
            sizes = np.array([len(m) for m in members])

            def similar(one: int, others: np.ndarray) -> np.ndarray:
                able = 100 * np.minimum(sizes[others], sizes[one]) >= percent * np.maximum(sizes[others], sizes[one])
                for i in np.flatnonzero(able).tolist():
                    other = members[others[i]]
                    at = np.searchsorted(members[one], other)
                    common = int((members[one][np.minimum(at, sizes[one] - 1)] == other).sum())
                    able[i] = 100 * common >= percent * (sizes[one] + len(other) - common)
                return able

            return similar

        return _links(table, np.uint64, join)

    facts = map_arrow(groups.join(blocks, "component").select("node", "component", "blocks"), pack, "_part long, _facts binary")
    met = exchange.with_facts(docs, facts, 3, parts, meet, "part long, members binary, data binary")
    return met.groupBy("part").applyInArrow(compare, "a long, b long")


def near_copy_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least percent / 100.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to, its own included) and kept (whether it is that document). Words are
    runs of characters other than ASCII spaces, with A-Z in lower case. A text
    of fewer words than a shingle is one shingle; a null text or one without
    words has none and links with nothing. Rows without a doc_id are left out.
    Rows that share a doc_id must hold the same text. Other columns are ignored.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    parts = exchange.shuffle_parts(docs.sparkSession)
    sketches = stored(sketch_documents(docs, shingle), "sketches")
    filled = sketches.where("registers IS NOT NULL")
    firsts = stored(filled.groupBy("set_key").agg(F.min(F.struct("doc_id", "registers")).alias("first")).select("set_key", "first.*"), "distinct-sets")
    groups = connected_components(candidate_links(firsts.select("doc_id", "registers"), percent / 100 - MARGIN, parts))
    components = connected_components(confirmed_links(docs, groups, shingle, percent, parts))
    of_set = firsts.join(components, firsts["doc_id"] == components["node"], "left").select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    result = sketches.drop("registers").join(of_set, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
