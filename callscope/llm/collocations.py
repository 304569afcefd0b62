"""Find phrases whose words stand together more often than chance, counted exactly.

Phrases are counted in two passes. The first hashes each phrase to one of so many
slots that few phrases share one, and adds up the counts of every slot. Tasks send
them as sorted, packed numbers, about as much as the text itself, and each range of
slots is added up on its own. The second pass counts the phrases themselves, but
only those in slots that were found min_count times. A frequent phrase is always
among them; a rare one that is counted along with them is dropped at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm import wordhash
from callscope.llm.exchange import document_parts, pack, unpack_all
from callscope.session import stored

#: Words in the longest phrase, and occurrences of a phrase that counts as frequent.
LONGEST = 5
MIN_COUNT = 100
#: Phrases reported for each language.
TOP = 2000
#: UTF-8 bytes of text that a task holds as words at a time (a longer text is held alone).
SLICE_BYTES = 1 << 23
#: Phrases are hashed to 2 ** SLOT_BITS slots; the table of frequent ones tells 2 ** TABLE_BITS apart (16 MB).
SLOT_BITS = 36
TABLE_BITS = 27
#: Occurrences of phrases that a task gathers before it counts their slots and sends them on.
HELD_SLOTS = 1 << 23
#: Counts that a task gathers before it adds up equal phrases and sends them on.
HELD_PHRASES = 1 << 21

_WORD, _SPACE, _STOP = 0, 1, 2
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[0x20, 0x09]] = _SPACE
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = _STOP


class Words:
    """The lower-case words of some documents, numbered, with the piece of text and the language of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: pa.Array) -> None:
        data = wordhash.lower_ascii(data)
        kinds = _KINDS[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        solid = kinds == _WORD
        starts = np.flatnonzero(solid & np.r_[True, ~solid[:-1] | edge[1:-1]][: len(data)])
        ends = np.flatnonzero(solid & np.r_[~solid[1:] | edge[1:-1], True][: len(data)]) + 1
        text = (np.searchsorted(offsets, starts, side="right") - 1).astype(np.int32)
        self.piece = np.searchsorted(np.flatnonzero(kinds == _STOP), starts).astype(np.int32) + text
        bounds = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[solid])).dictionary_encode()
        self.word, self.vocabulary = words.indices.to_numpy(), words.dictionary
        self._codes = np.array([xxhash.xxh64_intdigest(w) for w in self.vocabulary.to_pylist()], dtype=np.uint64)
        named = languages.dictionary_encode()
        self.languages = named.dictionary.to_pylist()
        self.language = named.indices.to_numpy()[text]

    def slots(self, at: np.ndarray, size: int) -> np.ndarray:
        """The slots of the phrases of size words at some places, the same for a phrase and language in every task."""
        codes = np.array([crc32(name.encode()) for name in self.languages], dtype=np.uint64)[self.language[at]]
        for next_word in range(size):
            codes = wordhash.mix(codes * np.uint64(31) + self._codes[self.word[at + next_word]])
        return (codes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def followed(self, at: np.ndarray, size: int) -> np.ndarray:
        """Whether the phrases of size words at some places have another word after them in their piece."""
        last = np.minimum(at + size, len(self.word) - 1)
        return (at + size < len(self.word)) & (self.piece[last] == self.piece[at])

    def phrases(self, longest: int, wanted: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Size, first places and counts of all wanted phrases, shorter ones first.

        wanted gets size and first places of all phrases of one size whose parts
        are wanted too, and tells which to keep.
        """
        at = np.arange(len(self.word))
        numbers = self.language.astype(np.int64)
        for size in range(1, longest + 1):
            if not len(at):
                return
            numbers, distinct = pd.factorize(numbers * len(self.vocabulary) + self.word[at + size - 1])
            counts = np.bincount(numbers)
            first = np.empty(len(distinct), dtype=np.int64)
            first[numbers[::-1]] = at[::-1]
            keep = wanted(size, first)
            yield size, first[keep], counts[keep]
            kept = keep[numbers]
            at, numbers = at[kept], numbers[kept]
            follows = np.zeros(len(self.word) + 1, dtype=bool)
            follows[at] = True
            longer = follows[at + 1] & self.followed(at, size)
            at, numbers = at[longer], numbers[longer]

    def strings(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of size words at some places, as words joined by single spaces."""
        words = [self.vocabulary.take(pa.array(self.word[at + i])) for i in range(size)]
        return pc.binary_join_element_wise(*words, " ")


def _read(batch: pa.RecordBatch) -> Iterator[Words]:
    for row, data, offsets in wordhash.text_slices(batch.column("text"), SLICE_BYTES):
        yield Words(data, offsets, batch.column("lang").slice(row, len(offsets) - 1))


def note_phrases(docs: DataFrame, longest: int, min_count: int) -> np.ndarray:
    """A bit for each part of the slots: whether phrases in one of its slots are found min_count times in all."""
    block_bits = min(TABLE_BITS - 3, document_parts(docs).bit_length())
    width = SLOT_BITS - block_bits

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        slots = np.concatenate(held)
        held.clear()
        slots.sort()
        starts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]][: len(slots)])
        slots, counts = slots[starts], np.diff(starts, append=len(slots))
        blocks, starts = np.unique(slots >> width, return_index=True)
        ends = np.r_[starts[1:], len(slots)]
        rows = [pack(slots[i:j] - (block << width), counts[i:j]) for block, i, j in zip(blocks, starts, ends)]
        return pa.record_batch([pa.array(blocks, pa.int64()), pa.array(rows, pa.binary())], ["block", "counts"])

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for words in _read(batch):
                at = np.arange(len(words.word))
                for size in range(1, longest + 1):
                    held.append(words.slots(at, size))
                    at = at[words.followed(at, size)]
                if sum(map(len, held)) > HELD_SLOTS:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    def note(key: tuple, found: pa.Table) -> pa.Table:
        slots, counts = unpack_all(found.column("counts"), 2)
        order = np.argsort(slots)
        slots = slots[order]
        starts = np.flatnonzero(np.r_[True, np.diff(slots) != 0])
        frequent = slots[starts[np.add.reduceat(counts[order], starts) >= min_count]]
        noted = np.zeros(1 << (TABLE_BITS - block_bits), dtype=bool)
        noted[frequent >> (SLOT_BITS - TABLE_BITS)] = True
        return pa.table({"block": [key[0].as_py()], "bits": [np.packbits(noted).tobytes()]})

    mined = docs.mapInArrow(mine, "block long, counts binary")
    found = mined.groupBy("block").applyInArrow(note, "block long, bits binary").toArrow()
    table = np.zeros((1 << block_bits, 1 << (TABLE_BITS - block_bits - 3)), dtype=np.uint8)
    for block, bits in zip(found["block"].to_pylist(), found["bits"].to_pylist()):
        table[block] = np.frombuffer(bits, dtype=np.uint8)
    return table.reshape(-1)


def count_phrases(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """Every phrase of one to longest words found at least min_count times in a language: lang, phrase, count.

    The empty phrase stands for all words of a language. See phrase_collocations() for what counts as a phrase.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    table = note_phrases(docs, longest, min_count)

    def found(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for words in _read(batch):
            names = pa.array(words.languages, pa.string())

            def noted(size: int, at: np.ndarray) -> np.ndarray:
                bits = words.slots(at, size) >> (SLOT_BITS - TABLE_BITS)
                return (table[bits >> 3] << (bits & 7).astype(np.uint8) & 128).astype(bool)

            own = np.bincount(words.language, minlength=len(names))
            yield pa.table([names, pa.array([""] * len(names), pa.string()), pa.array(own)], ["lang", "phrase", "count"])
            for size, at, counts in words.phrases(longest, noted):
                yield pa.table([names.take(pa.array(words.language[at])), words.strings(at, size), pa.array(counts)], ["lang", "phrase", "count"])

    def added(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        sums = pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("count", "sum")])
        return iter(sums.select(["lang", "phrase", "count_sum"]).rename_columns(["lang", "phrase", "count"]).to_batches())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The counts of a task, added up before they leave it."""
        held: list[pa.Table] = []
        for batch in batches:
            for counts in found(batch):
                held.append(counts)
                if sum(map(len, held)) > HELD_PHRASES:
                    yield from added(held)
                    held = []
        if held:
            yield from added(held)
        held.clear()
        pa.default_memory_pool().release_unused()  # else the worker keeps it while it serves other tasks

    counts = docs.mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return counts.where((F.col("count") >= min_count) | (F.col("phrase") == ""))


def phrase_collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of each language that stand out most from chance.

    Texts are cut into pieces at ``.,;:!?`` and line ends, pieces into words at
    spaces and tabs; A-Z count as a-z. Candidates are phrases of 2 to longest
    words found a >= min_count times, overlaps included. A cut after the first
    words gives the counts l and r of both parts, and the score
    floor(1000 * a * n / (l * r)) with n words in the language; the cut of the
    lowest score counts, the earliest of equals. A candidate inside a longer one
    that is as frequent is left out.

    Returns lang, rank, phrase, a, l, r, n and score for the top phrases of each
    language by score, then a, then phrase. A null lang counts as ``und``, a
    null text as empty; a language without such phrases has no rows. Only the
    columns text and lang are read, and equal rows count as often as they stand.
    """
    counted = stored(count_phrases(docs, longest, min_count), "phrases")
    totals = counted.where("phrase = ''").select("lang", F.col("count").alias("n"))
    phrases = counted.where("phrase <> ''")
    words = F.split("phrase", " ", -1)
    candidates = phrases.select("lang", "phrase", F.col("count").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(first: str, size: str) -> F.Column:
        return F.array_join(F.expr(f"slice(words, {first}, {size})"), " ")

    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
    cuts = cuts.select("lang", "phrase", "a", "k", part("1", "k").alias("head"), part("k + 1", "size(words) - k").alias("tail"))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
    exact = "(cast(1000 * a AS decimal(19, 0)) * cast(n AS decimal(19, 0))) div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))"
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr(exact).alias("score"), "k", "a", "l", "r", "n")).alias("cut"))

    # What lies in a longer candidate of the same count also lies in one that is longer by one word.
    longer = candidates.where(F.size("words") > 2).withColumn("inner", F.explode(F.array(part("1", "size(words) - 1"), part("2", "size(words) - 1"))))
    covering = longer.groupBy("lang", F.col("inner").alias("phrase")).agg(F.max("a").alias("covered"))
    left = lowest.join(covering, ["lang", "phrase"], "left").where("covered IS NULL OR covered < cut.a").select("lang", "phrase", "cut.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within hash buckets, so that no task sorts all phrases of a language.
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = left.withColumn("place", F.row_number().over(Window.partitionBy("lang", bucket).orderBy(*order))).where(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
