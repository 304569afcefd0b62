"""Pack token sequences of fixed capacity with as little padding as possible.

The lengths of all pieces form a histogram of at most ``capacity`` entries,
whatever the corpus. Over it the configuration linear program (how many
sequences to fill with each combination of lengths) is solved by multiplicative
weights: each round prices the lengths, finds the most valuable combination by
knapsack dynamic programming, fills a share of the sequences with it, and
lowers the prices of what it used. Shares are whole numbers, so the solution
comes out rounded; what is left over is packed best-fit, longest first.

The result is a short table of slots. Each piece looks its place up there by
its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.bpe import load_bpe
from callscope.llm.corpus import map_arrow
from callscope.session import stored

#: Rounds of the multiplicative-weights solver, and how strongly use lowers a length's price.
ROUNDS = 200
PRICE_STEP = 20.0
#: Pieces that one task ranks within a length.
RANKED_ROWS = 250_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Encode doc_id and text, close each document with end_id and cut those longer than capacity.

    All pieces but a document's first are full. A null or empty text gives one
    piece that holds end_id alone.
    """

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bpe, rows = load_bpe(tokenizer_json), []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.append(bpe.encode(text.as_py() or ""), end_id).astype("<u4")
            first = len(ids) % capacity or capacity
            starts = [0, *range(first, len(ids), capacity)]
            for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], names)

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), cut, PIECES)


def best_combination(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How often each length stands in the most valuable combination that fits (an unbounded knapsack)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for size in range(int(lengths[0]), capacity + 1):
        fitting = int(np.searchsorted(lengths, size, side="right"))
        values = best[size - lengths[:fitting]] + prices[:fitting]
        pick = int(values.argmax())
        best[size], last[size] = (values[pick], pick) if values[pick] > best[size - 1] else (best[size - 1], -1)
    used, size = np.zeros(len(lengths), dtype=np.int64), capacity
    while size > 0:
        if last[size] >= 0:
            used[last[size]] += 1
            size -= int(lengths[last[size]])
        else:
            size -= 1
    return used


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Fill sequences with all the lengths counted: (number of sequences, the lengths in each).

    Histograms of a few awkward lengths (say, all near half the capacity) can
    leave the solver's rounded answer behind plain best fit, which then stands.
    """
    solved, plain = solve_combinations(counts, capacity), best_fit(counts, capacity)
    return min(solved, plain, key=lambda groups: sum(times for times, _ in groups))


def solve_combinations(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """The configuration program by multiplicative weights, its whole-number rest by best fit."""
    lengths = np.array(sorted(counts), dtype=np.int64)
    total = np.array([counts[x] for x in lengths.tolist()], dtype=np.int64)
    left, groups = total.copy(), []
    for done in range(ROUNDS):
        open_ = np.flatnonzero(left)
        if not len(open_):
            break
        prices = lengths[open_] * np.exp(PRICE_STEP * (left[open_] / total[open_] - (1 - done / ROUNDS)))
        used = best_combination(lengths[open_], prices, capacity)
        share = int((left[open_][used > 0] // used[used > 0]).min())
        goal = int(np.ceil(left @ lengths / capacity / (ROUNDS - done)))
        if share:
            times = min(share, goal)
            left[open_] -= used * times
            groups.append((times, np.repeat(lengths[open_], used)[::-1].tolist()))
    return groups + best_fit(dict(zip(lengths.tolist(), left.tolist())), capacity)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Best fit, longest first, moving all equal sequences at once: (number of sequences, the lengths in each)."""
    by_room: dict[int, list[tuple[int, list[int]]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, groups in by_room.items() if r >= length and groups), default=capacity)
            times, filled = by_room[room].pop() if by_room.get(room) else (-(-left // (capacity // length)), [])
            fit = min(room // length, max(1, left // times))
            moved = min(times, left // fit)
            if moved < times and filled:
                by_room[room].append((times - moved, filled))
            by_room.setdefault(room - fit * length, []).append((moved, filled + [length] * fit))
            left -= moved * fit
    return [group for groups in by_room.values() for group in groups]


def slot_table(groups: list[tuple[int, list[int]]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: first rank, sequence of that rank, and offset, of every run of slots."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for times, filled in groups:
        offset = 0
        for length in filled:
            runs.setdefault(length, []).append((taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + times
            offset += length
        sequence += times
    return {length: tuple(np.array(c, dtype=np.int64) for c in zip(*rows)) for length, rows in runs.items()}


def rank_in_length(pieces: DataFrame) -> DataFrame:
    """Add rank, from 0 without gaps among the pieces of one length.

    A length that very many pieces share is ranked in parts of about
    RANKED_ROWS rows, which start where the part before them ends.
    """
    sizes = pieces.groupBy("length").agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / RANKED_ROWS)).alias("parts"))
    dealt = pieces.join(F.broadcast(sizes), "length").withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), "parts"))
    counts = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("within", F.row_number().over(within) - 1)
    return ranked.join(firsts, ["length", "part"]).withColumn("rank", F.col("first") + F.col("within"))


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document's tokens in sequences of at most capacity tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset per
    piece; a sequence's pieces follow each other from offset 0 without gaps.
    An empty table gives an empty result; documents that share a doc_id are
    packed each on their own; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_json, capacity, end_id), "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = slot_table(pack_histogram(histogram, capacity))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, ranks = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        sequences, offsets = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
        for value in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == value)
            first, sequence, offset = slots[value]
            run = np.searchsorted(first, ranks[rows], side="right") - 1
            sequences[rows] = sequence[run] + ranks[rows] - first[run]
            offsets[rows] = offset[run]
        return pa.StructArray.from_arrays([pa.array(sequences), pa.array(offsets)], ["sequence_id", "offset"])

    placed = rank_in_length(pieces).withColumn("place", place("length", "rank"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
