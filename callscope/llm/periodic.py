"""Find words that repeat in a steady period within a text, by maximal pairs.

A run of period q that starts at word s shows as a pair: the text from s and
the text from s + q agree for exactly the run's length less q, and the words
before the two differ. The intervals of the suffix array (suffixes with a common
prefix) are visited from the deepest up. Each lists its suffixes by place, and
each suffix belongs to the class of the word before it. Two suffixes from
different parts of an interval and of different classes are a maximal pair; if
they lie no further apart than their common prefix is long, they are a run as
they stand, and nothing needs to be extended.

Within the shortest period, s + q is the next place after s where the common
prefix stands, so only neighbours in an interval's list need a look.
"""

from __future__ import annotations

from bisect import bisect
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in the shortest run that counts.
SHORTEST = 12
RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _suffix_ranks(codes: np.ndarray, least: int) -> np.ndarray | None:
    """The place of each suffix in their order, or None if no string of least words stands twice."""
    ranks, reach = codes, 1
    while True:
        later = np.zeros(len(codes), dtype=np.int64)
        later[:-reach] = ranks[reach:] + 1
        distinct, ranks = np.unique(ranks * (len(codes) + 1) + later, return_inverse=True)
        reach *= 2
        if len(distinct) == len(codes):
            return None if reach <= least else ranks


def _common_prefixes(codes: list[int], ranks: list[int], order: list[int]) -> list[int]:
    """For each suffix in their order, the words it shares with the one before; and a last 0."""
    shared, common = [0] * (len(order) + 1), 0
    for place, rank in enumerate(ranks):
        if rank:
            other = order[rank - 1]
            while codes[place + common] == codes[other + common]:
                common += 1
            shared[rank] = common
            common = max(common - 1, 0)
        else:
            common = 0
    return shared


def find_runs(words: list, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """All runs in a list of words as (start, length, period), sorted.

    A run is a stretch of at least two periods and at least shortest words that
    no neighbouring word extends; its period is the smallest one.
    """
    if len(words) < shortest:
        return []
    numbers: dict = {}
    codes = [numbers.setdefault(w, len(numbers)) for w in words]
    least = -(-shortest // 2)
    ranks = _suffix_ranks(np.array(codes, dtype=np.int64), least)
    if ranks is None:
        return []
    order = np.argsort(ranks).tolist()
    codes.append(-1)  # differs from every word, after the last and (as index -1) before the first
    periods: dict[tuple[int, int], int] = {}

    def joined(one: list[int], other: list[int], depth: int) -> list[int]:
        """The places of two parts of an interval; pairs between the parts that are runs are noted."""
        few, many = sorted((one, other), key=len)
        for place in few:
            at = bisect(many, place)
            before, after = many[max(at - 1, 0) : at], many[at : at + 1]
            for left, right in [(p, place) for p in before] + [(place, p) for p in after]:
                apart = right - left
                if apart <= depth and codes[left - 1] != codes[right - 1] and codes[left + depth] != codes[right + depth] and apart + depth >= shortest:
                    stretch = (left, apart + depth)
                    periods[stretch] = min(apart, periods.get(stretch, apart))
            many.insert(at, place)
        return many

    open_intervals: list[tuple[int, list[int]]] = []
    places = [order[0]]
    for rank, depth in enumerate(_common_prefixes(codes, ranks.tolist(), order)[1:], 1):
        while open_intervals and open_intervals[-1][0] >= max(depth, least):
            deeper, held = open_intervals.pop()
            places = joined(held, places, deeper)
        if depth >= least:
            open_intervals.append((depth, places))
        places = order[rank : rank + 1]
    return sorted((start, length, period) for (start, length), period in periods.items())


def collapse_runs(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run holds after its first period."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return list(compress(words, kept))


def periodic_runs(text: Column | str, shortest: int = SHORTEST) -> Column:
    """The runs of each whole text, and the text with every run cut to its first period.

    A struct of runs (start as a word number from 0, length and period in words,
    by start, then period) and collapsed (the kept words joined by single
    spaces). Words are runs of characters other than ASCII spaces. A null or
    empty text has no runs and collapses to an empty one.
    """

    @F.arrow_udf(RUNS)
    def search(texts: pa.Array) -> pa.Array:
        found, collapsed = [], []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            runs = find_runs(words, shortest)
            found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
            collapsed.append(b" ".join(collapse_runs(words, runs)))
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return pa.StructArray.from_arrays([pa.array(found, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return search(text)
