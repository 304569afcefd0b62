"""Joins that stay balanced when one key holds a large share of the rows.

A call log is dominated by a few callers (a shared test line can make a tenth
of all calls or more).  Joining per-customer figures back onto calls on
customer_id would send every row of such a caller to one task.  Here the few
heaviest keys are found with a distributed top-k, and their rows are joined with
a broadcast of just these keys' lookup rows, without a shuffle. All other rows
join as usual. The hot-key list is bounded (at most HOT_KEYS values), whatever
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys treated as hot: the heaviest HOT_KEYS by row count.  The list travels
# in the plan as literals, so its size is fixed by this bound, not by the data.
HOT_KEYS = 64


def heaviest_keys(counts: DataFrame, key: str, count_col: str, top: int = HOT_KEYS) -> list:
    """The `top` keys with the most rows: a distributed top-k, at most `top` values to the driver."""
    return [r[key] for r in counts.orderBy(F.col(count_col).desc(), F.col(key)).limit(top).select(key).collect()]


def hot_key_join(rows: DataFrame, lookup: DataFrame, key: str, hot: list, how: str = "left") -> DataFrame:
    """Join `lookup` (one row per key) onto `rows` on `key`; rows of the hot keys are not shuffled.

    Each task holds its part of `lookup` in memory, so the many rows need no sorting.
    """
    hot = [k for k in hot if k is not None]
    if not hot:
        return rows.join(lookup.hint("shuffle_hash"), key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    few = F.broadcast(lookup.where(is_hot))
    return rows.where(is_hot).join(few, key, how).unionByName(rows.where(~is_hot).join(lookup.where(~is_hot).hint("shuffle_hash"), key, how))


def attach_key_counts(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add `name`: the number of rows sharing this row's `key`, skew-safe.

    The counts are a partial-then-final aggregate (map-side combine).
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    hot = heaviest_keys(counts, key, name)
    return hot_key_join(rows, counts, key, hot)
