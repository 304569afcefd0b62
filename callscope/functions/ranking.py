"""Ordered computations without a single-task global sort.

A running total or a rank over a whole class of rows would, written as one
window per class, put every row of the class in one task.  Here rows are first
cut into many ordered buckets (by value range or by hash prefix), each bucket
is ordered on its own, and bucket offsets come from a small table of bucket
totals that is cheap to scan in order.  The result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import stable_hash

_SIGN_BIT = -(1 << 63)


def running_sums(df: DataFrame, part_cols: list[str], order_col: str, value_cols: list[str], buckets: int = 256) -> DataFrame:
    """Add `cum_<v>`: the sum of v over rows of the same part with order_col <= this row's.

    `df` holds one row per distinct (part, order_col), without NULL in
    order_col. The ranges are cut at estimated quantiles, so clustered values
    spread over tasks too; at most `buckets` cuts reach the driver.
    """
    edges = sorted(set(df.approxQuantile(order_col, [i / buckets for i in range(1, buckets)], 1 / (4 * buckets))))
    b = F.size(F.filter(F.lit(edges), lambda edge: edge < F.col(order_col))) if edges else F.lit(0)
    with_b = df.withColumn("_bucket", b.cast("int"))
    totals = with_b.groupBy(*part_cols, "_bucket").agg(*[F.sum(v).alias(f"_bt_{v}") for v in value_cols])
    before = Window.partitionBy(*part_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_bt_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    inside = Window.partitionBy(*part_cols, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    out = with_b.join(offsets, [*part_cols, "_bucket"])
    return out.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.sum(v).over(inside)).alias(f"cum_{v}") for v in value_cols],
    )


def hash_order_key(key_cols: list[str], seed: int) -> Column:
    """A seeded 64-bit hash of the key columns, the order rows are ranked in."""
    return stable_hash(*key_cols, seed=seed)


def rank_by_hash(df: DataFrame, part_col: str, key_cols: list[str], seed: int, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add `_rank` (0-based) within each `part_col` value, in seeded-hash order of the keys.

    Rows with equal keys are adjacent; ties on the hash are broken by the
    keys.  The hash's top bits cut each part into ordered buckets of about
    `rows_per_bucket` rows; each bucket is ranked in its own task.
    """
    n = df.count()
    bits = max(0, min(20, math.ceil(math.log2(max(1, n) / rows_per_bucket)))) if n > rows_per_bucket else 0
    u = hash_order_key(key_cols, seed)
    keyed = df.withColumn("_u", u)
    if bits:
        flipped = F.col("_u").bitwiseXOR(F.lit(_SIGN_BIT))
        keyed = keyed.withColumn("_bucket", F.shiftrightunsigned(flipped, 64 - bits).cast("int"))
    else:
        keyed = keyed.withColumn("_bucket", F.lit(0))
    totals = keyed.groupBy(part_col, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(part_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(part_col, "_bucket", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(part_col, "_bucket").orderBy("_u", *key_cols)
    return (
        keyed.join(F.broadcast(offsets), [part_col, "_bucket"])
        .withColumn("_rank", F.col("_off") + F.row_number().over(inside) - 1)
        .drop("_u", "_bucket", "_off")
    )
