"""Approximate answers for very large call logs, with bounded memory per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import month_label
from callscope.schema import STATUSES


def approx_duration_quartiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per status: exact count of known durations and approximate P25, P50, P75.

    percentile_approx keeps a quantile summary of fixed size per group; its
    rank error is at most n / accuracy, and every value it returns is a
    duration that occurs.
    """
    g = (
        calls.where(F.col("call_status").isin(*STATUSES) & F.col("duration").isNotNull())
        .groupBy("call_status")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.percentile_approx("duration", [0.25, 0.5, 0.75], accuracy).alias("q"),
        )
    )
    order = F.array_position(F.array(*[F.lit(s) for s in STATUSES]), F.col("call_status"))
    return g.select(
        "call_status", "calls", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    ).orderBy(order)


def approx_unique_callers_by_month(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact rows and a HyperLogLog++ estimate of distinct callers."""
    return (
        calls.groupBy(month_label("call_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("calls"), F.approx_count_distinct("customer_id", rsd).alias("unique_callers"))
        .orderBy("month")
    )


# Items the frequent-items sketch tracks: its count error stays under 0.05% of all rows.
TRACKED = 10_000


def approx_top_callers(calls: DataFrame, share: float = 0.0075) -> DataFrame:
    """Customers with about `share` of all rows or more, with approximate counts, in one pass.

    Counts come from a frequent-items sketch of fixed size.  With the default
    cut every customer with 1% of rows is kept and none under 0.5%.
    """
    most = math.ceil(1 / share)  # no more customers than this can hold such a share
    sketch = calls.agg(
        F.expr(f"approx_top_k(customer_id, {most}, {TRACKED})").alias("top"), F.count(F.lit(1)).alias("_all")
    )
    return (
        sketch.select("_all", F.inline("top").alias("customer_id", "approx_calls"))
        .where(F.col("approx_calls") >= F.col("_all") * F.lit(share))
        .select("customer_id", F.col("approx_calls").cast("long").alias("approx_calls"))
        .orderBy(F.col("approx_calls").desc(), "customer_id")
    )
