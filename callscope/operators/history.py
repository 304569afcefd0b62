"""What was known about a customer when a call began: features that never look ahead.

A call becomes known once its record has landed, which can be weeks after the
call. Each record therefore takes effect at an instant of its own, and leaves
the last week's count at another. A call's features are running totals of these
effects before its start.

Totals run within one hour of one customer. What earlier hours add comes from a
table of one row per customer and hour, so that a customer with a third of all
calls is spread over as many tasks as there are hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import call_start
from callscope.operators.operations import epoch_seconds

_MICROS = 1_000_000
_HOUR = 3600 * _MICROS
_WEEK = 7 * 24 * _HOUR
_TOTALS = ["known", "completed", "failed", "recent"]


def customer_history_features(records: DataFrame) -> DataFrame:
    """Per row of `records` (distinct call records): its label and what was known of its customer at its start.

    Known are the customer's rows whose created_at, on the UTC clock, lies
    before the call's start. known_calls, known_completed and known_failed
    (failed or dropped) count them; calls_7d counts those that started at most
    seven days before the call. hours_since_last and last_status describe the
    known call that started last (ties: greatest call_id, then status), and are
    NULL if nothing is known. A call without a readable start is left out.
    """
    status = F.col("call_status")
    calls = records.select("call_id", "customer_id", "call_status", "created_at", call_start().alias("call_start")).where("call_start IS NOT NULL")
    start = epoch_seconds("call_start") * _MICROS
    calls = calls.withColumn("landed", F.unix_micros("created_at"))
    leaves = start + _WEEK
    in_week = (F.col("landed") < leaves).cast("int")

    def effect(at, asks, known, recent):
        return F.struct(at.alias("at"), F.lit(asks).alias("asks"), F.lit(known).alias("known"), recent.alias("recent"))

    steps = calls.withColumn("step", F.explode(F.array(
        effect(start, True, 0, F.lit(0)),
        effect(F.col("landed"), False, 1, in_week),
        effect(leaves, False, 0, -in_week),
    ))).select("call_id", "customer_id", "call_status", "call_start", "step.*").where("at IS NOT NULL")
    # A call that leaves the last week needs no name. Three rows of each call are shuffled, so they are kept short.
    steps = steps.withColumn("call_id", F.when(F.col("asks") | (F.col("known") == 1), F.col("call_id")))
    steps = steps.withColumn("slice", F.floor(F.col("at") / F.lit(_HOUR)))

    def counted(rows):
        return rows.withColumn("start", start).select(
            "*",
            (F.col("known") * status.eqNullSafe("Completed").cast("int")).alias("completed"),
            (F.col("known") * F.coalesce(status.isin("Failed", "Dropped"), F.lit(False)).cast("int")).alias("failed"),
            F.when(F.col("known") == 1, F.struct("start", "call_id", "call_status")).alias("last"),
        )

    before = Window.partitionBy("customer_id", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("customer_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = counted(steps).groupBy("customer_id", "slice").agg(*[F.sum(c).alias(c) for c in _TOTALS], F.max("last").alias("last"), F.max("asks").alias("asked"))
    slices = slices.select(
        "customer_id", "slice", "asked", *[F.sum(c).over(earlier).alias(f"{c}_earlier") for c in _TOTALS], F.max("last").over(earlier).alias("last_earlier"))
    slices = slices.where("asked").drop("asked")
    within = counted(steps.repartition("customer_id", "slice")).select(
        "customer_id", "slice", "call_id", "call_start", "start", "call_status", "asks",
        *[F.sum(c).over(before).alias(f"{c}_before") for c in _TOTALS], F.max("last").over(before).alias("last_before"))

    def total(c):
        return (F.coalesce(f"{c}_before", F.lit(0)) + F.coalesce(f"{c}_earlier", F.lit(0))).cast("long")

    last = F.greatest("last_before", "last_earlier")
    return within.where("asks").join(slices, ["customer_id", "slice"]).select(
        "call_id",
        "call_start",
        status.eqNullSafe("Completed").cast("int").alias("label"),
        total("known").alias("known_calls"),
        total("completed").alias("known_completed"),
        total("failed").alias("known_failed"),
        total("recent").alias("calls_7d"),
        ((F.col("start") - last["start"]) / F.lit(float(_HOUR))).alias("hours_since_last"),
        last["call_status"].alias("last_status"),
    )
