"""What customers go through: their paths of call statuses, and one current profile each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import call_start, count_where, status_is
from callscope.functions.skew import heaviest_keys, hot_key_join
from callscope.schema import STATUSES

ARROW = " > "


def customer_journeys(records: DataFrame) -> DataFrame:
    """Paths of call statuses within a customer's day, with the journeys and customers that took each.

    A journey is all calls of one customer on one date, by time, call_id and
    status. Its path joins the statuses with `` > ``; a status outside the
    vocabulary is written Other. The calls of each minute are put in order
    first and the pieces then joined, so a very busy customer's day is never
    sorted call by call in one task.
    """
    calls = records.select("call_id", "customer_id", "call_date", "call_time", "call_status").distinct()
    step = F.struct("call_time", "call_id", "call_status")
    minutes = calls.groupBy("customer_id", "call_date", F.substring("call_time", 1, 5).alias("minute")).agg(
        F.array_sort(F.collect_list(step)).alias("calls"),
        F.count(F.lit(1)).alias("steps"),
        count_where(F.col("call_status").isin("Failed", "Dropped")).alias("failures"),
    )

    def named(call):
        return F.when(call["call_status"].isin(STATUSES), call["call_status"]).otherwise("Other")

    pieces = minutes.withColumn("piece", F.array_join(F.transform("calls", named), ARROW))
    journeys = pieces.groupBy("customer_id", "call_date").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("minute", "piece"))), lambda m: m["piece"]), ARROW).alias("path"),
        F.sum("steps").alias("steps"),
        F.sum("failures").alias("failures"),
    )
    by_customer = journeys.groupBy("path", "steps", "failures", "customer_id").agg(F.count(F.lit(1)).alias("journeys"))
    return by_customer.groupBy("path", "steps", "failures").agg(
        F.sum("journeys").alias("journeys"), F.count(F.lit(1)).alias("customers")
    ).orderBy(F.desc("journeys"), "path")


def customer_profiles(calls: DataFrame) -> DataFrame:
    """One row per customer: volume, outcomes, first and last call, habits, and calls still unresolved.

    `calls` holds each call once, in its latest version. Calls are ordered by
    start, then call_id. main_flow and main_language are the commonest known
    values, the smallest text on ties. Unresolved are the calls after the
    customer's last completed one, or all if none was completed.
    """
    calls = calls.select("call_id", "customer_id", "call_status", "voicebot_flow", "language", call_start().alias("start"))
    place = F.struct("start", "call_id")
    totals = calls.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("calls"),
        count_where(status_is("Completed")).alias("completed"),
        count_where(F.col("call_status").isin("Failed", "Dropped")).alias("failed"),
        F.min("start").alias("first_call"),
        F.max(F.struct("start", "call_id", "call_status")).alias("last"),
        F.max(F.when(status_is("Completed"), place)).alias("solved"),
    )
    solved = totals.select("customer_id", "solved")
    compared = hot_key_join(calls, solved, "customer_id", heaviest_keys(totals, "customer_id", "calls"))
    unresolved = compared.groupBy("customer_id").agg(count_where(F.col("solved").isNull() | (place > F.col("solved"))).alias("unresolved_calls"))

    habits = calls.select("customer_id", F.explode(F.array(
        F.struct(F.lit("flow").alias("kind"), F.col("voicebot_flow").alias("value")),
        F.struct(F.lit("language").alias("kind"), F.col("language").alias("value")),
    )).alias("h")).select("customer_id", "h.*").where("value IS NOT NULL")
    counted = habits.groupBy("customer_id", "kind", "value").agg((-F.count(F.lit(1))).alias("rarity"))

    def commonest(kind: str):
        return F.min(F.when(F.col("kind") == kind, F.struct("rarity", "value")))["value"]

    habits = counted.groupBy("customer_id").agg(commonest("flow").alias("main_flow"), commonest("language").alias("main_language"))
    return totals.join(unresolved, "customer_id").join(habits, "customer_id", "left").select(
        "customer_id", "calls", "completed", "failed", "first_call", F.col("last.start").alias("last_call"),
        F.col("last.call_status").alias("last_status"), "main_flow", "main_language", "unresolved_calls",
    )
