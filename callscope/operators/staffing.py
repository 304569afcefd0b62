"""How many human agents each hour of the week needs."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import day_name, exact_mean
from callscope.operators.cleaning import NO_AGENT


def agents_needed(load: float, handle_seconds: float, target: float, answer_seconds: float) -> tuple[int, float]:
    """The fewest agents that answer the target share of callers in time, and the share they reach.

    Erlang C: calls arrive independently and callers wait in one queue. `load`
    is the mean number of calls in progress; fewer agents than that never catch
    up. The share of calls that would be lost without a queue is carried from
    one number of agents to the next, which neither overflows nor underflows.
    """
    if not handle_seconds > 0:
        return 1, 1.0
    agents, lost = 0, 1.0
    while True:
        agents += 1
        lost = load * lost / (agents + load * lost)
        if agents > load:
            waits = agents * lost / (agents - load * (1 - lost))
            answered = 1 - waits * math.exp(-(agents - load) * answer_seconds / handle_seconds)
            if answered >= target:
                return agents, answered


def staffing_plan(clean: DataFrame, target: float = 0.8, answer_seconds: float = 20) -> DataFrame:
    """Per weekday and hour: calls that human agents take, and the agents needed to answer them in time.

    calls_per_hour is the mean over all dates of that weekday between the
    table's first and last date, those without calls included. `load` is the
    mean number of calls in progress. Agents suffice if the share `target` of
    callers waits at most `answer_seconds`. The result has at most 168 rows, so
    the queue formula runs on few numbers however many calls there are.
    """
    span = clean.agg(F.min("call_date").alias("first"), F.max("call_date").alias("last")).where("first IS NOT NULL")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    weekdays = dates.groupBy(day_name("date").alias("day_of_week")).agg(F.count(F.lit(1)).alias("dates"))
    taken = clean.where(F.col("agent_id") != NO_AGENT).groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("calls"), F.coalesce(exact_mean("call_duration"), F.lit(0.0)).alias("handle_seconds"))
    hours = taken.join(F.broadcast(weekdays), "day_of_week").withColumn("calls_per_hour", F.col("calls") / F.col("dates"))
    hours = hours.withColumn("load", F.col("calls_per_hour") * F.col("handle_seconds") / 3600)

    @F.pandas_udf("agents int, service_level double")
    def needed(load: pd.Series, handle_seconds: pd.Series) -> pd.DataFrame:
        found = [agents_needed(x, s, target, answer_seconds) for x, s in zip(load, handle_seconds)]
        return pd.DataFrame(found, columns=["agents", "service_level"])

    return hours.withColumn("needed", needed("load", "handle_seconds")).select(
        "day_of_week", "hour", "calls_per_hour", "handle_seconds", "load", "needed.agents", "needed.service_level"
    ).orderBy("day_of_week", "hour")
