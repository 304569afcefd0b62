"""The twelve call-table reports, from peak hours to SIP codes.

All reports read `calls`: the distinct rows of the raw log (exact copies count
once, both rows of a conflicting key count), text compared exactly as stored,
and the duration text read as a number.  Each report is one grouped aggregate
(partial aggregation on the map side, one shuffle on the group keys); the
total behind a share is summed in one task from the grouped rows, one per value
of a vocabulary.  Means and percentages are rounded half up on exact integers and
decimals, so they do not depend on row order or partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import (
    call_date_of,
    count_where,
    day_name,
    exact,
    hour_of_time,
    mean_half_up,
    month_label,
    parse_duration,
    pct_half_up,
    round_half_up,
    sip_description,
    status_is,
    with_total,
)
from callscope.functions.copies import distinct_rows
from callscope.schema import NO_AGENT, RAW_COLUMNS, STATUSES


def prepare_calls(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with a typed `call_date` and a numeric `duration`.

    Text columns stay exactly as stored.
    """
    return typed_report_rows(distinct_rows(raw.select(*RAW_COLUMNS)))


def typed_report_rows(distinct: DataFrame) -> DataFrame:
    """Already distinct raw rows with a typed `call_date` and a numeric `duration`."""
    return distinct.withColumn("call_date", call_date_of("call_date")).withColumn(
        "duration", parse_duration("call_duration")
    )


def _total() -> Column:
    return F.col("_total")


def _duration_parts() -> list[Column]:
    return [F.sum(exact("duration")).alias("_dsum"), F.count("duration").alias("_dn")]


def _mean(scale: int = 1) -> Column:
    return mean_half_up(F.col("_dsum"), F.col("_dn"), scale)


def peak_hours(calls: DataFrame) -> DataFrame:
    """Load per hour of day: share of all calls, completed, failed, mean seconds."""
    g = calls.groupBy(hour_of_time("call_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("total_calls"),
        count_where(status_is("Completed")).alias("completed"),
        count_where(status_is("Failed")).alias("failed"),
        *_duration_parts(),
    )
    return with_total(g, "total_calls").select(
        "hour_of_day",
        "total_calls",
        pct_half_up(F.col("total_calls"), _total()).alias("pct_of_day"),
        "completed",
        "failed",
        _mean().alias("avg_duration_sec"),
    ).orderBy(F.col("total_calls").desc(), F.col("hour_of_day"))


def daily_volume(calls: DataFrame, as_of: dt.date | str | None = None, days: int = 90) -> DataFrame:
    """Per date from `as_of` minus `days` onwards: volume, outcomes, mean seconds."""
    start_from = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    g = (
        calls.where(F.col("call_date") >= F.date_sub(start_from, days))
        .groupBy("call_date")
        .agg(
            F.count(F.lit(1)).alias("total_calls"),
            count_where(status_is("Completed")).alias("completed"),
            count_where(status_is("Failed")).alias("failed"),
            *_duration_parts(),
        )
    )
    return g.select(
        "call_date",
        day_name("call_date").alias("day_name"),
        "total_calls",
        "completed",
        "failed",
        _mean().alias("avg_duration"),
    ).orderBy("call_date")


def _status_rank(c: str = "call_status") -> Column:
    pos = F.array_position(F.array(*[F.lit(s) for s in STATUSES]), F.col(c))
    return F.when(pos > 0, pos).otherwise(F.lit(len(STATUSES) + 1))


def duration_by_status_flow(calls: DataFrame) -> DataFrame:
    """Duration statistics per status and flow over calls with a known duration."""
    g = (
        calls.where(F.col("duration").isNotNull())
        .groupBy("call_status", "voicebot_flow")
        .agg(
            F.count(F.lit(1)).alias("total_calls"),
            *_duration_parts(),
            F.min(exact("duration")).alias("_min"),
            F.max(exact("duration")).alias("_max"),
            F.stddev_pop("duration").alias("_sd"),
        )
    )
    return g.select(
        "call_status",
        "voicebot_flow",
        "total_calls",
        _mean().alias("avg_sec"),
        round_half_up(F.col("_min"), 1).alias("min_sec"),
        round_half_up(F.col("_max"), 1).alias("max_sec"),
        round_half_up(F.col("_sd"), 1).alias("std_dev"),
    ).orderBy(
        _status_rank(),
        F.col("call_status"),
        F.col("avg_sec").desc(),
        F.col("voicebot_flow").asc_nulls_first(),
    )


def _busiest(calls: DataFrame, key: str, n: int, more_than: int = 0) -> DataFrame:
    """The calls of the n keys with the most of them, the smallest keys on ties; n rows are broadcast."""
    top = calls.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > more_than).orderBy(F.desc("_n"), key).limit(n)
    return calls.join(F.broadcast(top.select(key)), key, "left_semi")


def repeat_callers(calls: DataFrame, more_than: int = 3, n: int = 50) -> DataFrame:
    """The n customers with the most calls among those with more than `more_than`."""
    g = _busiest(calls, "customer_id", n, more_than).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count_distinct("call_date").alias("unique_days"),
        F.min("call_date").alias("first_call"),
        F.max("call_date").alias("last_call"),
        *_duration_parts(),
        count_where(status_is("Completed")).alias("resolved_calls"),
        F.count_distinct("voicebot_flow").alias("flows_used"),
    )
    return (
        g.select(
            "customer_id",
            "total_calls",
            "unique_days",
            "first_call",
            "last_call",
            F.datediff("last_call", "first_call").alias("customer_lifespan_days"),
            _mean().alias("avg_duration"),
            "resolved_calls",
            "flows_used",
        )
        .orderBy(F.col("total_calls").desc(), F.col("customer_id"))
    )


def failure_breakdown(calls: DataFrame, n: int = 20) -> DataFrame:
    """The n largest groups of failed calls, with their share of all failures."""
    keys = ["sip_response_code", "call_disposition", "call_type", "city"]
    g = calls.where(status_is("Failed")).groupBy(*keys).agg(F.count(F.lit(1)).alias("failed_calls"))
    return (
        with_total(g, "failed_calls")
        .select(*keys, "failed_calls", pct_half_up(F.col("failed_calls"), _total()).alias("pct"))
        .orderBy(F.col("failed_calls").desc(), *[F.col(k).asc_nulls_first() for k in keys])
        .limit(n)
    )


def city_report(calls: DataFrame) -> DataFrame:
    """Per city and state: volume, share, outcomes, failure rate, mean seconds, customers."""
    g = calls.groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("total_calls"),
        count_where(status_is("Completed")).alias("completed"),
        count_where(status_is("Failed")).alias("failed"),
        *_duration_parts(),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return with_total(g, "total_calls").select(
        "city",
        "state",
        "total_calls",
        pct_half_up(F.col("total_calls"), _total()).alias("share_pct"),
        "completed",
        "failed",
        pct_half_up(F.col("failed"), F.col("total_calls")).alias("failure_rate_pct"),
        _mean().alias("avg_duration_sec"),
        "unique_customers",
    ).orderBy(F.col("total_calls").desc(), "city", "state")


def monthly_report(calls: DataFrame) -> DataFrame:
    """Monthly trends: volume, main outcomes, success rate, mean seconds, callers, agents."""
    g = calls.groupBy(month_label("call_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_calls"),
        *[count_where(status_is(s)).alias(s.lower()) for s in ["Completed", "Failed", "Dropped", "Transferred"]],
        *_duration_parts(),
        F.count_distinct("customer_id").alias("unique_callers"),
        F.count_distinct("agent_id").alias("agents_active"),
    )
    return g.select(
        "month",
        "total_calls",
        "completed",
        "failed",
        "dropped",
        "transferred",
        pct_half_up(F.col("completed"), F.col("total_calls")).alias("success_rate_pct"),
        _mean().alias("avg_duration_sec"),
        "unique_callers",
        "agents_active",
    ).orderBy("month")


def flow_report(calls: DataFrame) -> DataFrame:
    """Per voicebot flow: volume, mean seconds, completions, self-served and escalated."""
    g = (
        calls.where(F.col("voicebot_flow").isNotNull())
        .groupBy("voicebot_flow")
        .agg(
            F.count(F.lit(1)).alias("total_calls"),
            *_duration_parts(),
            count_where(status_is("Completed")).alias("completed"),
            count_where(F.col("call_disposition") == "Self_Served").alias("self_served"),
            count_where(F.col("call_disposition") == "Escalated_to_Agent").alias("escalated"),
        )
    )
    return g.select(
        "voicebot_flow",
        "total_calls",
        _mean().alias("avg_sec"),
        "completed",
        pct_half_up(F.col("completed"), F.col("total_calls")).alias("completion_rate"),
        "self_served",
        "escalated",
    ).orderBy(F.col("total_calls").desc(), "voicebot_flow")


def agent_report(calls: DataFrame, n: int = 20) -> DataFrame:
    """The n busiest human agents (NULL and the placeholder excluded)."""
    g = (
        _busiest(calls.where(F.col("agent_id") != F.lit(NO_AGENT)), "agent_id", n)
        .groupBy("agent_id")
        .agg(
            F.count(F.lit(1)).alias("total_handled"),
            *_duration_parts(),
            count_where(status_is("Completed")).alias("_completed"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count_distinct("call_date").alias("active_days"),
        )
    )
    return (
        g.select(
            "agent_id",
            "total_handled",
            _mean().alias("avg_sec"),
            pct_half_up(F.col("_completed"), F.col("total_handled")).alias("success_rate"),
            "unique_customers",
            "active_days",
        )
        .orderBy(F.col("total_handled").desc(), "agent_id")
    )


def language_report(calls: DataFrame) -> DataFrame:
    """Per language: volume, share among calls with a language, mean seconds, success rate."""
    g = (
        calls.where(F.col("language").isNotNull())
        .groupBy("language")
        .agg(
            F.count(F.lit(1)).alias("total_calls"),
            *_duration_parts(),
            count_where(status_is("Completed")).alias("_completed"),
        )
    )
    return with_total(g, "total_calls").select(
        "language",
        "total_calls",
        pct_half_up(F.col("total_calls"), _total()).alias("share_pct"),
        _mean().alias("avg_duration"),
        pct_half_up(F.col("_completed"), F.col("total_calls")).alias("success_rate"),
    ).orderBy(F.col("total_calls").desc(), "language")


def weekday_report(calls: DataFrame) -> DataFrame:
    """Per weekday (Sunday = 1 to Saturday = 7): volume, mean seconds, success rate."""
    g = calls.groupBy(F.dayofweek("call_date").alias("dow_num"), day_name("call_date").alias("day_name")).agg(
        F.count(F.lit(1)).alias("total_calls"),
        *_duration_parts(),
        count_where(status_is("Completed")).alias("_completed"),
    )
    return g.select(
        "dow_num",
        "day_name",
        "total_calls",
        _mean().alias("avg_duration"),
        pct_half_up(F.col("_completed"), F.col("total_calls")).alias("success_rate"),
    ).orderBy("dow_num")


def sip_code_report(calls: DataFrame) -> DataFrame:
    """SIP response codes with a fixed description and their share of all calls."""
    g = calls.groupBy("sip_response_code").agg(F.count(F.lit(1)).alias("occurrences"))
    return with_total(g, "occurrences").select(
        "sip_response_code",
        sip_description().alias("description"),
        "occurrences",
        pct_half_up(F.col("occurrences"), _total()).alias("pct"),
    ).orderBy(F.col("occurrences").desc(), "sip_response_code")


def share_of_total(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows per group of `keys` and each group's percentage of all rows (half up, 2 decimals).

    Any keys may be given, so there may be very many groups: the total is a
    count of its own instead of a sum over all groups in one task.
    """
    keys = keys or ["call_status"]
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("calls"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return g.join(F.broadcast(total), how="cross").select(*keys, "calls", pct_half_up(F.col("calls"), _total()).alias("pct")).orderBy(
        F.col("calls").desc(), *[F.col(k).asc_nulls_first() for k in keys]
    )


# Every report over `calls`, in report order.
REPORTS = {
    "peak_hours": peak_hours,
    "daily_volume": daily_volume,
    "duration_by_status_flow": duration_by_status_flow,
    "repeat_callers": repeat_callers,
    "failure_breakdown": failure_breakdown,
    "city_report": city_report,
    "monthly_report": monthly_report,
    "flow_report": flow_report,
    "agent_report": agent_report,
    "language_report": language_report,
    "weekday_report": weekday_report,
    "sip_code_report": sip_code_report,
}
