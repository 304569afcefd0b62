"""Operational monitoring over the cleaned calls: resolution, agent load, failure spikes.

These reports watch the call centre day to day rather than describe it:

* first_call_resolution: a completed call counts as resolved when the same
  customer does not call again within a day; a quick repeat contact is the
  usual sign that the issue was not solved.
* agent_daily_load: per human agent and day, the load and its busiest hour.
* failure_spikes: calendar hours whose failure rate jumps above the recent
  rate of the same hour of day, for alerting on SIP failures.
* failed_call_recovery: how often a failed or dropped call is followed by a
  callback, and by a completed call, of the same customer within a day.

None of them sorts or windows all calls of one customer or agent in one task:
"is there a later call within a day" is answered from per-minute aggregates,
and the only windows run over aggregated rows whose count is bounded by the
time span, not by the number of calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import count_where, exact, half_up_div, mean_half_up, pct_half_up, status_is
from callscope.schema import NO_AGENT


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-free timestamp, with no zone shift."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def mark_followed(
    clean: DataFrame,
    within_hours: int = 24,
    bucket_seconds: int = 60,
    follower: Column | None = None,
    name: str = "followed",
) -> DataFrame:
    """Add `name`: a later call of the same customer, matching `follower`, starts within `within_hours`.

    `follower` is a condition on the later call (any call when None); "later"
    means a strictly later start.  See mark_followed_by.
    """
    return mark_followed_by(clean, {name: follower}, within_hours, bucket_seconds)


def mark_followed_by(
    clean: DataFrame, followers: dict[str, Column | None], within_hours: int = 24, bucket_seconds: int = 60
) -> DataFrame:
    """Add one flag per entry of `followers`: a later call of the same customer matching it starts in time.

    A call is followed inside its own `bucket_seconds` bucket when the
    bucket's last matching call starts after it; otherwise the next match is
    the earliest one in the customer's later buckets.  All figures come from
    one row per (customer, bucket), computed for every flag in the same
    aggregate, so a caller with a huge share of calls never lands in one task;
    the join back is on (customer, bucket).  Calls with no known start or
    customer are neither followed nor followers (their flags are NULL).
    """
    limit = within_hours * 3600
    if bucket_seconds > limit:
        raise ValueError("bucket_seconds must not exceed the follow-up window")
    has_start = F.col("call_datetime").isNotNull() & F.col("customer_id").isNotNull()
    known = clean.where(has_start).withColumn("_t", epoch_seconds("call_datetime"))
    known = known.withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_seconds)))
    parts = []
    for i, cond in enumerate(followers.values()):
        match_t = F.col("_t") if cond is None else F.when(F.coalesce(cond, F.lit(False)), F.col("_t"))
        parts += [F.min(match_t).alias(f"_first{i}"), F.max(match_t).alias(f"_last{i}")]
    buckets = known.groupBy("customer_id", "_bucket").agg(*parts)
    # Earliest match in the later buckets: a running minimum over buckets in
    # descending order, which Spark computes in one pass per customer.
    later = Window.partitionBy("customer_id").orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    for i in range(len(followers)):
        buckets = buckets.withColumn(f"_next{i}", F.min(f"_first{i}").over(later)).drop(f"_first{i}")
    joined = known.join(buckets, ["customer_id", "_bucket"])
    helpers = ["_t", "_bucket"]
    for i, name in enumerate(followers):
        flag = F.coalesce(F.col(f"_last{i}") > F.col("_t"), F.lit(False)) | F.coalesce(
            F.col(f"_next{i}") - F.col("_t") <= F.lit(limit), F.lit(False)
        )
        joined = joined.withColumn(name, flag)
        helpers += [f"_last{i}", f"_next{i}"]
    unknown = clean.where(~has_start)
    for name in followers:
        unknown = unknown.withColumn(name, F.lit(None).cast("boolean"))
    return joined.drop(*helpers).unionByName(unknown)


def first_call_resolution(clean: DataFrame, within_hours: int = 24) -> DataFrame:
    """Per month and voicebot flow: completed calls, those not followed within a day, and the share.

    `fcr_rate` is the percentage of completed calls with a known start that
    the same customer did not follow with another call (of any status) within
    `within_hours`.
    """
    marked = mark_followed(clean, within_hours)
    g = (
        marked.where(status_is("Completed"))
        .groupBy("month", "voicebot_flow")
        .agg(
            F.count(F.lit(1)).alias("completed_calls"),
            count_where(F.col("followed").isNotNull()).alias("_known"),
            count_where(~F.col("followed")).alias("resolved_calls"),
        )
    )
    return g.select(
        "month",
        "voicebot_flow",
        "completed_calls",
        "resolved_calls",
        (F.col("_known") - F.col("resolved_calls")).alias("followed_calls"),
        pct_half_up(F.col("resolved_calls"), F.col("_known")).alias("fcr_rate"),
    ).orderBy("month", "voicebot_flow")


def agent_daily_load(clean: DataFrame) -> DataFrame:
    """Per human agent and date: calls, mean seconds, success rate and the busiest hour.

    The busiest hour is the hour of day with the most of that agent's calls on
    that date, the earliest on ties.  Calls without a human agent (NULL or the
    placeholder) are left out.
    """
    human = clean.where(F.col("agent_id") != F.lit(NO_AGENT))
    hourly = human.groupBy("agent_id", "call_date", "hour").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(exact("call_duration")).alias("_dsum"),
        F.count("call_duration").alias("_dn"),
        count_where(status_is("Completed")).alias("_completed"),
    )
    daily = hourly.groupBy("agent_id", "call_date").agg(
        F.sum("_n").alias("calls"),
        F.sum("_dsum").alias("_dsum"),
        F.sum("_dn").alias("_dn"),
        F.sum("_completed").alias("_completed"),
        # Highest count first, then the earliest hour: the max of (count, -hour).
        F.max(F.struct(F.col("_n"), (-F.col("hour")).alias("_neg_hour"))).alias("_peak"),
    )
    return daily.select(
        "agent_id",
        "call_date",
        "calls",
        mean_half_up(F.col("_dsum"), F.col("_dn")).alias("avg_duration_sec"),
        pct_half_up(F.col("_completed"), F.col("calls")).alias("success_rate"),
        (-F.col("_peak._neg_hour")).alias("busiest_hour"),
        F.col("_peak._n").alias("busiest_hour_calls"),
    ).orderBy("call_date", F.col("calls").desc(), "agent_id")


def failure_spikes(clean: DataFrame, factor: float = 2.0, trailing_days: int = 7, min_calls: int = 10) -> DataFrame:
    """Calendar hours whose failure rate exceeds `factor` times the trailing rate of that hour of day.

    The trailing rate of (date, hour) is failed over all calls at the same
    hour of day on the `trailing_days` dates before it (dates without calls
    add nothing).  Hours with fewer than `min_calls` calls, or with no calls in
    the trailing days, are not flagged.  The window runs over one row per
    (date, hour), partitioned by hour of day, so its input is bounded by the
    number of dates.
    """
    hours = (
        clean.where(F.col("hour").isNotNull())
        .groupBy("call_date", "hour")
        .agg(F.count(F.lit(1)).alias("calls"), count_where(status_is("Failed")).alias("failed"))
        .withColumn("_day", F.datediff("call_date", F.lit("1970-01-01").cast("date")))
    )
    trailing = Window.partitionBy("hour").orderBy("_day").rangeBetween(-trailing_days, -1)
    with_base = hours.withColumn("_base_calls", F.sum("calls").over(trailing)).withColumn(
        "_base_failed", F.sum("failed").over(trailing)
    )
    # failed / calls > factor * base_failed / base_calls, compared on exact
    # decimals by cross-multiplying, so no rounding decides a borderline hour.
    wide = "decimal(38,6)"
    exceeds = F.col("failed").cast(wide) * F.col("_base_calls") > F.lit(str(factor)).cast(wide) * F.col(
        "_base_failed"
    ) * F.col("calls")
    flagged = with_base.where((F.col("calls") >= F.lit(min_calls)) & (F.col("_base_calls") > 0) & exceeds)
    return flagged.select(
        "call_date",
        "hour",
        "calls",
        "failed",
        half_up_div(F.col("failed"), F.col("calls"), 4).alias("failure_rate"),
        half_up_div(F.col("_base_failed"), F.col("_base_calls"), 4).alias("trailing_rate"),
        F.col("_base_calls").alias("trailing_calls"),
    ).orderBy("call_date", "hour")


def failed_call_recovery(clean: DataFrame, within_hours: int = 24) -> DataFrame:
    """Per month and status, for failed and dropped calls: how often the customer got through later.

    `callback_calls` counts calls followed within `within_hours` by a call of
    type Callback to the same customer; `recovered_calls` counts calls
    followed within the same time by a completed call of that customer (of any
    type).  Rates are percentages of the calls with a known start.
    """
    lost = F.col("call_status").isin("Failed", "Dropped")
    marked = mark_followed_by(
        clean, {"_callback": F.col("call_type") == F.lit("Callback"), "_recovered": status_is("Completed")}, within_hours
    )
    g = (
        marked.where(lost)
        .groupBy("month", "call_status")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            count_where(F.col("_callback").isNotNull()).alias("_known"),
            count_where(F.col("_callback")).alias("callback_calls"),
            count_where(F.col("_recovered")).alias("recovered_calls"),
        )
    )
    return g.select(
        "month",
        "call_status",
        "calls",
        "callback_calls",
        pct_half_up(F.col("callback_calls"), F.col("_known")).alias("callback_rate"),
        "recovered_calls",
        pct_half_up(F.col("recovered_calls"), F.col("_known")).alias("recovery_rate"),
    ).orderBy("month", "call_status")
