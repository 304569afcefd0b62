"""Computed findings: one typed row each, and the numbered sentences built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import count_where, exact_mean, ratio, status_is
from callscope.operators.summaries import join_single_rows


def _arg_max_of_counts(counts: DataFrame, key: str, n: str) -> DataFrame:
    """One row: the integer key with the largest count (smallest key on ties) and that count.

    A global aggregate over already grouped rows, so an empty input still
    yields one row (NULL key, count 0).
    """
    return counts.agg(
        F.max_by(F.col(key), F.struct(F.col(n), F.lit(0) - F.col(key))).alias(key),
        F.coalesce(F.max(n), F.lit(0)).cast("long").alias(n),
    )


def busiest_hour(df: DataFrame) -> DataFrame:
    """Hour with the most calls (earliest on ties) and its count."""
    counts = df.groupBy("hour").agg(F.count(F.lit(1)).alias("calls"))
    return _arg_max_of_counts(counts, "hour", "calls")


def city_concentration(df: DataFrame, n: int = 3) -> DataFrame:
    """The n busiest cities in rank order and their joint share of all calls."""
    counts = df.groupBy("city").agg(F.count(F.lit(1)).alias("calls"))
    top = (
        counts.orderBy(F.col("calls").desc(), "city")
        .limit(n)
        .agg(
            F.sort_array(F.collect_list(F.struct(-F.col("calls"), F.col("city")))).alias("ranked"),
            F.coalesce(F.sum("calls"), F.lit(0)).cast("long").alias("top_calls"),
        )
    )
    total = counts.agg(F.sum("calls").alias("_all"))
    return join_single_rows(top, total).select(
        F.array_join(F.transform("ranked", lambda r: r["city"]), ", ").alias("top_cities"),
        "top_calls",
        (F.lit(100.0) * ratio(F.col("top_calls"), F.col("_all"))).alias("top_share"),
    )


def _rate_where(cond) -> F.Column:
    return F.avg(F.when(cond, F.col("is_success").cast("double")))


def weekend_vs_weekday(df: DataFrame) -> DataFrame:
    """Weekend and weekday success rates, and whether the weekend's is lower."""
    return df.agg(
        _rate_where(F.col("is_weekend")).alias("weekend_rate"),
        _rate_where(~F.col("is_weekend")).alias("weekday_rate"),
    ).withColumn("weekend_lower", F.col("weekend_rate") < F.col("weekday_rate"))


def best_flow(df: DataFrame) -> DataFrame:
    """Flow with the highest success rate (no minimum volume; smallest name on ties)."""
    g = df.groupBy("voicebot_flow").agg(F.sum("is_success").alias("_ok"), F.count(F.lit(1)).alias("total"))
    return (
        g.select("voicebot_flow", ratio(F.col("_ok"), F.col("total")).alias("success_rate"), "total")
        .orderBy(F.col("success_rate").desc(), "voicebot_flow")
        .limit(1)
    )


def dominant_language(df: DataFrame) -> DataFrame:
    """Commonest language (smallest name on ties), its calls and share."""
    counts = df.groupBy("language").agg(F.count(F.lit(1)).alias("calls"))
    top = counts.orderBy(F.col("calls").desc(), "language").limit(1)
    total = counts.agg(F.sum("calls").alias("_all"))
    return join_single_rows(top, total).select(
        "language", "calls", (F.lit(100.0) * ratio(F.col("calls"), F.col("_all"))).alias("share")
    )


def frequent_customer_share(df: DataFrame, more_than: int = 3) -> DataFrame:
    """Share of distinct customers whose whole-table call count exceeds `more_than`."""
    per_customer = df.groupBy("customer_id").agg(F.max("call_count").alias("n"))
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        count_where(F.col("n") > more_than).alias("frequent"),
    ).withColumn("share", ratio(F.col("frequent"), F.col("customers")))


def peak_failure_hour(df: DataFrame) -> DataFrame:
    """Hour with the most Failed calls (earliest on ties) and that count."""
    counts = df.where(status_is("Failed")).groupBy("hour").agg(F.count(F.lit(1)).alias("failed_calls"))
    return _arg_max_of_counts(counts, "hour", "failed_calls")


def completed_vs_failed_duration(df: DataFrame) -> DataFrame:
    """Mean minutes of Completed and of Failed calls."""
    return df.agg(
        exact_mean(F.when(status_is("Completed"), F.col("duration_min"))).alias("completed_min"),
        exact_mean(F.when(status_is("Failed"), F.col("duration_min"))).alias("failed_min"),
    )


def outbound_vs_inbound(df: DataFrame) -> DataFrame:
    """Outbound and Inbound success rates, and whether outbound is lower."""
    return df.agg(
        _rate_where(F.col("call_type") == "Outbound").alias("outbound_rate"),
        _rate_where(F.col("call_type") == "Inbound").alias("inbound_rate"),
    ).withColumn("outbound_lower", F.col("outbound_rate") < F.col("inbound_rate"))


def sip_code_count(df: DataFrame, code: int = 503) -> DataFrame:
    """Calls that ended with the given SIP code."""
    return df.agg(
        F.lit(code).cast("int").alias("sip_response_code"),
        count_where(F.col("sip_response_code") == code).alias("calls"),
    )


def _num(c: str, fmt: str = "%.2f") -> F.Column:
    return F.coalesce(F.format_string(fmt, F.col(c)), F.lit("n/a"))


def _sentences(df: DataFrame) -> list[DataFrame]:
    """The ten findings as (number, text) rows, each from its own one-row aggregate."""
    def line(number: int, frame: DataFrame, text: F.Column) -> DataFrame:
        return frame.select(F.lit(number).cast("int").alias("number"), text.alias("text"))

    return [
        line(1, busiest_hour(df), F.format_string("The busiest hour of day is %s:00, with %d calls.",
                                                   F.coalesce(F.col("hour").cast("string"), F.lit("n/a")), F.col("calls"))),
        line(2, city_concentration(df), F.format_string("The three busiest cities are %s, with %d calls or %s%% of all calls.",
                                                         F.col("top_cities"), F.col("top_calls"), _num("top_share"))),
        line(3, weekend_vs_weekday(df), F.format_string(
            "Weekend calls succeed at a rate of %s against %s on weekdays, so the weekend is %s.",
            _num("weekend_rate", "%.4f"), _num("weekday_rate", "%.4f"),
            F.when(F.col("weekend_lower"), F.lit("lower")).when(~F.col("weekend_lower"), F.lit("not lower")).otherwise(F.lit("not comparable")))),
        line(4, best_flow(df), F.format_string("The flow with the highest success rate is %s, at %s over %d calls.",
                                                F.col("voicebot_flow"), _num("success_rate", "%.4f"), F.col("total"))),
        line(5, dominant_language(df), F.format_string("The commonest language is %s, with %d calls or %s%% of all calls.",
                                                        F.col("language"), F.col("calls"), _num("share"))),
        line(6, frequent_customer_share(df), F.format_string(
            "%d of %d customers, a share of %s, made more than three calls.",
            F.col("frequent"), F.col("customers"), _num("share", "%.4f"))),
        line(7, peak_failure_hour(df), F.format_string("Failed calls peak at hour %s, with %d failures.",
                                                        F.coalesce(F.col("hour").cast("string"), F.lit("n/a")), F.col("failed_calls"))),
        line(8, completed_vs_failed_duration(df), F.format_string(
            "Completed calls last %s minutes on average and failed calls %s minutes.",
            _num("completed_min"), _num("failed_min"))),
        line(9, outbound_vs_inbound(df), F.format_string(
            "Outbound calls succeed at a rate of %s against %s for inbound calls, so outbound is %s.",
            _num("outbound_rate", "%.4f"), _num("inbound_rate", "%.4f"),
            F.when(F.col("outbound_lower"), F.lit("lower")).when(~F.col("outbound_lower"), F.lit("not lower")).otherwise(F.lit("not comparable")))),
        line(10, sip_code_count(df, 503), F.format_string("%d calls ended with SIP code %d.",
                                                           F.col("calls"), F.col("sip_response_code"))),
    ]


def findings_report(df: DataFrame, path: str | None = None) -> DataFrame:
    """The ten findings as numbered sentences; written as one text file when `path` is given."""
    parts = _sentences(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.orderBy("number")
    if not path:
        return out
    line = F.format_string("%d. %s", F.col("number"), F.col("text")).alias("value")
    out.select(line).coalesce(1).write.mode("overwrite").text(path)
    # What was written is returned, so the findings are computed once.
    stored = df.sparkSession.read.text(path)
    part = lambda group: F.regexp_extract("value", r"^(\d+)\. (.*)$", group)
    return stored.select(part(1).cast("int").alias("number"), part(2).alias("text")).orderBy("number")
