"""Summaries, distributions and top-k tables over the cleaned calls or a slice.

These are the tables behind dashboards and static charts.  Each is a grouped
aggregate over the call rows; where a second step is needed (a share of the
total, a peak flag, a top-k) it runs on the aggregated rows, which number at
most the groups (hours, statuses, cities, flows), never the calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import (
    count_where,
    exact,
    exact_mean,
    half_even_div,
    half_up_div,
    pct_half_up,
    ratio,
    status_is,
    with_total,
)
from callscope.operators.filters import filter_calls
from callscope.schema import STATUSES, WEEKDAYS


def join_single_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side (the right one broadcast)."""
    return left.join(F.broadcast(right), how="cross")


def _hourly_partials(df: DataFrame) -> DataFrame:
    return df.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(status_is("Completed")).alias("completed"),
        count_where(status_is("Failed")).alias("failed"),
        F.sum(exact("duration_min")).alias("dsum"),
        F.count("duration_min").alias("dn"),
        F.min("call_date").alias("first_date"),
        F.max("call_date").alias("last_date"),
        count_where(F.col("repeat_caller") == 1).alias("repeat_calls"),
    )


def _kpi_parts(df: DataFrame) -> DataFrame:
    """One row of headline counts; the per-hour step also yields the peak hour."""
    totals = _hourly_partials(df).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_calls"),
        F.coalesce(F.sum("completed"), F.lit(0)).cast("long").alias("completed"),
        F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("failed"),
        F.sum("dsum").alias("dsum"),
        F.sum("dn").alias("dn"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max_by("hour", F.struct(F.col("n"), -F.col("hour"))).alias("peak_hour"),
        F.coalesce(F.sum("repeat_calls"), F.lit(0)).cast("long").alias("repeat_calls"),
    )
    customers = df.agg(F.count_distinct("customer_id").alias("unique_customers"))
    return join_single_rows(totals, customers)


def kpi_summary(df: DataFrame) -> DataFrame:
    """Headline figures, rates unrounded; empty input gives zero counts and NULLs."""
    p = _kpi_parts(df)
    return p.select(
        "total_calls",
        "completed",
        "failed",
        (F.lit(100.0) * ratio(F.col("completed"), F.col("total_calls"))).alias("success_rate"),
        (F.lit(100.0) * ratio(F.col("failed"), F.col("total_calls"))).alias("failure_rate"),
        F.try_divide(F.col("dsum").cast("double"), F.col("dn").cast("double")).alias("avg_duration_min"),
        "unique_customers",
        "first_date",
        "last_date",
        "peak_hour",
        "repeat_calls",
        (F.lit(100.0) * ratio(F.col("repeat_calls"), F.col("total_calls"))).alias("repeat_share"),
    )


def slice_kpis(
    clean: DataFrame,
    date_range: tuple | None = None,
    cities: list[str] | None = None,
    statuses: list[str] | None = None,
    call_types: list[str] | None = None,
    languages: list[str] | None = None,
) -> DataFrame:
    """Headline figures of a user-chosen slice, rates and means to 2 decimals."""
    p = _kpi_parts(filter_calls(clean, date_range, cities, statuses, call_types, languages))
    return p.select(
        "total_calls",
        "completed",
        "failed",
        pct_half_up(F.col("completed"), F.col("total_calls")).alias("success_rate"),
        pct_half_up(F.col("failed"), F.col("total_calls")).alias("failure_rate"),
        half_up_div(F.col("dsum"), F.col("dn"), 2).alias("avg_duration_min"),
        "unique_customers",
        "first_date",
        "last_date",
        "peak_hour",
        "repeat_calls",
        pct_half_up(F.col("repeat_calls"), F.col("total_calls")).alias("repeat_share"),
    )


def hourly_volume(df: DataFrame) -> DataFrame:
    """Calls per observed hour; every hour tied for the maximum is flagged."""
    g = df.groupBy("hour").agg(F.count(F.lit(1)).alias("calls"))
    peak = g.agg(F.max("calls").alias("_peak"))
    return g.join(F.broadcast(peak), how="cross").select(
        "hour", "calls", (F.col("calls") == F.col("_peak")).alias("is_peak")
    ).orderBy("hour")


def status_distribution(df: DataFrame) -> DataFrame:
    """Count and unrounded percentage per status as stored."""
    g = df.groupBy("call_status").agg(F.count(F.lit(1)).alias("calls"))
    return with_total(g, "calls").select(
        "call_status", "calls", (F.lit(100.0) * F.col("calls") / F.col("_total")).alias("pct")
    ).orderBy(F.col("calls").desc(), "call_status")


def monthly_volume(df: DataFrame) -> DataFrame:
    """Per month: all calls, completed calls and the rest."""
    g = df.groupBy("month").agg(
        F.count(F.lit(1)).alias("total"), F.coalesce(F.sum("is_success"), F.lit(0)).cast("long").alias("completed")
    )
    return g.select("month", "total", "completed", (F.col("total") - F.col("completed")).alias("not_completed")).orderBy(
        "month"
    )


def monthly_success_rate(df: DataFrame) -> DataFrame:
    """Monthly success percentage and the unweighted mean of the monthly values."""
    g = df.groupBy("month").agg((F.lit(100.0) * F.sum("is_success") / F.count(F.lit(1))).alias("success_pct"))
    mean = g.agg(F.avg("success_pct").alias("mean_pct"))
    return g.join(F.broadcast(mean), how="cross").select("month", "success_pct", "mean_pct").orderBy("month")


def weekday_hour_matrix(df: DataFrame) -> DataFrame:
    """Counts by weekday (rows, Monday first) and hour (columns h00-h23, 0 where none)."""
    pivoted = df.groupBy("day_of_week").pivot("hour", list(range(24))).agg(F.count(F.lit(1)))
    cells = [F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h:02d}") for h in range(24)]
    order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_of_week"))
    return pivoted.select("day_of_week", *cells).orderBy(order, "day_of_week")


def _bin_of(v: Column, lo: float, width: float, bins: int) -> Column:
    return F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))


def _range(lo: float, hi: float) -> tuple[float, float]:
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def duration_histogram(df: DataFrame, bins: int = 50, col: str = "duration_min") -> DataFrame:
    """Equal-width histogram over non-NULL minutes, empty bins included, with mean and median."""
    spark = df.sparkSession
    s = df.agg(
        F.min(col).alias("lo"),
        F.max(col).alias("hi"),
        exact_mean(col).alias("mean"),
        F.percentile(F.col(col), 0.5).alias("median"),
    ).first()
    schema = "bin int, lo double, hi double, calls bigint, mean double, median double"
    if s["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = _range(float(s["lo"]), float(s["hi"]))
    width = (hi - lo) / bins
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(_bin_of(F.col(col), lo, width, bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
            (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("hi"),
            F.coalesce(F.col("calls"), F.lit(0)).cast("long").alias("calls"),
            F.lit(s["mean"]).cast("double").alias("mean"),
            F.lit(float(s["median"])).alias("median"),
        )
        .orderBy("bin")
    )


def duration_histogram_by_status(df: DataFrame, bins: int = 60, col: str = "duration_min") -> DataFrame:
    """Per status, counts on bin edges shared by all statuses, empty bins included."""
    spark = df.sparkSession
    s = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if s["lo"] is None:
        return spark.createDataFrame([], "call_status string, bin int, lo double, hi double, calls bigint")
    lo, hi = _range(float(s["lo"]), float(s["hi"]))
    width = (hi - lo) / bins
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy("call_status", _bin_of(F.col(col), lo, width, bins).alias("bin"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    grid = (
        df.select("call_status")
        .distinct()
        .select("call_status", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    )
    return (
        grid.join(counts, ["call_status", "bin"], "left")
        .select(
            "call_status",
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
            (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("hi"),
            F.coalesce(F.col("calls"), F.lit(0)).cast("long").alias("calls"),
        )
        .orderBy("call_status", "bin")
    )


# Box-plot status order.
BOX_STATUSES = ["Completed", "Transferred", "Dropped", "Voicemail", "Failed"]


def duration_box_stats(df: DataFrame, whisker: float = 1.5, col: str = "duration_min") -> DataFrame:
    """Quartiles, whiskers and outlier counts of minutes for each of the five statuses.

    All figures come from the calls counted per distinct duration.
    """
    known = df.where(F.col("call_status").isin(*BOX_STATUSES) & F.col(col).isNotNull())
    values = known.groupBy("call_status", F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    quart = values.groupBy("call_status").agg(F.percentile(F.col("v"), [0.25, 0.5, 0.75], F.col("n")).alias("q")).select(
        "call_status",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )
    reach_lo = F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1"))
    reach_hi = F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1"))
    within = values.join(F.broadcast(quart), "call_status").groupBy("call_status", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= reach_lo, F.col("v"))).alias("_lo"),
        F.max(F.when(F.col("v") <= reach_hi, F.col("v"))).alias("_hi"),
    )
    whiskers = within.select(
        "call_status",
        "q1",
        "median",
        "q3",
        F.least(F.col("_lo"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("_hi"), F.col("q3")).alias("upper_whisker"),
    )
    outliers = (
        values.join(F.broadcast(whiskers), "call_status")
        .groupBy("call_status")
        .agg(F.sum(F.when((F.col("v") < F.col("lower_whisker")) | (F.col("v") > F.col("upper_whisker")), F.col("n")).otherwise(0)).alias("outliers"))
    )
    order = F.array_position(F.array(*[F.lit(s) for s in BOX_STATUSES]), F.col("call_status"))
    return whiskers.join(outliers, "call_status").orderBy(order)


def top_cities(df: DataFrame, n: int = 15) -> DataFrame:
    """The n busiest cities with their success percentage (1 decimal, halves to even)."""
    g = df.groupBy("city").agg(F.count(F.lit(1)).alias("total"), F.sum("is_success").alias("_ok"))
    return (
        g.select("city", "total", half_even_div(F.col("_ok") * F.lit(100), F.col("total"), 1).alias("success_pct"))
        .orderBy(F.col("total").desc(), "city")
        .limit(n)
    )


def city_success_rate(df: DataFrame, min_calls: int = 300) -> DataFrame:
    """Cities with at least `min_calls` rows, worst success rate first."""
    g = df.groupBy("city").agg(F.count(F.lit(1)).alias("total"), F.sum("is_success").alias("_ok"))
    return (
        g.where(F.col("total") >= min_calls)
        .select("city", "total", ratio(F.col("_ok"), F.col("total")).alias("success_rate"))
        .withColumn("below_half", F.col("success_rate") < 0.5)
        .orderBy("success_rate", "city")
    )


def state_volume(df: DataFrame) -> DataFrame:
    """Calls per state, busiest first."""
    return df.groupBy("state").agg(F.count(F.lit(1)).alias("calls")).orderBy(F.col("calls").desc(), "state")


# Sort direction of each flow_summary order.
_FLOW_ORDERS = {"total": "desc", "avg_duration_min": "asc", "success_rate": "desc"}


def flow_summary(df: DataFrame, order_by: str = "total") -> DataFrame:
    """Volume, mean minutes and success rate per flow, in the chosen order."""
    if order_by not in _FLOW_ORDERS:
        raise ValueError(f"order_by must be one of {sorted(_FLOW_ORDERS)}")
    g = df.groupBy("voicebot_flow").agg(
        F.count(F.lit(1)).alias("total"),
        exact_mean("duration_min").alias("avg_duration_min"),
        F.sum("is_success").alias("_ok"),
    )
    return g.select("voicebot_flow", "total", "avg_duration_min", ratio(F.col("_ok"), F.col("total")).alias("success_rate")).orderBy(
        getattr(F.col(order_by), _FLOW_ORDERS[order_by])(), "voicebot_flow"
    )


def language_summary(df: DataFrame) -> DataFrame:
    """Volume and success rate per language (imputed rows included)."""
    g = df.groupBy("language").agg(F.count(F.lit(1)).alias("total"), F.sum("is_success").alias("_ok"))
    return g.select("language", "total", ratio(F.col("_ok"), F.col("total")).alias("success_rate")).orderBy(
        F.col("total").desc(), "language"
    )


def call_frequency(df: DataFrame, cap: int = 10) -> DataFrame:
    """Customers per whole-table call count, counts of `cap` or more pooled."""
    per_customer = df.groupBy("customer_id").agg(F.least(F.max("call_count"), F.lit(cap)).cast("long").alias("calls"))
    return per_customer.groupBy("calls").agg(F.count(F.lit(1)).alias("customers")).orderBy("calls")


__all__ = [
    "kpi_summary",
    "slice_kpis",
    "hourly_volume",
    "status_distribution",
    "monthly_volume",
    "monthly_success_rate",
    "weekday_hour_matrix",
    "duration_histogram",
    "duration_histogram_by_status",
    "duration_box_stats",
    "top_cities",
    "city_success_rate",
    "state_volume",
    "flow_summary",
    "language_summary",
    "call_frequency",
    "STATUSES",
]
