"""Derived call columns: calendar fields, minutes, day parts, success and repeat flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import (
    call_start,
    day_name,
    minutes_half_even,
    month_label,
    time_bucket,
)
from callscope.functions.skew import attach_key_counts


def with_call_datetime(df: DataFrame) -> DataFrame:
    """Add call_datetime (date plus time, no zone); call_date must already be a date."""
    return df.withColumn("call_datetime", call_start("call_date", "call_time"))


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add hour, day_of_week, month, ISO week and is_weekend from call_datetime."""
    ts = F.col("call_datetime")
    return df.select(
        "*",
        F.hour(ts).alias("hour"),
        day_name(ts).alias("day_of_week"),
        month_label(ts).alias("month"),
        F.weekofyear(ts).alias("week"),
        F.dayofweek(ts).isin(1, 7).alias("is_weekend"),
    )


def add_duration_minutes(df: DataFrame) -> DataFrame:
    """Add duration_min: seconds / 60 to two decimals, exact halves to even."""
    return df.withColumn("duration_min", minutes_half_even("call_duration"))


def add_time_bucket(df: DataFrame) -> DataFrame:
    """Add time_bucket, the named day-part band of `hour`."""
    return df.withColumn("time_bucket", time_bucket("hour"))


def add_success_flag(df: DataFrame) -> DataFrame:
    """Add is_success: 1 when the status is exactly Completed, else 0."""
    return df.withColumn("is_success", (F.col("call_status") == F.lit("Completed")).cast("int"))


def add_customer_counts(df: DataFrame, more_than: int = 2) -> DataFrame:
    """Add call_count (the customer's rows) and repeat_caller (count above `more_than`)."""
    counted = attach_key_counts(df, "customer_id", "call_count")
    return counted.withColumn("repeat_caller", (F.col("call_count") > more_than).cast("int"))


def add_repeat_flag(df: DataFrame) -> DataFrame:
    """Add is_repeat: 1 on every call of a customer with two or more calls."""
    counted = attach_key_counts(df, "customer_id", "_n")
    return counted.withColumn("is_repeat", (F.col("_n") >= 2).cast("int")).drop("_n")
