"""Slicing the cleaned calls the way a dashboard user does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The base columns a preview shows: all but the SIP code and the agent.
PREVIEW_COLUMNS = [
    "call_id",
    "customer_id",
    "call_date",
    "call_time",
    "call_duration",
    "call_status",
    "city",
    "state",
    "voicebot_flow",
    "call_type",
    "language",
    "call_disposition",
]


def filter_calls(
    clean: DataFrame,
    date_range: tuple | None = None,
    cities: list[str] | None = None,
    statuses: list[str] | None = None,
    call_types: list[str] | None = None,
    languages: list[str] | None = None,
) -> DataFrame:
    """Rows inside an inclusive date range and the chosen category lists.

    The range applies only when both ends are given; an empty or missing list
    means no filter on that column.  Filters on stored columns reach the
    Parquet scan as pushed predicates.
    """
    out = clean
    if date_range and len(date_range) == 2 and all(d is not None for d in date_range):
        lo, hi = date_range
        out = out.where(F.col("call_date").between(F.lit(str(lo)).cast("date"), F.lit(str(hi)).cast("date")))
    for col, values in (("city", cities), ("call_status", statuses), ("call_type", call_types), ("language", languages)):
        if values:
            out = out.where(F.col(col).isin(list(values)))
    return out


def filter_options(clean: DataFrame) -> DataFrame:
    """The values a user can filter on: date bounds and distinct category values."""
    bounds = clean.agg(
        F.date_format(F.min("call_date"), "yyyy-MM-dd").alias("first_date"),
        F.date_format(F.max("call_date"), "yyyy-MM-dd").alias("last_date"),
    ).select(F.explode(F.array(
        F.struct(F.lit("first_date").alias("field"), F.col("first_date").alias("value")),
        F.struct(F.lit("last_date").alias("field"), F.col("last_date").alias("value")),
    )).alias("o")).select("o.field", "o.value").where(F.col("value").isNotNull())
    cats = (
        clean.select("city", "call_status", "call_type", "language")
        .unpivot([], ["city", "call_status", "call_type", "language"], "field", "value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return bounds.unionByName(cats).orderBy("field", "value")


def preview_calls(slice_: DataFrame, n: int = 500) -> DataFrame:
    """The n rows with the smallest call_id, 12 columns, ordered by call_id.

    A distributed top-k: each task keeps its n smallest rows and only those
    meet in the final merge.
    """
    order = ["call_id"] + [c for c in slice_.columns if c != "call_id"]
    return slice_.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n).select(*PREVIEW_COLUMNS)
