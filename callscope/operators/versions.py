"""Every delivered version of each call, and the published figures that corrections change.

A call's versions follow from all its deliveries in order of landing, so the
stored table keeps the deliveries themselves: rows that arrive late, again or
in another order give the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.copies import split_repeated
from callscope.operators.amendments import CallTable
from callscope.schema import RAW_COLUMNS

_CONTENT = [c for c in RAW_COLUMNS if c != "created_at"]


def labelled_deliveries(rows: DataFrame) -> DataFrame:
    """All distinct rows, `tied` set on those of calls with different rows landed at the same time."""
    distinct = rows.select(*RAW_COLUMNS).repartition("call_id").dropDuplicates()
    together = F.count(F.lit(1)).over(Window.partitionBy("call_id", "created_at"))
    counted = distinct.withColumn("_together", together)
    return counted.select(*RAW_COLUMNS, (F.max("_together").over(Window.partitionBy("call_id")) > 1).alias("tied"))


class DeliveryTable(CallTable):
    """A stored table of every delivery of each call; calls with tied deliveries are in its quarantine."""

    label = staticmethod(labelled_deliveries)
    reason = "tied_deliveries"


def version_history(deliveries: DataFrame) -> DataFrame:
    """One row per version of a call, with the time in which it was valid and the columns that it changed.

    `deliveries` holds a call's distinct rows, no two landed at the same time.
    A delivery that repeats the one before it opens no version. valid_to is
    NULL for a call's last version, `changed` for its first. Calls delivered once
    have one version, and are not shuffled.
    """
    alone, others = split_repeated(deliveries, ["call_id"])
    single = alone.select(
        *_CONTENT,
        F.lit(1).alias("version"),
        F.col("created_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(None).cast("string").alias("changed"),
    )
    landed = Window.partitionBy("call_id").orderBy("created_at")
    differing = F.concat_ws(", ", *[F.when(~F.col(c).eqNullSafe(F.lag(c).over(landed)), F.lit(c)) for c in _CONTENT])
    compared = others.select("*", F.row_number().over(landed).alias("_place"), differing.alias("_changed"))
    opened = compared.where("_place = 1 OR _changed <> ''")
    return single.unionByName(opened.select(
        *_CONTENT,
        F.row_number().over(landed).alias("version"),
        F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(landed).alias("valid_to"),
        F.when(F.col("_place") > 1, F.col("_changed")).alias("changed"),
    ))


def changed_figures(published: DataFrame, restated: DataFrame, key: str) -> DataFrame:
    """One row per key and figure whose value differs between two states of a report; a missing value is NULL."""
    def figures(report, name):
        columns = [c for c in report.columns if c != key]
        return report.select(key, *[F.col(c).cast("double") for c in columns]).unpivot(key, columns, "figure", name)

    both = figures(published, "published").join(figures(restated, "restated"), [key, "figure"], "full")
    return both.where(~F.col("published").eqNullSafe(F.col("restated"))).orderBy(key, "figure")
