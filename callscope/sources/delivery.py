"""Loading delivered CSV files of call records into the typed call table.

A delivery is a folder of headed CSV files with 14 columns of text. Fields may
hold commas, quotes and line breaks. Rows that cannot be used go to a quarantine
table with the reason, the others replace the call table.

Fields with line breaks keep a file from being split, so each file is read by
one task: a large delivery should come in many files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.columns import whole_seconds
from callscope.functions.copies import distinct_rows
from callscope.schema import RAW_COLUMNS, REQUIRED_COLUMNS
from callscope.sources.csv import read_calls_csv
from callscope.sources.ingest import replace_table

DELIVERED_COLUMNS = [c for c in RAW_COLUMNS if c != "created_at"]
_LINE = "_line"
_DELIVERY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in [*DELIVERED_COLUMNS, _LINE]])
_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """The delivered rows as text, an empty field as NULL; `_line` holds lines without exactly 14 fields."""
    rows = read_calls_csv(spark, path, _DELIVERY_SCHEMA, columnNameOfCorruptRecord=_LINE)
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in DELIVERED_COLUMNS], _LINE)


def _date(c: str) -> Column:
    return F.when(F.col(c).rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col(c).try_cast("date"))


def _code(c: str) -> Column:
    return F.when(F.trim(c).rlike("^[+-]?[0-9]+$"), F.trim(c).try_cast("int"))


def set_aside(rows: DataFrame) -> DataFrame:
    """Add `reason`: why a distinct delivered row cannot be used, or NULL.

    The first of these that holds: field_count, missing_<column>,
    invalid_<column>, conflicting_versions (other usable rows of the same
    call_id differ). A call has few versions, so the window on call_id is small.
    """
    reason = F.when(F.col(_LINE).isNotNull(), F.lit("field_count"))
    for c in REQUIRED_COLUMNS:
        reason = reason.when(F.col(c).isNull(), F.lit(f"missing_{c}"))
    reason = reason.when(_date("call_date").isNull(), F.lit("invalid_call_date"))
    reason = reason.when(~F.col("call_time").rlike(_TIME), F.lit("invalid_call_time"))
    reason = reason.when(_code("sip_response_code").isNull(), F.lit("invalid_sip_response_code"))
    judged = rows.withColumn("reason", reason)
    usable = judged.where("reason IS NULL").withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("call_id")))
    usable = usable.withColumn("reason", F.when(F.col("_versions") > 1, F.lit("conflicting_versions"))).drop("_versions")
    return judged.where("reason IS NOT NULL").unionByName(usable)


def load_calls_csv(spark: SparkSession, delivery: str, path: str, database: str = "callscope", table: str = "delivered_calls") -> DataFrame:
    """Read a delivery, set unusable rows aside and replace the typed call table; returns the table.

    Rows equal in all columns count once. Text stays as delivered; call_duration
    is a whole number of seconds or NULL. Under `path` go the quarantine table
    (the text columns, the line where its fields are miscounted, and the reason)
    and a new version of the call table. Loading a delivery again changes only
    loaded_at.
    """
    rows = distinct_rows(read_delivery(spark, delivery))
    judged_path = os.path.join(path, "judged")
    set_aside(rows).write.mode("overwrite").parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    judged.where("reason IS NOT NULL").withColumnRenamed(_LINE, "line").write.mode("overwrite").parquet(os.path.join(path, "quarantine"))
    typed = judged.where("reason IS NULL").select(
        "call_id", "customer_id", _date("call_date").alias("call_date"), "call_time", whole_seconds("call_duration").alias("call_duration"),
        "call_status", _code("sip_response_code").alias("sip_response_code"), "city", "state", "agent_id", "voicebot_flow", "call_type",
        "language", "call_disposition", F.current_timestamp().alias("loaded_at"),
    )
    return replace_table(typed, path, f"{database}.{table}")
