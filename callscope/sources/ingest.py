"""Loading delivered call-log files into the typed calls table.

Landing files are read with the declared raw schema.  Exact copies are kept
once; a call_id whose remaining rows still differ cannot be typed into a table
keyed on call_id, so all of its rows go to a quarantine table with a reason.
The typed table keeps text exactly as delivered (stray spellings included),
keeps NULLs, and does not cap durations.  It is written to a new folder and
the table entry is pointed at it only once the data is complete, so readers
never see a half-written table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.functions.columns import call_date_of, whole_seconds
from callscope.functions.copies import distinct_rows, split_repeated
from callscope.operators.quality import validate_calls
from callscope.schema import RAW_COLUMNS, RAW_SCHEMA

CALLS_COLUMNS = [
    "call_id",
    "customer_id",
    "call_date",
    "call_time",
    "call_status",
    "sip_response_code",
    "city",
    "state",
    "agent_id",
    "voicebot_flow",
    "call_type",
    "language",
    "call_disposition",
    "call_duration",
    "received_at",
    "loaded_at",
]


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Landed Parquet files under `path`, read with the declared raw schema (for CSV see `delivery`)."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def replace_table(rows: DataFrame, path: str, name: str) -> DataFrame:
    """Write `rows` as a new version under `path`, then point the table `name` at it; returns the table."""
    spark, database = rows.sparkSession, name.split(".")[0]
    version = os.path.join(path, "calls", f"v-{uuid.uuid4().hex[:12]}")
    rows.write.parquet(version)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{version}'")
    return spark.table(name)


def split_conflicts(distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(unique, conflicting): distinct rows whose call_id occurs once, and all rows of the others.

    Only rows that share their call_id are shuffled. A call has few versions, so the
    window on call_id holds a handful of rows per key.
    """
    alone, others = split_repeated(distinct, ["call_id"])
    counted = others.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("call_id")))
    unique = alone.unionByName(counted.where(F.col("_versions") == 1).drop("_versions"))
    conflicting = counted.where(F.col("_versions") > 1).select(
        *RAW_COLUMNS, F.lit("conflicting_versions").alias("reason"), "_versions"
    ).withColumnRenamed("_versions", "versions")
    return unique, conflicting


def type_calls(unique: DataFrame, loaded_at: F.Column | None = None) -> DataFrame:
    """The typed calls columns: a date, text time, whole-second duration and the two instants."""
    return unique.select(
        "call_id",
        "customer_id",
        call_date_of("call_date").alias("call_date"),
        "call_time",
        "call_status",
        "sip_response_code",
        "city",
        "state",
        "agent_id",
        "voicebot_flow",
        "call_type",
        "language",
        "call_disposition",
        whole_seconds("call_duration").alias("call_duration"),
        F.col("created_at").alias("received_at"),
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("loaded_at"),
    )


def ingest_call_records(
    spark: SparkSession, raw: DataFrame, path: str, database: str = "callscope", table: str = "calls"
) -> DataFrame:
    """Validate, quarantine conflicting keys and replace the typed calls table.

    Writes under `path`: the validation counts, the quarantine table and a
    new version of the calls table, then points `database.table` at it.
    Returns the stored table.
    """
    distinct_path = os.path.join(path, "distinct_landing")
    distinct_rows(raw.select(*RAW_COLUMNS)).write.mode("overwrite").parquet(distinct_path)
    distinct = spark.read.schema(RAW_SCHEMA).parquet(distinct_path)
    validate_calls(distinct).write.mode("overwrite").parquet(os.path.join(path, "validation"))
    unique, conflicting = split_conflicts(distinct)
    conflicting.write.mode("overwrite").parquet(os.path.join(path, "quarantine"))
    return replace_table(type_calls(unique), path, f"{database}.{table}").select(*CALLS_COLUMNS)
