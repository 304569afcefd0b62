"""Reading the stored call tables.

Tables are Parquet, one folder or file per table, read with a declared schema
so that a changed landing file fails loudly instead of silently re-typing.
Column pruning and filters reach the Parquet scan because every reader returns
a plain lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callscope.schema import RAW_SCHEMA

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)
CITY_STATES_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("state", T.StringType())]
)


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as `<folder>/<name>.parquet`."""
    return os.path.join(folder, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_call_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw call log as delivered: 15 columns, copies and dirt included."""
    return read_table(spark, folder, "call_records", RAW_SCHEMA)


def read_call_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """Later re-deliveries of call records, same 15 columns."""
    return read_table(spark, folder, "call_amendments", RAW_SCHEMA)


def read_call_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scored held-out calls: call_id, model, label, score, prediction."""
    return read_table(spark, folder, "call_scores", SCORES_SCHEMA)


def read_city_states(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical city names and their states."""
    return read_table(spark, folder, "city_states", CITY_STATES_SCHEMA)
