"""Building and storing the cleaned call table.

The distinct raw rows are written once and read back, which cuts the lineage:
the statistics passes and the final projection then scan Parquet instead of
repeating the full-row deduplication shuffle.  The cleaned table is written as
Parquet with the statistics it was built with, so later jobs (a streaming
scorer, a re-run) clean new rows exactly the same way.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from callscope.functions.copies import distinct_rows
from callscope.operators.cleaning import CleaningStats, cleaning_stats_and_counts, clean_with_stats, typed_calls
from callscope.schema import CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

STATS_FILE = "cleaning_stats.json"


def store_distinct(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write the distinct raw rows to `path` and return them read back."""
    distinct_rows(raw.select(*RAW_COLUMNS)).write.mode("overwrite").parquet(path)
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def build_clean_table(spark: SparkSession, raw: DataFrame, path: str, k: float = 3.0, floor: float = 0.0,
                      distinct: DataFrame | None = None) -> dict:
    """Clean `raw` into `path`/clean (Parquet) and return what was done.

    `distinct` may pass the already stored distinct rows of `raw`.  Returns
    the row counts in and out, the exact copies dropped, the durations capped
    at each fence, and the statistics used.
    """
    if distinct is None:
        distinct = store_distinct(spark, raw, os.path.join(path, "distinct_raw"))
    typed = typed_calls(distinct)
    stats, counts = cleaning_stats_and_counts(typed, k, floor)
    raw_rows = raw.count()
    clean = clean_with_stats(typed, stats)
    clean.write.mode("overwrite").parquet(os.path.join(path, "clean"))
    summary = {
        "rows_in": raw_rows,
        "rows_out": counts["rows"],
        "copies_dropped": raw_rows - counts["rows"],
        "capped_low": counts["capped_low"],
        "capped_high": counts["capped_high"],
        "stats": stats.as_dict(),
    }
    save_stats(spark, path, summary)
    return summary


def save_stats(spark: SparkSession, path: str, summary: dict) -> None:
    """Store the cleaning summary beside the table, as one JSON text file."""
    spark.createDataFrame([(json.dumps(summary),)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, STATS_FILE)
    )


def load_stats(spark: SparkSession, path: str) -> CleaningStats:
    text = spark.read.text(os.path.join(path, STATS_FILE)).first()["value"]
    return CleaningStats(**json.loads(text)["stats"])


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored cleaned table, with its declared schema."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(os.path.join(path, "clean"))
