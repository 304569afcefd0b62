"""Batch jobs that produce and store a whole family of results in one run.

Both jobs first store their shared input (the distinct typed calls, or the
cleaned table) and read it back, so each of the many results scans Parquet
instead of repeating the deduplication shuffle; the results are then written
as Parquet tables, one folder each, and a small index of what was written is
returned.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import findings, reports, summaries
from callscope.plans.clean_table import build_clean_table, read_clean_table
from callscope.sources.csv import write_calls_csv


def _store(spark: SparkSession, df: DataFrame, path: str) -> int:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def _store_all(spark: SparkSession, frames: dict[str, DataFrame], root: str, parallel: int = 4) -> list[tuple[str, str, int]]:
    """Write each result to `root`/name; the small jobs run concurrently on the shared executors."""

    def one(item):
        name, df = item
        target = os.path.join(root, name)
        return name, target, _store(spark, df, target)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(one, frames.items()))


def _index(spark: SparkSession, rows: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "name string, path string, rows bigint")


def sql_reports_job(spark: SparkSession, raw: DataFrame, path: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Load the calls once, then store all twelve reports under `path`/reports.

    `as_of` anchors the 90-day daily report; by default the last call date.
    """
    calls_path = os.path.join(path, "calls")
    reports.prepare_calls(raw).write.mode("overwrite").parquet(calls_path)
    calls = spark.read.parquet(calls_path)
    if as_of is None:
        as_of = calls.agg(F.max("call_date")).first()[0]
    frames = {
        name: (fn(calls, as_of=as_of) if name == "daily_volume" else fn(calls)) for name, fn in reports.REPORTS.items()
    }
    return _index(spark, _store_all(spark, frames, os.path.join(path, "reports")))


SUMMARIES = {
    "kpi_summary": summaries.kpi_summary,
    "hourly_volume": summaries.hourly_volume,
    "status_distribution": summaries.status_distribution,
    "monthly_volume": summaries.monthly_volume,
    "monthly_success_rate": summaries.monthly_success_rate,
    "weekday_hour_matrix": summaries.weekday_hour_matrix,
    "duration_histogram": summaries.duration_histogram,
    "duration_histogram_by_status": summaries.duration_histogram_by_status,
    "duration_box_stats": summaries.duration_box_stats,
    "top_cities": summaries.top_cities,
    "city_success_rate": summaries.city_success_rate,
    "state_volume": summaries.state_volume,
    "flow_summary": summaries.flow_summary,
    "language_summary": summaries.language_summary,
    "call_frequency": summaries.call_frequency,
}


def eda_report_job(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Clean the calls, store the cleaned table and its CSV, all summaries and the findings text."""
    summary = build_clean_table(spark, raw, path)
    clean = read_clean_table(spark, path)
    write_calls_csv(clean, os.path.join(path, "clean_csv"))
    written = [("clean", os.path.join(path, "clean"), summary["rows_out"])]
    written += _store_all(spark, {name: fn(clean) for name, fn in SUMMARIES.items()}, os.path.join(path, "summaries"))
    text = os.path.join(path, "findings.txt")
    lines = findings.findings_report(clean, text)
    written.append(("findings", text, lines.count()))
    return _index(spark, written)
