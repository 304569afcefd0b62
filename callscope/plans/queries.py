"""Named queries over a folder of call tables.

Each function takes a session and the folder holding the tables
(`call_records.parquet`, `call_amendments.parquet`, `call_scores.parquet`,
`city_states.parquet`) and returns a lazy DataFrame, or runs a job and returns
its stored result.  Queries over the cleaned table share one stored build per
folder and session, so a dashboard's many queries do not re-clean the log.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import (
    amendments,
    capacity,
    cleaning,
    evaluation,
    experiments,
    explanations,
    features,
    filters,
    findings,
    history,
    hotspots,
    journeys,
    locations,
    modelling,
    monitoring,
    operations,
    quality,
    reports,
    sketches,
    staffing,
    summaries,
    synthetic,
    versions,
)
from callscope.operators.reports import typed_report_rows
from callscope.plans import corrections, jobs
from callscope.plans.clean_table import build_clean_table, read_clean_table, store_distinct
from callscope.schema import CLEAN_SCHEMA, FEATURES, RAW_SCHEMA
from callscope.session import new_run_dir
from callscope.sources import ingest
from callscope.sources.tables import (
    read_call_amendments,
    read_call_records,
    read_call_scores,
    read_city_states,
    table_path,
)

_DISTINCT: dict[tuple[int, str, str], str] = {}
_CLEAN_BUILDS: dict[tuple[int, str, str], str] = {}
_LOCK = threading.RLock()


def _key(spark: SparkSession, folder: str) -> tuple[int, str, str]:
    """Names a stored result by its session, its folder and the state of the call log's files.

    A log that was replaced or appended to has other file names, sizes or
    times, so results stored for its earlier state are not used again.  Only
    the file listing is read, not the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(folder, "call_records"))
    state = files.agg(
        F.count(F.lit(1)), F.sum("length"), F.max("modificationTime").cast("string"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")),
    ).first()
    return id(spark._jsparkSession), os.path.abspath(folder), repr(tuple(state))


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_call_records(spark, folder)


def distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log with exact copies kept once, deduplicated and stored once per session."""
    key = _key(spark, folder)
    with _LOCK:
        path = _DISTINCT.get(key)
        if path is None:
            path = os.path.join(new_run_dir(spark, "distinct"), "distinct_raw")
            store_distinct(spark, read_call_records(spark, folder), path)
            _DISTINCT[key] = path
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def calls(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows, typed date and numeric duration: the input of the reports."""
    return typed_report_rows(distinct_records(spark, folder))


def clean_build_path(spark: SparkSession, folder: str) -> str:
    """Folder of the stored clean build for `folder`, built on first use."""
    key = _key(spark, folder)
    with _LOCK:
        path = _CLEAN_BUILDS.get(key)
        if path is None:
            path = new_run_dir(spark, "clean")
            build_clean_table(spark, read_call_records(spark, folder), path, distinct=distinct_records(spark, folder))
            _CLEAN_BUILDS[key] = path
    return path


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table for `folder`, built and stored once per state of the log."""
    return read_clean_table(spark, clean_build_path(spark, folder))


def last_call_date(spark: SparkSession, folder: str):
    return calls(spark, folder).agg(F.max("call_date")).first()[0]


# Reports over the calls table.
def peak_hours(spark, folder):
    return reports.peak_hours(calls(spark, folder))


def daily_volume(spark, folder):
    return reports.daily_volume(calls(spark, folder), as_of=last_call_date(spark, folder))


def duration_by_status_flow(spark, folder):
    return reports.duration_by_status_flow(calls(spark, folder))


def repeat_callers(spark, folder):
    return reports.repeat_callers(calls(spark, folder))


def failure_breakdown(spark, folder):
    return reports.failure_breakdown(calls(spark, folder))


def city_report(spark, folder):
    return reports.city_report(calls(spark, folder))


def monthly_report(spark, folder):
    return reports.monthly_report(calls(spark, folder))


def flow_report(spark, folder):
    return reports.flow_report(calls(spark, folder))


def agent_report(spark, folder):
    return reports.agent_report(calls(spark, folder))


def language_report(spark, folder):
    return reports.language_report(calls(spark, folder))


def weekday_report(spark, folder):
    return reports.weekday_report(calls(spark, folder))


def sip_code_report(spark, folder):
    return reports.sip_code_report(calls(spark, folder))


# Operational monitoring over the cleaned table.
def first_call_resolution(spark, folder):
    return operations.first_call_resolution(clean(spark, folder))


def agent_daily_load(spark, folder):
    return operations.agent_daily_load(clean(spark, folder))


def failure_spikes(spark, folder):
    return operations.failure_spikes(clean(spark, folder))


def failed_call_recovery(spark, folder):
    return operations.failed_call_recovery(clean(spark, folder))


def share_of_total(spark, folder):
    return reports.share_of_total(clean(spark, folder), ["call_status"])


# Profiling and cleaning steps.
def profile_table(spark, folder):
    return cleaning.profile_table(records(spark, folder))


def drop_duplicate_rows(spark, folder):
    return distinct_records(spark, folder)


def parse_call_datetime(spark, folder):
    return cleaning.parse_call_datetime(distinct_records(spark, folder))


def coerce_duration(spark, folder):
    return cleaning.coerce_duration(distinct_records(spark, folder))


def fill_missing_agent(spark, folder):
    return cleaning.fill_missing_agent(distinct_records(spark, folder))


def fill_mode(spark, folder):
    return cleaning.fill_mode(distinct_records(spark, folder))


def iqr_outliers(spark, folder):
    return cleaning.iqr_outliers(distinct_records(spark, folder))


def cap_outliers(spark, folder):
    return cleaning.cap_outliers(distinct_records(spark, folder))


def fill_median(spark, folder):
    return cleaning.fill_median(distinct_records(spark, folder))


def clean_calls(spark, folder):
    return clean(spark, folder)


# Derived columns.
def _with_datetime(spark, folder):
    d = distinct_records(spark, folder)
    return d.withColumn("call_date", F.to_date("call_date", "yyyy-MM-dd")).transform(features.with_call_datetime)


def add_calendar_features(spark, folder):
    return _with_datetime(spark, folder).transform(features.add_calendar_features).select(
        "call_id", "hour", "day_of_week", "month", "week", "is_weekend"
    )


def add_duration_minutes(spark, folder):
    return clean(spark, folder).select("call_id", "duration_min")


def add_time_bucket(spark, folder):
    d = distinct_records(spark, folder).withColumn("hour", reports.hour_of_time("call_time"))
    return d.transform(features.add_time_bucket).select("call_id", "hour", "time_bucket")


def add_success_flag(spark, folder):
    return distinct_records(spark, folder).transform(features.add_success_flag).select("call_id", "is_success")


def add_customer_counts(spark, folder):
    return features.add_customer_counts(distinct_records(spark, folder)).select(
        "call_id", "customer_id", "call_count", "repeat_caller"
    )


def add_repeat_flag(spark, folder):
    return features.add_repeat_flag(distinct_records(spark, folder)).select("call_id", "customer_id", "is_repeat")


# Slicing.
def filter_calls(spark, folder):
    return filters.filter_calls(clean(spark, folder))


def filter_options(spark, folder):
    return filters.filter_options(clean(spark, folder))


def preview_calls(spark, folder):
    return filters.preview_calls(clean(spark, folder))


# Summaries.
def kpi_summary(spark, folder):
    return summaries.kpi_summary(clean(spark, folder))


def slice_kpis(spark, folder):
    return summaries.slice_kpis(clean(spark, folder))


def hourly_volume(spark, folder):
    return summaries.hourly_volume(clean(spark, folder))


def status_distribution(spark, folder):
    return summaries.status_distribution(clean(spark, folder))


def monthly_volume(spark, folder):
    return summaries.monthly_volume(clean(spark, folder))


def monthly_success_rate(spark, folder):
    return summaries.monthly_success_rate(clean(spark, folder))


def weekday_hour_matrix(spark, folder):
    return summaries.weekday_hour_matrix(clean(spark, folder))


def duration_histogram(spark, folder):
    return summaries.duration_histogram(clean(spark, folder))


def duration_histogram_by_status(spark, folder):
    return summaries.duration_histogram_by_status(clean(spark, folder))


def duration_box_stats(spark, folder):
    return summaries.duration_box_stats(clean(spark, folder))


def top_cities(spark, folder):
    return summaries.top_cities(clean(spark, folder))


def city_success_rate(spark, folder):
    return summaries.city_success_rate(clean(spark, folder))


def state_volume(spark, folder):
    return summaries.state_volume(clean(spark, folder))


def flow_summary(spark, folder):
    return summaries.flow_summary(clean(spark, folder))


def language_summary(spark, folder):
    return summaries.language_summary(clean(spark, folder))


def call_frequency(spark, folder):
    return summaries.call_frequency(clean(spark, folder))


# Findings.
def busiest_hour(spark, folder):
    return findings.busiest_hour(clean(spark, folder))


def city_concentration(spark, folder):
    return findings.city_concentration(clean(spark, folder))


def weekend_vs_weekday(spark, folder):
    return findings.weekend_vs_weekday(clean(spark, folder))


def best_flow(spark, folder):
    return findings.best_flow(clean(spark, folder))


def dominant_language(spark, folder):
    return findings.dominant_language(clean(spark, folder))


def frequent_customer_share(spark, folder):
    return findings.frequent_customer_share(clean(spark, folder))


def peak_failure_hour(spark, folder):
    return findings.peak_failure_hour(clean(spark, folder))


def completed_vs_failed_duration(spark, folder):
    return findings.completed_vs_failed_duration(clean(spark, folder))


def outbound_vs_inbound(spark, folder):
    return findings.outbound_vs_inbound(clean(spark, folder))


def sip_code_count(spark, folder):
    return findings.sip_code_count(clean(spark, folder))


def findings_report(spark, folder):
    return findings.findings_report(clean(spark, folder), os.path.join(new_run_dir(spark, "findings"), "findings.txt"))


# Evaluation of scored calls.
def binary_metrics(spark, folder):
    return evaluation.binary_metrics(read_call_scores(spark, folder))


def class_report(spark, folder):
    return evaluation.class_report(read_call_scores(spark, folder))


def confusion_counts(spark, folder):
    return evaluation.confusion_counts(read_call_scores(spark, folder))


def roc_points(spark, folder):
    return evaluation.roc_points(read_call_scores(spark, folder))


def score_histogram(spark, folder):
    return evaluation.score_histogram(read_call_scores(spark, folder))


def compare_models(spark, folder):
    return evaluation.compare_models(read_call_scores(spark, folder))


# Call-success modelling: one stored training run per folder and session.
_RUNS: dict[tuple[int, str, str],] = {}


def model_table(spark, folder):
    return modelling.model_table(clean(spark, folder))


def class_balance(spark, folder):
    return modelling.class_balance(model_table(spark, folder))


def encode_categories(spark, folder):
    return modelling.encode_categories(model_table(spark, folder))


def monitor_models(spark, folder):
    health = os.path.join(new_run_dir(spark, "monitor_models"), "model_health")
    monitoring.monitor_models(read_call_scores(spark, folder), read_call_records(spark, folder)).write.parquet(health)
    return spark.read.parquet(health)


def calibrate_scores(spark, folder):
    return monitoring.calibrate_scores(read_call_scores(spark, folder), new_run_dir(spark, "calibration"))


def customer_history_features(spark, folder):
    return history.customer_history_features(distinct_records(spark, folder))


# Capacity, customers and experiments.
def staffing_plan(spark, folder):
    return staffing.staffing_plan(clean(spark, folder))


def failure_hotspots(spark, folder):
    return hotspots.failure_hotspots(clean(spark, folder))


def concurrent_calls(spark, folder):
    return capacity.concurrent_calls(clean(spark, folder))


def callback_latency(spark, folder):
    return capacity.callback_latency(distinct_records(spark, folder))


def forecast_call_volume(spark, folder):
    placed = locations.with_canonical_city(distinct_records(spark, folder), read_city_states(spark, folder))
    return capacity.forecast_call_volume(placed.select("city", F.to_date("call_date", "yyyy-MM-dd").alias("call_date")))


def customer_journeys(spark, folder):
    return journeys.customer_journeys(distinct_records(spark, folder))


def customer_profiles(spark, folder):
    profiles = os.path.join(new_run_dir(spark, "profiles"), "customer_profiles")
    journeys.customer_profiles(upsert_call_amendments(spark, folder)).write.parquet(profiles)
    return spark.read.parquet(profiles)


def flow_ab_test(spark, folder):
    return experiments.flow_ab_test(distinct_records(spark, folder))


# Data quality, loading and keeping the table current.
def validate_calls(spark, folder):
    return quality.validate_calls(distinct_records(spark, folder))


def ingest_call_records(spark, folder):
    landing = ingest.read_landing(spark, table_path(folder, "call_records"))
    return ingest.ingest_call_records(spark, landing, new_run_dir(spark, "ingest"))


def upsert_call_amendments(spark, folder):
    table = amendments.CallTable(spark, new_run_dir(spark, "call_table"))
    table.create(read_call_records(spark, folder))
    table.merge(read_call_amendments(spark, folder))
    return table.read()


def call_version_history(spark, folder):
    path = new_run_dir(spark, "deliveries")
    table = versions.DeliveryTable(spark, path)
    table.create(read_call_records(spark, folder))
    table.merge(read_call_amendments(spark, folder))
    return corrections.store_version_history(spark, table, os.path.join(path, "history"))


def restate_monthly_report(spark, folder):
    table = amendments.CallTable(spark, new_run_dir(spark, "call_table"))
    table.create(read_call_records(spark, folder))
    return corrections.restate_monthly_report(spark, table, read_call_amendments(spark, folder), new_run_dir(spark, "restated_report"))


def normalize_locations(spark, folder):
    return locations.normalize_locations(distinct_records(spark, folder), read_city_states(spark, folder))


# Sketches for very large logs.
def approx_duration_quartiles(spark, folder):
    return sketches.approx_duration_quartiles(calls(spark, folder))


def approx_unique_callers_by_month(spark, folder):
    return sketches.approx_unique_callers_by_month(calls(spark, folder))


def approx_top_callers(spark, folder):
    return sketches.approx_top_callers(calls(spark, folder))


# Test-input preparation.
def synthetic_calls(spark, folder):
    """As many stand-in calls as the folder's call log holds, following its shares."""
    log = read_call_records(spark, folder)
    n = log.count()
    return synthetic.synthetic_calls(spark, log, read_city_states(spark, folder), n=n, customers=max(1, n // 4))


def inject_nulls(spark, folder):
    out = synthetic.inject_nulls(distinct_records(spark, folder))
    return out.select("call_id", "agent_id", "call_duration", "language", "voicebot_flow")


def inject_duplicates(spark, folder):
    return synthetic.inject_duplicates(distinct_records(spark, folder))


# Whole-family batch jobs.
def sql_reports_job(spark, folder):
    return jobs.sql_reports_job(spark, read_call_records(spark, folder), new_run_dir(spark, "sql_reports"))


def eda_report_job(spark, folder):
    return jobs.eda_report_job(spark, read_call_records(spark, folder), new_run_dir(spark, "eda_report"))
