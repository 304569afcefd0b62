"""Summaries and findings on small made-up cleaned rows."""

import datetime as dt

from pyspark.sql import functions as F

from callscope.operators import findings, summaries
from callscope.schema import CLEAN_SCHEMA


def _clean(spark, rows):
    """Made-up cleaned rows: (customer, status, hour, city, minutes, call_count)."""
    full = []
    for i, (cust, status, hour, city, minutes, count) in enumerate(rows):
        day = dt.date(2024, 1, 1 + i % 28)
        full.append((
            f"C{i:04d}", cust, day, f"{hour:02d}:00:00", minutes * 60.0, status, 200 if status == "Completed" else 486,
            city, "S", "NO_AGENT", "Flow", "Inbound", "English", None,
            dt.datetime(2024, 1, 1 + i % 28, hour), hour, day.strftime("%A"), "2024-01", 1, day.weekday() >= 5,
            minutes, "Morning", int(status == "Completed"), int(count >= 2), count, int(count >= 3),
        ))
    return spark.createDataFrame(full, CLEAN_SCHEMA)


ROWS = [
    ("A", "Completed", 10, "X", 1.0, 12), ("A", "Failed", 10, "X", 0.5, 12), ("B", "Completed", 16, "Y", 3.0, 1),
    ("C", "Failed", 16, "Y", 0.25, 2), ("D", "Dropped", 3, "Z", 2.0, 4), (" Completed", "Completed ", 3, "Z", 1.5, 1),
]


def test_hourly_volume_flags_all_tied_peaks(spark):
    got = [(r["hour"], r["calls"], r["is_peak"]) for r in summaries.hourly_volume(_clean(spark, ROWS)).collect()]
    assert got == [(3, 2, True), (10, 2, True), (16, 2, True)]


def test_busiest_hour_earliest_on_ties_and_empty(spark):
    df = _clean(spark, ROWS)
    assert tuple(findings.busiest_hour(df).first()) == (3, 2)
    assert tuple(findings.busiest_hour(df.where("1 = 0")).first()) == (None, 0)
    assert tuple(findings.peak_failure_hour(df).first()) == (10, 1)


def test_kpi_summary_and_empty(spark):
    df = _clean(spark, ROWS)
    r = summaries.kpi_summary(df).first()
    assert (r["total_calls"], r["completed"], r["failed"], r["unique_customers"]) == (6, 2, 2, 5)
    assert r["peak_hour"] == 3 and r["repeat_calls"] == 3
    e = summaries.kpi_summary(df.where("1 = 0")).first()
    assert e["total_calls"] == 0 and e["success_rate"] is None and e["peak_hour"] is None


def test_call_frequency_uses_whole_table_counts(spark):
    df = _clean(spark, ROWS).where(F.col("customer_id") == "A").limit(1)
    got = [tuple(r) for r in summaries.call_frequency(df).collect()]
    assert got == [(10, 1)]


def test_histogram_counts_and_constant_column(spark):
    df = _clean(spark, ROWS)
    h = summaries.duration_histogram(df, bins=5).collect()
    assert sum(r["calls"] for r in h) == 6 and len(h) == 5
    assert h[-1]["hi"] == 3.0
    const = summaries.duration_histogram(df.withColumn("duration_min", F.lit(2.0)), bins=4).collect()
    assert const[0]["lo"] == 1.5 and const[-1]["hi"] == 2.5 and sum(r["calls"] for r in const) == 6


def test_weekday_hour_matrix_sums_to_rows(spark):
    df = _clean(spark, ROWS)
    m = summaries.weekday_hour_matrix(df)
    total = m.select(sum(F.col(f"h{h:02d}") for h in range(24)).alias("t")).agg(F.sum("t")).first()[0]
    assert total == 6 and len(m.columns) == 25


def test_top_cities_and_concentration(spark):
    df = _clean(spark, ROWS)
    assert [r["city"] for r in summaries.top_cities(df, n=2).collect()] == ["X", "Y"]
    r = findings.city_concentration(df, n=2).first()
    assert r["top_cities"] == "X, Y" and r["top_calls"] == 4


def test_findings_report_has_ten_lines(spark, tmp_path):
    out = findings.findings_report(_clean(spark, ROWS), str(tmp_path / "f.txt")).collect()
    assert [r["number"] for r in out] == list(range(1, 11))
    assert "3:00" in out[0]["text"]
