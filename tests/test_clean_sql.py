"""Summaries, findings and filters over a stored clean table, compared with SQL and plain Python."""

import datetime as dt
import os

import duckdb
import pytest

from callscope.operators import filters, findings, summaries, summaries_sql
from callscope.plans import queries

from helpers import assert_rows_equal

SUMMARIES = ["status_distribution", "monthly_volume", "monthly_success_rate", "city_success_rate", "state_volume", "flow_summary", "language_summary"]
FINDINGS = ["weekend_vs_weekday", "best_flow", "dominant_language", "frequent_customer_share", "completed_vs_failed_duration",
            "outbound_vs_inbound", "sip_code_count"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def clean(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    path = queries.clean_build_path(spark, folder)
    con.execute(f"CREATE VIEW clean AS SELECT * FROM read_parquet('{path}/clean/*.parquet')")
    return queries.clean(spark, folder), con


@pytest.mark.parametrize("name", SUMMARIES + FINDINGS)
def test_matches_sql(clean, name):
    df, con = clean
    function = getattr(summaries if name in SUMMARIES else findings, name)
    want = con.execute(getattr(summaries_sql, name.upper() + "_SQL")).fetchall()
    assert_rows_equal(function(df).collect(), want)


def test_filters(clean):
    df, _ = clean
    rows = df.select("call_id", "call_date", "city", "call_status").collect()
    low, high = dt.date(2024, 3, 1), dt.date(2024, 9, 30)
    city = sorted(r["city"] for r in rows if r["city"])[len(rows) // 2]
    want = sorted(r["call_id"] or "" for r in rows if low <= r["call_date"] <= high and r["city"] == city and r["call_status"] in ("Failed", "Dropped"))
    got = filters.filter_calls(df, (low, high), cities=[city], statuses=["Failed", "Dropped"])
    assert sorted(r["call_id"] or "" for r in got.select("call_id").collect()) == want
    assert filters.filter_calls(df, (low, None), cities=[]).count() == len(rows)
    options = {tuple(r) for r in filters.filter_options(df).collect()}
    assert {v for f, v in options if f == "city"} == {r["city"] for r in rows if r["city"] is not None}
    assert ("first_date", str(min(r["call_date"] for r in rows))) in options
    preview = [r["call_id"] for r in filters.preview_calls(df, 50).collect()]
    assert preview == sorted((r["call_id"] for r in rows), key=lambda x: (x is not None, x))[:50]
