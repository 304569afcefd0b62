"""The twelve reports against their DuckDB reference SQL, on regular and odd tables."""

import os

import pytest

from callscope.operators import reports
from callscope.operators.reports_sql import REPORT_SQL
from callscope.sources.tables import read_call_records

from helpers import assert_rows_equal, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_reference(spark, folder, name):
    calls = reports.prepare_calls(read_call_records(spark, folder))
    fn = reports.REPORTS[name]
    if name == "daily_volume":
        last = duck(folder).execute("SELECT MAX(CAST(call_date AS DATE)) FROM call_records").fetchone()[0]
        got = fn(calls, as_of=last).collect()
    else:
        got = fn(calls).collect()
    want = duck(folder).execute(REPORT_SQL[name]).fetchall()
    assert_rows_equal(got, want, ordered=True)
