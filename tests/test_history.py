"""Customer history, versions of calls and restated figures against reference SQL and small made-up rows."""

import datetime as dt
import os
import random

import pytest
from helpers import assert_rows_equal, duck

from callscope.operators import history, versions
from callscope.operators.amendments import CallTable
from callscope.operators.history_sql import CALL_VERSION_HISTORY_SQL, CUSTOMER_HISTORY_FEATURES_SQL
from callscope.plans.corrections import restate_monthly_report
from callscope.schema import RAW_COLUMNS, RAW_SCHEMA
from callscope.session import new_run_dir
from callscope.sources.tables import read_call_amendments, read_call_records

UTC = dt.timezone.utc


def call(call_id, start, landed, customer="C", status="Completed", agent="A"):
    values = dict.fromkeys(RAW_COLUMNS) | {
        "call_id": call_id, "customer_id": customer, "call_date": start[:10], "call_time": start[11:],
        "call_status": status, "agent_id": agent, "created_at": dt.datetime.fromisoformat(landed).replace(tzinfo=UTC)}
    return tuple(values.values())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_customer_history(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    got = history.customer_history_features(read_call_records(spark, folder).distinct()).collect()
    assert_rows_equal(got, duck(folder).execute(CUSTOMER_HISTORY_FEATURES_SQL).fetchall(), ordered=False)


def test_history_shuffles_short_rows(spark, data_dir):
    rows = read_call_records(spark, os.path.join(data_dir, "sf0.001"))
    plan = history.customer_history_features(rows)._jdf.queryExecution().optimizedPlan().toString()
    # What follows from a call's status and start is added after the shuffle.
    assert "AS last" not in plan.split("RepartitionByExpression")[1].splitlines()[1]


def test_history_never_looks_ahead(spark):
    rows = [
        call("a", "2024-01-01 10:00:00", "2024-01-01 10:00:30", status="Failed"),
        # Landed at the very second at which the next call begins: not yet known to it.
        call("b", "2024-01-01 10:30:00", "2024-01-01 11:00:00"),
        call("c", "2024-01-01 11:00:00", "2024-02-01 00:00:00", status=None),
        call("d", "2024-01-08 10:00:00", "2024-01-08 10:00:01"),
        call("e", "2024-01-08 10:00:01", "2024-01-08 10:00:02"),
        call("f", "2024-03-01 00:00:00", "2024-03-01 00:00:01"),
        call("g", "2024-01-01 12:00:00", "2024-01-01 12:00:01", customer="other"),
    ]
    found = {r["call_id"]: tuple(r)[2:] for r in history.customer_history_features(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert found["a"] == (0, 0, 0, 0, 0, None, None) and found["g"] == (1, 0, 0, 0, 0, None, None)
    assert found["c"] == (0, 1, 0, 1, 1, 1.0, "Failed")
    assert found["d"] == (1, 2, 1, 1, 2, 167.5, "Completed")  # the first call lies exactly seven days back
    assert found["e"][1:5] == (2, 1, 1, 1)
    assert found["f"][1:5] == (5, 3, 1, 0) and found["f"][6] == "Completed"
    assert history.customer_history_features(spark.createDataFrame([], RAW_SCHEMA)).count() == 0


def table_of(spark, *batches):
    table = versions.DeliveryTable(spark, new_run_dir(spark, "deliveries"), buckets=4, max_deltas=3)
    table.create(batches[0])
    for batch in batches[1:]:
        table.merge(batch)
    return table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_version_history(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    table = table_of(spark, read_call_records(spark, folder), read_call_amendments(spark, folder))
    got = versions.version_history(table.read()).drop("changed").collect()
    assert_rows_equal(got, duck(folder).execute(CALL_VERSION_HISTORY_SQL).fetchall(), ordered=False)


def test_versions_in_any_batches(spark):
    morning, noon = "2024-01-01 09:00:00", "2024-01-01 12:00:00"
    rows = [
        call("a", morning, morning), call("a", morning, noon, agent="B"),
        # The content returns to an earlier state: a version of its own, but its repetition is none.
        call("a", morning, "2024-01-02 00:00:00"), call("a", morning, "2024-01-03 00:00:00"),
        call("b", morning, noon, agent=None), call("b", morning, "2024-01-04 00:00:00", agent=None, status="Failed"),
        call("tied", morning, noon, agent="A"), call("tied", morning, noon, agent="B"), call("tied", morning, "2024-01-05 00:00:00"),
    ]
    want = {("a", 1, None), ("a", 2, "agent_id"), ("a", 3, "agent_id"), ("b", 1, None), ("b", 2, "call_status")}
    rng = random.Random(1)
    for _ in range(3):
        rng.shuffle(rows)
        batches = [rows[:3], rows[3:6], rows[2:7], rows[7:], rows[:1]]
        table = table_of(spark, *[spark.createDataFrame(b, RAW_SCHEMA) for b in batches])
        found = versions.version_history(table.read())
        assert {(r["call_id"], r["version"], r["changed"]) for r in found.collect()} == want
        ends = {(r["call_id"], r["version"]): r["valid_to"] for r in found.collect()}
        starts = {(r["call_id"], r["version"]): r["valid_from"] for r in found.collect()}
        assert all(end == starts.get((c, v + 1)) for (c, v), end in ends.items())
        held = table.read_quarantine().collect()
        assert {r["call_id"] for r in held} == {"tied"} and {r["reason"] for r in held} == {"tied_deliveries"} and len(held) == 3


def test_restated_figures(spark):
    def stamp(day):
        return f"2024-{day} 10:00:00"
    records = [call("a", stamp("01-05"), stamp("01-05")), call("b", stamp("01-06"), stamp("01-06"), status="Failed")]
    changes = [call("b", stamp("01-06"), stamp("02-01")), call("new", stamp("02-02"), stamp("02-02"), customer="D")]
    table = CallTable(spark, new_run_dir(spark, "call_table"))
    table.create(spark.createDataFrame(records, RAW_SCHEMA))
    corrections = spark.createDataFrame(changes, RAW_SCHEMA)
    listed = {(r["month"], r["figure"]): (r["published"], r["restated"])
              for r in restate_monthly_report(spark, table, corrections, new_run_dir(spark, "report")).collect()}
    assert {k: v for k, v in listed.items() if k[0] == "2024-01"} == {
        ("2024-01", "completed"): (1.0, 2.0), ("2024-01", "failed"): (1.0, 0.0), ("2024-01", "success_rate_pct"): (50.0, 100.0)}
    # A month without any call before: all its figures are new, but for the unknown mean duration.
    assert {k[1]: v for k, v in listed.items() if k[0] == "2024-02"} == {
        "total_calls": (None, 1.0), "completed": (None, 1.0), "failed": (None, 0.0), "dropped": (None, 0.0), "transferred": (None, 0.0),
        "success_rate_pct": (None, 100.0), "unique_callers": (None, 1.0), "agents_active": (None, 1.0)}
    assert restate_monthly_report(spark, table, corrections, new_run_dir(spark, "report")).count() == 0
