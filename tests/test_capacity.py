"""Calls in progress, callback delays and forecasts against plain Python."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from callscope.operators import capacity
from callscope.sources.tables import read_call_records

CALLS = "call_id string, call_datetime timestamp_ntz, call_duration double"
START = dt.datetime(2024, 1, 1)
HOUR = 3600


def by_hour(spark, rows):
    found = capacity.concurrent_calls(spark.createDataFrame(rows, CALLS)).collect()
    return {r["hour_start"]: (r["calls_started"], r["peak_calls"], r["busy_seconds"]) for r in found}


def brute_hours(rows):
    spans = [(s, s + dt.timedelta(seconds=d or 0)) for _, s, d in set(rows) if s]
    hours = {s.replace(minute=0, second=0) for s, _ in spans}
    for s, e in spans:
        hour = s.replace(minute=0, second=0)
        while hour < e:
            hours.add(hour)
            hour += dt.timedelta(hours=1)
    result = {}
    for hour in hours:
        end = hour + dt.timedelta(hours=1)
        busy = sum(max(0.0, (min(e, end) - max(s, hour)).total_seconds()) for s, e in spans)
        moments = {max(s, hour) for s, e in spans if s < end and e > hour}
        peak = max((sum(s <= m < e for s, e in spans) for m in moments), default=0)
        result[hour] = (sum(hour <= s < end for s, _ in spans), peak, busy)
    return result


def test_an_overlap_across_the_hour(spark):
    at = lambda *t: START.replace(hour=t[0], minute=t[1], second=t[2])
    rows = [("a", at(9, 59, 0), 120.0), ("b", at(10, 0, 30), 90.0), ("b", at(10, 0, 30), 90.0)]
    assert by_hour(spark, rows) == {at(9, 0, 0): (1, 1, 60.0), at(10, 0, 0): (1, 2, 150.0)}


def test_calls_in_progress(spark):
    rng = random.Random(2)
    rows = [(str(i), START + dt.timedelta(seconds=rng.randrange(60 * HOUR)), float(rng.choice([0, 1, 59, 600, HOUR, 20 * HOUR, 0.5]))) for i in range(120)]
    # Made-up edges: ends at the hour, ends when another starts, quiet days between, unknown start or duration.
    rows += [("e", START, 3600.0), ("f", START + dt.timedelta(hours=1), 3600.0), ("g", START + dt.timedelta(days=9), 30 * 3600.0), ("h", None, 5.0), ("i", START, None)]
    assert by_hour(spark, rows + rows[:9]) == brute_hours(rows)
    assert by_hour(spark, []) == {}


def waits(rows, quantiles):
    starts = defaultdict(list)
    calls = {(r[0], r[1], r[2], r[3], r[4], r[5]) for r in rows}
    for _, customer, date, time, _, kind in calls:
        if kind == "Callback":
            starts[customer].append(dt.datetime.fromisoformat(f"{date} {time}"))
    lost, found = Counter(), defaultdict(list)
    for _, customer, date, time, status, _ in calls:
        if status in ("Failed", "Dropped"):
            start = dt.datetime.fromisoformat(f"{date} {time}")
            lost[date[:7]] += 1
            later = [s for s in starts[customer] if s > start]
            if later:
                found[date[:7]].append((min(later) - start).total_seconds() / HOUR)
    result = {}
    for month, n in lost.items():
        values, row = sorted(found[month]), []
        for q in quantiles:
            place = q * (len(values) - 1)
            low = int(place)
            row.append(values[low] + (place - low) * (values[min(low + 1, len(values) - 1)] - values[low]) if values else None)
        result[month] = (n, len(values), *row)
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_callback_latency(spark, data_dir, folder):
    records = read_call_records(spark, os.path.join(data_dir, folder))
    rows = [tuple(r) for r in records.select("call_id", "customer_id", "call_date", "call_time", "call_status", "call_type").collect()]
    got = {r[0]: tuple(r[1:]) for r in capacity.callback_latency(records).collect()}
    want = waits(rows, (0.25, 0.5, 0.75, 0.9))
    assert got.keys() == want.keys()
    for month, row in want.items():
        assert got[month] == pytest.approx(row)


def test_callback_ties(spark):
    columns = ["call_id", "customer_id", "call_date", "call_time", "call_status", "call_type"]
    # Made-up calls: a callback in the same second doesn't count, a lost callback does, one customer never gets one.
    rows = [("1", "a", "2024-01-31", "10:00:00", "Failed", "Inbound"), ("2", "a", "2024-01-31", "10:00:00", "Completed", "Callback"),
            ("3", "a", "2024-02-01", "10:00:00", "Dropped", "Callback"), ("4", "a", "2024-02-09", "11:30:00", "Completed", "Callback"),
            ("5", "b", "2024-03-01", "00:00:00", "Failed", "Callback")]
    got = [tuple(r) for r in capacity.callback_latency(spark.createDataFrame(rows, columns)).collect()]
    assert got == [("2024-01", 1, 1, *[24.0] * 4), ("2024-02", 1, 1, *[193.5] * 4), ("2024-03", 1, 0, *[None] * 4)]


def test_callbacks_are_looked_for_once(spark, data_dir):
    found = capacity.callback_latency(read_call_records(spark, os.path.join(data_dir, "sf0.001")))
    # The waits are stored: putting them in order doesn't read the calls again.
    assert "customer_id" not in found._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast(spark, data_dir, folder):
    calls = read_call_records(spark, os.path.join(data_dir, folder)).distinct().selectExpr("initcap(trim(city)) AS city", "to_date(call_date) AS call_date")
    rows = capacity.forecast_call_volume(calls).collect()
    daily = Counter((r["city"], r["call_date"]) for r in calls.collect())
    last, cities = max(d for _, d in daily), {c for c, _ in daily}
    day = lambda n: last + dt.timedelta(days=n)
    assert sorted((r["city"], r["call_date"]) for r in rows) == sorted((c, day(n)) for c in cities for n in range(-29, 31))
    assert all(0 <= r["lower"] <= r["forecast"] <= r["upper"] for r in rows)
    assert all(r["actual"] == (daily[r["city"], r["call_date"]] if r["call_date"] <= last else None) for r in rows)
    known = [r for r in rows if r["actual"] is not None]
    plain = {c: sum(daily[c, day(n)] for n in range(-57, -29)) / 28 for c in cities}
    error = sum((r["actual"] - r["forecast"]) ** 2 for r in known)
    assert error <= 1.1**2 * sum((r["actual"] - plain[r["city"]]) ** 2 for r in known)
    assert sum(r["lower"] <= r["actual"] <= r["upper"] for r in known) >= 0.65 * len(known)
    before = capacity.forecast_call_volume(calls.where(f"call_date <= '{day(-30)}'")).collect()
    assert {(r["city"], r["call_date"]): pytest.approx(r["forecast"]) for r in before if r["call_date"] > day(-30)} == {
        (r["city"], r["call_date"]): r["forecast"] for r in known if r["city"] in {b["city"] for b in before}}


def test_forecast_without_calls(spark):
    assert capacity.forecast_call_volume(spark.createDataFrame([], "city string, call_date date")).collect() == []
