"""Customer journeys and profiles against plain Python."""

import os
from collections import Counter, defaultdict

import pytest

from callscope.operators import journeys
from callscope.schema import STATUSES
from callscope.sources.tables import read_call_records


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_journeys(spark, data_dir, folder):
    records = read_call_records(spark, os.path.join(data_dir, folder))
    calls = {tuple(r) for r in records.select("customer_id", "call_date", "call_time", "call_id", "call_status").collect()}
    days = defaultdict(list)
    for customer, date, *step in sorted(calls):
        days[customer, date].append(step[2])
    paths, customers = Counter(), defaultdict(set)
    for (customer, _), statuses in days.items():
        path = " > ".join(s if s in STATUSES else "Other" for s in statuses)
        paths[path] += 1
        customers[path].add(customer)
    want = [(p, p.count(" > ") + 1, sum(s in ("Failed", "Dropped") for s in p.split(" > ")), n, len(customers[p])) for p, n in paths.items()]
    assert [tuple(r) for r in journeys.customer_journeys(records).collect()] == sorted(want, key=lambda r: (-r[3], r[0]))


def commonest(values):
    counts = Counter(v for v in values if v is not None)
    return min(counts, key=lambda v: (-counts[v], v)) if counts else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profiles(spark, data_dir, folder):
    records = read_call_records(spark, os.path.join(data_dir, folder)).dropDuplicates(["call_id"])
    records = spark.createDataFrame(records.toArrow())  # one choice of versions for both sides
    own = defaultdict(list)
    for r in records.collect():
        own[r["customer_id"]].append((f"{r['call_date']} {r['call_time']}", r["call_id"], r["call_status"], r["voicebot_flow"], r["language"]))
    got = {r["customer_id"]: r for r in journeys.customer_profiles(records).collect()}
    assert got.keys() == own.keys()
    for customer, calls in own.items():
        calls.sort(key=lambda c: c[:2])
        status = [c[2] for c in calls]
        since = status[::-1].index("Completed") if "Completed" in status else len(calls)
        row = got[customer]
        assert (row["calls"], row["completed"], row["failed"]) == (len(calls), status.count("Completed"), status.count("Failed") + status.count("Dropped"))
        assert (str(row["first_call"]), str(row["last_call"]), row["last_status"]) == (calls[0][0], calls[-1][0], status[-1])
        assert (row["main_flow"], row["main_language"], row["unresolved_calls"]) == (commonest(c[3] for c in calls), commonest(c[4] for c in calls), since)
