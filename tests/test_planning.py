"""Staffing, failure hotspots and customer segments against plain Python."""

import math
import os
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from callscope.operators import hotspots, staffing
from callscope.plans.queries import clean


def test_agents_by_the_queue_formula():
    def answered(agents, load, handle, wait=20):
        """Erlang C written out with factorials."""
        queue = load**agents / math.factorial(agents) * agents / (agents - load)
        waits = queue / (sum(load**k / math.factorial(k) for k in range(agents)) + queue)
        return 1 - waits * math.exp(-(agents - load) * wait / handle)

    assert staffing.agents_needed(10, 180, 0.8, 20) == (14, pytest.approx(0.888, abs=0.0005))
    for load in (0.01, 0.9, 1.0, 7.3, 40.0):
        agents, level = staffing.agents_needed(load, 200, 0.8, 20)
        assert level == pytest.approx(answered(agents, load, 200)) and level >= 0.8
        assert agents - 1 <= load or answered(agents - 1, load, 200) < 0.8
    agents, level = staffing.agents_needed(50_000, 180, 0.8, 20)
    assert 50_000 < agents < 50_500 and 0.8 <= level < 0.81
    assert staffing.agents_needed(0, 0, 0.8, 20) == (1, 1.0)


def test_staffing_counts_quiet_dates(spark):
    rows = [("2024-01-01", "Monday", 9, "A", 180.0)] * 3 + [("2024-01-16", "Tuesday", 9, "NO_AGENT", 60.0), ("2024-01-02", "Tuesday", 8, "B", 0.0)]
    table = spark.createDataFrame(rows, "call_date string, day_of_week string, hour int, agent_id string, call_duration double")
    table = table.withColumn("call_date", table["call_date"].cast("date"))
    found = {(r["day_of_week"], r["hour"]): tuple(r)[2:] for r in staffing.staffing_plan(table).collect()}
    # Three Mondays and three Tuesdays lie between the first and the last date.
    assert found["Monday", 9][:4] == (1.0, 180.0, 0.05, 1)
    assert found["Tuesday", 8] == (pytest.approx(1 / 3), 0.0, 0.0, 1, 1.0) and len(found) == 2
    assert staffing.staffing_plan(table.limit(0)).count() == 0


def test_hotspots(spark, data_dir):
    table = clean(spark, os.path.join(data_dir, "odd"))
    rows = table.select(*hotspots.ATTRIBUTES, "call_status").collect()
    calls, failed = Counter(), Counter()
    for row in rows:
        for size in (1, 2, 3):
            for chosen in combinations(range(6), size):
                if all(row[i] is not None for i in chosen):
                    key = tuple(row[i] if i in chosen else "*" for i in range(6))
                    calls[key] += 1
                    failed[key] += row["call_status"] == "Failed"
    p = sum(r["call_status"] == "Failed" for r in rows) / len(rows)
    want = {k: (n, failed[k], failed[k] / n, n * p, (failed[k] - n * p) / math.sqrt(n * p * (1 - p))) for k, n in calls.items() if 100 * n >= len(rows)}
    found = hotspots.failure_hotspots(table).collect()
    assert len(found) == len(want)
    assert all(tuple(r)[6:] == pytest.approx(want[tuple(r)[:6]]) for r in found)
    assert [r["z"] for r in found] == sorted((r["z"] for r in found), reverse=True)


def test_hotspots_without_failures_or_values(spark):
    columns = ", ".join(f"{c} string" for c in [*hotspots.ATTRIBUTES, "call_status"])
    table = spark.createDataFrame([("X", None, None, None, None, None, "Completed")] * 2, columns)
    assert [tuple(r) for r in hotspots.failure_hotspots(table).collect()] == [("X", "*", "*", "*", "*", "*", 2, 0, 0.0, 0.0, 0.0)]
    assert hotspots.failure_hotspots(table.limit(0)).count() == 0


def spread(points, centres):
    return ((points[:, None] - centres[None]) ** 2).sum(2)


def random_run(points, k, rng):
    """One complete k-means run from k random customers."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(200):
        own = spread(points, centres).argmin(1)
        moved = np.array([points[own == c].mean(0) if (own == c).any() else centres[c] for c in range(k)])
        if np.allclose(moved, centres):
            break
        centres = moved
    return spread(points, centres).min(1).sum()
