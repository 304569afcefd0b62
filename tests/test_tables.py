"""Data quality, amendment merges, location repair, sketches and the skew-safe helpers."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from callscope.functions.copies import distinct_rows
from callscope.functions.ranking import rank_by_hash, running_sums
from callscope.functions.skew import attach_key_counts
from callscope.operators import amendments, locations, quality, reports, sketches, versions
from callscope.operators.reports_sql import VALIDATE_CALLS_SQL
from callscope.plans import queries
from callscope.schema import RAW_SCHEMA
from callscope.sources.ingest import split_conflicts
from callscope.sources.tables import read_call_amendments, read_call_records

from helpers import assert_rows_equal, duck


def test_validate_calls_matches_sql(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {(r["rule"], r["column_name"]): r["violations"]
           for r in quality.validate_calls(read_call_records(spark, folder).dropDuplicates()).collect()}
    for rule, col, n in duck(folder).execute(VALIDATE_CALLS_SQL).fetchall():
        assert got[(rule, col)] == n, (rule, col)
    assert len(got) == 22


def _raw(rows):
    """Made-up raw rows: (call_id, city, created_at hour)."""
    out = []
    for call_id, city, hour in rows:
        out.append((call_id, "CUST1", "2024-01-01", "10:00:00", "60.0", "Completed", 200, city, "S", None, None,
                    "Inbound", None, None, dt.datetime(2024, 1, 1, hour)))
    return out


def test_latest_versions_and_ties(spark):
    df = spark.createDataFrame(_raw([("A", "x", 1), ("A", "y", 2), ("A", "y", 2), ("B", "p", 3), ("B", "q", 3), ("C", "z", 1)]), RAW_SCHEMA)
    kept, held = amendments.latest_versions(df)
    assert sorted((r["call_id"], r["city"]) for r in kept.collect()) == [("A", "y"), ("C", "z")]
    assert sorted((r["call_id"], r["city"]) for r in held.collect()) == [("B", "p"), ("B", "q")]


def test_call_table_quarantines_ties_until_resolved(spark, tmp_path):
    table = amendments.CallTable(spark, str(tmp_path / "q"), buckets=4)
    table.create(spark.createDataFrame(_raw([("A", "x", 1), ("B", "p", 3), ("B", "q", 3), ("B", "q", 3)]), RAW_SCHEMA))
    assert [(r["call_id"], r["city"]) for r in table.read().collect()] == [("A", "x")]
    held = table.read_quarantine().collect()
    assert sorted((r["call_id"], r["city"], r["reason"]) for r in held) == [
        ("B", "p", "tied_latest_versions"), ("B", "q", "tied_latest_versions")]
    table.merge(spark.createDataFrame(_raw([("B", "r", 4), ("C", "s", 2)]), RAW_SCHEMA))
    assert sorted((r["call_id"], r["city"]) for r in table.read().collect()) == [("A", "x"), ("B", "r"), ("C", "s")]
    assert table.read_quarantine().count() == 0


def test_merge_is_idempotent_and_order_free(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    recs, amends = read_call_records(spark, folder), read_call_amendments(spark, folder)
    want = amendments.upsert_call_amendments(recs, amends)
    table = amendments.CallTable(spark, str(tmp_path / "t"), buckets=4)
    table.create(recs)
    halves = amends.randomSplit([0.5, 0.5], seed=3)
    table.merge(halves[1])
    table.merge(halves[0])
    table.merge(amends)
    assert_rows_equal(table.read().collect(), want.collect(), ordered=False)


def test_upsert_matches_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = amendments.upsert_call_amendments(read_call_records(spark, folder), read_call_amendments(spark, folder))
    want = duck(folder).execute("""
        WITH u AS (SELECT DISTINCT * FROM (SELECT * FROM call_records UNION ALL SELECT * FROM call_amendments)),
        m AS (SELECT *, max(created_at) OVER (PARTITION BY call_id) AS mx FROM u),
        l AS (SELECT * EXCLUDE (mx), count(*) OVER (PARTITION BY call_id) AS n FROM m WHERE created_at = mx)
        SELECT * EXCLUDE (n) FROM l WHERE n = 1""").fetchall()
    assert_rows_equal(got.collect(), want, ordered=False)


def test_normalize_locations(spark):
    cities = spark.createDataFrame([("Ñandúa", "Riverreach"), ("Orlinsk", "Eastmarch")], "city string, state string")
    calls = spark.createDataFrame(
        [("1", "ÑANDÚA ", "Wrong"), ("2", "Nandua", "Riverreach"), ("3", " orlinsk", "Eastmarch")],
        "call_id string, city string, state string")
    out = {r["call_id"]: r for r in locations.normalize_locations(calls, cities).collect()}
    assert (out["1"]["city"], out["1"]["state"], out["1"]["matched"], out["1"]["state_changed"]) == ("Ñandúa", "Riverreach", True, True)
    assert (out["2"]["city"], out["2"]["matched"]) == ("Nandua", False)
    assert (out["3"]["city"], out["3"]["state_changed"]) == ("Orlinsk", False)
    again = locations.normalize_locations(
        locations.normalize_locations(calls, cities).select("call_id", "city", "state"), cities)
    assert all(not r["state_changed"] and r["city"] == r["city_raw"] for r in again.collect())


def test_top_callers_bounds(spark, data_dir):
    calls = reports.prepare_calls(read_call_records(spark, os.path.join(data_dir, "sf0.01")))
    n = calls.count()
    exact = {r["customer_id"]: r["count"] for r in calls.groupBy("customer_id").count().collect()}
    got = {r["customer_id"]: r["approx_calls"] for r in sketches.approx_top_callers(calls).collect()}
    assert "CUST0000000000" in got
    for cust, c in exact.items():
        if c >= 0.01 * n:
            assert cust in got
        if c < 0.005 * n:
            assert cust not in got
    for cust, a in got.items():
        assert abs(a - exact[cust]) <= 0.001 * n


def test_approx_quartiles_within_rank_error(spark, data_dir):
    calls = reports.prepare_calls(read_call_records(spark, os.path.join(data_dir, "sf0.01")))
    for r in sketches.approx_duration_quartiles(calls).collect():
        values = sorted(x["duration"] for x in calls.where(F.col("call_status") == r["call_status"])
                        .where("duration IS NOT NULL").select("duration").collect())
        assert r["calls"] == len(values)
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_distinct_rows_shuffles_only_repeated_ones(spark, tmp_path):
    rows = [(f"C{i}", None if i % 3 else "x", float(i)) for i in range(400)]
    rows += rows[:5] * 40 + [(None, "x", 0.0), ("x", None, 0.0), (None, "x", -0.0)]
    spark.createDataFrame(rows, "a string, b string, c double").repartition(5).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    want = sorted(map(repr, {(a, b, c + 0.0) for a, b, c in rows}))
    for most in (1000, 2):
        assert sorted(repr((r.a, r.b, r.c + 0.0)) for r in distinct_rows(df, most).collect()) == want
    # Rows without a copy come from the files as they are: their branch of the union has no exchange by columns.
    once = distinct_rows(df)._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "LeftAnti" in once and "Aggregate" not in once and "Repartition" not in once


@pytest.mark.parametrize("step", ["ingest", "call table", "delivery table", "history"])
def test_calls_with_one_row_are_not_shuffled(spark, tmp_path, step):
    rows = spark.createDataFrame(_raw([("A", "x", 1), ("B", "p", 3), ("B", "q", 4), *[(f"C{i}", "z", 1) for i in range(50)]]), RAW_SCHEMA)
    found = {
        "ingest": lambda: split_conflicts(rows)[0],
        "call table": lambda: amendments.CallTable(spark, str(tmp_path))._labelled(rows),
        "delivery table": lambda: versions.DeliveryTable(spark, str(tmp_path))._labelled(rows),
        "history": lambda: versions.version_history(rows),
    }[step]()
    assert found.where("call_id LIKE 'C%' OR call_id = 'A'").count() == 51
    assert found.where("call_id = 'B'").count() == {"ingest": 0, "call table": 1}.get(step, 2)
    alone = found._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "LeftAnti" in alone and "Window" not in alone and "Repartition" not in alone


def test_key_counts_exact_with_hot_key(spark):
    rows = [("HOT", i) for i in range(500)] + [(f"K{i % 7}", i) for i in range(70)]
    df = spark.createDataFrame(rows, "customer_id string, n int")
    got = {(r["customer_id"], r["n"]): r["c"] for r in attach_key_counts(df, "customer_id", "c").collect()}
    assert len(got) == 570
    assert all(v == (500 if k[0] == "HOT" else 10) for k, v in got.items())


def test_rank_by_hash_is_a_dense_rank(spark):
    df = spark.createDataFrame([(i % 2, f"id{i}") for i in range(300)], "label int, call_id string")
    ranked = rank_by_hash(df, "label", ["call_id"], seed=5, rows_per_bucket=20)
    for label in (0, 1):
        ranks = sorted(r["_rank"] for r in ranked.where(F.col("label") == label).collect())
        assert ranks == list(range(150))


def test_running_sums_match_window(spark):
    df = spark.createDataFrame([("m", i / 100.0, i % 3, 1) for i in range(101)], "model string, score double, pos int, neg int")
    got = running_sums(df, ["model"], "score", ["pos", "neg"], buckets=8)
    w = Window.partitionBy("model").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("model", "score", "pos", "neg", F.sum("pos").over(w).alias("cum_pos"), F.sum("neg").over(w).alias("cum_neg"))
    assert_rows_equal(got.orderBy("score").collect(), want.orderBy("score").collect())


def test_merge_that_dies_before_its_commit_changes_nothing(spark, tmp_path, monkeypatch):
    table = amendments.CallTable(spark, str(tmp_path / "c"), buckets=4)
    table.create(spark.createDataFrame(_raw([("A", "x", 1), ("B", "p", 1)]), RAW_SCHEMA))
    change = spark.createDataFrame(_raw([("A", "y", 2), ("A", "z", 2)]), RAW_SCHEMA)

    def die(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "_commit", die)
        table.merge(change)
    assert table.read().count() == 2 and table.read_quarantine().count() == 0
    for _ in range(2):
        table.merge(change)
        assert [r["call_id"] for r in table.read().collect()] == ["B"]
        assert sorted(r["city"] for r in table.read_quarantine().collect()) == ["y", "z"]


def test_merges_write_only_changes_until_they_are_folded_in(spark, tmp_path):
    table = amendments.CallTable(spark, str(tmp_path / "p"), buckets=16, max_deltas=3)
    table.create(spark.createDataFrame(_raw([(f"C{i}", "x", 1) for i in range(200)]), RAW_SCHEMA))
    before = table._current()[0]
    for hour, deltas in ((2, 1), (3, 2), (4, 0)):
        table.merge(spark.createDataFrame(_raw([("C1", f"y{hour}", hour), ("new", "z", 1)]), RAW_SCHEMA))
        buckets, live = table._current()
        assert len(live) == deltas and (deltas == 0 or table._delta_rows(live).count() == 2 * deltas)
        assert {r["city"] for r in table.read().where("call_id = 'C1'").collect()} == {f"y{hour}"} and table.read().count() == 201
    assert 1 <= sum(buckets[b] != folder for b, folder in before.items()) <= 2
    table.merge(spark.createDataFrame(_raw([("C1", "old", 1), ("C2", "t", 9), ("C2", "u", 9)]), RAW_SCHEMA))
    assert table.read().count() == 200 and table.read_quarantine().count() == 2


def test_changed_log_changes_the_answer(spark, data_dir, tmp_path):
    log = read_call_records(spark, os.path.join(data_dir, "sf0.001"))
    target = str(tmp_path / "call_records.parquet")
    log.limit(100).write.parquet(target)
    first = queries.distinct_records(spark, str(tmp_path)).count()
    log.write.mode("append").parquet(target)
    assert first <= 100 and queries.distinct_records(spark, str(tmp_path)).count() == log.dropDuplicates().count()
