"""Stand-in calls follow the log they are measured from; injected dirt is exact."""

import os

from pyspark.sql import functions as F

from callscope.operators import synthetic
from callscope.schema import RAW_SCHEMA, STATUSES
from callscope.sources.tables import read_call_records, read_city_states


def _shares(df, col):
    n = df.count()
    return {r[0]: r["count"] / n for r in df.groupBy(col).count().collect()}


def test_stand_in_calls_follow_the_measured_shares(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    log = read_call_records(spark, folder)
    made = synthetic.synthetic_calls(spark, log, read_city_states(spark, folder), n=20_000).persist()
    assert made.schema.names == RAW_SCHEMA.names and made.count() == 20_000
    assert made.select("call_id").distinct().count() == 20_000
    known = log.where(F.col("call_status").isin(*STATUSES))
    for col in ("call_status", "voicebot_flow", "language", "sip_response_code", F.substring("call_time", 1, 2)):
        want = _shares(known.where((F.col(col) if isinstance(col, str) else col).isNotNull()), col)
        got = _shares(made, col)
        assert set(got) <= set(want)
        assert max(abs(want[v] - got.get(v, 0)) for v in want) < 0.02
    medians = [
        {r[0]: r[1] for r in df.groupBy("call_status").agg(F.median(F.expr("try_cast(call_duration AS double)"))).collect()}
        for df in (known, made)
    ]
    assert all(abs(medians[0][s] - medians[1][s]) <= 0.15 * medians[0][s] + 2 for s in STATUSES)
    pairs = {tuple(r) for r in read_city_states(spark, folder).collect()}
    assert {tuple(r) for r in made.select("city", "state").distinct().collect()} <= pairs
    assert made.where(F.expr("unix_seconds(created_at) < unix_seconds(timestamp(concat(call_date, ' ', call_time, '+00:00')))")).count() == 0


def test_an_empty_log_gives_no_calls(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    log = read_call_records(spark, folder).limit(0)
    assert synthetic.synthetic_calls(spark, log, read_city_states(spark, folder), n=10).count() == 0


def test_injected_dirt(spark, data_dir):
    log = read_call_records(spark, os.path.join(data_dir, "sf0.001")).dropDuplicates().persist()
    n = log.count()
    twice = synthetic.inject_duplicates(log, n=25)
    copies = twice.groupBy(*twice.columns).count()
    assert twice.count() == n + 25 and copies.count() == n and copies.where("count = 2").count() == 25
    blanked = synthetic.inject_nulls(log, ["language"], rate=0.5)
    before, after = log.where("language IS NULL").count(), blanked.where("language IS NULL").count()
    assert 0.4 * (n - before) < after - before < 0.6 * (n - before)
    assert blanked.where("call_status IS NULL").count() == log.where("call_status IS NULL").count()
