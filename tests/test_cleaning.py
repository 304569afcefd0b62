"""Cleaning steps and derived columns on small made-up rows, and the clean table against pandas."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from callscope.operators import cleaning, features
from callscope.plans.clean_table import build_clean_table, read_clean_table
from callscope.schema import CLEAN_COLUMNS
from callscope.sources.tables import read_call_records


def _durations(spark, values):
    rows = [(f"C{i}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "call_id string, call_duration string")


def test_coerce_duration_examples(spark):
    df = _durations(spark, ["181.0", " 181 ", "x", "", "NaN", "n/a", "1O5.0", "-12.0", "∞", "Infinity", None])
    got = [r["call_duration"] for r in cleaning.coerce_duration(df).orderBy(F.length("call_id"), "call_id").collect()]
    assert got == [181.0, 181.0, None, None, None, None, None, -12.0, None, None, None]


def test_fences_cap_and_median_examples(spark):
    df = _durations(spark, ["10", "20", "30", "40", "1000", None])
    out = {r["call_id"]: (r["call_duration"], r["lower_fence"], r["upper_fence"]) for r in cleaning.iqr_outliers(df).collect()}
    assert out == {"C4": (1000.0, -40.0, 100.0)}
    capped = {r["call_id"]: r["call_duration"] for r in cleaning.cap_outliers(df).collect()}
    assert capped == {"C0": 10.0, "C1": 20.0, "C2": 30.0, "C3": 40.0, "C4": 100.0, "C5": None}
    filled = {r["call_id"]: r["call_duration"] for r in cleaning.fill_median(df).collect()}
    assert filled["C5"] == 30.0 and filled["C4"] == 100.0


def test_fill_mode_smallest_on_ties(spark):
    rows = [(f"C{i}", v, "f") for i, v in enumerate(["b", "a", "a", "b", None, None, None])]
    df = spark.createDataFrame(rows, "call_id string, language string, voicebot_flow string")
    got = {r["call_id"]: r["language"] for r in cleaning.fill_mode(df).collect()}
    assert got["C4"] == got["C5"] == got["C6"] == "a"
    assert got["C0"] == "b"


def test_calendar_and_bucket_examples(spark):
    rows = [("A", dt.date(2024, 12, 30), "09:15:00"), ("B", dt.date(2024, 1, 7), "23:59:59")]
    df = spark.createDataFrame(rows, "call_id string, call_date date, call_time string")
    out = {r["call_id"]: r for r in df.transform(features.with_call_datetime).transform(features.add_calendar_features)
           .transform(features.add_time_bucket).collect()}
    assert (out["A"]["day_of_week"], out["A"]["week"], out["A"]["month"], out["A"]["is_weekend"]) == ("Monday", 1, "2024-12", False)
    assert (out["B"]["day_of_week"], out["B"]["week"], out["B"]["is_weekend"], out["B"]["hour"]) == ("Sunday", 1, True, 23)
    assert out["A"]["time_bucket"] == "Morning" and out["B"]["time_bucket"] == "Night"


def test_time_bucket_edges(spark):
    hours = [0, 5, 6, 11, 12, 16, 17, 20, 21, 23]
    df = spark.createDataFrame([(h,) for h in hours], "hour int")
    got = [r["time_bucket"] for r in df.transform(features.add_time_bucket).orderBy("hour").collect()]
    assert got == ["Late Night"] * 2 + ["Morning"] * 2 + ["Afternoon"] * 2 + ["Evening"] * 2 + ["Night"] * 2


def test_minutes_round_half_even(spark):
    df = spark.createDataFrame([(7.5,), (0.3,), (1234.5,), (None,)], "call_duration double")
    got = [r["duration_min"] for r in df.transform(features.add_duration_minutes).collect()]
    assert got == [0.12, 0.0, 20.58, None]


def test_customer_counts_and_repeat_flags(spark):
    rows = [("A1", "A"), ("B1", "B"), ("B2", "B"), ("C1", "C"), ("C2", "C"), ("C3", "C")] + [(f"D{i}", "D") for i in range(4)]
    df = spark.createDataFrame(rows, "call_id string, customer_id string")
    counts = {r["customer_id"]: (r["call_count"], r["repeat_caller"]) for r in features.add_customer_counts(df).collect()}
    assert counts == {"A": (1, 0), "B": (2, 0), "C": (3, 1), "D": (4, 1)}
    flags = {r["customer_id"]: r["is_repeat"] for r in features.add_repeat_flag(df).collect()}
    assert flags == {"A": 0, "B": 1, "C": 1, "D": 1}


def _pandas_clean(raw: pd.DataFrame) -> pd.DataFrame:
    """Brute-force cleaning in pandas, written from the definition."""
    d = raw.drop_duplicates().copy()
    text = d["call_duration"].str.strip()
    num = pd.to_numeric(text.where(text.str.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", na=False)),
                        errors="coerce")
    num = num.where(num.abs() != float("inf"))
    d["agent_id"] = d["agent_id"].fillna("NO_AGENT")
    for c in ("language", "voicebot_flow"):
        counts = d[c].value_counts()
        d[c] = d[c].fillna(sorted(counts[counts == counts.max()].index)[0])
    q1, q3 = num.quantile(0.25), num.quantile(0.75)
    lo, hi = max(0.0, q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1)
    num = num.where(num.isna() | (num >= lo), lo).where(num.isna() | (num <= hi), hi)
    d["call_duration"] = num.fillna(num.median())
    d["call_count"] = d.groupby("customer_id")["call_id"].transform("count")
    return d


def test_clean_table_matches_pandas(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    raw = read_call_records(spark, folder)
    build_clean_table(spark, raw, str(tmp_path / "build"))
    clean = read_clean_table(spark, str(tmp_path / "build"))
    assert clean.columns == CLEAN_COLUMNS
    want = _pandas_clean(pd.read_parquet(os.path.join(folder, "call_records.parquet")))
    got = clean.select("call_id", "call_duration", "agent_id", "language", "voicebot_flow", "call_count").toPandas()
    key = ["call_id", "call_duration", "agent_id", "language", "voicebot_flow", "call_count"]
    a = got[key].sort_values(key).reset_index(drop=True)
    b = want[key].astype({"call_count": "int64"}).sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_profile_counts(spark):
    rows = [("A", None), ("A", None), ("B", "x")]
    df = spark.createDataFrame(rows, "call_id string, city string")
    got = {r["metric"]: r["value"] for r in cleaning.profile_table(df).collect()}
    assert got == {"rows": 3, "columns": 2, "duplicate_rows": 1, "null_call_id": 0, "null_city": 2}
