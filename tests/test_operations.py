"""Operational monitoring reports against brute-force answers on small made-up rows."""

import datetime as dt
from fractions import Fraction

from callscope.operators import operations
from callscope.schema import CLEAN_SCHEMA

BASE = dt.datetime(2024, 3, 1, 8, 0, 0)


def _row(i, cust, start, status="Completed", agent="NO_AGENT", flow="Billing", duration=60.0, call_type="Inbound"):
    day = start.date() if start else dt.date(2024, 3, 1)
    hour = start.hour if start else None
    return (
        f"C{i:04d}", cust, day, start.strftime("%H:%M:%S") if start else "bad", duration, status,
        200 if status == "Completed" else 486, "X", "S", agent, flow, call_type, "English", None,
        start, hour, day.strftime("%A"), day.strftime("%Y-%m"), 1, day.weekday() >= 5, duration / 60,
        "Morning", int(status == "Completed"), 0, 1, 0,
    )


def _pct(part, whole):
    """100 * part / whole rounded half up to two decimals, exactly."""
    if not whole:
        return None
    return float((Fraction(100 * part, whole) * 100 + Fraction(1, 2)) // 1 / 100)


def _frame(spark, rows):
    return spark.createDataFrame([_row(i, *r) for i, r in enumerate(rows)], CLEAN_SCHEMA)


# Made-up calls: same-second ties, a follow-up at exactly one day, one a second
# past a day, calls either side of a minute edge, a month edge and a call with
# an unknown start or customer.
S = dt.timedelta(seconds=1)
H = dt.timedelta(hours=1)
D = dt.timedelta(days=1)
FCR_ROWS = [
    ("A", BASE), ("A", BASE), ("A", BASE + D),
    ("B", BASE, "Completed", "NO_AGENT", "Sales"), ("B", BASE + D + S, "Failed"),
    ("C", BASE + 59 * S), ("C", BASE + 60 * S, "Dropped"),
    ("D", dt.datetime(2024, 3, 31, 23, 30), "Completed", "NO_AGENT", "Sales"), ("D", dt.datetime(2024, 4, 1, 0, 10)),
    ("E", BASE + 3 * H), ("E", None), ("F", None),
    ("G", BASE + 5 * H + 30 * S), ("G", BASE + 5 * H + 10 * S, "Failed"), (None, BASE), (None, BASE + H),
]


def _brute_followed(rows, within=D, follower=lambda r: True):
    out = []
    for i, (cust, start, *_rest) in enumerate(rows):
        if start is None or cust is None:
            out.append(None)
            continue
        out.append(any(
            j != i and r[0] == cust and r[1] is not None and start < r[1] <= start + within and follower(r)
            for j, r in enumerate(rows)
        ))
    return out


def test_mark_followed_matches_brute_force(spark):
    got = {r["call_id"]: r["followed"] for r in operations.mark_followed(_frame(spark, FCR_ROWS)).collect()}
    want = {f"C{i:04d}": f for i, f in enumerate(_brute_followed(FCR_ROWS))}
    assert got == want


def test_mark_followed_with_wide_buckets(spark):
    got = {r["call_id"]: r["followed"] for r in operations.mark_followed(_frame(spark, FCR_ROWS), 24, 3600).collect()}
    assert got == {f"C{i:04d}": f for i, f in enumerate(_brute_followed(FCR_ROWS))}


def test_first_call_resolution_groups(spark):
    got = {(r["month"], r["voicebot_flow"]): tuple(r)[2:] for r in
           operations.first_call_resolution(_frame(spark, FCR_ROWS)).collect()}
    followed = _brute_followed(FCR_ROWS)
    want = {}
    for (cust, start, *rest), f in zip(FCR_ROWS, followed):
        status = rest[0] if rest else "Completed"
        flow = rest[2] if len(rest) > 2 else "Billing"
        if status != "Completed":
            continue
        month = (start.date() if start else dt.date(2024, 3, 1)).strftime("%Y-%m")
        n, known, resolved = want.get((month, flow), (0, 0, 0))
        want[(month, flow)] = (n + 1, known + (f is not None), resolved + (f is False))
    for k, (n, known, resolved) in want.items():
        rate = _pct(resolved, known)
        assert got[k] == (n, resolved, known - resolved, rate)
    assert set(got) == set(want)


def test_agent_daily_load_busiest_hour_ties_earliest(spark):
    rows = [
        ("A", BASE, "Completed", "AG1", "F", 30.0), ("B", BASE + H, "Failed", "AG1", "F", 90.0),
        ("C", BASE + H + S, "Completed", "AG1", "F", 61.0), ("D", BASE, "Completed", "AG1", "F", 20.0),
        ("E", BASE + D, "Completed", "AG1", "F", 10.0), ("F", BASE, "Completed", "NO_AGENT"),
        ("G", BASE, "Completed", None), ("H", BASE + 2 * H, "Dropped", "AG2", "F", 5.0),
    ]
    got = [tuple(r) for r in operations.agent_daily_load(_frame(spark, rows)).collect()]
    assert got == [
        ("AG1", dt.date(2024, 3, 1), 4, 50.3, 75.0, 8, 2),
        ("AG2", dt.date(2024, 3, 1), 1, 5.0, 0.0, 10, 1),
        ("AG1", dt.date(2024, 3, 2), 1, 10.0, 100.0, 8, 1),
    ]


def test_failure_spikes_against_brute_force(spark):
    rows = []
    # Made-up traffic: ten calls at 09:00 on each of twelve days, with failures
    # rising on some days, a gap day and a second hour of day.
    failures = [1, 1, 0, 2, None, 1, 6, 1, 0, 9, 10, 3]
    for d, nf in enumerate(failures):
        if nf is None:
            continue
        for k in range(10):
            rows.append((f"K{d}{k}", dt.datetime(2024, 3, 1 + d, 9, k), "Failed" if k < nf else "Completed"))
    for d in range(12):
        rows.append((f"L{d}", dt.datetime(2024, 3, 1 + d, 14, 0), "Failed" if d == 11 else "Completed"))
    got = [(r["call_date"], r["hour"], r["calls"], r["failed"]) for r in
           operations.failure_spikes(_frame(spark, rows), factor=2.0, trailing_days=7, min_calls=1).collect()]

    counts = {}
    for _c, start, status in rows:
        key = (start.date(), start.hour)
        n, f = counts.get(key, (0, 0))
        counts[key] = (n + 1, f + (status == "Failed"))
    want = []
    for (day, hour), (n, f) in sorted(counts.items()):
        prior = [counts[(day - dt.timedelta(days=k), hour)] for k in range(1, 8)
                 if (day - dt.timedelta(days=k), hour) in counts]
        bn, bf = sum(p[0] for p in prior), sum(p[1] for p in prior)
        if bn and Fraction(f, n) > 2 * Fraction(bf, bn):
            want.append((day, hour, n, f))
    assert got == want and len(want) >= 3


def test_mark_followed_spreads_one_heavy_caller(spark):
    # Made-up heavy caller: one customer with calls every 20 minutes for days.
    starts = [BASE + k * dt.timedelta(minutes=20) for k in range(300)]
    rows = [("HOT", s) for s in starts] + [("HOT", starts[-1] + D + S)]
    got = {r["call_id"]: r["followed"] for r in operations.mark_followed(_frame(spark, rows)).collect()}
    want = {f"C{i:04d}": f for i, f in enumerate(_brute_followed(rows))}
    assert got == want
    assert sum(v is False for v in got.values()) == 2


# Made-up calls for recovery: failed and dropped calls followed by callbacks,
# completed calls, both or neither, in the same minute and later, with a tie.
RECOVERY_ROWS = [
    ("A", BASE, "Failed"), ("A", BASE + 30 * S, "Completed", "NO_AGENT", "F", 60.0, "Callback"),
    ("B", BASE, "Dropped"), ("B", BASE + 2 * H, "Failed", "NO_AGENT", "F", 60.0, "Callback"),
    ("B", BASE + 3 * H, "Completed"), ("B", BASE + 3 * H, "Dropped"),
    ("C", BASE, "Failed"), ("C", BASE + D + S, "Completed", "NO_AGENT", "F", 60.0, "Callback"),
    ("E", BASE + 10 * S, "Completed", "NO_AGENT", "F", 60.0, "Callback"), ("E", BASE + 10 * S, "Failed"),
    ("F", None, "Failed"), ("G", dt.datetime(2024, 4, 2, 9), "Dropped"),
    ("G", dt.datetime(2024, 4, 2, 9, 0, 40), "Transferred", "NO_AGENT", "F", 60.0, "Callback"),
]


def _is_callback(r):
    return len(r) > 6 and r[6] == "Callback"


def _is_completed(r):
    return (r[2] if len(r) > 2 else "Completed") == "Completed"


def test_mark_followed_by_condition(spark):
    df = _frame(spark, RECOVERY_ROWS)
    got = {r["call_id"]: r["cb"] for r in
           operations.mark_followed(df, follower=df["call_type"] == "Callback", name="cb").collect()}
    assert got == {f"C{i:04d}": f for i, f in enumerate(_brute_followed(RECOVERY_ROWS, follower=_is_callback))}


def test_failed_call_recovery_against_brute_force(spark):
    got = {(r["month"], r["call_status"]): tuple(r)[2:] for r in
           operations.failed_call_recovery(_frame(spark, RECOVERY_ROWS)).collect()}
    cb = _brute_followed(RECOVERY_ROWS, follower=_is_callback)
    ok = _brute_followed(RECOVERY_ROWS, follower=_is_completed)
    want = {}
    for r, c, k in zip(RECOVERY_ROWS, cb, ok):
        if r[2] not in ("Failed", "Dropped"):
            continue
        month = (r[1].date() if r[1] else dt.date(2024, 3, 1)).strftime("%Y-%m")
        n, known, nc, nk = want.get((month, r[2]), (0, 0, 0, 0))
        want[(month, r[2])] = (n + 1, known + (c is not None), nc + bool(c), nk + bool(k))

    assert got == {k: (n, nc, _pct(nc, known), nk, _pct(nk, known)) for k, (n, known, nc, nk) in want.items()}


def test_failure_spikes_match_reference_sql(spark, data_dir):
    import os

    from callscope.operators.operations_sql import FAILURE_SPIKES_SQL
    from callscope.plans import queries

    from helpers import assert_rows_equal, duck

    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, name)
        got = queries.failure_spikes(spark, folder).collect()
        assert_rows_equal(got, duck(folder).execute(FAILURE_SPIKES_SQL).fetchall(), ordered=True)


def test_first_call_resolution_matches_reference_sql(spark, data_dir):
    import os

    from callscope.operators.operations_sql import FIRST_CALL_RESOLUTION_SQL
    from callscope.plans import queries

    from helpers import assert_rows_equal, duck

    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, name)
        got = queries.first_call_resolution(spark, folder).collect()
        want = duck(folder).execute(FIRST_CALL_RESOLUTION_SQL).fetchall()
        assert len(want) > 0
        assert_rows_equal(got, want, ordered=True)


def test_failed_call_recovery_matches_reference_sql(spark, data_dir):
    import os

    from callscope.operators.operations_sql import FAILED_CALL_RECOVERY_SQL
    from callscope.plans import queries

    from helpers import assert_rows_equal, duck

    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, name)
        got = queries.failed_call_recovery(spark, folder).collect()
        want = duck(folder).execute(FAILED_CALL_RECOVERY_SQL).fetchall()
        assert len(want) > 0
        assert_rows_equal(got, want, ordered=True)
