"""Erased customers against the given tables, and a second run over what is left."""

import os
from collections import Counter

from callscope.plans.erasure import erase_customers
from callscope.session import new_run_dir
from callscope.sources.tables import read_call_amendments, read_call_records, read_call_scores


def test_erasure(spark, data_dir):
    asked = ["CUST0000000000", "CUST0000000003", "cust0000000001", "nobody", None]
    requests = spark.createDataFrame([(c,) for c in [*asked, asked[0]]], "customer_id string")

    def run(folder):
        tables = [read(spark, folder) for read in (read_call_records, read_call_amendments, read_call_scores)]
        path = new_run_dir(spark, "erase")
        return tables, path, {r[0]: tuple(r)[1:] for r in erase_customers(spark, requests, *tables, path).collect()}

    (records, amendments, scores), path, receipts = run(os.path.join(data_dir, "odd"))
    rows = [[(r["customer_id"], r["call_id"]) for r in t.collect()] for t in (records, amendments)]
    scored = Counter(r["call_id"] for r in scores.collect())
    want = {}
    for customer in asked[:-1]:
        calls = {call for table in rows for c, call in table if c == customer}
        want[customer] = (*[sum(c == customer for c, _ in table) for table in rows], sum(scored[call] for call in calls))
    assert receipts == want and min(want[asked[0]]) > 0

    left, _, again = run(path)
    assert again == dict.fromkeys(want, (0, 0, 0))
    gone = {call for table in rows for c, call in table if c in asked[:-1]}
    for before, after in zip((records, amendments), left):
        kept = before.where(~before["customer_id"].isin(asked[:-1]) | before["customer_id"].isNull())
        assert after.exceptAll(kept).isEmpty() and kept.exceptAll(after).isEmpty()
    assert Counter(r["call_id"] for r in left[2].collect()) == Counter({c: n for c, n in scored.items() if c not in gone})
