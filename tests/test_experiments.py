"""Flow comparisons against the error function and Holm's correction in plain Python."""

import math
import random

import pytest

from callscope.operators import experiments


def rows(spark, won):
    """Made-up calls: for each flow the number completed and the number in all."""
    calls = [(flow, "Completed" if i < good else "Failed") for flow, (good, n) in won.items() for i in range(n)]
    return spark.createDataFrame(calls, "voicebot_flow string, call_status string")


def test_one_flow_against_the_control(spark):
    got = experiments.flow_ab_test(rows(spark, {"A": (45, 100), "B": (60, 100), None: (9, 500)}), control="B").collect()
    assert len(got) == 1 and (got[0]["control"], got[0]["calls"]) == ("B", 100)
    assert (round(got[0]["z"], 3), round(got[0]["p_value"], 4), got[0]["significant"]) == (-2.124, 0.0337, True)


def test_many_flows(spark):
    rng = random.Random(4)
    won = {f"flow{i:02}": (rng.randint(0, n), n) for i, n in enumerate(rng.choices(range(1, 60), k=25))}
    won |= {"same": (30, 60), "twin": (30, 60), "rare": (1, 1), "a-control": (50, 100), "b-control": (9, 100)}
    got = {r["voicebot_flow"]: r for r in experiments.flow_ab_test(rows(spark, won)).collect()}
    good2, n2 = won.pop("a-control")
    p_values = {}
    for flow, (good, n) in won.items():
        p = (good + good2) / (n + n2)
        z = (good / n - good2 / n2) / math.sqrt(p * (1 - p) * (1 / n + 1 / n2))
        p_values[flow] = math.erfc(abs(z) / math.sqrt(2))
        assert got[flow]["z"] == pytest.approx(z) and got[flow]["p_value"] == pytest.approx(p_values[flow], abs=1e-12)
        assert got[flow]["difference"] == pytest.approx(good / n - good2 / n2) and got[flow]["control"] == "a-control"
    highest = 0.0
    for i, flow in enumerate(sorted(p_values, key=p_values.get)):
        highest = max(highest, min(1.0, (len(p_values) - i) * p_values[flow]))
        assert got[flow]["p_adjusted"] == pytest.approx(highest, abs=1e-9) and got[flow]["significant"] == (highest < 0.05)
    assert got.keys() == won.keys() and {r["significant"] for r in got.values()} == {True, False}


def test_no_difference_possible(spark):
    got = experiments.flow_ab_test(rows(spark, {"A": (5, 5), "B": (9, 9)})).first()
    assert (got["z"], got["p_value"], got["p_adjusted"]) == (0.0, 1.0, 1.0)
    assert experiments.flow_ab_test(rows(spark, {})).collect() == []
    with pytest.raises(ValueError):
        experiments.flow_ab_test(rows(spark, {"A": (5, 5)}), control="none")
