"""Model health and calibrated scores against reference SQL and plain Python."""

import os
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from helpers import assert_rows_equal, duck
from pyspark.sql import functions as F

from callscope.operators import monitoring
from callscope.operators.history_sql import MONITOR_MODELS_SQL
from callscope.session import new_run_dir
from callscope.sources.tables import SCORES_SCHEMA, read_call_records, read_call_scores


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_model_health(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    got = monitoring.monitor_models(read_call_scores(spark, folder), read_call_records(spark, folder)).collect()
    assert_rows_equal(got, duck(folder).execute(MONITOR_MODELS_SQL).fetchall())


def test_health_of_one_month_and_one_class(spark):
    records = spark.createDataFrame([("a", "2024-02-01"), ("a", "2024-01-31")], "call_id string, call_date string")
    scores = spark.createDataFrame([("a", "m", 1, 0.5, 1), ("b", "one", 1, 0.9, 1), ("c", "one", 0, 0.9, 1)], SCORES_SCHEMA)
    found = {(r["model"], r["month"]): (r["roc_auc"], r["drift"]) for r in monitoring.monitor_models(scores, records).collect()}
    assert found == {("m", "2024-01"): (None, 0.0), ("one", "unknown"): (0.5, 0.0)}
    assert monitoring.monitor_models(scores.limit(0), records).count() == 0


def rising(points):
    """Isotonic means by pooling neighbours that fall, in exact fractions; points are (score, label)."""
    labels = defaultdict(list)
    for score, label in points:
        labels[score].append(label)
    pools = []
    for score in sorted(labels):
        pools.append([sum(labels[score]), len(labels[score]), [score]])
        while len(pools) > 1 and Fraction(pools[-2][0], pools[-2][1]) >= Fraction(pools[-1][0], pools[-1][1]):
            total, n, scores = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + scores]
    return {score: total / n for total, n, scores in pools for score in scores}


def calibration(spark, rows):
    table = spark.createDataFrame([(str(i), m, label, score, 0) for i, (m, score, label) in enumerate(rows)], SCORES_SCHEMA).repartition(5)
    path = new_run_dir(spark, "calibration")
    return {(r["model"], r["score"]): r["calibrated"] for r in monitoring.calibrate_scores(table, path).collect()}, path


def test_calibrated_scores(spark):
    rng = random.Random(4)
    rows = [("m", s, y) for s, y in [(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)]]
    rows += [("n", s, int(rng.random() < s * s)) for s in (rng.randrange(300) / 300 for _ in range(2000))]
    found, path = calibration(spark, rows)
    want = {(m, s): c for m in "mn" for s, c in rising([(s, y) for name, s, y in rows if name == m]).items()}
    assert found == pytest.approx(want)
    assert [found["m", s] for s in (0.2, 0.4, 0.6, 0.8)] == [0, 0.5, 0.5, 1]
    squared, _ = calibration(spark, [(m, s * s, y) for m, s, y in rows])
    assert squared == pytest.approx({(m, s * s): c for (m, s), c in want.items()})
    # New scores between two known ones lie on the line between them.
    new = spark.createDataFrame([("m", 0.3), ("m", 0.95)], "model string, score double")
    assert [r["calibrated"] for r in monitoring.calibrated(new, path).orderBy("score").collect()] == pytest.approx([0.25, 1.0])


def test_calibration_keeps_the_mean(spark, data_dir):
    scores = read_call_scores(spark, os.path.join(data_dir, "sf0.01"))
    curve = monitoring.calibrate_scores(scores, new_run_dir(spark, "calibration"))
    means = curve.groupBy("model").agg((F.sum(F.col("calls") * F.col("calibrated")) / F.sum("calls")).alias("mean"))
    labels = {r["model"]: r["mean"] for r in scores.groupBy("model").agg(F.avg("label").alias("mean")).collect()}
    assert {r["model"]: r["mean"] for r in means.collect()} == pytest.approx(labels)
