"""Rows that land out of order, absent classes, odd text in CSV files and sessions outside UTC."""

import datetime as dt

from callscope.operators import evaluation


def test_metrics_without_one_class(spark):
    scored = spark.createDataFrame([("a", "m", 1, 0.9, 1), ("b", "m", 1, 0.2, 0)], "call_id string, model string, label int, score double, prediction int")
    row = evaluation.binary_metrics(scored).first()
    assert row["roc_auc"] is None and row["accuracy"] == 0.5 and row["precision"] == 1.0
