"""Evaluation of scored calls against brute-force definitions."""

import os


from callscope.operators import evaluation
from callscope.sources.tables import read_call_scores

from helpers import assert_rows_equal, duck


def _example(spark):
    rows = [("a", "m", 0, 0.1, 0), ("b", "m", 0, 0.4, 0), ("c", "m", 1, 0.4, 0), ("d", "m", 1, 0.8, 1)]
    return spark.createDataFrame(rows, "call_id string, model string, label int, score double, prediction int")


def test_binary_metrics_example(spark):
    r = evaluation.binary_metrics(_example(spark)).first()
    assert r["accuracy"] == 0.75
    assert abs(r["f1"] - 2 / 3) < 1e-12
    assert abs(r["roc_auc"] - 0.875) < 1e-12


def test_confusion_example(spark):
    got = {(r["actual"], r["predicted"]): r["n"] for r in evaluation.confusion_counts(_example(spark)).collect()}
    assert got == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}


def _brute_auc(rows):
    pos = [s for lab, s in rows if lab == 1]
    neg = [s for lab, s in rows if lab == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_and_roc_area_on_scores(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    scored = read_call_scores(spark, folder)
    aucs = {r["model"]: r["roc_auc"] for r in evaluation.binary_metrics(scored).collect()}
    con = duck(folder)
    for model, auc in aucs.items():
        rows = con.execute(f"SELECT label, score FROM call_scores WHERE model = '{model}'").fetchall()
        assert abs(auc - _brute_auc(rows)) < 1e-12
        pts = [(r["fpr"], r["tpr"]) for r in evaluation.roc_points(scored).where(f"model = '{model}'").collect()]
        pts.sort()
        area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
        assert abs(area - auc) < 1e-9


def test_binary_metrics_match_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = evaluation.binary_metrics(read_call_scores(spark, folder)).select("model", "accuracy", "precision", "recall", "f1").collect()
    want = duck(folder).execute("""
        WITH c AS (SELECT model,
            COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
            COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
            COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
            COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM call_scores GROUP BY model)
        SELECT model, (tp + tn) / (tp + fp + fn + tn), tp / (tp + fp), tp / (tp + fn),
               2 * tp / (2 * tp + fp + fn) FROM c ORDER BY model""").fetchall()
    assert_rows_equal(got, want, rel=1e-12)


def test_class_report_rows(spark):
    rows = {r["row_name"]: r for r in evaluation.class_report(_example(spark)).collect()}
    assert list(rows) == ["Fail", "Success", "accuracy", "macro avg", "weighted avg"]
    assert rows["Success"]["precision"] == 1.0 and rows["Success"]["recall"] == 0.5
    assert abs(rows["Fail"]["precision"] - 2 / 3) < 1e-12 and rows["Fail"]["support"] == 2
    assert rows["accuracy"]["f1"] == 0.75 and rows["accuracy"]["precision"] is None


def test_score_histogram_sums_and_ranges(spark, data_dir):
    scored = read_call_scores(spark, os.path.join(data_dir, "sf0.001"))
    hist = evaluation.score_histogram(scored)
    sums = {(r["model"], r["label"]): r["n"] for r in hist.groupBy("model", "label").agg({"calls": "sum"}).withColumnRenamed("sum(calls)", "n").collect()}
    counts = {(r["model"], r["label"]): r["count"] for r in scored.groupBy("model", "label").count().collect()}
    assert sums == counts
    assert hist.count() == 40 * len(counts)


def test_compare_models_shape(spark, data_dir):
    out = evaluation.compare_models(read_call_scores(spark, os.path.join(data_dir, "sf0.01"))).collect()
    assert [r["metric"] for r in out] == ["accuracy", "precision", "recall", "f1", "roc_auc", "mean"]
    mean = out[-1]
    expected = "random_forest" if mean["random_forest"] > mean["logistic_regression"] else "logistic_regression"
    assert all(r["winner"] == expected for r in out)
