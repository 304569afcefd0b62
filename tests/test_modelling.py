"""Model preparation: exact stratified split, folds, codes, scaling; CSV round trip of the clean table."""

import os


from callscope.operators import modelling
from callscope.plans.clean_table import build_clean_table, read_clean_table
from callscope.schema import FEATURES
from callscope.sources.tables import read_call_records


def _rows(spark, n0, n1):
    return spark.createDataFrame([(f"c{i}", 0) for i in range(n0)] + [(f"d{i}", 1) for i in range(n1)],
                                 "call_id string, label int")


def test_split_quota_is_exact_and_seeded(spark):
    df = _rows(spark, 97, 203)
    split = modelling.stratified_split(df, 0.2, seed=42)
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    assert counts[(0, "test")] == 19 and counts[(1, "test")] == 41
    again = modelling.stratified_split(df.repartition(7), 0.2, seed=42)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_folds_are_balanced(spark):
    folds = modelling.assign_folds(_rows(spark, 53, 81), 5)
    per = {}
    for r in folds.groupBy("label", "fold").count().collect():
        per.setdefault(r["label"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 5 for v in per.values())


def test_codes_are_alphabetical(spark):
    df = spark.createDataFrame([("1", "b"), ("2", "a"), ("3", "c"), ("4", "a")], "call_id string, city string")
    coded = {r["call_id"]: r["city"] for r in modelling.encode_categories(df, ["city"]).collect()}
    assert coded == {"1": 1, "2": 0, "3": 2, "4": 0}


def test_class_balance_weights(spark):
    out = {r["label"]: r for r in modelling.class_balance(_rows(spark, 25, 75)).collect()}
    assert out[0]["weight"] == 2.0 and abs(out[1]["weight"] - 100 / 150) < 1e-12 and out[1]["share"] == 0.75


def test_zscores_use_training_rows(spark):
    df = spark.createDataFrame([(1.0, "train"), (3.0, "train"), (10.0, "test")], "hour__x double, split string")
    stage = modelling.zscore_stage(df.where("split = 'train'"), ["hour"])
    got = [r["hour__z"] for r in stage.transform(df).collect()]
    assert got == [-1.0, 1.0, 8.0]


def test_model_table_drops_null_features(spark, data_dir, tmp_path):
    build_clean_table(spark, read_call_records(spark, os.path.join(data_dir, "sf0.001")), str(tmp_path / "b"))
    clean = read_clean_table(spark, str(tmp_path / "b"))
    table = modelling.model_table(clean)
    assert table.columns == ["call_id", "label"] + FEATURES
    assert table.where(" OR ".join(f"{f} IS NULL" for f in FEATURES)).count() == 0
