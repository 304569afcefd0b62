"""Call-success modelling with Spark ML.

The label is "status exactly Completed".  Twelve features are used in a fixed
order; the seven text ones are coded 0..k-1 in alphabetical order, fitted on
all model rows before the split.  The split is exactly stratified: each class
sends round-half-up(test * n) rows to test, chosen by a seeded hash of call_id
so the result does not depend on partitioning.  Both classifiers are class
balanced through a weight column.

Logistic regression runs on z-scores from the training rows (mean and
population deviation, held as literals in a SQL stage so the scaler is saved
with the model), with an L2 penalty equal to a unit inverse strength: Spark
scales the data term by the total weight, so C = 1 becomes regParam = 1 / n.
The forest uses the coded features unscaled, as plain numbers, and has enough
intervals to keep every city threshold.

Note on the scores: the SIP code nearly decides the label (code 200 covers all
Completed calls and about half of Transferred and Voicemail calls), so high
accuracy is expected and says little about real predictive power.
"""

from __future__ import annotations

import math
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.columns import with_total
from callscope.functions.ranking import rank_by_hash
from callscope.operators import forest
from callscope.operators.evaluation import binary_metrics
from callscope.operators.forest import ForestSettings
from callscope.schema import FEATURES, TEXT_FEATURES
from callscope.session import stored

LOGISTIC = "logistic_regression"
FOREST = "random_forest"


def model_table(clean: DataFrame, features: list[str] | None = None) -> DataFrame:
    """call_id, label and the features in model order; rows with a NULL feature dropped."""
    features = features or FEATURES
    return clean.select("call_id", F.col("is_success").cast("int").alias("label"), *features).dropna(subset=features)


def class_balance(df: DataFrame) -> DataFrame:
    """Rows, share and balanced weight (all / (2 * n)) per label value."""
    g = with_total(df.groupBy("label").agg(F.count(F.lit(1)).alias("n")), "n")
    total = F.col("_total")
    return g.select(
        "label",
        "n",
        (F.col("n") / total).alias("share"),
        (total / (F.lit(2.0) * F.col("n"))).alias("weight"),
    ).orderBy("label")


def _text_features(features: list[str]) -> list[str]:
    return [f for f in features if f in TEXT_FEATURES]


def fit_encoder(df: DataFrame, features: list[str] | None = None):
    """Alphabetical 0..k-1 codes for the text features, fitted on the given rows."""
    text = _text_features(features or FEATURES)
    return StringIndexer(
        inputCols=text,
        outputCols=[f"{c}__code" for c in text],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(df)


def encode_categories(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """call_id and the integer code of each text feature, under the feature's name."""
    text = _text_features(features or FEATURES)
    coded = fit_encoder(df, features).transform(df)
    return coded.select("call_id", *[F.col(f"{c}__code").cast("int").alias(c) for c in text])


def numeric_stage(features: list[str]) -> SQLTransformer:
    """Every feature as a plain double `<name>__x` (codes for text, 0/1 for booleans)."""
    parts = []
    for f in features:
        src = f"{f}__code" if f in TEXT_FEATURES else f
        parts.append(f"CAST(CAST({src} AS INT) AS DOUBLE) AS {f}__x" if f in TEXT_FEATURES or f == "is_weekend"
                     else f"CAST({src} AS DOUBLE) AS {f}__x")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def quota(n: int, share: float) -> int:
    """round-half-up(share * n)."""
    return int(math.floor(share * n + 0.5))


def stratified_split(df: DataFrame, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add `split`: exactly round-half-up(test * n) rows of each label go to test."""
    counts = {r["label"]: r["n"] for r in df.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    ranked = rank_by_hash(df, "label", ["call_id"], seed)
    cut = F.lit(-1)
    for label, n in counts.items():
        cut = F.when(F.col("label") == label, F.lit(quota(n, test))).otherwise(cut)
    return ranked.withColumn("split", F.when(F.col("_rank") < cut, F.lit("test")).otherwise(F.lit("train"))).drop("_rank")


def assign_folds(train: DataFrame, folds: int = 5, seed: int = 7) -> DataFrame:
    """Add `fold` 0..folds-1: rank within label mod folds, so class counts differ by at most 1."""
    return rank_by_hash(train, "label", ["call_id"], seed).withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_rank")


def with_class_weights(df: DataFrame) -> tuple[DataFrame, dict]:
    """Add `weight`, the balanced class weight, from this frame's class counts."""
    counts = {r["label"]: r["n"] for r in df.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    w = F.lit(1.0)
    for label, n in counts.items():
        w = F.when(F.col("label") == label, F.lit(total / (2.0 * n))).otherwise(w)
    return df.withColumn("weight", w), counts


def zscore_stage(train_x: DataFrame, features: list[str]) -> SQLTransformer:
    """A SQL stage holding training means and population deviations (1 when 0)."""
    aggs = []
    for f in features:
        aggs += [F.avg(f"{f}__x").alias(f"m_{f}"), F.stddev_pop(f"{f}__x").alias(f"s_{f}")]
    row = train_x.agg(*aggs).first()
    parts = []
    for f in features:
        m = row[f"m_{f}"] or 0.0
        s = row[f"s_{f}"] or 0.0
        s = s if s > 0 else 1.0
        parts.append(f"({f}__x - {m!r}) / {s!r} AS {f}__z")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def standardize(train: DataFrame, other: DataFrame, features: list[str] | None = None):
    """Fit z-scores on `train`; return (stage, train scaled, other scaled)."""
    features = features or FEATURES
    stage = zscore_stage(train, features)
    return stage, stage.transform(train), stage.transform(other)


def fit_logistic(train: DataFrame, encoder, features: list[str] | None = None, max_iter: int = 1000) -> PipelineModel:
    """Class-balanced logistic regression on z-scored features, L2 with C = 1."""
    features = features or FEATURES
    weighted, counts = with_class_weights(train)
    numeric = numeric_stage(features)
    scaler = zscore_stage(numeric.transform(encoder.transform(weighted)), features)
    n = sum(counts.values())
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxIter=max_iter,
        regParam=1.0 / n,
        elasticNetParam=0.0,
        standardization=False,
        tol=1e-6,
    )
    pipe = Pipeline(stages=[encoder, numeric, scaler, VectorAssembler(inputCols=[f"{f}__z" for f in features], outputCol="features"), lr])
    return pipe.fit(weighted)


def worker_heap_mb(spark: SparkSession) -> int:
    """Heap of one task-running JVM: the driver's in local mode, else an executor's."""
    if spark.sparkContext.master.startswith("local"):
        return int(spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory() // (1024 * 1024))
    text = spark.conf.get("spark.executor.memory", "1g").strip().lower()
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    return int(float(text[:-1]) * units[text[-1]]) if text[-1] in units else int(text) // (1024 * 1024)


def fit_forest(train: DataFrame, encoder, features: list[str] | None = None, settings: ForestSettings | None = None) -> PipelineModel:
    """Class-balanced random forest on unscaled coded features."""
    features = features or FEATURES
    s = settings or ForestSettings()
    _, counts = with_class_weights(train)
    total = sum(counts.values())
    weights = tuple(total / (2.0 * counts[label]) if label in counts else 1.0 for label in (0, 1))
    numeric = numeric_stage(features)
    rows = numeric.transform(encoder.transform(train)).select("call_id", "label", *[f"{f}__x" for f in features])
    return PipelineModel([encoder, numeric, forest.fit_forest(rows, [f"{f}__x" for f in features], "label", weights, s)])


def score_calls(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    """call_id, model, label, score (probability of success) and prediction (score > 0.5)."""
    out = model.transform(df)
    score = vector_to_array(F.col("probability"))[1]
    return out.select(
        "call_id",
        F.lit(name).alias("model"),
        F.col("label").cast("int").alias("label"),
        score.alias("score"),
        (score > 0.5).cast("int").alias("prediction"),
    )


def feature_importance(fitted: PipelineModel, features: list[str] | None = None) -> DataFrame:
    """Impurity importance per feature (sums to 1), smallest first."""
    features = features or FEATURES
    spark = SparkSession.getActiveSession()
    imp = fitted.stages[-1].featureImportances.toArray().tolist()
    rows = [(f, float(v)) for f, v in zip(features, imp)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy("importance", "feature")


def test_metrics(scored: DataFrame) -> DataFrame:
    return binary_metrics(scored).select("model", "accuracy", "f1", "roc_auc")


def cross_validate(train: DataFrame, encoder, fitter, name: str, folds: int = 5, seed: int = 7,
                   parallel: int | None = None) -> DataFrame:
    """Per fold, class-1 F1 of a model refitted on the other folds; then mean and population deviation.

    The fits are independent Spark jobs; as many run concurrently as the task
    JVM's heap allows (one per 3 GB, at most one per fold).
    """
    if parallel is None:
        parallel = max(1, min(folds, worker_heap_mb(train.sparkSession) // 3072))
    # Stored, the rows lie in as few parts as their size allows; each fit reads them many times.
    folded = stored(assign_folds(train, folds, seed), "folds")

    def one(k: int):
        fitted = fitter(folded.where(F.col("fold") != k), encoder)
        scored = score_calls(fitted, folded.where(F.col("fold") == k), name)
        return k, binary_metrics(scored).first()["f1"]

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = sorted(pool.map(one, range(folds)))
    f1s = [v for _, v in results]
    mean = sum(f1s) / len(f1s)
    std = math.sqrt(sum((v - mean) ** 2 for v in f1s) / len(f1s))
    spark = SparkSession.getActiveSession()
    rows = [(name, k, float(v), None) for k, v in results] + [(name, None, float(mean), float(std))]
    return spark.createDataFrame(rows, "model string, fold int, f1 double, std double")


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def persist_and_check(models: dict[str, PipelineModel], test: DataFrame, path: str) -> DataFrame:
    """Save each model (encoder, scaler and classifier together), reload it and rescore.

    mismatches counts test rows whose reloaded score or prediction differ
    (compared as multisets of call_id, score and prediction).
    """
    spark = SparkSession.getActiveSession()
    rows = []
    for name, model in models.items():
        target = os.path.join(path, name)
        save_model(model, target)
        again = load_model(target)
        before = score_calls(model, test, name).select("call_id", "score", "prediction")
        after = score_calls(again, test, name).select("call_id", "score", "prediction")
        n = before.count()
        bad = before.exceptAll(after).count() + after.exceptAll(before).count()
        rows.append((name, n, bad))
    return spark.createDataFrame(rows, "model string, rows bigint, mismatches bigint")
