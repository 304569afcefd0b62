"""Explaining the logistic model: how far each feature moves a call's score."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.schema import FEATURES


def explain_scores(model: PipelineModel, rows: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Per model row: the score, the mean log-odds of the training rows, and each feature's share in the difference.

    `rows` is the model table with its split. The log-odds of a logistic model
    are a sum over features, so a feature's contribution (its Shapley value with
    independent features) is its weight times the distance of its value from the
    mean of the training rows. base and the contributions add up to the
    log-odds of the score.
    """
    features = features or FEATURES
    scored = model.transform(rows)
    fitted = model.stages[-1]
    weights = dict(zip(features, fitted.coefficients.toArray().tolist()))
    means = scored.where("split = 'train'").agg(*[F.avg(f"{f}__z").alias(f) for f in features]).first()
    base = fitted.intercept + sum(weights[f] * means[f] for f in features)
    return scored.select(
        "call_id", "split", vector_to_array("probability")[1].alias("score"), F.lit(float(base)).alias("base"),
        *[(F.lit(weights[f]) * (F.col(f"{f}__z") - F.lit(means[f]))).alias(f) for f in features],
    )
