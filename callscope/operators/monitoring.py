"""Watching and correcting stored models: monthly health figures and calibrated scores.

Scores are first counted per distinct value, so every later step works on the
counts. Score areas and distances between distributions follow from running
totals over ordered score ranges, never from one task's sort of all scores.
"""

from __future__ import annotations

import os

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import count_where
from callscope.functions.ranking import running_sums
from callscope.session import stored

UNKNOWN_MONTH = "unknown"


def with_call_month(scored: DataFrame, records: DataFrame) -> DataFrame:
    """Add `month` (yyyy-MM): that of the earliest date the call log has for the call, or 'unknown'."""
    dates = records.groupBy("call_id").agg(F.substring(F.min("call_date"), 1, 7).alias("month"))
    return scored.join(dates, "call_id", "left").fillna(UNKNOWN_MONTH, ["month"])


def monitor_models(scored: DataFrame, records: DataFrame) -> DataFrame:
    """Per model and month of the call: discrimination, calibration and drift of the scores.

    * calls, success_rate and mean_score: rows, mean label and mean score.
    * brier: mean squared difference of score and label.
    * roc_auc: how often a success scores above a failure, ties counting half;
      NULL if the month lacks one of the two.
    * drift: the largest distance between the month's distribution of scores
      and that of all the model's rows (Kolmogorov-Smirnov), 0 to 1.
    """
    counts = stored(
        with_call_month(scored, records).groupBy("model", "month", "score").agg(
            count_where(F.col("label") == 1).alias("pos"), count_where(F.col("label") == 0).alias("neg")
        ).withColumn("n", F.col("pos") + F.col("neg")),
        "score_counts",
    )
    months = running_sums(counts, ["model", "month"], "score", ["neg", "n"])
    whole = running_sums(counts.groupBy("model", "score").agg(F.sum("n").alias("n")), ["model"], "score", ["n"])
    whole = whole.select("model", "score", F.col("n").alias("all_n"), F.col("cum_n").alias("all_cum"))
    totals = counts.groupBy("model", "month").agg(F.sum("n").alias("calls"))
    sizes = totals.groupBy("model").agg(F.sum("calls").alias("all_calls"))
    placed = months.join(whole, ["model", "score"]).join(totals.join(sizes, "model"), ["model", "month"])

    # The month's share only steps at its own scores, so the distance is greatest at such a score or just below it.
    at = F.abs(F.col("cum_n") / F.col("calls") - F.col("all_cum") / F.col("all_calls"))
    below = F.abs((F.col("cum_n") - F.col("n")) / F.col("calls") - (F.col("all_cum") - F.col("all_n")) / F.col("all_calls"))
    score, pos, neg = F.col("score"), F.col("pos"), F.col("neg")
    wins = F.sum((pos * (F.col("cum_neg") - neg + neg * 0.5)).cast("double"))
    return placed.groupBy("model", "month", "calls").agg(
        (F.sum("pos") / F.col("calls")).alias("success_rate"),
        (F.sum(score * F.col("n")) / F.col("calls")).alias("mean_score"),
        (F.sum(pos * (1 - score) * (1 - score) + neg * score * score) / F.col("calls")).alias("brier"),
        F.try_divide(wins, F.sum("pos").cast("double") * F.sum("neg").cast("double")).alias("roc_auc"),
        F.max(F.greatest(at, below)).alias("drift"),
    ).orderBy("model", "month")


def fit_calibration(scored: DataFrame, path: str) -> None:
    """Fit one rising curve from score to success probability per model, and save each as `path`/<model>.

    Isotonic regression: of all functions that never fall as the score rises,
    the one with the least squared difference from the labels. Scores are
    pooled within their ranges first, so only the curve's steps meet in the end.
    """
    counts = _score_counts(scored)
    for name in _models(scored):
        curve = IsotonicRegression(featuresCol="score", labelCol="success_rate", weightCol="weight")
        curve.fit(counts.where(F.col("model") == name)).write().save(os.path.join(path, name))


def calibrated(scores: DataFrame, path: str) -> DataFrame:
    """Add `calibrated`, the success probability by the curves saved in `path`, to rows with model and score.

    Scores between two known ones lie on the line between them. Every model
    needs a saved curve.
    """
    result = None
    for name in _models(scores):
        curve = IsotonicRegressionModel.load(os.path.join(path, name)).setFeaturesCol("score").setPredictionCol("calibrated")
        part = curve.transform(scores.where(F.col("model") == name))
        result = part if result is None else result.unionByName(part)
    return scores.withColumn("calibrated", F.lit(None).cast("double")) if result is None else result


def calibrate_scores(scored: DataFrame, path: str) -> DataFrame:
    """Fit and save the curves, and list per model and distinct score its calls, success rate and calibrated value."""
    fit_calibration(scored, path)
    return calibrated(_score_counts(scored), path).select("model", "score", "calls", "success_rate", "calibrated").orderBy("model", "score")


def _score_counts(scored: DataFrame) -> DataFrame:
    calls = F.count(F.lit(1))
    return scored.groupBy("model", "score").agg(
        calls.alias("calls"), F.avg("label").alias("success_rate"), calls.cast("double").alias("weight"))


def _models(scored: DataFrame) -> list[str]:
    """The names of the models: a handful."""
    return sorted(r["model"] for r in scored.select("model").distinct().collect())
