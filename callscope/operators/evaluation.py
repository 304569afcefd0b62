"""Evaluation of scored calls: metrics, class report, confusion matrix, ROC, histograms.

Input is any table of scored rows (call_id, model, label, score, prediction),
taken per model.  Counts are conditional aggregates per model.  The ROC curve
and exact ROC area need, for every score, how many rows of each class score
lower; that is a running total over distinct scores, computed by score-range
buckets so no single task holds all of a model's scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import count_where, ratio
from callscope.functions.ranking import running_sums
from callscope.operators.summaries import join_single_rows

METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]
MODEL_NAMES = ["logistic_regression", "random_forest"]


def _zero_if_null(c: F.Column) -> F.Column:
    return F.coalesce(c, F.lit(0.0))


def _f1(p: F.Column, r: F.Column) -> F.Column:
    return _zero_if_null(F.try_divide(F.lit(2.0) * p * r, p + r))


def confusion_cells(scored: DataFrame) -> DataFrame:
    """Per model: tp, fp, fn, tn and the row count."""
    lab, pred = F.col("label"), F.col("prediction")
    return scored.groupBy("model").agg(
        count_where((lab == 1) & (pred == 1)).alias("tp"),
        count_where((lab == 0) & (pred == 1)).alias("fp"),
        count_where((lab == 1) & (pred == 0)).alias("fn"),
        count_where((lab == 0) & (pred == 0)).alias("tn"),
        F.count(F.lit(1)).alias("rows"),
    )


def score_ranks(scored: DataFrame) -> DataFrame:
    """Per model and distinct score: rows of each class, and cumulative counts up to that score."""
    per_score = scored.groupBy("model", "score").agg(
        count_where(F.col("label") == 1).alias("pos"),
        count_where(F.col("label") == 0).alias("neg"),
    )
    return running_sums(per_score, ["model"], "score", ["pos", "neg"])


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact ROC area per model: P(score of a positive > score of a negative), ties half; NULL if a class is absent."""
    ranks = score_ranks(scored)
    return ranks.groupBy("model").agg(
        F.try_divide(
            F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") * F.lit(0.5))),
            F.sum("pos").cast("double") * F.sum("neg").cast("double"),
        ).alias("roc_auc"),
    )


def binary_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, class-1 precision, recall, F1 (undefined ratios 0) and exact ROC area."""
    c = confusion_cells(scored)
    p = _zero_if_null(ratio(F.col("tp"), F.col("tp") + F.col("fp")))
    r = _zero_if_null(ratio(F.col("tp"), F.col("tp") + F.col("fn")))
    base = c.select(
        "model",
        _zero_if_null(ratio(F.col("tp") + F.col("tn"), F.col("rows"))).alias("accuracy"),
        p.alias("precision"),
        r.alias("recall"),
        _f1(p, r).alias("f1"),
    )
    return base.join(roc_auc(scored), "model", "left").orderBy("model")


def class_report(scored: DataFrame) -> DataFrame:
    """Per model: Fail and Success rows, then accuracy, macro avg and weighted avg."""
    c = confusion_cells(scored)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "rows"))
    p1, r1 = _zero_if_null(ratio(tp, tp + fp)), _zero_if_null(ratio(tp, tp + fn))
    p0, r0 = _zero_if_null(ratio(tn, tn + fn)), _zero_if_null(ratio(tn, tn + fp))
    s1, s0 = tp + fn, tn + fp
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)

    def row(name: str, p, r, f, s):
        return F.struct(
            F.lit(name).alias("row_name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    def wavg(a, b):
        return _zero_if_null(ratio(a * s0 + b * s1, n))

    rows = F.array(
        row("Fail", p0, r0, f1_0, s0),
        row("Success", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), _zero_if_null(ratio(tp + tn, n)), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), n),
    )
    return c.select("model", F.posexplode(rows).alias("_pos", "r")).orderBy("model", "_pos").select(
        "model", "r.row_name", "r.precision", "r.recall", "r.f1", "r.support"
    )


def confusion_counts(scored: DataFrame) -> DataFrame:
    """The 2 x 2 matrix of label against prediction per model, zero cells included."""
    c = confusion_cells(scored)
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("n"))
            for a, p, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return c.select("model", F.explode(cells).alias("c")).select(
        "model", "c.actual", "c.predicted", F.col("c.n").cast("long").alias("n")
    ).orderBy("model", "actual", "predicted")


def roc_points(scored: DataFrame) -> DataFrame:
    """One ROC point per distinct score (rates at threshold >= score), plus the origin."""
    ranks = score_ranks(scored)
    totals = ranks.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    pts = ranks.join(F.broadcast(totals), "model").select(
        "model",
        F.col("score").alias("threshold"),
        ratio(F.col("N") - F.col("cum_neg") + F.col("neg"), F.col("N")).alias("fpr"),
        ratio(F.col("P") - F.col("cum_pos") + F.col("pos"), F.col("P")).alias("tpr"),
    )
    origin = totals.select(
        "model",
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(pts).orderBy("model", F.col("threshold").desc_nulls_first())


def score_histogram(scored: DataFrame, bins: int = 40) -> DataFrame:
    """Per model and actual class, a histogram of scores over that class's own range."""
    rng = scored.groupBy("model", "label").agg(F.min("score").alias("lo0"), F.max("score").alias("hi0"))
    rng = rng.select(
        "model",
        "label",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo0"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi0"),
    ).withColumn("w", (F.col("hi0") - F.col("lo0")) / F.lit(bins))
    b = F.least(F.floor((F.col("score") - F.col("lo0")) / F.col("w")).cast("int"), F.lit(bins - 1))
    counts = (
        scored.join(F.broadcast(rng), ["model", "label"])
        .groupBy("model", "label", b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    grid = rng.select("model", "label", "lo0", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counts, ["model", "label", "bin"], "left")
        .select(
            "model",
            "label",
            "bin",
            (F.col("lo0") + F.col("bin") * F.col("w")).alias("lo"),
            (F.col("lo0") + F.col("bin") * F.col("w") + F.col("w")).alias("hi"),
            F.coalesce(F.col("calls"), F.lit(0)).cast("long").alias("calls"),
        )
        .orderBy("model", "label", "bin")
    )


def compare_models(scored: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Five metrics per model side by side, a mean row, and the winner on every row.

    The winner has the higher unrounded mean of the five; a tie goes to the
    first model listed.
    """
    models = models or MODEL_NAMES
    m = binary_metrics(scored).where(F.col("model").isin(models))
    long = m.unpivot("model", METRICS, "metric", "value").unionByName(
        m.select("model", F.lit("mean").alias("metric"),
                 ((sum((F.col(x) for x in METRICS[1:]), F.col(METRICS[0]))) / F.lit(len(METRICS))).alias("value"))
    )
    wide = long.groupBy("metric").pivot("model", models).agg(F.first("value"))
    means = wide.where(F.col("metric") == "mean").select(*[F.col(x).alias(f"_m_{x}") for x in models])
    winner = F.lit(models[0])
    best = F.col(f"_m_{models[0]}")
    for x in models[1:]:
        winner = F.when(F.col(f"_m_{x}") > best, F.lit(x)).otherwise(winner)
        best = F.greatest(best, F.col(f"_m_{x}"))
    order = F.array_position(F.array(*[F.lit(x) for x in METRICS + ["mean"]]), F.col("metric"))
    return (
        join_single_rows(wide, means)
        .select("metric", *[F.col(x).cast("double").alias(x) for x in models], winner.alias("winner"))
        .orderBy(order)
    )
