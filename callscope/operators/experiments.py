"""Comparing voicebot flows: is a difference in success more than chance?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import count_where, status_is

# Past so many standard deviations the tails hold less than 1e-15.
_FAR = 8.0


def two_sided_p(z: Column) -> Column:
    """The chance that a standard normal value lies at least as far from 0 as z.

    The area between 0 and x is the density at x times the sum of
    x^(2n+1) / (1 * 3 * 5 ... (2n+1)), a series of positive terms.
    """
    x = F.least(F.abs(z), F.lit(_FAR))

    def add(state: Column, n: Column) -> Column:
        term = state["term"] * x * x / (2 * n + 1)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    first = F.struct(x.alias("term"), x.alias("total"))
    series = F.aggregate(F.sequence(F.lit(1), F.lit(150)), first, add, lambda state: state["total"])
    density = F.exp(-x * x / 2) / F.sqrt(2 * F.pi())
    return F.greatest(F.lit(0.0), 1 - 2 * density * series)


def flow_ab_test(records: DataFrame, control: str | None = None) -> DataFrame:
    """Each voicebot flow's success rate against a control flow's, corrected for many comparisons.

    Success is status exactly Completed. The default control is the flow with
    most calls, the smallest text on ties. p_value comes from the pooled test of
    two proportions, p_adjusted from Holm's correction over all flows. Calls
    without a flow are left out; a control without calls is an error.
    """
    flows = records.where("voicebot_flow IS NOT NULL").groupBy("voicebot_flow").agg(
        F.count(F.lit(1)).alias("calls"), count_where(status_is("Completed")).alias("won")
    )
    chosen = flows if control is None else flows.where(F.col("voicebot_flow") == control)
    base = chosen.orderBy(F.desc("calls"), "voicebot_flow").first()
    if base is None and control is not None:
        raise ValueError(f"No calls in the control flow {control!r}.")
    name, n2, won2 = base or (None, 1, 0)
    n1 = F.col("calls")
    joint = (F.col("won") + won2) / (n1 + n2)
    others = flows.where(F.col("voicebot_flow") != F.lit(name)).select(
        "voicebot_flow",
        F.lit(name).cast("string").alias("control"),
        "calls",
        (F.col("won") / n1).alias("success_rate"),
        F.lit(won2 / n2).alias("control_rate"),
        (F.col("won") / n1 - won2 / n2).alias("difference"),
        F.sqrt(joint * (1 - joint) * (1 / n1 + 1 / n2)).alias("_error"),
    )
    tested = others.withColumn("z", F.when(F.col("_error") > 0, F.col("difference") / F.col("_error")).otherwise(0.0)).drop("_error")
    tested = tested.withColumn("p_value", two_sided_p(F.col("z")))
    # One row per flow: the smallest p_value counts for all flows, the next for all but one, and so on.
    rising = Window.orderBy("p_value", "voicebot_flow")
    left = F.count(F.lit(1)).over(Window.partitionBy()) - F.row_number().over(rising) + 1
    tested = tested.withColumn("_holm", left * F.col("p_value"))
    adjusted = F.least(F.lit(1.0), F.max("_holm").over(rising.rowsBetween(Window.unboundedPreceding, 0)))
    return tested.withColumn("p_adjusted", adjusted).drop("_holm").withColumn("significant", F.col("p_adjusted") < 0.05).orderBy("voicebot_flow")
