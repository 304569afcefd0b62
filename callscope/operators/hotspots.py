"""Where calls fail more often than elsewhere."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import count_where, status_is
from callscope.operators.summaries import join_single_rows

ATTRIBUTES = ["city", "voicebot_flow", "call_type", "language", "time_bucket", "day_of_week"]
ANY = "*"


def failure_hotspots(clean: DataFrame, attributes: list[str] = ATTRIBUTES, most: int = 3, min_share: float = 0.01) -> DataFrame:
    """Failure rates of all combinations of up to `most` attribute values that hold at least `min_share` of all calls.

    Attributes that a combination leaves open show '*'; a NULL value forms no
    combination. `expected` is the number of failures at the overall rate p, and
    z how many standard deviations the failures lie above it (0 if p is 0 or 1).
    Highest z first.

    Calls are counted once per full set of values; all combinations are then
    added up from these counts in one pass over them.
    """
    counted = [F.count(F.lit(1)).alias("calls"), count_where(status_is("Failed")).alias("failed")]
    cells = clean.groupBy(*attributes).agg(*counted)
    overall = clean.agg(F.count(F.lit(1)).alias("all_calls"), count_where(status_is("Failed")).alias("all_failed"))

    sets = [[F.col(a) for a in chosen] for size in range(1, most + 1) for chosen in combinations(attributes, size)]
    opened = [F.grouping(a).alias(f"{a}_open") for a in attributes]
    sums = cells.groupingSets(sets, *attributes).agg(F.sum("calls").alias("calls"), F.sum("failed").alias("failed"), *opened)
    shown = [F.when(F.col(f"{a}_open") == 1, F.lit(ANY)).otherwise(F.col(a)).alias(a) for a in attributes]
    found = join_single_rows(sums.select(*shown, "calls", "failed").dropna(subset=attributes), overall)

    p = F.col("all_failed") / F.col("all_calls")
    expected = F.col("calls") * p
    z = F.coalesce(F.try_divide(F.col("failed") - expected, F.sqrt(expected * (1 - p))), F.lit(0.0))
    return found.where(F.col("calls") >= F.col("all_calls") * F.lit(str(min_share)).cast("decimal(10,8)")).select(
        *attributes, "calls", "failed", (F.col("failed") / F.col("calls")).alias("failure_rate"), expected.alias("expected"), z.alias("z")
    ).orderBy(F.desc("z"))
