"""Data-quality rules of the call table, counted over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import is_whole
from callscope.schema import CALL_TYPES, MAX_LENGTHS, REQUIRED_COLUMNS, STATUSES


def _rules() -> list[tuple[str, str, F.Column]]:
    """(rule, column, per-row violation condition) for every row-level rule."""
    rules = [("not_null", c, F.col(c).isNull()) for c in REQUIRED_COLUMNS]
    rules.append(("enum", "call_status", F.col("call_status").isNotNull() & ~F.col("call_status").isin(*STATUSES)))
    rules.append(("enum", "call_type", F.col("call_type").isNotNull() & ~F.col("call_type").isin(*CALL_TYPES)))
    rules += [("max_length", c, F.length(F.col(c)) > n) for c, n in MAX_LENGTHS.items()]
    rules.append(
        ("smallint_range", "sip_response_code", (F.col("sip_response_code") < -32768) | (F.col("sip_response_code") > 32767))
    )
    rules.append(("integer", "call_duration", F.col("call_duration").isNotNull() & ~F.coalesce(is_whole("call_duration"), F.lit(False))))
    return rules


def validate_calls(df: DataFrame) -> DataFrame:
    """One row per rule: rule, column_name and the number of violations (0 when none).

    Row-level rules are counted where the rows lie; only the call_ids are
    shuffled, to find keys with more than one row.
    """
    rules = _rules()
    counts = df.agg(*[F.count(F.when(cond, F.lit(1))).alias(f"_v{i}") for i, (_, _, cond) in enumerate(rules)])
    keys = df.groupBy("call_id").agg(F.count(F.lit(1)).alias("n")).agg(F.count(F.when(F.col("n") > 1, F.lit(1))).alias("_dup_keys"))
    totals = counts.crossJoin(keys)  # one row each
    cells = [
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                 F.coalesce(F.col(f"_v{i}"), F.lit(0)).cast("long").alias("violations"))
        for i, (rule, col, _) in enumerate(rules)
    ]
    cells.insert(
        len(REQUIRED_COLUMNS),
        F.struct(F.lit("unique_key").alias("rule"), F.lit("call_id").alias("column_name"),
                 F.coalesce(F.col("_dup_keys"), F.lit(0)).cast("long").alias("violations")),
    )
    return totals.select(F.explode(F.array(*cells)).alias("r")).select("r.rule", "r.column_name", "r.violations")
