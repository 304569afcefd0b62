"""Profiling and cleaning of the raw call log.

Cleaning needs a handful of table-wide statistics: the commonest language and
flow, the duration quartiles that set the outlier fences, and the median of
the capped durations.  Each is one aggregate with map-side partial states
bounded by the number of distinct values (a few dozen categories; whole
seconds for durations), and the results are a single small row brought back
as literals.  The per-row work is then a pure projection that Catalyst fuses
into one code-generated stage.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import (
    call_date_of,
    call_start,
    parse_duration,
)
from callscope.functions.copies import distinct_rows
from callscope.functions.skew import attach_key_counts, heaviest_keys, hot_key_join
from callscope.schema import CLEAN_COLUMNS, NO_AGENT, RAW_COLUMNS
from callscope.operators import features as feat


def profile_table(raw: DataFrame) -> DataFrame:
    """Row and column counts, surplus copies and NULLs per column, before cleaning.

    One pass: rows are grouped on all columns (NULLs compare equal), and the
    group sizes give rows, surplus copies and NULL counts together.
    """
    cols = raw.columns
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.sum("_n").alias("rows"),
        F.sum(F.col("_n") - 1).alias("duplicate_rows"),
        *[F.sum(F.when(F.col(c).isNull(), F.col("_n")).otherwise(0)).alias(f"null_{c}") for c in cols],
    )
    metrics = [
        F.struct(F.lit("rows").alias("metric"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("value")),
        F.struct(F.lit("columns").alias("metric"), F.lit(len(cols)).cast("long").alias("value")),
        F.struct(
            F.lit("duplicate_rows").alias("metric"),
            F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("value"),
        ),
        *[
            F.struct(
                F.lit(f"null_{c}").alias("metric"), F.coalesce(F.col(f"null_{c}"), F.lit(0)).cast("long").alias("value")
            )
            for c in cols
        ],
    ]
    return totals.select(F.explode(F.array(*metrics)).alias("m")).select("m.metric", "m.value")


def drop_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal, text compares exactly."""
    return distinct_rows(raw)


def parse_call_datetime(df: DataFrame) -> DataFrame:
    """call_id, the typed call_date and the zone-free call_datetime."""
    return df.select(
        "call_id",
        call_date_of("call_date").alias("call_date"),
        call_start("call_date", "call_time").alias("call_datetime"),
    )


def coerce_duration(df: DataFrame) -> DataFrame:
    """call_id, the stored duration text and its numeric value (junk becomes NULL)."""
    return df.select(
        "call_id",
        F.col("call_duration").alias("call_duration_text"),
        parse_duration("call_duration").alias("call_duration"),
    )


def fill_missing_agent(df: DataFrame) -> DataFrame:
    """A NULL agent becomes the placeholder; every other value is unchanged."""
    return df.select("call_id", F.coalesce(F.col("agent_id"), F.lit(NO_AGENT)).alias("agent_id"))


def column_modes(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Commonest non-NULL value of each column, the smallest on ties."""
    row = df.agg(*[F.mode(c, True).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fill_mode(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """call_id and each column with NULL replaced by the column's mode."""
    cols = cols or ["language", "voicebot_flow"]
    modes = column_modes(df, cols)
    return df.select("call_id", *[F.coalesce(F.col(c), F.lit(modes[c])).alias(c) for c in cols])


@dataclass(frozen=True)
class Fences:
    """Interquartile fences of a numeric column."""

    q1: float | None
    q3: float | None
    k: float

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.k * (self.q3 - self.q1)

    @property
    def upper(self) -> float | None:
        return None if self.q3 is None else self.q3 + self.k * (self.q3 - self.q1)


def iqr_fences(df: DataFrame, col: str, k: float = 3.0) -> Fences:
    """Fences from interpolated quartiles of the non-NULL values of `col`."""
    q = df.agg(F.percentile(F.col(col), [0.25, 0.75]).alias("q")).first()["q"]
    if q is None:
        return Fences(None, None, k)
    return Fences(float(q[0]), float(q[1]), k)


def clip_to(c: Column, lo: float | None, hi: float | None) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (no least/greatest, which turn NULL into a bound)."""
    if lo is None or hi is None:
        return c
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def iqr_outliers(df: DataFrame, col: str = "call_duration", k: float = 3.0) -> DataFrame:
    """Rows strictly outside the fences, with the fences; NULLs are never outliers."""
    values = df.select("call_id", parse_duration(col).alias(col))
    fences = iqr_fences(values, col, k)
    if fences.q1 is None:
        return values.select("call_id", col, F.lit(None).cast("double").alias("lower_fence"),
                             F.lit(None).cast("double").alias("upper_fence")).limit(0)
    return values.where((F.col(col) < fences.lower) | (F.col(col) > fences.upper)).select(
        "call_id",
        col,
        F.lit(fences.lower).alias("lower_fence"),
        F.lit(fences.upper).alias("upper_fence"),
    )


def _capped(values: DataFrame, col: str, k: float, floor: float) -> tuple[DataFrame, Fences]:
    fences = iqr_fences(values, col, k)
    lo = None if fences.lower is None else max(floor, fences.lower)
    return values.withColumn(col, clip_to(F.col(col), lo, fences.upper)), fences


def cap_outliers(df: DataFrame, col: str = "call_duration", k: float = 3.0, floor: float = 0.0) -> DataFrame:
    """call_id and the duration clipped to [max(floor, lower fence), upper fence]."""
    values = df.select("call_id", parse_duration(col).alias(col))
    capped, _ = _capped(values, col, k, floor)
    return capped


def median_of(df: DataFrame, col: str) -> float | None:
    m = df.agg(F.percentile(F.col(col), 0.5).alias("m")).first()["m"]
    return None if m is None else float(m)


def fill_median(df: DataFrame, col: str = "call_duration", k: float = 3.0, floor: float = 0.0) -> DataFrame:
    """call_id and the capped duration with NULLs replaced by the capped median."""
    values = df.select("call_id", parse_duration(col).alias(col))
    capped, _ = _capped(values, col, k, floor)
    med = median_of(capped, col)
    return capped.select("call_id", F.coalesce(F.col(col), F.lit(med)).alias(col))


@dataclass(frozen=True)
class CleaningStats:
    """Table-wide values that cleaning fills and clips with."""

    language_mode: str | None
    flow_mode: str | None
    q1: float | None
    q3: float | None
    lower_fence: float | None
    upper_fence: float | None
    clip_low: float | None
    clip_high: float | None
    median: float | None

    def as_dict(self) -> dict:
        return asdict(self)


def typed_calls(distinct: DataFrame, *more: str) -> DataFrame:
    """Distinct raw rows with a typed date, a numeric duration and agents filled; `more` names other columns to keep."""
    return distinct.select(
        "call_id",
        "customer_id",
        call_date_of("call_date").alias("call_date"),
        "call_time",
        parse_duration("call_duration").alias("call_duration"),
        "call_status",
        "sip_response_code",
        "city",
        "state",
        F.coalesce(F.col("agent_id"), F.lit(NO_AGENT)).alias("agent_id"),
        "voicebot_flow",
        "call_type",
        "language",
        "call_disposition",
        *more,
    )


def cleaning_stats(typed: DataFrame, k: float = 3.0, floor: float = 0.0) -> CleaningStats:
    """Modes, fences and capped median, in two aggregate passes."""
    return cleaning_stats_and_counts(typed, k, floor)[0]


def cleaning_stats_and_counts(typed: DataFrame, k: float = 3.0, floor: float = 0.0) -> tuple[CleaningStats, dict]:
    """Cleaning statistics plus the row count and how many durations each fence clips.

    Pass one: modes and quartiles.  Pass two (fences now known): the median
    of the clipped durations and the counts, in the same aggregate.
    """
    row = typed.agg(
        F.mode("language", True).alias("lang"),
        F.mode("voicebot_flow", True).alias("flow"),
        F.percentile(F.col("call_duration"), [0.25, 0.75]).alias("q"),
    ).first()
    if row["q"] is None:
        n = typed.count()
        stats = CleaningStats(row["lang"], row["flow"], None, None, None, None, None, None, None)
        return stats, {"rows": n, "capped_low": 0, "capped_high": 0}
    fences = Fences(float(row["q"][0]), float(row["q"][1]), k)
    lo, hi = max(floor, fences.lower), fences.upper
    d = F.col("call_duration")
    second = typed.agg(
        F.percentile(clip_to(d, lo, hi), 0.5).alias("m"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(d < F.lit(lo), 1)).alias("capped_low"),
        F.count(F.when(d > F.lit(hi), 1)).alias("capped_high"),
    ).first()
    stats = CleaningStats(row["lang"], row["flow"], fences.q1, fences.q3, fences.lower, fences.upper, lo, hi,
                          float(second["m"]))
    return stats, {c: second[c] for c in ("rows", "capped_low", "capped_high")}


def apply_cleaning(typed: DataFrame, stats: CleaningStats) -> DataFrame:
    """Fill, clip and impute with fixed statistics, then add the derived columns.

    `call_count` is added by the caller, since it depends on the whole table.
    """
    duration = F.coalesce(clip_to(F.col("call_duration"), stats.clip_low, stats.clip_high), F.lit(stats.median))
    filled = typed.select(
        *[c for c in typed.columns if c not in ("call_duration", "language", "voicebot_flow")],
        duration.cast("double").alias("call_duration"),
        F.coalesce(F.col("language"), F.lit(stats.language_mode)).alias("language"),
        F.coalesce(F.col("voicebot_flow"), F.lit(stats.flow_mode)).alias("voicebot_flow"),
    )
    return (
        filled.transform(feat.with_call_datetime)
        .transform(feat.add_calendar_features)
        .transform(feat.add_duration_minutes)
        .transform(feat.add_time_bucket)
        .transform(feat.add_success_flag)
    )


def add_count_flags(df: DataFrame) -> DataFrame:
    """Per-customer call count with the two repeat flags (skew-safe join)."""
    counted = attach_key_counts(df, "customer_id", "call_count")
    return counted.withColumn("is_repeat", (F.col("call_count") >= 2).cast("int")).withColumn(
        "repeat_caller", (F.col("call_count") >= 3).cast("int")
    )


def clean_calls(raw: DataFrame, k: float = 3.0, floor: float = 0.0) -> DataFrame:
    """The cleaned, feature-enriched call table (26 columns).

    Exact copies are kept once; conflicting keys and stray spellings stay.
    For a large log, materialise the distinct rows first (see
    plans.clean_table.build_clean_table), since statistics and the final
    projection each read them.
    """
    typed = typed_calls(distinct_rows(raw.select(*RAW_COLUMNS)))
    stats = cleaning_stats(typed, k, floor)
    return clean_with_stats(typed, stats)


def clean_with_stats(typed: DataFrame, stats: CleaningStats) -> DataFrame:
    """Clean with fixed statistics. Calls are counted first, since derived columns would make the shuffled rows longer."""
    return apply_cleaning(add_count_flags(typed), stats).select(*CLEAN_COLUMNS)


def features_for_scoring(rows: DataFrame, stats: CleaningStats, customer_counts: DataFrame) -> DataFrame:
    """Clean new raw rows with stored statistics and attach stored per-customer counts (absent: 1); keeps created_at."""
    cleaned = apply_cleaning(typed_calls(rows, "created_at"), stats)
    counts = customer_counts.select("customer_id", F.col("call_count").alias("_stored"))
    hot = heaviest_keys(counts, "customer_id", "_stored")
    joined = hot_key_join(cleaned, counts, "customer_id", hot)
    n = F.coalesce(F.col("_stored"), F.lit(1)).cast("long")
    return (
        joined.withColumn("call_count", n)
        .withColumn("is_repeat", (n >= 2).cast("int"))
        .withColumn("repeat_caller", (n >= 3).cast("int"))
        .drop("_stored")
    )
