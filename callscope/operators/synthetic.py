"""Stand-in call records and dirt injection, for load and data-quality tests.

Stand-in calls follow a given call log: how often each outcome, hour, day,
flow, language, city, duration and landing delay occurs is measured there, and
new calls draw from those shares.

Every random choice is a hash of (row key, column tag, seed) mapped to [0, 1),
so the output is the same however the rows are partitioned and however many
tasks run.  Rows start from spark.range, so any size is generated in
parallel without a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.functions.columns import hour_of_time, parse_duration, stable_hash, start_utc, unit_draw
from callscope.schema import CALL_TYPES, RAW_COLUMNS, STATUSES

# Equal slots that a measured distribution is cut into.  A draw picks one slot,
# so shares are exact to 1 in SLOTS and a lookup table never exceeds SLOTS rows
# per group, however large the log is.
SLOTS = 10_000


def share_slots(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Spread the values of `counts` (one row per value, with its `count`) over numbered slots.

    Each value gets slots in proportion to its count, within each group of
    `by`.  `counts` is a grouped aggregate over a vocabulary, so it is small.
    """
    by = by or []
    values = [c for c in counts.columns if c != "count"]
    upto = F.sum("count").over(Window.partitionBy(*by).orderBy(*values))
    total = F.sum("count").over(Window.partitionBy(*by))
    placed = counts.withColumn("_first", F.floor((upto - F.col("count")) * SLOTS / total)).withColumn(
        "_end", F.floor(upto * SLOTS / total)
    )
    return placed.where("_end > _first").select(*values, F.explode(F.sequence(F.col("_first"), F.col("_end") - 1)).alias("_slot"))


def draw(rows: DataFrame, counts: DataFrame, tag: str, seed: int, by: list[str] | None = None) -> DataFrame:
    """Give each row a value of `counts`, drawn by its share (within the row's group of `by`)."""
    slot = F.floor(unit_draw(F.col("id"), F.lit(tag), seed=seed) * SLOTS)
    slots = F.broadcast(share_slots(counts, by))
    return rows.withColumn("_slot", slot).join(slots, ["_slot", *(by or [])]).drop("_slot")


def synthetic_calls(
    spark: SparkSession,
    records: DataFrame,
    city_states: DataFrame,
    n: int = 50_000,
    customers: int = 12_000,
    agents: int = 80,
    seed: int = 42,
) -> DataFrame:
    """n raw call records that follow the shares measured in `records`.

    Status, SIP code, disposition, call type and whether an agent took the
    call are drawn together, and the duration within its status, so details fit
    the outcome.  Only values free of dirt are learned: known statuses and call
    types, cities of `city_states` (each call's state is its city's state), and
    no missing values; inject_nulls and inject_duplicates add dirt afterwards.
    A log without any such value of some column gives no rows.
    """
    known = records.where(F.col("call_status").isin(*STATUSES) & F.col("call_type").isin(*CALL_TYPES))

    def measured(*values: Column) -> DataFrame:
        return known.select(*values).dropna().groupBy(*known.select(*values).columns).count()

    def u(tag: str) -> Column:
        return unit_draw(F.col("id"), F.lit(tag), seed=seed)

    seconds = F.floor(parse_duration("call_duration")).alias("_seconds")
    delay = F.floor((F.unix_seconds("created_at") - F.unix_seconds(start_utc())) / 60).alias("_delay")
    status, city = F.col("call_status"), F.col("city")
    rows = spark.range(n)
    rows = draw(rows, measured(status, F.col("sip_response_code"), F.col("call_disposition"), F.col("call_type"),
                               (F.col("agent_id") != "NO_AGENT").alias("_has_agent")), "outcome", seed)
    rows = draw(rows, measured(status, seconds).where("_seconds >= 0"), "duration", seed, by=["call_status"])
    rows = draw(rows, measured(F.col("call_date")), "day", seed)
    rows = draw(rows, measured(hour_of_time().alias("_hour")), "hour", seed)
    rows = draw(rows, measured(city).join(F.broadcast(city_states.select("city", "state").dropDuplicates(["city"])), "city"), "city", seed)
    rows = draw(rows, measured(F.col("voicebot_flow")), "flow", seed)
    rows = draw(rows, measured(F.col("language")), "language", seed)
    rows = draw(rows, measured(delay).where("_delay >= 0"), "delay", seed)
    agent = F.format_string("AGT%06d", F.floor(u("agent") * agents).cast("int") + 1)
    timed = rows.withColumn(
        "call_time",
        F.format_string("%02d:%02d:%02d", F.col("_hour"), F.floor(u("minute") * 60).cast("int"), F.floor(u("second") * 60).cast("int")),
    )
    return timed.select(
        F.format_string("CALL%010d", F.col("id") + 1).alias("call_id"),
        F.format_string("CUST%010d", F.floor(u("customer") * customers).cast("long")).alias("customer_id"),
        F.format_string("%.1f", F.col("_seconds").cast("double")).alias("call_duration"),
        F.when(F.col("_has_agent"), agent).otherwise(F.lit("NO_AGENT")).alias("agent_id"),
        F.timestamp_seconds(F.unix_seconds(start_utc()) + F.col("_delay") * 60 + 60).alias("created_at"),
        *[c for c in RAW_COLUMNS if c not in ("call_id", "customer_id", "call_duration", "agent_id", "created_at")],
    ).select(*RAW_COLUMNS)


def inject_nulls(df: DataFrame, cols: list[str] | None = None, rate: float = 0.015, seed: int = 42) -> DataFrame:
    """Blank each value of `cols` independently with probability `rate`, by a hash of (call_id, column, seed)."""
    cols = cols or ["agent_id", "call_duration", "language", "voicebot_flow"]
    return df.select(
        *[
            F.when(unit_draw(F.col("call_id"), F.lit(c), seed=seed) >= rate, F.col(c)).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )


def inject_duplicates(df: DataFrame, n: int = 250, seed: int = 99) -> DataFrame:
    """Append exact copies of n rows chosen by a seeded hash, then order all rows by the seed.

    The chosen rows are a distributed top-n (bounded by n); the final order is
    a range-partitioned sort on a seeded hash of row and copy number.
    """
    cols = df.columns
    picked = df.withColumn("_h", stable_hash(*cols, seed=seed)).orderBy("_h", *cols).limit(n).drop("_h")
    both = df.withColumn("_copy", F.lit(0)).unionByName(picked.withColumn("_copy", F.lit(1)))
    return both.orderBy(stable_hash(*cols, "_copy", seed=seed + 1), "_copy").drop("_copy")
