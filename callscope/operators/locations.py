"""Repairing caller locations against the canonical city list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The canonical list is broadcast only up to this many cities; a larger list
# is joined with a shuffle instead.
BROADCAST_CITY_LIMIT = 200_000


def city_key(c: Column) -> Column:
    """Match key: surrounding white space removed, Unicode lower case; accents kept."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def _matched(calls: DataFrame, city_states: DataFrame) -> DataFrame:
    """Add the canonical city and state (`_city`, `_state`) of each call's city, NULL where none matches."""
    lookup = city_states.groupBy(city_key(F.col("city")).alias("_key")).agg(
        F.min_by("city", "city").alias("_city"), F.min_by("state", "city").alias("_state")
    )
    if lookup.count() <= BROADCAST_CITY_LIMIT:
        lookup = F.broadcast(lookup)
    return calls.withColumn("_key", city_key(F.col("city"))).join(lookup, "_key", "left").drop("_key")


def with_canonical_city(calls: DataFrame, city_states: DataFrame) -> DataFrame:
    """The calls with city in its canonical spelling where the list has it."""
    return _matched(calls, city_states).withColumn("city", F.coalesce("_city", "city")).drop("_city", "_state")


def normalize_locations(calls: DataFrame, city_states: DataFrame) -> DataFrame:
    """Per call: the stored city and state, the canonical match and whether the state changed."""
    joined = _matched(calls, city_states).withColumnsRenamed({"city": "city_raw", "state": "state_raw"})
    matched = F.col("_city").isNotNull()
    city = F.when(matched, F.col("_city")).otherwise(F.col("city_raw"))
    state = F.when(matched, F.col("_state")).otherwise(F.col("state_raw"))
    return joined.select(
        "call_id",
        "city_raw",
        "state_raw",
        city.alias("city"),
        state.alias("state"),
        matched.alias("matched"),
        (~state.eqNullSafe(F.col("state_raw"))).alias("state_changed"),
    )
