"""Finding rows that repeat, or share a key, without shuffling the rows that stand alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import stored

#: Hashes of repeated rows that are sent to every task. With more of them, all rows are shuffled.
MAX_REPEATED = 1 << 21


def split_repeated(df: DataFrame, keys: list[str], most: int = MAX_REPEATED) -> tuple[DataFrame, DataFrame]:
    """(alone, others): rows whose values in `keys` no other row has, and all other rows.

    Rows are counted by a hash of their keys. The hashes that occur again are sent to
    every task, so no row is shuffled as a whole. A row whose hash only looks repeated is
    among the others, and so are all rows if more than `most` hashes repeat.
    """
    hashed = df.withColumn("_row", F.xxhash64(*keys))
    repeated = stored(hashed.groupBy("_row").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_row"), "repeated_rows")
    if repeated.count() > most:
        return df.where(F.lit(False)), df
    repeated = F.broadcast(repeated)
    return hashed.join(repeated, "_row", "left_anti").drop("_row"), hashed.join(repeated, "_row", "left_semi").drop("_row")


def distinct_rows(df: DataFrame, most: int = MAX_REPEATED) -> DataFrame:
    """Each distinct row once (NULLs equal).

    Copies are rare in a call log, so only rows whose hash occurs again are shuffled
    and compared as a whole. They are shuffled on all columns, which spreads even a
    very heavy caller's rows evenly.
    """
    alone, others = split_repeated(df, df.columns, most)
    return alone.unionByName(others.repartition(*df.columns).dropDuplicates())
