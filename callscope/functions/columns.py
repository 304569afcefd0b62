"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Rounding helpers work on exact integers and decimals: a
report value such as 100 * 7 / 40 rounds the same way on every engine and in
every partitioning, which double arithmetic does not guarantee.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from callscope.schema import SIP_DESCRIPTIONS, TIME_BUCKETS

# Plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Exact duration sums: six fractional digits hold any duration text the log carries.
DURATION_DECIMAL = "decimal(24,6)"
_WIDE = "decimal(38,0)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_duration(c: Column | str) -> Column:
    """Text seconds to a double; NULL when blank, non-numeric, NaN or infinite."""
    text = F.trim(col_(c))
    value = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def is_whole(c: Column | str) -> Column:
    """Whether text seconds are a whole number of any size; NULL when not a number."""
    return parse_duration(c) % 1 == 0


def whole_seconds(c: Column | str) -> Column:
    """Text seconds to an integer; NULL unless the number is whole and fits one."""
    return F.when(is_whole(c), parse_duration(c).try_cast("int"))


def exact(c: Column | str) -> Column:
    """A duration as an exact decimal, for sums that do not depend on row order."""
    return col_(c).cast(DURATION_DECIMAL)


def half_up_div(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half away from zero to `scale` decimals, as a double.

    `num` is an integer or a decimal with at most six fractional digits and
    `den` a non-negative count; the division is done on whole numbers, so the
    result is the correctly rounded exact quotient.  NULL when den is 0.
    """
    a = (num.cast("decimal(38,6)") * F.lit(1_000_000)).cast(_WIDE)
    b = (den.cast(_WIDE) * F.lit(1_000_000)).cast(_WIDE)
    x = F.abs(a) * F.lit(2 * 10**scale) + b
    y = b * F.lit(2)
    q = ((x - F.pmod(x, y)) / y).cast("long")
    signed = F.when(a < 0, -q).otherwise(q)
    return F.when(den > 0, signed / F.lit(float(10**scale)))


def pct_half_up(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 * part / whole, rounded half up."""
    return half_up_div(part.cast("long") * F.lit(100), whole, scale)


def mean_half_up(total: Column, n: Column, scale: int = 1) -> Column:
    """Mean from an exact sum and a count, rounded half up."""
    return half_up_div(total, n, scale)


def round_half_up(c: Column, scale: int) -> Column:
    """Half-up rounding of a decimal or a double, returned as a double."""
    return F.round(c, scale).cast("double")


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as a double; NULL when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def count_where(cond: Column) -> Column:
    """Rows for which cond holds (NULL does not count)."""
    return F.count(F.when(cond, F.lit(1)))


def status_is(status: str) -> Column:
    return F.col("call_status") == F.lit(status)


def call_date_of(c: Column | str = "call_date") -> Column:
    """Text yyyy-MM-dd to a date; malformed text fails the job."""
    return F.to_date(col_(c), "yyyy-MM-dd")


def call_start(date_col: Column | str = "call_date", time_col: Column | str = "call_time") -> Column:
    """Call start as a zone-free timestamp from text date and HH:mm:ss time."""
    text = F.concat_ws(" ", col_(date_col).cast("string"), col_(time_col))
    return F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss"))


def start_utc(date_col: str = "call_date", time_col: str = "call_time") -> Column:
    """The call start as an instant, reading the zone-free date and time on the UTC clock."""
    return F.to_timestamp(F.concat_ws(" ", F.col(date_col), F.col(time_col), F.lit("+00:00")), "yyyy-MM-dd HH:mm:ss xxx")


def hour_of_time(time_col: Column | str = "call_time") -> Column:
    """Hour 0-23 of an HH:mm:ss text."""
    return F.substring(col_(time_col), 1, 2).cast("int")


def day_name(date_col: Column | str) -> Column:
    """Full English weekday name, e.g. Monday."""
    return F.date_format(col_(date_col), "EEEE")


def month_label(date_col: Column | str) -> Column:
    return F.date_format(col_(date_col), "yyyy-MM")


def time_bucket(hour_col: Column | str = "hour") -> Column:
    """Named day-part band of an hour."""
    h = col_(hour_col)
    expr = None
    for name, last in TIME_BUCKETS:
        expr = F.when(h <= last, F.lit(name)) if expr is None else expr.when(h <= last, F.lit(name))
    return expr


def sip_description(code_col: Column | str = "sip_response_code") -> Column:
    c = col_(code_col)
    expr = None
    for code, text in SIP_DESCRIPTIONS.items():
        expr = F.when(c == code, F.lit(text)) if expr is None else expr.when(c == code, F.lit(text))
    return expr.otherwise(F.lit("Other"))


def minutes_half_even(seconds: Column | str) -> Column:
    """Seconds to minutes with two decimals, exact halves to the even digit."""
    return F.bround(exact(seconds) / F.lit(60), 2).cast("double")


def stable_hash(*cols: Column | str, seed: int = 42) -> Column:
    """A 64-bit hash of the given columns and a seed, independent of partitioning."""
    return F.xxhash64(F.lit(seed), *[col_(c) for c in cols])


def unit_draw(*cols: Column | str, seed: int = 42) -> Column:
    """A uniform number in [0, 1) from a hash of the given columns and a seed."""
    h = stable_hash(*cols, seed=seed)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def half_even_div(num: Column, den: Column, scale: int) -> Column:
    """num / den for whole numbers, rounded half to even at `scale` decimals, as a double."""
    x = num.cast(_WIDE) * F.lit(10**scale)
    y = den.cast(_WIDE)
    r = F.pmod(x, y)
    q = ((x - r) / y).cast("long")
    twice = r * F.lit(2)
    up = F.when(twice > y, q + 1).when((twice == y) & (F.pmod(q, F.lit(2)) == 1), q + 1).otherwise(q)
    return F.when(den > 0, up / F.lit(float(10**scale)))


def exact_mean(c: Column | str) -> Column:
    """Mean of a column summed as an exact decimal, returned as a double."""
    return F.try_divide(F.sum(exact(c)).cast("double"), F.count(col_(c)).cast("double"))


def with_total(groups, col: str, name: str = "_total"):
    """Add `name`: the sum of `col` over all rows of `groups`.

    `groups` holds one row per value of a vocabulary (hours, cities, languages),
    so one task sums them, and the rows behind them are read only once.
    """
    return groups.withColumn(name, F.sum(col).over(Window.partitionBy()))
