"""Figures for planning lines and staff: calls in progress, callback delays, expected volume.

* concurrent_calls: how many calls are in progress at once, per clock hour.
* callback_latency: how long customers wait between a lost call and their next
  callback.
* forecast_call_volume: expected calls per city for the coming days.

Calls are first added up per instant, so the ordered steps run over at most one
row per second of an hour (or of a customer's day), however many calls there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import call_start, count_where, ratio
from callscope.functions.ranking import running_sums
from callscope.operators.operations import epoch_seconds
from callscope.session import stored

_HOUR = 3600
_MICROS = 1_000_000


def concurrent_calls(clean: DataFrame) -> DataFrame:
    """Per clock hour: calls started, the most calls in progress at one instant, and seconds spent in calls.

    A call is in progress from its start up to, but not including, its start
    plus its duration. Rows with the same call_id, start and duration are one
    call. An hour has a row if a call starts or is in progress in it. Calls
    without a known start are left out; an unknown duration counts as 0.

    Starts and ends are added up per instant. Within an hour they give the rise
    and fall of the number of calls; what is still open at its end carries over
    to the next one, through a table of one row per hour.
    """
    calls = clean.where("call_datetime IS NOT NULL").select("call_id", "call_datetime", "call_duration").distinct()
    start = epoch_seconds("call_datetime") * _MICROS
    length = F.round(F.coalesce("call_duration", F.lit(0.0)) * _MICROS).cast("long")
    ends = calls.select(F.explode(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct((start + length).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
    )).alias("e")).select("e.*")
    instants = ends.groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    instants = instants.withColumn("hour", F.floor(F.col("at") / F.lit(_HOUR * _MICROS)))

    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    into_hour = F.col("at") - F.col("hour") * _HOUR * _MICROS
    hours = instants.withColumn("open", F.sum("change").over(so_far)).groupBy("hour").agg(
        F.sum("change").alias("change"),
        F.sum("started").alias("started"),
        # Until the hour's first start or end the number is what was carried over.
        F.greatest(F.max("open"), F.when(F.min(into_hour) > 0, F.lit(0))).alias("rise"),
        F.sum((F.col("change") * (F.lit(_HOUR * _MICROS) - into_hour)).cast("decimal(30,0)")).alias("micros"),
    )
    in_order = Window.orderBy("hour")
    hours = hours.withColumn("carried", F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("change"))
    # Hours without any start or end, but with calls in progress, follow the hour before them.
    open_after = F.col("carried") + F.col("change")
    last = F.when(open_after > 0, F.lead("hour").over(in_order) - 1).otherwise(F.col("hour"))
    hours = hours.withColumn("last", last).withColumn("each", F.explode(F.sequence("hour", "last")))
    own = F.col("each") == F.col("hour")
    whole_hour = F.lit(_HOUR * _MICROS)
    busy = F.when(own, F.col("micros") + F.col("carried") * whole_hour).otherwise(open_after * whole_hour)
    return hours.select(
        F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, int(each))").alias("hour_start"),
        F.when(own, F.col("started")).otherwise(F.lit(0)).cast("long").alias("calls_started"),
        F.when(own, F.col("carried") + F.col("rise")).otherwise(open_after).cast("long").alias("peak_calls"),
        (busy.cast("double") / _MICROS).alias("busy_seconds"),
    ).where("calls_started > 0 OR busy_seconds > 0").orderBy("hour_start")


def with_next_event(moments: DataFrame, key: str, at: str, event: str, name: str) -> DataFrame:
    """Add `name`: the time of the key's next event strictly after each row, or NULL.

    `moments` holds one row per key and second `at`; `event` tells whether an
    event falls on it. Rows look for it within their day, then among the first
    events of later days, so a key's rows are never ordered in one task.
    """
    days = moments.withColumn("_day", F.floor(F.col(at) / F.lit(86400)))
    event_at = F.when(F.col(event), F.col(at))
    after = Window.partitionBy(key, "_day").orderBy(F.desc(at)).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    first = days.groupBy(key, "_day").agg(F.min(event_at).alias("_first")).withColumn("_first", F.min("_first").over(later))
    same_day = days.withColumn("_same", F.min(event_at).over(after))
    return same_day.join(first, [key, "_day"]).withColumn(name, F.coalesce("_same", "_first")).drop("_day", "_same", "_first")


def callback_latency(records: DataFrame, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Per month: failed and dropped calls, those called back, and quantiles of the hours until then.

    The callback is the same customer's earliest call of type Callback that
    starts strictly later, of any status and however much later. Months are
    those of the lost calls. Quantiles interpolate between neighbouring values
    and are NULL where no call was called back.
    """
    calls = records.select("call_id", "customer_id", "call_date", "call_time", "call_status", "call_type")
    # Copies of a call fall on the same moment, so one shuffle serves both steps.
    calls = calls.withColumn("at", epoch_seconds(call_start())).repartition("customer_id", "at").distinct()
    moments = calls.groupBy("customer_id", "at").agg(
        F.min(F.substring("call_date", 1, 7)).alias("month"),
        count_where(F.col("call_status").isin("Failed", "Dropped")).alias("lost"),
        F.max(F.col("call_type") == "Callback").alias("callback"),
    )
    waits = with_next_event(moments, "customer_id", "at", "callback", "next").where("lost > 0")
    waits = waits.groupBy("month", (F.col("next") - F.col("at")).cast("double").alias("wait")).agg(F.sum("lost").alias("lost"))
    # Placing the waits in order reads them several times.
    waits = stored(waits, "callback_waits")
    totals = waits.groupBy("month").agg(F.sum("lost").alias("lost_calls"), F.coalesce(F.sum(F.when(F.col("wait").isNotNull(), F.col("lost"))), F.lit(0)).alias("called_back"))
    placed = running_sums(waits.where("wait IS NOT NULL"), ["month"], "wait", ["lost"])
    joined = totals.join(placed, "month", "left")

    def value_at(place):
        """The wait at a place (from 0) in the order of all waits of the month."""
        return F.max(F.when((F.col("cum_lost") > place) & (F.col("cum_lost") - F.col("lost") <= place), F.col("wait")))

    columns = []
    for q in quantiles:
        place = F.lit(q) * (F.col("called_back") - 1)
        below, above = value_at(F.floor(place)), value_at(F.ceil(place))
        share = F.max(place - F.floor(place))
        columns.append(((below + share * (above - below)) / _HOUR).alias(f"p{round(100 * q)}_hours"))
    return joined.groupBy("month", "lost_calls", "called_back").agg(*columns).orderBy("month")


def forecast_call_volume(calls: DataFrame, days: int = 30, recent: int = 28) -> DataFrame:
    """Expected calls per city and day for the next `days` days, and a backtest on the last `days` known ones.

    `calls` has city and call_date. A city's level is its mean over the `recent`
    days before the forecast begins, days without calls included. It is scaled
    by how busy the weekday was in all cities over twice that time; few calls
    pull that factor towards 1. The 80% interval follows the spread of daily
    counts around their means, which is at least that of independent calls.

    Returns city, call_date, actual (NULL for days to come), forecast, lower
    and upper. The backtest uses only calls from before its first day.
    """
    daily = calls.groupBy("city", "call_date").agg(F.count(F.lit(1)).alias("n"))
    last = daily.agg(F.max("call_date").alias("last")).first()["last"]
    if last is None:
        return daily.select("city", "call_date", F.col("n").alias("actual"), *[F.lit(0.0).alias(c) for c in ("forecast", "lower", "upper")])
    origins = F.array(F.date_sub(F.lit(last), days), F.lit(last))
    history = daily.withColumn("origin", F.explode(origins)).withColumn("age", F.datediff("origin", "call_date")).where((F.col("age") >= 0) & (F.col("age") < 2 * recent))

    near = F.when(F.col("age") < recent, F.col("n")).otherwise(F.lit(0)).cast("double")
    levels = history.groupBy("origin", "city").agg((F.sum(near) / recent).alias("level"), F.sum(near * near).alias("squares"))
    around = levels.groupBy("origin").agg(F.greatest(F.lit(1.0), F.try_divide(
        F.sum(F.col("squares") - recent * F.col("level") * F.col("level")), F.sum(F.col("level")) * (recent - 1))).alias("spread"))
    weekdays = history.groupBy("origin", F.dayofweek("call_date").alias("weekday")).agg(F.sum("n").alias("n"))
    usual = F.sum("n").over(Window.partitionBy("origin")) / 7
    weekdays = weekdays.select("origin", "weekday", ((F.col("n") + 100) / (usual + 100)).alias("factor"))

    grid = daily.select("city").distinct().withColumn("origin", F.explode(origins))
    grid = grid.withColumn("call_date", F.explode(F.sequence(F.date_add("origin", 1), F.date_add("origin", days)))).withColumn("weekday", F.dayofweek("call_date"))
    rows = grid.join(levels, ["origin", "city"], "left").join(around, "origin", "left").join(weekdays, ["origin", "weekday"], "left")
    expected = F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))
    # 1.2816 standard deviations to either side hold 80% of a normal distribution.
    reach = 1.2816 * F.sqrt(F.col("forecast") * F.coalesce("spread", F.lit(1.0)) * (1 + 1 / recent))
    rows = rows.withColumn("forecast", expected).join(daily, ["city", "call_date"], "left")
    return rows.select(
        "city",
        "call_date",
        F.when(F.col("call_date") <= F.lit(last), F.coalesce("n", F.lit(0))).cast("long").alias("actual"),
        "forecast",
        F.greatest(F.lit(0.0), F.col("forecast") - reach).alias("lower"),
        (F.col("forecast") + reach).alias("upper"),
    ).orderBy("city", "call_date")
