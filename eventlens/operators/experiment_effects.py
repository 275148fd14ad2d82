"""Experiment results read more sharply, or every day.

``adjusted_effect`` takes out of each device's activity what its earlier
activity already explains, so that smaller effects show with the same
devices.  ``daily_monitor`` tests buyers by variant with a p-value that stays
valid however often it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.dates import check_range
from eventlens.functions.stats import running_test_p_value


def activity_around_exposure(first: DataFrame, daily: DataFrame, days: int) -> DataFrame:
    """Per device of ``first(device_id, variant, exp_date)``: events in the ``days`` before
    exposure (``before``) and from the exposure day on (``after``).

    ``daily(device_id, event_date, events)`` has one row per device and day.
    """
    seen = daily.withColumnRenamed("device_id", "active_device")
    offset = F.datediff("event_date", "exp_date")
    joined = first.join(seen, (F.col("device_id") == F.col("active_device")) & offset.between(-days, days - 1), "left")
    total = lambda inside: F.coalesce(F.sum(F.when(inside, F.col("events"))), F.lit(0))
    return joined.groupBy("device_id", "variant").agg(total(offset < 0).alias("before"), total(offset >= 0).alias("after"))


def adjusted_effect(activity: DataFrame, control: str = "control") -> DataFrame:
    """Mean activity after exposure by variant, plain and adjusted for activity before it.

    ``activity(device_id, variant, before, after)``.  One pass gathers means
    and moments per variant and over all; the rest works on these few rows.
    The slope is that of ``after`` on ``before`` over all devices, 0 if
    ``before`` is the same for all.  ``effect`` and ``std_error`` compare with
    ``control``.
    """
    x, y = F.col("before").cast("double"), F.col("after").cast("double")
    moments = activity.rollup("variant").agg(
        F.grouping("variant").alias("whole"), F.count("*").alias("devices"), F.avg(x).alias("x"), F.avg(y).alias("y"),
        F.var_pop(x).alias("spread"), F.covar_pop(x, y).alias("together"),
        F.var_samp(x).alias("xx"), F.var_samp(y).alias("yy"), F.covar_samp(x, y).alias("xy"))
    every = Window.partitionBy()
    of_all = lambda name: F.max(F.when(F.col("whole") == 1, F.col(name))).over(every)
    slope = F.when(of_all("spread") > 0, of_all("together") / of_all("spread")).otherwise(0.0)
    adjusted = moments.withColumn("slope", slope).withColumn("mean_x", of_all("x")).where("whole = 0")
    adjusted = adjusted.withColumns({
        "adjusted_mean": F.col("y") - F.col("slope") * (F.col("x") - F.col("mean_x")),
        # Of one device there is no variance.
        "noise": F.when(F.col("devices") > 1, F.greatest(F.lit(0.0), F.expr("yy - 2 * slope * xy + slope * slope * xx")) / F.col("devices"))})
    is_control = F.col("variant") == control
    of_control = lambda name: F.max(F.when(is_control, F.col(name))).over(every)
    rest = F.when(~is_control, F.col("adjusted_mean") - of_control("adjusted_mean"))
    error = F.when(~is_control, F.sqrt(F.col("noise") + of_control("noise")))
    return adjusted.select("variant", "devices", F.col("y").alias("mean"), "adjusted_mean", rest.alias("effect"), error.alias("std_error"))


def daily_monitor(first: DataFrame, bought: DataFrame, start, end, control: str = "control") -> DataFrame:
    """Devices and buyers of every variant beside control's, for each day from ``start`` to ``end``.

    ``first(experiment_id, device_id, variant, exp_date)`` has one row per
    experiment and device; ``bought(device_id, event_date)`` one per device and
    day with a purchase.  A device is a buyer from its first purchase on or
    after exposure.  ``p_value`` is the least up to the day, so it never rises.
    """
    lo, hi = check_range(start, end)
    later = bought.select(F.col("device_id").alias("buyer"), "event_date")
    joined = first.join(later, (F.col("device_id") == F.col("buyer")) & F.col("event_date").between(F.col("exp_date"), F.lit(hi)), "left")
    devices = joined.groupBy("experiment_id", "variant", "device_id", "exp_date").agg(F.min("event_date").alias("first_purchase"))
    change = lambda day, n, m: F.struct(day.alias("day"), F.lit(n).alias("devices"), F.lit(m).alias("buyers"))
    steps = devices.where(F.col("exp_date") <= F.lit(hi)).select("experiment_id", "variant", F.inline(F.array(
        change(F.greatest("exp_date", F.lit(lo)), 1, 0), change(F.greatest("first_purchase", F.lit(lo)), 0, F.col("first_purchase").isNotNull().cast("int")))))
    days = steps.groupBy("experiment_id", "variant", "day").agg(F.sum("devices").alias("devices"), F.sum("buyers").alias("buyers"))
    calendar = days.select("experiment_id", "variant").distinct().withColumn("day", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
    by_day = Window.partitionBy("experiment_id", "variant").orderBy("day")
    upto = lambda name: F.coalesce(F.sum(name).over(by_day), F.lit(0))
    totals = calendar.join(days, ["experiment_id", "variant", "day"], "left").select(
        "experiment_id", "variant", "day", upto("devices").alias("devices"), upto("buyers").alias("buyers"))
    own = totals.where(F.col("variant") == control).select(
        "experiment_id", "day", F.col("devices").alias("control_devices"), F.col("buyers").alias("control_buyers"))
    pairs = totals.where(F.col("variant") != control).join(own, ["experiment_id", "day"])
    tested = pairs.withColumn("p", running_test_p_value(F.col("buyers"), F.col("control_buyers")))
    return tested.select("experiment_id", "variant", "day", "devices", "control_devices", "buyers", "control_buyers",
                         F.min("p").over(by_day).alias("p_value"))
