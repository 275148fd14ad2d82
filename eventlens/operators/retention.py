"""Cohort retention.

One event (with an optional condition) defines both entry and return.  A
device enters the cohort of date ``d`` when its first qualifying day in
``[start - lookback, end]`` is ``d`` and ``d >= start``; the look-back is
anchored on ``start``.  Returns are exact days, seen only up to ``end``, so
later cohorts have shorter rows; offset 0 is kept and equals the cohort size.

Plan shape.  The look-back range is scanned once and reduced to distinct
``(device_id, event_date)`` with a partially aggregated group-by, so a
device repeating the event thousands of times a day sends one row per day
and task.  A window over each device's (few, bounded) active days then gives
its first day; no join to a separate first-seen table is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.dates import as_date, check_range, in_days, utc_date
from eventlens.functions.steps import Step, as_steps


def lookback_start(start, lookback_days: int) -> dt.date:
    return as_date(start) - dt.timedelta(days=lookback_days)


def qualifying_days(events: DataFrame, step: Step | str, start, end,
                    lookback_days: int = 180) -> DataFrame:
    """Distinct ``(device_id, event_date)`` of qualifying rows from the
    look-back start to ``end``."""
    step = as_steps([step])[0]
    lo, hi = check_range(start, end)
    return (events
            .where((F.col("event_name") == step.name) & step.matches() & F.col("device_id").isNotNull()
                   & in_days(events, "timestamp", lookback_start(lo, lookback_days), hi))
            .select("device_id", utc_date("timestamp").alias("event_date"))
            .distinct())


def activity_days(days: DataFrame, start, end) -> DataFrame:
    """Distinct active days of each device inside ``[start, end]``."""
    lo, hi = check_range(start, end)
    return days.where(F.col("event_date").between(F.lit(lo), F.lit(hi)))


def first_seen(days: DataFrame) -> DataFrame:
    """Each device's earliest qualifying day within the look-back range."""
    return days.groupBy("device_id").agg(F.min("event_date").alias("first_date"))


def new_cohort(first: DataFrame, start) -> DataFrame:
    """Devices first seen on or after ``start``; that day is the cohort date."""
    return (first.where(F.col("first_date") >= F.lit(as_date(start)))
            .select("device_id", F.col("first_date").alias("action_date")))


def retention_rows(days: DataFrame, start, end, action_name: str) -> DataFrame:
    """One row per cohort device and distinct active day up to ``end``, with
    ``retain_date``, the day offset from the cohort date."""
    lo, hi = check_range(start, end)
    w = Window.partitionBy("device_id")
    return (days.where(F.col("event_date") <= F.lit(hi))
            .withColumn("action_date", F.min("event_date").over(w))
            .where(F.col("action_date") >= F.lit(lo))
            .select("device_id", F.lit(action_name).alias("action_name"), "action_date",
                    "event_date",
                    F.datediff("event_date", "action_date").alias("retain_date")))


def retained_days(rows: DataFrame) -> DataFrame:
    """Per returning device, its return offsets (above 0) in ascending order.

    Each list holds at most one entry per day of the range, so it is bounded
    by the range length however active the device is.
    """
    return (rows.where(F.col("retain_date") > 0)
            .groupBy("device_id", "action_date", "action_name")
            .agg(F.array_sort(F.collect_set("retain_date")).alias("retain_days"))
            .select("device_id", "action_date", "action_name", "retain_days"))


def _week(days: F.Column) -> F.Column:
    return F.floor(days / F.lit(7)).cast("int")


def retention_weekly_counts(rows: DataFrame, start) -> DataFrame:
    """Distinct devices by cohort week and week offset, long form.

    Cohort week is ``(action_date - start) div 7``; the offset is
    ``(event_date - action_date) div 7`` from the device's own first day.
    Neither is a calendar week.  Labels are ``week<n>``.
    """
    lo = as_date(start)
    return (rows
            .withColumn("_iw", _week(F.datediff("action_date", F.lit(lo))))
            .withColumn("_rw", _week(F.col("retain_date")))
            .groupBy("_iw", "_rw", "action_name")
            .agg(F.count_distinct("device_id").alias("retained_count"))
            .select(F.concat(F.lit("week"), F.col("_iw").cast("string")).alias("initial_week"),
                    F.concat(F.lit("week"), F.col("_rw").cast("string")).alias("retain_week"),
                    "action_name", "retained_count"))


def retention_by_period(rows: DataFrame, start, days: int) -> DataFrame:
    """Distinct devices by first day of the cohort's period and period offset.

    Periods are ``days`` long: cohorts count from ``start``, offsets from the
    device's own first day.
    """
    lo = F.lit(as_date(start))
    period = F.floor(F.datediff("action_date", lo) / F.lit(days)).cast("int")
    return (rows.select("device_id", F.date_add(lo, period * days).alias("cohort"),
                        F.floor(F.col("retain_date") / F.lit(days)).cast("int").alias("offset"))
            .groupBy("cohort", "offset").agg(F.count_distinct("device_id").alias("retained_count")))


def retention_weekly(counts: DataFrame, weeks: int, fill: int | None = None) -> DataFrame:
    """The weekly counts as a matrix: one row per cohort week, columns
    ``week0..week{weeks-1}`` in numeric order, NULL where empty unless
    ``fill`` is given.

    The pivot values are given, so Spark runs no extra job to discover them.
    """
    labels = [f"week{i}" for i in range(weeks)]
    matrix = (counts.groupBy("initial_week")
              .pivot("retain_week", labels)
              .agg(F.max("retained_count"))
              .select("initial_week", *[F.col(c).cast("bigint").alias(c) for c in labels]))
    return matrix if fill is None else matrix.na.fill(fill, subset=labels)


def retention_daily(rows: DataFrame, max_offset: int, fill: int | None = None) -> DataFrame:
    """Distinct devices by cohort date and day offset as a matrix with
    columns ``0..max_offset``; NULL where empty unless ``fill`` is given."""
    offsets = [str(o) for o in range(max_offset + 1)]
    matrix = (rows.groupBy("action_date").pivot("retain_date", list(range(max_offset + 1)))
              .agg(F.count(F.lit(1)))
              .select("action_date", *[F.col(o).cast("bigint").alias(o) for o in offsets]))
    return matrix if fill is None else matrix.na.fill(fill, subset=offsets)


def retention_curve(spark: SparkSession, rows: DataFrame, start, end) -> DataFrame:
    """Share of cohort devices active on each day offset, pooled over the
    cohorts old enough to show it.

    ``eligible`` for offset ``o`` counts cohort devices with
    ``action_date + o <= end``.  One pass: rows are counted per cohort date
    and offset (a bounded table), each cohort's offset-0 count (its size) is
    spread over the offsets that cohort can show, and both sums are taken
    in a single group-by over offsets.
    """
    lo, hi = check_range(start, end)
    horizon = (hi - lo).days
    cells = rows.groupBy("action_date", "retain_date").agg(F.count(F.lit(1)).alias("_n"))
    shown = F.transform(
        F.sequence(F.lit(0), F.datediff(F.lit(hi), "action_date")),
        lambda o: F.struct(o.alias("offset"), F.col("_n").alias("e"), F.lit(0).alias("r")))
    own = F.array(F.struct(F.col("retain_date").alias("offset"), F.lit(0).alias("e"),
                           F.col("_n").cast("int").alias("r")))
    parts = F.when(F.col("retain_date") == 0, F.concat(shown, own)).otherwise(own)
    sums = (cells.select(F.inline(parts))
            .groupBy("offset").agg(F.sum("e").alias("eligible"), F.sum("r").alias("retained")))
    offsets = spark.range(0, horizon + 1).select(F.col("id").cast("int").alias("offset"))
    return (offsets.join(sums, "offset", "left")
            .select("offset",
                    F.coalesce("eligible", F.lit(0)).cast("bigint").alias("eligible"),
                    F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"))
            .withColumn("share", F.when(F.col("eligible") > 0,
                                        F.col("retained") / F.col("eligible"))))


def install_retention(registry: DataFrame, active_days: DataFrame, start, end,
                      offsets: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Of devices whose first install falls on a date in ``[start, end]``, how
    many were active ``offsets`` days later.

    ``registry`` holds ``device_id, install_date`` (one row per device);
    ``active_days`` distinct ``device_id, event_date``.  Each cohort device
    is expanded into its few target days and equi-joined to activity.
    """
    lo, hi = check_range(start, end)
    cohort = registry.where(F.col("install_date").between(F.lit(lo), F.lit(hi)))
    targets = cohort.select(
        "device_id", "install_date",
        F.inline(F.array(*[F.struct(F.lit(k).alias("_k"),
                                    F.date_add("install_date", k).alias("_day"))
                           for k in offsets])))
    hits = active_days.select(F.col("device_id").alias("_d"), F.col("event_date").alias("_day"),
                              F.lit(True).alias("_hit"))
    joined = targets.join(hits, (targets["device_id"] == hits["_d"])
                          & (targets["_day"] == hits["_day"]), "left")
    return (joined.groupBy("install_date")
            .agg(F.count_distinct("device_id").alias("devices"),
                 *[F.count(F.when((F.col("_k") == k) & F.col("_hit"), F.lit(1)))
                   .cast("bigint").alias(f"d{k}") for k in offsets]))


def return_survival(rows: DataFrame, end) -> DataFrame:
    """How long new devices stay away after their first day, by cohort month.

    Devices that could be followed for a short time only count as long as they
    were (the product-limit estimate).  ``rows`` are those of
    ``retention_rows``; they shrink to one row per month and last day followed
    before the estimate.
    """
    first_return = F.min(F.when(F.col("retain_date") > 0, F.col("retain_date")))
    devices = rows.groupBy("device_id", "action_date").agg(first_return.alias("back"))
    last = F.coalesce("back", F.datediff(F.lit(as_date(end)), "action_date"))
    exits = (devices.select(F.trunc("action_date", "month").alias("cohort_month"), last.alias("last"), F.col("back").isNotNull().cast("int").alias("back"))
             .where("last > 0").groupBy("cohort_month", "last").agg(F.count("*").alias("left"), F.sum("back").alias("back")))
    by_day = Window.partitionBy("cohort_month").orderBy("last")
    at_risk = F.sum("left").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    exits = exits.withColumn("at_risk", at_risk).withColumn("since", F.coalesce(F.lag("last").over(by_day), F.lit(0)) + 1)
    days = exits.withColumn("day_offset", F.explode(F.sequence("since", "last")))
    days = days.withColumn("returned", F.when(F.col("day_offset") == F.col("last"), F.col("back")).otherwise(0))
    upto = Window.partitionBy("cohort_month").orderBy("day_offset")
    staying = F.col("at_risk") - F.col("returned")
    days = days.withColumn("not_returned", F.product(staying / F.col("at_risk")).over(upto))
    spread = F.sum(F.try_divide(F.col("returned"), F.col("at_risk") * staying)).over(upto)
    return days.select("cohort_month", "day_offset", "at_risk", "returned", "not_returned",
                       F.when(F.col("not_returned") > 0, F.col("not_returned") * F.sqrt(spread)).alias("std_error"))
