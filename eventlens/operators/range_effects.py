"""What devices do during their trials, promotions and other ranges.

A device's ranges of one label are merged first, so that overlaps count once.
Inside a period they are a bounded list, which goes beside the device's days
of activity; no range is expanded into its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.dates import check_range


def merged_ranges(ranges: DataFrame, start, end) -> DataFrame:
    """Days from ``start`` to ``end`` that ``ranges(device_id, label, start_day, end_day)`` cover.

    One row per device and label: ``days_in``, and ``spans``, an array of
    separate ``(first, last)`` days.
    """
    lo, hi = check_range(start, end)
    unit = ["device_id", "label"]
    clipped = ranges.select(*unit, F.greatest("start_day", F.lit(lo)).alias("first"), F.least("end_day", F.lit(hi)).alias("last"))
    starts = clipped.where("first <= last").groupBy(*unit, "first").agg(F.max("last").alias("last"))
    in_order = Window.partitionBy(*unit).orderBy("first")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > F.date_add(reached, 1), F.lit(True)).cast("int")
    spans = (starts.withColumn("apart", apart).withColumn("span", F.sum("apart").over(in_order))
             .groupBy(*unit, "span").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    return spans.groupBy(*unit).agg(F.sum(F.datediff("last", "first") + 1).alias("days_in"), F.collect_list(F.struct("first", "last")).alias("spans"))


def events_in_ranges(ranges: DataFrame, days: DataFrame, start, end) -> DataFrame:
    """Activity and revenue of devices on days inside their ranges of a label, and on their other days.

    ``ranges(device_id, label, start_day, end_day)`` may overlap; labels differ
    by more than case, and NULL is one of its own.  ``days(device_id,
    event_date, revenue)`` has one row per device and active day.
    """
    lo, hi = check_range(start, end)
    covered = merged_ranges(ranges.withColumn("label", F.lower("label")), lo, hi)
    active = days.where(F.col("event_date").between(F.lit(lo), F.lit(hi)))
    joined = covered.join(active, "device_id", "left")
    inside = F.exists("spans", lambda s: F.col("event_date").between(s["first"], s["last"]))
    side = {"in": inside, "out": ~inside}
    sums = [F.count(F.when(c, 1)).alias(f"active_{s}") for s, c in side.items()]
    sums += [F.coalesce(F.sum(F.when(c, F.col("revenue"))), F.lit(0.0)).alias(f"revenue_{s}") for s, c in side.items()]
    devices = joined.groupBy("device_id", "label", "days_in").agg(*sums)
    total = lambda name: F.sum(name).alias(name)
    found = devices.groupBy("label").agg(F.count("*").alias("devices"), *[total(c) for c in ("days_in", "active_in", "active_out", "revenue_in", "revenue_out")])
    return found.select("label", "devices", "days_in", (F.col("devices") * ((hi - lo).days + 1) - F.col("days_in")).alias("days_out"),
                        "active_in", "active_out", "revenue_in", "revenue_out")
