"""Growth of the active base, and what devices are worth after they arrive.

Every report first reduces events to one row per device and day (or week), so
a very active device sends few rows, and then joins by device.  The last step
works on a bounded table of one row per group and day offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.activity import first_copies


def monday_of(date: Column) -> Column:
    """The Monday on or before a date."""
    return F.next_day(F.date_sub(date, 7), "Mon")


def weekly_growth(valid: DataFrame) -> DataFrame:
    """New, retained, resurrected and churned devices per week, Monday to Sunday.

    Weeks run from the first to the last with events; those between without
    events are included.
    """
    weeks = valid.select("device_id", monday_of(F.col("event_date")).alias("week")).distinct()
    by_device = Window.partitionBy("device_id").orderBy("week")
    last, following = F.lag("week").over(by_device), F.lead("week").over(by_device)
    moves = weeks.select("week", F.datediff("week", last).alias("since"), F.datediff(following, "week").alias("until"))
    here = F.struct(
        F.col("week").alias("week_start"), F.col("since").isNull().cast("int").alias("new_devices"),
        F.coalesce(F.col("since") == 7, F.lit(False)).cast("int").alias("retained_devices"),
        F.coalesce(F.col("since") > 7, F.lit(False)).cast("int").alias("resurrected_devices"),
        F.lit(0).alias("churned_devices"), F.lit(1).alias("active"))
    left = F.struct(
        F.date_add("week", 7).alias("week_start"), F.lit(0).alias("new_devices"), F.lit(0).alias("retained_devices"),
        F.lit(0).alias("resurrected_devices"), F.coalesce(F.col("until") > 7, F.lit(True)).cast("int").alias("churned_devices"),
        F.lit(0).alias("active"))
    kinds = ["new_devices", "retained_devices", "resurrected_devices", "churned_devices"]
    counts = moves.select(F.inline(F.array(here, left))).groupBy("week_start").agg(
        *[F.sum(k).alias(k) for k in kinds], F.max("active").alias("active"))
    latest = F.max(F.when(F.col("active") == 1, F.col("week_start"))).over(Window.partitionBy())
    counts = counts.withColumn("latest", latest).where("week_start <= latest")
    following = F.coalesce(F.date_sub(F.lead("week_start").over(Window.orderBy("week_start")), 7), F.col("week_start"))
    filled = counts.withColumn("until", following).withColumn(
        "week", F.explode(F.sequence("week_start", "until", F.expr("interval 7 days"))))
    return filled.select(F.col("week").alias("week_start"), *[
        F.when(F.col("week") == F.col("week_start"), F.col(k)).otherwise(0).cast("long").alias(k) for k in kinds])


def purchase_days(valid: DataFrame, event: str = "purchase") -> DataFrame:
    """Per device and day: count and sum of positive and of negative purchase values.

    Each event counts once, by its first received copy; NULL, zero and
    non-finite values are left out.
    """
    value = F.col("value")
    bought = first_copies(valid.where(F.col("event_name") == event), "device_id", "event_date", "value")
    bought = bought.where((value != 0) & ~F.isnan(value) & (F.abs(value) < float("inf")))
    return bought.groupBy("device_id", "event_date").agg(
        F.count(F.when(value > 0, 1)).alias("purchases"),
        F.coalesce(F.sum(F.when(value > 0, value)), F.lit(0.0)).alias("revenue"),
        F.count(F.when(value < 0, 1)).alias("refunds"),
        F.coalesce(F.sum(F.when(value < 0, value)), F.lit(0.0)).alias("refunded"))


def revenue_by_variant(first: DataFrame, bought: DataFrame) -> DataFrame:
    """Purchases and refunds of exposed devices per experiment and variant.

    ``first(experiment_id, device_id, variant, exp_date)`` holds one row per
    experiment and device, ``bought`` the rows of ``purchase_days``; those
    before the exposure day do not count.
    """
    amounts = ["purchases", "revenue", "refunds", "refunded"]
    later = bought.withColumnRenamed("device_id", "buyer")
    joined = first.join(later, (F.col("device_id") == F.col("buyer")) & (F.col("event_date") >= F.col("exp_date")), "left")
    devices = joined.groupBy("device_id", "experiment_id", "variant").agg(*[F.sum(a).alias(a) for a in amounts])
    sums = devices.groupBy("experiment_id", "variant").agg(
        F.count("*").alias("devices"), *[F.coalesce(F.sum(a), F.lit(0)).alias(a) for a in amounts])
    return sums.select("experiment_id", "variant", "devices", "purchases", "revenue",
                       F.try_divide("revenue", "purchases").alias("mean_purchase"), "refunds", "refunded")


def _by_day_offset(members: DataFrame, days: DataFrame, group: str, joined_on: str, last_offset: int,
                   amount: str) -> DataFrame:
    """Per ``group`` of ``members``: its devices, and ``cells`` with one entry per day offset.

    ``members`` has one row per device with the day it joined; ``days`` one
    row per device and day.  An entry holds the devices seen that many days
    after joining, those of them seen for the first time, and the sum of
    ``amount``.
    """
    seen = days.withColumnRenamed("device_id", "seen_device")
    offset = F.datediff("event_date", joined_on)
    joined = members.join(seen, (F.col("device_id") == F.col("seen_device")) & offset.between(0, last_offset), "left")
    place = F.row_number().over(Window.partitionBy("device_id").orderBy(offset))
    cells = joined.select(group, offset.alias("offset"), amount, (place == 1).cast("int").alias("first")).groupBy(
        group, "offset").agg(F.count("*").alias("active"), F.sum("first").alias("first"), F.sum(amount).alias("amount"))
    known = F.when(F.col("offset").isNotNull(), F.struct("offset", "active", "first", "amount"))
    return cells.groupBy(group).agg(F.sum("first").alias("devices"), F.array_sort(F.collect_list(known)).alias("cells"))


def retention_after_exposure(first: DataFrame, active_days: DataFrame, last_offset: int = 28) -> DataFrame:
    """Share of each variant's devices active 0 to ``last_offset`` days after exposure.

    ``first(device_id, variant, exp_date)`` has one row per device,
    ``active_days(device_id, event_date)`` one per device and day.
    """
    found = _by_day_offset(first, active_days.withColumn("times", F.lit(1)), "variant", "exp_date", last_offset, "times")
    rows = found.withColumn("day_offset", F.explode(F.sequence(F.lit(0), F.lit(last_offset))))
    own = F.filter("cells", lambda c: c["offset"] == F.col("day_offset"))
    rows = rows.withColumn("retained", F.coalesce(F.get(own, F.lit(0))["active"], F.lit(0)))
    return rows.select("variant", "day_offset", "devices", "retained",
                       (F.col("retained") / F.col("devices")).alias("share"))


def revenue_after_install(installed: DataFrame, bought: DataFrame, last_offset: int = 90) -> DataFrame:
    """Cumulative buyers and revenue per install month, 0 to ``last_offset`` days after install.

    ``installed(device_id, install_date)`` has one row per device, ``bought``
    the rows of ``purchase_days``.
    """
    members = installed.select("device_id", "install_date", F.trunc("install_date", "month").alias("install_month"))
    found = _by_day_offset(members, bought.where("purchases > 0"), "install_month", "install_date", last_offset, "revenue")
    rows = found.withColumn("day_offset", F.explode(F.sequence(F.lit(0), F.lit(last_offset))))
    upto = F.filter("cells", lambda c: c["offset"] <= F.col("day_offset"))
    rows = rows.withColumns({
        "buyers": F.aggregate(upto, F.lit(0).cast("long"), lambda total, c: total + c["first"]),
        "revenue": F.aggregate(upto, F.lit(0.0), lambda total, c: total + c["amount"])})
    return rows.select("install_month", "day_offset", "devices", "buyers", "revenue",
                       (F.col("revenue") / F.col("devices")).alias("revenue_per_device"))
