"""What goes with purchases and returns, and breaks in event volume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.dates import MICROS_PER_DAY, check_range
from eventlens.operators.activity import first_copies


def event_volume(valid: DataFrame, start, end, threshold: float = 5.0) -> DataFrame:
    """Events per day and name beside the median of the same weekday in the four weeks before.

    Every name seen in the range or the four weeks before it has a row for
    each day, also when it has no events.  ``alert`` marks deviations beyond
    ``threshold`` square roots of the expected number.
    """
    lo, hi = check_range(start, end)
    in_reach = F.col("event_date").between(F.lit(lo - dt.timedelta(days=28)), F.lit(hi))
    daily = valid.where(in_reach).groupBy("event_name", "event_date").agg(F.count_distinct("event_id").alias("n"))
    # One entry per calendar day, so a name's map stays small.
    by_name = daily.groupBy("event_name").agg(F.map_from_entries(F.collect_list(F.struct("event_date", "n"))).alias("on"))
    days = by_name.select("event_name", "on", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("event_date"))

    def events_before(days_ago: int) -> Column:
        return F.coalesce(F.try_element_at("on", F.date_sub("event_date", days_ago)), F.lit(0))
    weeks = [events_before(7 * k) for k in range(1, 5)]
    middle = (sum(weeks[1:], weeks[0]) - F.greatest(*weeks) - F.least(*weeks)) / F.lit(2.0)
    expected = days.select("event_date", "event_name", events_before(0).alias("events"), middle.alias("expected"))
    deviation = (F.col("events") - F.col("expected")) / F.sqrt(F.greatest("expected", F.lit(1.0)))
    return expected.withColumn("deviation", deviation).withColumn("alert", F.abs("deviation") > threshold)


def retention_drivers(valid: DataFrame, start, end, most_times: int = 5) -> DataFrame:
    """How many new devices come back in week four, by what they did in their first week.

    A device is new on its first day in the whole log, if that is in range.
    For each event and number of times, devices that had it so often stand
    beside all other new devices.  ``correlation`` is Pearson's, between
    having it so often and coming back.
    """
    lo, hi = check_range(start, end)
    of_device = Window.partitionBy("device_id")
    daily = valid.groupBy("device_id", "event_date", "event_name").agg(F.count_distinct("event_id").alias("n"))
    day = F.date_diff("event_date", "first_date")
    new = (daily.withColumn("first_date", F.min("event_date").over(of_device))
           .where(F.col("first_date").between(F.lit(lo), F.lit(hi)))
           .withColumn("returned", F.max(day.between(21, 27)).over(of_device)).where(day < 7)
           .groupBy("device_id", "event_name").agg(F.sum("n").alias("times"), F.first("returned").cast("long").alias("returned"))
           # Marks one row per device, to count devices in the same pass.
           .withColumn("one", (F.col("event_name") == F.min("event_name").over(of_device)).cast("long")))
    reached = [F.struct(F.lit(k).alias("min_times"), F.count_if(F.col("times") >= k).alias("devices"),
                        F.coalesce(F.sum(F.when(F.col("times") >= k, F.col("returned"))), F.lit(0)).alias("returned"))
               for k in range(1, most_times + 1)]
    by_name = new.groupBy("event_name").agg(F.array(*reached).alias("reached"), F.sum("one").alias("size"),
                                            F.sum(F.col("one") * F.col("returned")).alias("back"))
    # One row per event name is left, so a single task can add them up.
    everywhere = Window.partitionBy(F.lit(0))
    cohort = by_name.withColumns({c: F.sum(c).over(everywhere) for c in ("size", "back")})
    rows = cohort.select("event_name", "size", "back", F.inline("reached"))
    n, back, devices, returned = (F.col(c).cast("double") for c in ("size", "back", "devices", "returned"))
    spread = F.sqrt(devices * (n - devices)) * F.sqrt(back * (n - back))
    return rows.select("event_name", "min_times", "devices", "returned", (F.col("size") - F.col("devices")).alias("other_devices"),
                       (F.col("back") - F.col("returned")).alias("other_returned"),
                       F.try_divide(n * returned - devices * back, spread).alias("correlation"))


def purchase_attribution(valid: DataFrame, start, end, touches=("app_open", "push_open"), days: int = 7) -> DataFrame:
    """Purchases and revenue per day and source, by the last and by the first touch in the ``days`` before.

    Purchases are put in blocks of ``days`` per device, and touches in their
    own and the next block, where all touches that count for a purchase are.
    The last touch is the latest one up to the purchase, the first touch the
    earliest one from ``days`` before it on; each takes one running maximum
    or minimum, so a device with very many events is read once, not once per
    purchase.
    """
    lo, hi = check_range(start, end)
    span = days * MICROS_PER_DAY
    bought = (F.col("event_name") == "purchase") & F.col("event_date").between(F.lit(lo), F.lit(hi))
    events = first_copies(valid.where(bought | F.col("event_name").isin(*touches)),
                          "event_name", "device_id", "event_date", "timestamp", "value", "params")
    field = F.try_variant_get(F.try_parse_json("params"), "$.source", "variant")
    source = F.when(F.col("event_name").isin(*touches) & (F.schema_of_variant(field) == "STRING"),
                    F.try_variant_get(field, "$", "string"))
    paid = (F.col("event_name") == "purchase") & (F.col("value") > 0) & (F.col("value") < float("inf"))
    at = F.unix_micros("timestamp")
    block = F.floor(at / F.lit(span))
    # What a row is for: a touch, a purchase's own time, or the start of the days before it.
    places = F.when(paid, F.array(F.struct(F.lit("last").alias("credit"), at.alias("at"), block.alias("block")),
                                  F.struct(F.lit("first").alias("credit"), (at - span).alias("at"), block.alias("block")))
                    ).when(F.col("source") != "", F.array(*[
                        F.struct(F.lit("touch").alias("credit"), at.alias("at"), (block + k).alias("block")) for k in (0, 1)]))
    rows = events.withColumn("source", source).select("device_id", "event_id", "event_date", "value", "source", F.inline(places))
    touch = F.when(F.col("credit") == "touch", F.struct("at", "event_id", "source"))
    blocks = Window.partitionBy("device_id", "block")
    until = blocks.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = blocks.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.select("credit", "event_date", "value", "at", F.max(touch).over(until).alias("latest"),
                        F.min(touch).over(since).alias("earliest")).where("credit <> 'touch'")
    credited = found.select("credit", "event_date", "value", F.when(
        F.col("credit") == "last", F.when(F.col("latest.at") >= F.col("at") - span, F.col("latest.source"))).otherwise(
        F.when(F.col("earliest.at") <= F.col("at") + span, F.col("earliest.source"))).alias("source"))
    sums = []
    for credit in ("last", "first"):
        mine = F.col("credit") == credit
        sums += [F.count_if(mine).alias(f"{credit}_purchases"),
                 F.sum(F.when(mine, F.col("value")).otherwise(0.0)).alias(f"{credit}_revenue")]
    return credited.groupBy("event_date", "source").agg(*sums)
