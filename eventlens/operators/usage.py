"""How often devices are active, and what they do next.

Both take valid events with repeated deliveries (see ``valid_rows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.activity import first_copies

PERIODS = {"daily": 1, "weekly": 7, "monthly": 28}


def rolling_active_devices(valid: DataFrame) -> DataFrame:
    """Exact distinct devices in the 1, 7 and 28 days that end on each calendar day.

    An active day counts a device from that day until the period ends or its
    next active day takes over.  So each active day adds one at its start and
    takes one away at its end, and running totals per day give the counts; no
    device is copied to every day of a period.
    """
    days = valid.select("device_id", "event_date").distinct()
    following = F.lead("event_date").over(Window.partitionBy("device_id").orderBy("event_date"))
    days = days.withColumn("following", following)

    def change(day, amounts):
        return F.struct(day.alias("day"), *[F.lit(amounts.get(p, 0)).alias(p) for p in PERIODS])
    starts = change(F.col("event_date"), dict.fromkeys(PERIODS, 1))
    ends = [change(F.least("following", F.date_add("event_date", n)), {p: -1}) for p, n in PERIODS.items()]
    started = F.struct(F.lit(True).alias("active"), starts.alias("change"))
    changes = days.select(F.inline(F.array(started, *[
        F.struct(F.lit(False).alias("active"), e.alias("change")) for e in ends]))).select("active", "change.*")
    by_day = changes.groupBy("day").agg(F.max("active").alias("active"), *[F.sum(p).alias(p) for p in PERIODS])

    in_order = Window.orderBy("day")
    last = F.max(F.when(F.col("active"), F.col("day"))).over(Window.partitionBy())
    upto = F.least(F.date_sub(F.lead("day").over(in_order), 1), last)
    totals = by_day.select("day", last.alias("last"), upto.alias("upto"),
                           *[F.sum(p).over(in_order).alias(p) for p in PERIODS]).where("day <= last")
    return totals.select(F.explode(F.sequence("day", "upto")).alias("day"), *PERIODS,
                         F.try_divide(F.col("daily").cast("double"), F.col("monthly").cast("double")).alias("stickiness"))


def session_paths(valid: DataFrame) -> DataFrame:
    """How often one event directly follows another within a session.

    A session is one ``(device_id, session_id, event_date)``; events without a
    session id do not count.  Ties in time go by ``event_id``.  The first
    event follows NULL and the last is followed by NULL.
    """
    unit = ["device_id", "session_id", "event_date"]
    events = first_copies(valid, *unit, "timestamp", "event_name").where(F.col("session_id").isNotNull())
    in_order = Window.partitionBy(*unit).orderBy("timestamp", "event_id")
    name = F.col("event_name")
    neighbours = events.select(*unit, name, F.lag(name).over(in_order).alias("before"),
                               F.lead(name).over(in_order).alias("after"))
    step = F.struct(F.col("before").alias("from_event"), name.alias("to_event"))
    leave = F.struct(name.alias("from_event"), F.lit(None).cast("string").alias("to_event"))
    steps = neighbours.select(*unit, F.inline(F.when(F.col("after").isNull(), F.array(step, leave)).otherwise(F.array(step))))
    pair = ["from_event", "to_event"]
    found = (steps.groupBy(*unit, *pair).agg(F.count("*").alias("times"))
             .groupBy(*pair).agg(F.sum("times").alias("transitions"), F.count("*").alias("sessions")))
    whole = F.sum("transitions").over(Window.partitionBy("from_event"))
    return found.select(*pair, "transitions", "sessions", (F.col("transitions") / whole).alias("share"))
