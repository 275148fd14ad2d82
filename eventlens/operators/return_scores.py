"""How likely a device is to come back, learnt from how devices came back before."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.dates import as_date

HABITS = ["active_days", "last_week_days", "days_since", "span", "breadth"]


def device_habits(days: DataFrame, as_of: dt.date, period: int = 28) -> DataFrame:
    """What each device did in the ``period`` days up to ``as_of``, and if it came back.

    ``days(device_id, event_date, names)`` has one row per device and active
    day.  ``label`` is 1.0 if the device was active in the next ``period``
    days.  Devices without an active day up to ``as_of`` are left out.
    """
    day, first = F.col("event_date"), as_of - dt.timedelta(days=period - 1)
    before = day <= F.lit(as_of)
    latest, earliest = F.max(F.when(before, day)), F.min(F.when(before, day))
    return (days.where(day.between(F.lit(first), F.lit(as_of + dt.timedelta(days=period)))).groupBy("device_id").agg(
        F.count(F.when(before, 1)).alias("active_days"),
        F.count(F.when(before & (day > F.lit(as_of - dt.timedelta(days=7))), 1)).alias("last_week_days"),
        F.datediff(F.lit(as_of), latest).alias("days_since"), F.datediff(latest, earliest).alias("span"),
        F.coalesce(F.avg(F.when(before, F.col("names"))), F.lit(0.0)).alias("breadth"),
        F.max((~before).cast("double")).alias("label")).where("active_days > 0"))


def device_return_scores(valid: DataFrame, as_of: str | dt.date, period: int = 28, past_periods: int = 3) -> DataFrame:
    """``(device_id, score)`` for devices active in the ``period`` days up to ``as_of``.

    The score is the estimated probability of an active day in the next
    ``period`` days.  A logistic regression learns it from the last
    ``past_periods`` periods whose outcome is known by ``as_of``; later events
    are not read.  Without such a past every score is one half.
    """
    as_of = as_date(as_of)
    days = valid.where(F.col("event_date") <= F.lit(as_of)).groupBy("device_id", "event_date").agg(
        F.count_distinct("event_name").alias("names"))
    past = reduce(DataFrame.unionByName, [
        device_habits(days, as_of - dt.timedelta(days=period * n), period) for n in range(1, past_periods + 1)])
    now = device_habits(days, as_of, period)
    if past.isEmpty():
        return now.select("device_id", F.lit(0.5).alias("score"))
    vectors = VectorAssembler(inputCols=HABITS, outputCol="habits")
    model = LogisticRegression(featuresCol="habits", regParam=0.001).fit(vectors.transform(past))
    scored = model.transform(vectors.transform(now))
    return scored.select("device_id", vector_to_array("probability")[1].alias("score"))
