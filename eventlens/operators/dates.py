"""Date ranges over tables.

Ranges arrive as text.  A value is accepted only as strict ``yyyy-MM-dd``
naming a real day.  ``range_spans`` parses and fails loudly on malformed
input; ``range_validation`` gives every range a status instead, so a job can
set bad rows aside.  ``date_spine`` expands valid ranges into one row per
day, and activity per range is computed by equi-joining that spine to daily
per-device activity on ``(device_id, day)``: no range join, no cross join,
and overlapping ranges are each counted on their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.dates import (in_days, strict_date, trailing_bounds,
                                       well_formed_date)

STATUSES = ("null_start", "null_end", "bad_start", "bad_end", "reversed", "ok")


def trailing_window(df: DataFrame, ts_col: str, days: int, go_back: int = 1,
                    as_of: str | dt.date | None = None) -> DataFrame:
    """Rows whose UTC date of ``ts_col`` lies in
    ``[as_of - go_back - days, as_of - go_back]``; ``as_of`` defaults to
    today.  The bound reaches the scan as a pushed timestamp filter."""
    start, end = trailing_bounds(days, go_back, as_of)
    return df.where(in_days(df, ts_col, start, end))


def range_spans(ranges: DataFrame, start_col: str = "start_date",
                end_col: str = "end_date") -> DataFrame:
    """Parse start and end and add the signed day count ``n_days``.

    A NULL end stays NULL; any other malformed value fails the job.
    """
    return ranges.select(
        "range_id",
        strict_date(start_col, "start date").alias("start_day"),
        strict_date(end_col, "end date").alias("end_day"),
    ).withColumn("n_days", F.datediff("end_day", "start_day"))


def range_validation(ranges: DataFrame, start_col: str = "start_date",
                     end_col: str = "end_date") -> DataFrame:
    """Give each range a status, the first that applies of ``null_start``,
    ``null_end``, ``bad_start``, ``bad_end``, ``reversed``, else ``ok``;
    parsed days where well formed."""
    s, e = F.col(start_col), F.col(end_col)
    sd, ed = well_formed_date(s), well_formed_date(e)
    status = (F.when(s.isNull(), "null_start").when(e.isNull(), "null_end")
              .when(sd.isNull(), "bad_start").when(ed.isNull(), "bad_end")
              .when(ed < sd, "reversed").otherwise("ok"))
    return ranges.select("range_id", "device_id", "label", status.alias("status"),
                         sd.alias("start_day"), ed.alias("end_day"))


def date_spine(valid: DataFrame) -> DataFrame:
    """One row per valid range and each day from ``start_day`` to
    ``end_day``, both included.  Reversed or invalid ranges give none."""
    ok = valid.where((F.col("status") == "ok") & (F.col("start_day") <= F.col("end_day")))
    return ok.select("range_id", "device_id", "label",
                     F.explode(F.sequence("start_day", "end_day")).alias("day"))


def daily_device_events(valid_rows: DataFrame) -> DataFrame:
    """Distinct events per ``(device_id, event_date)`` from valid rows;
    copies of one event count once."""
    return (valid_rows.groupBy("device_id", "event_date")
            .agg(F.count_distinct("event_id").alias("events")))


def device_activity_calendar(spine: DataFrame, daily: DataFrame) -> DataFrame:
    """Per spine day of a device range: the device's events that day and
    whether it was active."""
    rows = spine.where(F.col("device_id").isNotNull())
    d = daily.select(F.col("device_id").alias("_d"), F.col("event_date").alias("_day"),
                     F.col("events").alias("_events"))
    joined = rows.join(d, (rows["device_id"] == d["_d"]) & (rows["day"] == d["_day"]), "left")
    events = F.coalesce(F.col("_events"), F.lit(0)).cast("bigint")
    return joined.select("range_id", "device_id", "day", (events > 0).alias("active"),
                         events.alias("events"))


def range_activity_counts(spine: DataFrame, daily: DataFrame) -> DataFrame:
    """Per valid device range: active days, events, first and last active
    day inside the range (NULL and 0 when none)."""
    cal = device_activity_calendar(spine, daily)
    active_day = F.when(F.col("active"), F.col("day"))
    return (cal.groupBy("range_id", "device_id")
            .agg(F.count(active_day).cast("bigint").alias("active_days"),
                 F.sum("events").cast("bigint").alias("events"),
                 F.min(active_day).alias("first_active"),
                 F.max(active_day).alias("last_active")))
