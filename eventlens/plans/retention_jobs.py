"""Retention jobs over a folder of tables (app opens, March-April 2026,
180-day look-back by default)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.dates import check_range, in_days
from eventlens.functions.steps import Step
from eventlens.operators import activity as act
from eventlens.operators import retention as ret
from eventlens.plans import defaults as d
from eventlens.plans.output import write_report
from eventlens.sources import tables
from eventlens.sources.event_store import valid_rows


def _days(spark, tables_dir, event, start, end, lookback):
    events = tables.app_events(spark, tables_dir)
    return ret.qualifying_days(events, event, start, end, lookback)


def activity_days(spark: SparkSession, tables_dir: str, event: str | Step = d.RETENTION_EVENT,
                  start: str = d.RETENTION_START, end: str = d.RETENTION_END) -> DataFrame:
    """Distinct days each device did the retention event inside the range."""
    return ret.activity_days(_days(spark, tables_dir, event, start, end, 0), start, end)


def first_seen(spark: SparkSession, tables_dir: str, event: str | Step = d.RETENTION_EVENT,
               start: str = d.RETENTION_START, end: str = d.RETENTION_END,
               lookback: int = d.LOOKBACK_DAYS) -> DataFrame:
    """Each device's first event day within the look-back range."""
    return ret.first_seen(_days(spark, tables_dir, event, start, end, lookback))


def new_cohort(spark: SparkSession, tables_dir: str, event: str | Step = d.RETENTION_EVENT,
               start: str = d.RETENTION_START, end: str = d.RETENTION_END,
               lookback: int = d.LOOKBACK_DAYS) -> DataFrame:
    """Devices first seen inside the range, by cohort date."""
    return ret.new_cohort(first_seen(spark, tables_dir, event, start, end, lookback), start)


def retention_rows(spark: SparkSession, tables_dir: str, event: str | Step = d.RETENTION_EVENT,
                   start: str = d.RETENTION_START, end: str = d.RETENTION_END,
                   lookback: int = d.LOOKBACK_DAYS) -> DataFrame:
    """One row per cohort device and active day, with the day offset."""
    days = _days(spark, tables_dir, event, start, end, lookback)
    name = event.name if isinstance(event, Step) else event
    return ret.retention_rows(days, start, end, name)


def retained_days(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Per returning cohort device, its sorted return offsets.

    This and the following jobs take the parameters of ``retention_rows``.
    """
    return ret.retained_days(retention_rows(spark, tables_dir, **params))


def retention_weekly_counts(spark: SparkSession, tables_dir: str,
                            start: str = d.RETENTION_START, **params) -> DataFrame:
    """Distinct devices by cohort week and week offset, long form."""
    return ret.retention_weekly_counts(retention_rows(spark, tables_dir, start=start, **params), start)


def retention_weekly(spark: SparkSession, tables_dir: str, start: str = d.RETENTION_START,
                     end: str = d.RETENTION_END, **params) -> DataFrame:
    """Cohort-week by week-offset matrix of distinct devices, as wide as the range."""
    lo, hi = check_range(start, end)
    counts = retention_weekly_counts(spark, tables_dir, start=start, end=end, **params)
    return ret.retention_weekly(counts, (hi - lo).days // 7 + 1)


def retention_daily(spark: SparkSession, tables_dir: str, start: str = d.RETENTION_START,
                    end: str = d.RETENTION_END, **params) -> DataFrame:
    """Cohort-date by day-offset matrix of distinct devices, as wide as the range."""
    lo, hi = check_range(start, end)
    return ret.retention_daily(retention_rows(spark, tables_dir, start=start, end=end, **params), (hi - lo).days)


def retention_curve(spark: SparkSession, tables_dir: str, start: str = d.RETENTION_START,
                    end: str = d.RETENTION_END, **params) -> DataFrame:
    """Pooled share of cohort devices active on each day offset."""
    rows = retention_rows(spark, tables_dir, start=start, end=end, **params)
    return ret.retention_curve(spark, rows, start, end)


def retention_weekly_report(spark: SparkSession, tables_dir: str,
                            out_path: str | None = None) -> DataFrame:
    """The weekly retention job: compute the matrix and write it."""
    return write_report(spark, retention_weekly(spark, tables_dir),
                        "retention_weekly_report", out_path)


def retention_days_export(spark: SparkSession, tables_dir: str,
                          out_path: str | None = None) -> DataFrame:
    """Export each returning cohort device's sorted return days."""
    return write_report(spark, retained_days(spark, tables_dir),
                        "retention_days_export", out_path)


def install_retention(spark: SparkSession, tables_dir: str, app: str = d.MAIN_APP,
                      start: str = d.FUNNEL_START, end: str = d.FUNNEL_END) -> DataFrame:
    """Of devices first installing the app on a date, how many were active
    1, 7 and 30 days later."""
    registry = act.install_registry(tables.installs(spark, tables_dir))
    registry = registry.where(registry["app"] == app).select("device_id", "install_date")
    events = tables.app_events(spark, tables_dir)
    lo, hi = check_range(start, end)
    valid = valid_rows(events.where(in_days(events, "timestamp", lo, hi + dt.timedelta(days=30))))
    active = valid.select("device_id", "event_date").distinct()
    return ret.install_retention(registry, active, start, end)
