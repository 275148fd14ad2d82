"""Date-range jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import dates as dr
from eventlens.plans import defaults as d
from eventlens.plans.output import write_report
from eventlens.session import run_dir
from eventlens.sources import tables
from eventlens.sources.event_store import valid_rows


def trailing_window(spark: SparkSession, tables_dir: str,
                    as_of: str | dt.date | None = d.TRAILING_AS_OF,
                    days: int = d.TRAILING_DAYS, go_back: int = d.TRAILING_GO_BACK) -> DataFrame:
    """Event rows of the trailing window ending ``go_back`` days before
    ``as_of`` (``None`` means today)."""
    return dr.trailing_window(tables.app_events(spark, tables_dir), "timestamp", days,
                              go_back, as_of)


def date_range_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed range days and signed day counts; fails on malformed text."""
    return dr.range_spans(tables.date_ranges(spark, tables_dir))


def range_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every range with its status and parsed days."""
    return dr.range_validation(tables.date_ranges(spark, tables_dir))


def range_validation_job(spark: SparkSession, tables_dir: str,
                         quarantine_path: str | None = None) -> DataFrame:
    """Validate ranges and write the ones that are not ``ok`` to a
    quarantine table with their status; returns all ranges with status."""
    checked = range_validation(spark, tables_dir)
    bad = checked.where(checked["status"] != "ok")
    write_report(spark, bad, "range_quarantine",
                 quarantine_path or run_dir(spark, "range_quarantine"))
    return checked


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day of every valid range."""
    return dr.date_spine(range_validation(spark, tables_dir))


def _daily(spark, tables_dir):
    """Daily events of the devices that have ranges."""
    devices = range_validation(spark, tables_dir).where("status = 'ok' and device_id is not null").select("device_id")
    return dr.daily_device_events(valid_rows(tables.app_events(spark, tables_dir)).join(devices, "device_id", "left_semi"))


def device_activity_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device range and day: events that day and whether active."""
    return dr.device_activity_calendar(date_spine(spark, tables_dir), _daily(spark, tables_dir))


def range_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid device range: active days, events, first and last active day."""
    return dr.range_activity_counts(date_spine(spark, tables_dir), _daily(spark, tables_dir))
