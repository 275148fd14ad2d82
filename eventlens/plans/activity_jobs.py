"""Activity and log-health jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.dates import check_range, in_days
from eventlens.operators import activity as act
from eventlens.operators import usage
from eventlens.plans import defaults as d
from eventlens.sources import tables
from eventlens.sources.event_store import valid_rows


def _valid(spark, tables_dir):
    return valid_rows(tables.app_events(spark, tables_dir))


def daily_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active devices per day and platform."""
    return act.daily_active_devices(_valid(spark, tables_dir))


def approx_daily_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active devices per day."""
    return act.approx_daily_active_devices(_valid(spark, tables_dir))


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events and devices per day and event name."""
    return act.daily_event_counts(_valid(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: events, events over a day late, worst delay."""
    return act.late_arrival_report(_valid(spark, tables_dir))


def top_devices_by_events(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The devices with the most events."""
    return act.top_devices_by_events(_valid(spark, tables_dir), n)


def events_by_country(spark: SparkSession, tables_dir: str, start: str = d.FUNNEL_START,
                      end: str = d.FUNNEL_END) -> DataFrame:
    """Events and devices per country over a date range, with name and region."""
    lo, hi = check_range(start, end)
    valid = _valid(spark, tables_dir)
    valid = valid.where(in_days(valid, "timestamp", lo, hi))
    return act.events_by_country(valid, tables.countries(spark, tables_dir))


def event_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected and re-delivered rows per arrival date and reason."""
    return act.event_quality_report(tables.app_events(spark, tables_dir))


def session_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions rebuilt by a 30-minute inactivity rule for every valid event.

    Copies of an event agree on device and time, so a hash distinct of
    those three columns gives one row per event without sorting whole rows.
    """
    events = _valid(spark, tables_dir).select("event_id", "device_id", "timestamp").distinct()
    return act.session_rebuild(events)


def daily_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First installs and reinstalls per day, app and store."""
    return act.daily_installs(tables.installs(spark, tables_dir))


def rolling_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active devices for every calendar day."""
    return usage.rolling_active_devices(_valid(spark, tables_dir))


def session_paths(spark: SparkSession, tables_dir: str, start: str = d.FUNNEL_START,
                  end: str = d.FUNNEL_END) -> DataFrame:
    """How often one event directly follows another within a session."""
    valid = _valid(spark, tables_dir)
    return usage.session_paths(valid.where(in_days(valid, "timestamp", *check_range(start, end))))
