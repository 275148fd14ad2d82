"""Jobs on what brings purchases and returns, and on breaks in event volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import drivers
from eventlens.plans import defaults as d
from eventlens.plans.output import write_report
from eventlens.sources import tables
from eventlens.sources.event_store import valid_rows


def event_volume_alerts(spark: SparkSession, tables_dir: str, start: str = "2025-10-01", end: str = "2026-04-30",
                        threshold: float = 5.0, alerts_path: str | None = None) -> DataFrame:
    """Every event's daily volume beside its usual level; days that broke from it are also written as alerts."""
    volume = drivers.event_volume(valid_rows(tables.app_events(spark, tables_dir)), start, end, threshold)
    report = write_report(spark, volume, "event_volume")
    write_report(spark, report.where("alert"), "event_volume_alerts", alerts_path)
    return report


def retention_drivers(spark: SparkSession, tables_dir: str, start: str = d.FUNNEL_START, end: str = d.FUNNEL_END) -> DataFrame:
    """Which actions in a device's first week go with coming back in week four."""
    return drivers.retention_drivers(valid_rows(tables.app_events(spark, tables_dir)), start, end)


def purchase_attribution(spark: SparkSession, tables_dir: str, start: str = d.FUNNEL_START, end: str = d.FUNNEL_END) -> DataFrame:
    """Which sources bring purchases, by the last and the first touch in the week before."""
    return drivers.purchase_attribution(valid_rows(tables.app_events(spark, tables_dir)), start, end)
