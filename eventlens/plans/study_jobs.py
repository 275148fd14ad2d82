"""Jobs that study how devices behave over days, ranges and experiments."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.dates import check_range, in_days
from eventlens.operators import dates as dr
from eventlens.operators import experiment_effects, frequent_paths, growth, limited_funnels, range_effects
from eventlens.operators import experiments as ex
from eventlens.operators import reach as rc
from eventlens.operators import retention as ret
from eventlens.plans import defaults as d
from eventlens.session import run_dir
from eventlens.sources import snapshots, tables
from eventlens.sources.event_store import valid_rows


def _valid(spark: SparkSession, tables_dir: str, first, last) -> DataFrame:
    events = tables.app_events(spark, tables_dir)
    return valid_rows(events.where(in_days(events, "timestamp", first, last)))


def funnel_within_limit(spark: SparkSession, tables_dir: str, steps=d.FUNNEL_STEPS, start: str = d.FUNNEL_START,
                        end: str = d.FUNNEL_END, limit_days: float = 7) -> DataFrame:
    """How far each device got within a week of any start, across sessions, and how fast."""
    return limited_funnels.funnel_within_limit(tables.app_events(spark, tables_dir), steps, start, end, limit_days)


def frequent_event_paths(spark: SparkSession, tables_dir: str, start: str = d.FUNNEL_START, end: str = d.FUNNEL_END,
                         min_share: float = 0.02) -> DataFrame:
    """Event paths of any length that at least 2 % of all sessions follow."""
    return frequent_paths.frequent_event_paths(_valid(spark, tables_dir, start, end), min_share)


def return_survival(spark: SparkSession, tables_dir: str, event: str = d.RETENTION_EVENT, start: str = d.RETENTION_START,
                    end: str = d.RETENTION_END, lookback_days: int = d.LOOKBACK_DAYS) -> DataFrame:
    """How long new devices take to come back, by cohort month, fair to those seen briefly."""
    days = ret.qualifying_days(tables.app_events(spark, tables_dir), event, start, end, lookback_days)
    return ret.return_survival(ret.retention_rows(days, start, end, event), end)


def experiment_adjusted_effect(spark: SparkSession, tables_dir: str, experiment_id: str = d.EXPERIMENT_ID,
                               start: str = d.FUNNEL_START, end: str = d.FUNNEL_END, days: int = 28) -> DataFrame:
    """An experiment's effect on activity, adjusted for activity before exposure."""
    first = ex.first_exposure(ex.participation_rows(tables.app_events(spark, tables_dir), start, end, experiment_id))
    lo, hi = check_range(start, end)
    events = _valid(spark, tables_dir, lo - dt.timedelta(days=days), hi + dt.timedelta(days=days - 1))
    daily = dr.daily_device_events(events.join(first.select("device_id"), "device_id", "left_semi"))
    return experiment_effects.adjusted_effect(experiment_effects.activity_around_exposure(first, daily, days), d.CONTROL_VARIANT)


def experiment_daily_monitor(spark: SparkSession, tables_dir: str, start: str = d.FUNNEL_START, end: str = d.FUNNEL_END) -> DataFrame:
    """Buyers of every experiment's variants beside control, day by day, with a test that may be read daily."""
    first = ex.first_exposure(ex.participation_rows(tables.app_events(spark, tables_dir), start, end), ("experiment_id", "device_id"))
    bought = growth.purchase_days(_valid(spark, tables_dir, start, end)).where("purchases > 0")
    return experiment_effects.daily_monitor(first, bought, start, end, d.CONTROL_VARIANT)


def events_in_ranges(spark: SparkSession, tables_dir: str, start: str = "2025-09-01", end: str = "2026-04-30") -> DataFrame:
    """Activity and revenue on days inside devices' ranges of each label, beside their other days."""
    ranges = dr.range_validation(tables.date_ranges(spark, tables_dir)).where("status = 'ok' and device_id is not null")
    events = _valid(spark, tables_dir, start, end).join(ranges.select("device_id").distinct(), "device_id", "left_semi")
    key = ["device_id", "event_date"]
    active = events.select(*key).distinct().withColumn("revenue", F.lit(0.0))
    days = active.unionByName(growth.purchase_days(events).select(*key, "revenue")).groupBy(*key).agg(F.sum("revenue").alias("revenue"))
    return range_effects.events_in_ranges(ranges, days, start, end)


PUSHED, EXPORTED = "push_open", "export_tap"


def store_reach_summaries(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Store the day sketches of all events of both audiences, and the merged blocks made from them."""
    days = rc.daily_summaries(valid_rows(tables.app_events(spark, tables_dir)), tables.countries(spark, tables_dir), [PUSHED, EXPORTED])
    snapshots.commit(spark, os.path.join(root, "days"), days.select(*rc.SUMMARY_SCHEMA.names))
    stored = snapshots.read_current(spark, os.path.join(root, "days"), rc.SUMMARY_SCHEMA)
    blocks = stored
    for level in range(1, rc.TOP_LEVEL + 1):
        blocks = blocks.unionByName(rc.merged_summaries(stored, level))
    snapshots.commit(spark, os.path.join(root, "blocks"), blocks)


def reach_by_segment(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Devices that opened a push or exported, per reporting range and region, from stored daily summaries."""
    root = root or run_dir(spark, "reach")
    store_reach_summaries(spark, tables_dir, root)
    ranges = dr.range_validation(tables.date_ranges(spark, tables_dir)).where("status = 'ok' and label = 'report'")
    # The country list is fixed, so its few regions can be named in the plan.
    regions = [r.region for r in tables.countries(spark, tables_dir).select("region").distinct().orderBy("region").collect()]
    found = rc.reach(snapshots.read_current(spark, os.path.join(root, "blocks"), rc.SUMMARY_SCHEMA), ranges, regions, PUSHED, EXPORTED)
    return found.select("range_id", "region", F.col("first").alias("pushed"), F.col("second").alias("exporters"),
                        F.col("either").alias("in_either"), F.col("both").alias("in_both"))
