"""Growth and revenue jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.dates import check_range, in_days
from eventlens.operators import activity as act
from eventlens.operators import experiments as ex
from eventlens.operators import growth
from eventlens.operators import retention as ret
from eventlens.operators import return_scores
from eventlens.plans import defaults as d
from eventlens.sources import tables
from eventlens.sources.event_store import valid_rows


def _valid_between(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return valid_rows(events.where(in_days(events, "timestamp", first, last)))


def weekly_growth_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week, how many devices were new, stayed, came back or left."""
    return growth.weekly_growth(valid_rows(tables.app_events(spark, tables_dir)))


def purchase_revenue_by_variant(spark: SparkSession, tables_dir: str, start: str = d.FUNNEL_START,
                                end: str = d.FUNNEL_END) -> DataFrame:
    """Purchases and refunds of exposed devices per experiment and first variant."""
    events = tables.app_events(spark, tables_dir)
    first = ex.first_exposure(ex.participation_rows(events, start, end), ("experiment_id", "device_id"))
    return growth.revenue_by_variant(first, growth.purchase_days(_valid_between(events, *check_range(start, end))))


def experiment_retention(spark: SparkSession, tables_dir: str, experiment_id: str = d.EXPERIMENT_ID,
                         event: str = d.RETENTION_EVENT, start: str = d.FUNNEL_START, end: str = d.FUNNEL_END,
                         days: int = 28) -> DataFrame:
    """Share of each variant's devices that come back on each day after exposure."""
    events = tables.app_events(spark, tables_dir)
    first = ex.first_exposure(ex.participation_rows(events, start, end, experiment_id))
    last = check_range(start, end)[1] + dt.timedelta(days=days)
    return growth.retention_after_exposure(first, ret.qualifying_days(events, event, start, last, 0), days)


def install_cohort_revenue(spark: SparkSession, tables_dir: str, app: str = d.MAIN_APP, start: str = d.FUNNEL_START,
                           end: str = d.FUNNEL_END, days: int = 90) -> DataFrame:
    """Cumulative purchase revenue per install month and day since install."""
    lo, hi = check_range(start, end)
    registry = act.install_registry(tables.installs(spark, tables_dir))
    installed = registry.where((registry["app"] == app) & registry["install_date"].between(lo, hi))
    events = _valid_between(tables.app_events(spark, tables_dir), lo, hi + dt.timedelta(days=days))
    return growth.revenue_after_install(installed, growth.purchase_days(events), days)


def device_return_scores(spark: SparkSession, tables_dir: str, as_of: str = "2026-02-28") -> DataFrame:
    """How likely each recently active device is to come back in the next four weeks."""
    return return_scores.device_return_scores(valid_rows(tables.app_events(spark, tables_dir)), as_of)
