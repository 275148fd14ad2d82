"""Funnel jobs over a folder of tables.

Each function takes a Spark session and the folder holding ``app_events``
and ``installs`` and returns the job's result; keyword arguments override
the default steps, range and app of ``defaults``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.dates import check_range, trailing_bounds
from eventlens.functions.steps import Step, as_steps
from eventlens.operators import events as ev
from eventlens.operators import funnels as fn
from eventlens.plans import defaults as d
from eventlens.plans.output import write_report
from eventlens.sources import tables


def _inputs(spark, tables_dir, app):
    events = tables.app_events(spark, tables_dir)
    installs_by_day = ev.install_dates(tables.installs(spark, tables_dir), app)
    return events, installs_by_day


def event_scan(spark: SparkSession, tables_dir: str, name: str = "template_view",
               start: str = d.FUNNEL_START, end: str = d.FUNNEL_END) -> DataFrame:
    """Events of one name within an inclusive UTC date range."""
    return ev.event_scan(tables.app_events(spark, tables_dir), name, start, end)


def event_filter(spark: SparkSession, tables_dir: str, step: Step | None = None,
                 start: str = d.FUNNEL_START, end: str = d.FUNNEL_END) -> DataFrame:
    """Scanned events of a step's name that pass its condition (by default,
    template views in the ``neon`` category)."""
    step = step or d.neon_template_step()
    return ev.event_filter(event_scan(spark, tables_dir, step.name, start, end), step)


def event_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned template views projected to the funnel's working columns."""
    return ev.event_normalize(event_scan(spark, tables_dir))


def install_dates(spark: SparkSession, tables_dir: str, app: str = d.MAIN_APP) -> DataFrame:
    """Distinct days on which each device installed the app."""
    return ev.install_dates(tables.installs(spark, tables_dir), app)


def new_old_label(spark: SparkSession, tables_dir: str, app: str = d.MAIN_APP) -> DataFrame:
    """Normalized template views labelled new or old by install day."""
    return ev.new_old_label(event_normalize(spark, tables_dir),
                            install_dates(spark, tables_dir, app))


def funnel_session(spark: SparkSession, tables_dir: str, steps=d.FUNNEL_STEPS,
                   start: str = d.FUNNEL_START, end: str = d.FUNNEL_END,
                   app: str = d.MAIN_APP, strategy: str = "window") -> DataFrame:
    """Session-grain funnel rows with one 0/1 flag per step."""
    events, installs_by_day = _inputs(spark, tables_dir, app)
    return fn.funnel_session(events, installs_by_day, steps, start, end, strategy=strategy)


def funnel_step_times(spark: SparkSession, tables_dir: str, steps=d.FUNNEL_STEPS,
                      start: str = d.FUNNEL_START, end: str = d.FUNNEL_END,
                      strategy: str = "window") -> DataFrame:
    """Per session unit, when each step was first reached in order."""
    return fn.funnel_step_times(tables.app_events(spark, tables_dir), steps, start, end,
                                strategy=strategy)


def funnel_device(spark: SparkSession, tables_dir: str, steps=d.FUNNEL_STEPS,
                  start: str = d.FUNNEL_START, end: str = d.FUNNEL_END,
                  app: str = d.MAIN_APP, strategy: str = "window") -> DataFrame:
    """Device-grain funnel rows: the session of the day's first step-one event."""
    events, installs_by_day = _inputs(spark, tables_dir, app)
    return fn.funnel_device(events, installs_by_day, steps, start, end, strategy=strategy)


def funnel_single_step(spark: SparkSession, tables_dir: str, step: str = "template_view",
                       start: str = d.FUNNEL_START, end: str = d.FUNNEL_END,
                       app: str = d.MAIN_APP) -> DataFrame:
    """Event-grain one-step funnel rows."""
    events, installs_by_day = _inputs(spark, tables_dir, app)
    return fn.funnel_single_step(events, installs_by_day, step, start, end)


def _grain_rows(spark, tables_dir, grain, steps, params):
    """Funnel rows of a grain; ``params`` are ``start``, ``end``, ``app`` and ``strategy``."""
    if grain not in ("session", "device"):
        raise ValueError(f"unknown grain {grain!r}; use session or device")
    rows = funnel_device if grain == "device" else funnel_session
    return rows(spark, tables_dir, steps, **params)


def funnel_counts(spark: SparkSession, tables_dir: str, steps=d.FUNNEL_STEPS, by=("date", "platform"),
                  grain: str = "device", **params) -> DataFrame:
    """Units reaching each step: by default device-days by date and platform."""
    return fn.funnel_counts(_grain_rows(spark, tables_dir, grain, steps, params), steps, by)


def funnel_rates(spark: SparkSession, tables_dir: str, steps=d.FUNNEL_STEPS, by=("date", "new_old"),
                 grain: str = "session", **params) -> DataFrame:
    """Step rates relative to step one: by default of sessions by date and new_old."""
    return fn.funnel_rates(_grain_rows(spark, tables_dir, grain, steps, params), steps, by)


def funnel_by_app_version(spark: SparkSession, tables_dir: str, steps=d.FUNNEL_STEPS,
                          start: str = d.FUNNEL_START, end: str = d.FUNNEL_END) -> DataFrame:
    """Session-grain counts by date and the app version at the first step."""
    return fn.funnel_by_first_event(tables.app_events(spark, tables_dir), steps, start, end, "app_version")


def funnel_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and step: units and the shares kept from the previous and
    first steps."""
    return fn.funnel_dropoff(funnel_session(spark, tables_dir), d.FUNNEL_STEPS, ("date",))


def funnel_counts_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session-grain counts over the whole range by platform and country."""
    return fn.funnel_counts(funnel_session(spark, tables_dir), d.FUNNEL_STEPS,
                            ("platform", "country_code"))


def funnel_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session-grain counts by date and new_old with subtotals."""
    return fn.funnel_rollup(funnel_session(spark, tables_dir), d.FUNNEL_STEPS,
                            ("date", "new_old"))


def funnel_time_to_convert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, converted session units and seconds from first view to purchase."""
    times = funnel_step_times(spark, tables_dir)
    return fn.time_to_convert(times, "template_view_at", "purchase_at")


def time_to_convert_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, approximate median and 90th percentile of time to purchase."""
    times = funnel_step_times(spark, tables_dir)
    return fn.time_to_convert_quantiles(times, "template_view_at", "purchase_at")


def funnel_filtered_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session-grain counts where step one is a neon-category template view."""
    steps = [d.neon_template_step(), *d.FUNNEL_STEPS[1:]]
    rows = funnel_session(spark, tables_dir, steps=steps)
    return fn.funnel_counts(rows, steps, ("date", "new_old"))


def approx_funnel_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct devices per date that reached each step."""
    return fn.approx_step_devices(funnel_session(spark, tables_dir), d.FUNNEL_STEPS,
                                  ("date",))


def sampled_funnel_counts(spark: SparkSession, tables_dir: str,
                          fraction: float = 0.1) -> DataFrame:
    """Session-grain counts by date from a fixed 10% sample of devices."""
    return fn.sampled_funnel_counts(funnel_session(spark, tables_dir), d.FUNNEL_STEPS,
                                    ("date",), fraction)


def funnel_report_table(spark: SparkSession, tables_dir: str, steps=d.FUNNEL_STEPS,
                        start: str = d.FUNNEL_START, end: str = d.FUNNEL_END,
                        app: str = d.MAIN_APP) -> DataFrame:
    """The funnel report as a DataFrame: session-grain counts by date and
    new_old.  Rejects empty steps, repeated labels and a reversed range."""
    steps = as_steps(steps)
    check_range(start, end)
    rows = funnel_session(spark, tables_dir, steps, start, end, app)
    return fn.funnel_counts(rows, steps, ("date", "new_old"))


def funnel_report(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                  **params) -> DataFrame:
    """The default funnel job end to end: compute and write the report table."""
    report = funnel_report_table(spark, tables_dir, **params)
    return write_report(spark, report, "funnel_report", out_path)


def scheduled_trailing_week_funnel(spark: SparkSession, tables_dir: str,
                                   as_of: str | dt.date | None = None,
                                   out_path: str | None = None, days: int = d.TRAILING_DAYS,
                                   go_back: int = d.TRAILING_GO_BACK) -> DataFrame:
    """The scheduled entry point: the funnel report for the window
    ``[as_of - go_back - days, as_of - go_back]``, written as a table.

    ``as_of`` defaults to today's UTC date, so a daily schedule reports the
    seven days ending yesterday.
    """
    start, end = trailing_bounds(days, go_back, as_of)
    report = funnel_report_table(spark, tables_dir, start=start.isoformat(),
                                 end=end.isoformat())
    return write_report(spark, report, "trailing_week_funnel", out_path)


def trailing_week_funnel(spark: SparkSession, tables_dir: str,
                         as_of: str | dt.date | None = d.TRAILING_AS_OF,
                         out_path: str | None = None) -> DataFrame:
    """The trailing-week funnel report as of the standard report date
    (the eight dates 2026-01-23 to 2026-01-30)."""
    return scheduled_trailing_week_funnel(spark, tables_dir, as_of, out_path)
