"""Saved analyses: many funnels, retentions or experiments in one job.

A team keeps its analyses as small records with their own steps, range and
grouping.  Each job checks all records first, computes them over the same
tables and writes one long table, so a dashboard reads a single place.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.dates import check_range
from eventlens.functions.steps import Step, as_steps
from eventlens.operators import funnels as fn
from eventlens.operators import retention as ret
from eventlens.plans import defaults as d
from eventlens.plans import experiment_jobs as ej
from eventlens.plans import funnel_jobs as fj
from eventlens.plans import retention_jobs as rj
from eventlens.plans.output import write_report

FUNNEL_GROUPS = {"date": "date", "platform": "string", "new_old": "string"}
PERIOD_DAYS = {"day": 1, "week": 7}


@dataclass(frozen=True)
class SavedFunnel:
    """A funnel with its own steps, range, grain and group columns."""

    name: str
    steps: Sequence
    start: str
    end: str
    grain: str = "session"
    by: Sequence[str] = ()

    def check(self) -> None:
        as_steps(self.steps)
        check_range(self.start, self.end)
        if self.grain not in ("session", "device"):
            raise ValueError(f"{self.name}: unknown grain {self.grain!r}")
        if set(self.by) - set(FUNNEL_GROUPS):
            raise ValueError(f"{self.name}: group columns must be among {list(FUNNEL_GROUPS)}")


@dataclass(frozen=True)
class SavedRetention:
    """A retention analysis of one event, by day or by week."""

    name: str
    event: str | Step
    start: str
    end: str
    period: str = "day"

    def check(self) -> None:
        check_range(self.start, self.end)
        if self.period not in PERIOD_DAYS:
            raise ValueError(f"{self.name}: period must be among {list(PERIOD_DAYS)}")


@dataclass(frozen=True)
class SavedExperiment:
    """An experiment, named by its id, with the funnel that it is judged by."""

    name: str
    steps: Sequence
    start: str
    end: str
    grain: str = "session"

    def check(self) -> None:
        if not self.name:
            raise ValueError("an experiment id is required")
        SavedFunnel(self.name, self.steps, self.start, self.end, self.grain).check()


NEON_VIEW = Step("template_view", "get_json_object(params, '$.category') = 'neon'")
BOUGHT = Step("purchase", "value > 0")

FUNNELS = (
    SavedFunnel("editing", ("app_open", "editor_open", "export_tap"), "2025-11-01", "2025-11-30"),
    SavedFunnel("neon", (NEON_VIEW, BOUGHT), "2025-10-01", "2026-01-31", "device", ("platform",)),
    SavedFunnel("search", ("search", "template_view", "share"), "2026-01-01", "2026-03-31", by=("date", "new_old")),
)
RETENTIONS = (
    SavedRetention("buyers", BOUGHT, "2026-01-01", "2026-03-31", "week"),
    SavedRetention("neon", NEON_VIEW, "2025-12-01", "2026-02-28"),
    SavedRetention("exporters", "export_tap", "2026-03-01", "2026-04-30"),
)
EXPERIMENTS = (
    SavedExperiment("exp_checkout_v2", d.FUNNEL_STEPS, "2025-10-01", "2025-12-31"),
    SavedExperiment("exp_onboarding_tour", ("app_open", "editor_open"), "2025-09-01", "2025-11-30", "device"),
    SavedExperiment("exp_paywall_price", ("subscription_view", "purchase"), "2025-12-01", "2026-02-28", "device"),
    SavedExperiment("exp_search_rank", ("search", "template_view", "export_tap"), "2026-01-01", "2026-03-31"),
)


def _checked(saved: Sequence) -> Sequence:
    """``saved`` if every record is valid and no name repeats."""
    if not saved or len({s.name for s in saved}) < len(saved):
        raise ValueError("saved analyses need at least one record and distinct names")
    for one in saved:
        one.check()
    return saved


def _step_rows(rows: DataFrame, steps: Sequence, by: Sequence[str]) -> DataFrame:
    """Units and rate from step one, one row per group with units and step."""
    return fn.funnel_dropoff(rows, steps, by).where("units is not null").withColumnRenamed("from_first", "rate")


def saved_funnels_report(spark: SparkSession, tables_dir: str, saved: Sequence[SavedFunnel] = FUNNELS,
                         out_path: str | None = None) -> DataFrame:
    """Units and rate per saved funnel, group and step.

    Group columns that a funnel does not use are NULL.
    """
    def one(s: SavedFunnel) -> DataFrame:
        build = fj.funnel_device if s.grain == "device" else fj.funnel_session
        found = _step_rows(build(spark, tables_dir, s.steps, s.start, s.end), s.steps, s.by)
        groups = [F.col(c) if c in s.by else F.lit(None).cast(kind).alias(c) for c, kind in FUNNEL_GROUPS.items()]
        return found.select(F.lit(s.name).alias("funnel"), *groups, "step", "step_name", "units", "rate")
    report = reduce(DataFrame.unionByName, map(one, _checked(saved)))
    return write_report(spark, report, "saved_funnels_report", out_path)


def saved_retention_report(spark: SparkSession, tables_dir: str, saved: Sequence[SavedRetention] = RETENTIONS,
                           out_path: str | None = None) -> DataFrame:
    """Distinct devices per saved analysis, cohort and offset, in days or weeks.

    A step's condition holds for look-back, first use and return alike.
    """
    def one(s: SavedRetention) -> DataFrame:
        rows = rj.retention_rows(spark, tables_dir, s.event, s.start, s.end)
        counts = ret.retention_by_period(rows, s.start, PERIOD_DAYS[s.period])
        return counts.select(F.lit(s.name).alias("analysis"), "cohort", "offset", "retained_count")
    report = reduce(DataFrame.unionByName, map(one, _checked(saved)))
    return write_report(spark, report, "saved_retention_report", out_path)


def experiment_scorecard(spark: SparkSession, tables_dir: str, saved: Sequence[SavedExperiment] = EXPERIMENTS,
                         control: str = d.CONTROL_VARIANT, out_path: str | None = None) -> DataFrame:
    """Units and rate per experiment, variant and step, beside the rate of ``control``."""
    def one(s: SavedExperiment) -> DataFrame:
        rows = ej.experiment_funnel(spark, tables_dir, s.name, s.steps, s.start, s.end, s.grain)
        beside = F.max(F.when(F.col("variant") == control, F.col("rate"))).over(Window.partitionBy("step"))
        return _step_rows(rows, s.steps, ("variant",)).select(
            F.lit(s.name).alias("experiment_id"), "variant", "step", "step_name", "units", "rate",
            beside.alias("control_rate"))
    report = reduce(DataFrame.unionByName, map(one, _checked(saved)))
    return write_report(spark, report, "experiment_scorecard", out_path)
