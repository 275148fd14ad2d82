"""Experiment jobs over a folder of tables (experiment ``exp_checkout_v2``,
the standard funnel, fourth quarter of 2025 by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import experiments as ex
from eventlens.operators import funnels as fn
from eventlens.plans import defaults as d
from eventlens.plans import funnel_jobs as fj
from eventlens.plans.output import write_report
from eventlens.sources import tables

GROUPS = ("date", "variant", "new_old")


def _events(spark, tables_dir):
    return tables.app_events(spark, tables_dir)


def exposure_from_events(spark: SparkSession, tables_dir: str,
                         experiment_id: str = d.EXPERIMENT_ID, start: str = d.FUNNEL_START,
                         end: str = d.FUNNEL_END) -> DataFrame:
    """First exposure date per device and variant, from participation events."""
    return ex.exposure_from_events(_events(spark, tables_dir), experiment_id, start, end)


def exposure_from_tags(spark: SparkSession, tables_dir: str,
                       experiment_id: str = d.EXPERIMENT_ID,
                       step_name: str = d.FUNNEL_STEPS[0], start: str = d.FUNNEL_START,
                       end: str = d.FUNNEL_END) -> DataFrame:
    """First exposure date per device and variant, from step-one tags."""
    return ex.exposure_from_tags(_events(spark, tables_dir), experiment_id, step_name,
                                 start, end)


def membership_from_events(spark: SparkSession, tables_dir: str,
                           experiment_id: str = d.EXPERIMENT_ID) -> DataFrame:
    """Undated device-variant pairs from participation events."""
    return ex.membership_from_events(_events(spark, tables_dir), experiment_id,
                                     d.FUNNEL_START, d.FUNNEL_END)


def membership_from_tags(spark: SparkSession, tables_dir: str,
                         pattern: str = d.EXPERIMENT_PATTERN) -> DataFrame:
    """Undated device-variant pairs from tags matching a LIKE pattern."""
    return ex.membership_from_tags(_events(spark, tables_dir), pattern, d.FUNNEL_STEPS[0],
                                   d.FUNNEL_START, d.FUNNEL_END)


def _first_variant(spark, tables_dir, experiment_id=d.EXPERIMENT_ID, start=d.FUNNEL_START,
                   end=d.FUNNEL_END):
    rows = ex.participation_rows(_events(spark, tables_dir), start, end, experiment_id)
    return ex.first_exposure(rows)


def exposure_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session units of exposed devices, once per variant exposed by then."""
    units = fj.funnel_session(spark, tables_dir)
    return ex.exposure_gate(units, exposure_from_events(spark, tables_dir))


def experiment_funnel(spark: SparkSession, tables_dir: str,
                      experiment_id: str = d.EXPERIMENT_ID, steps=d.FUNNEL_STEPS,
                      start: str = d.FUNNEL_START, end: str = d.FUNNEL_END,
                      grain: str = "session") -> DataFrame:
    """Units (by default sessions) of exposed devices in the variant each saw first."""
    rows = fj.funnel_device if grain == "device" else fj.funnel_session
    units = rows(spark, tables_dir, steps, start, end)
    return ex.assign_first_variant(units, _first_variant(spark, tables_dir, experiment_id, start, end))


def experiment_counts(spark: SparkSession, tables_dir: str, by=GROUPS, steps=d.FUNNEL_STEPS,
                      **params) -> DataFrame:
    """Units reaching each step, by default by date, variant and new_old.

    ``params`` are those of ``experiment_funnel``.
    """
    return fn.funnel_counts(experiment_funnel(spark, tables_dir, steps=steps, **params), steps, by)


def experiment_rates(spark: SparkSession, tables_dir: str, by=("variant",), steps=d.FUNNEL_STEPS,
                     **params) -> DataFrame:
    """Step rates, by default per variant over the whole range.

    ``params`` are those of ``experiment_funnel``.
    """
    return fn.funnel_rates(experiment_funnel(spark, tables_dir, steps=steps, **params), steps, by)


def experiment_report_table(spark: SparkSession, tables_dir: str,
                            experiment_id: str = d.EXPERIMENT_ID) -> DataFrame:
    """Step rates by date, variant and new_old; rejects a missing id."""
    if not experiment_id:
        raise ValueError("an experiment id is required")
    rows = experiment_funnel(spark, tables_dir, experiment_id)
    return fn.funnel_rates(rows, d.FUNNEL_STEPS, GROUPS)


def experiment_report(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                      experiment_id: str = d.EXPERIMENT_ID) -> DataFrame:
    """The default experiment job: compute the rate report and write it."""
    report = experiment_report_table(spark, tables_dir, experiment_id)
    return write_report(spark, report, "experiment_report", out_path)


def _all_participation(spark, tables_dir):
    return ex.participation_rows(_events(spark, tables_dir), d.FUNNEL_START, d.FUNNEL_END)


def experiment_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices seen in two or more variants of an experiment."""
    return ex.crossovers(_all_participation(spark, tables_dir))


def experiment_sample_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per variant with a chi-square test of equal shares."""
    return ex.sample_ratio(_all_participation(spark, tables_dir))


def experiment_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per treatment variant and step: difference from control and its z-test."""
    return ex.significance(experiment_funnel(spark, tables_dir), d.FUNNEL_STEPS,
                           d.CONTROL_VARIANT)


def experiment_tag_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiment counts with exposure read from step-one tags."""
    events = _events(spark, tables_dir)
    rows = ex.tag_rows(events, d.FUNNEL_STEPS[0], d.FUNNEL_START, d.FUNNEL_END)
    rows = rows.where(rows["experiment_id"] == d.EXPERIMENT_ID)
    units = fj.funnel_session(spark, tables_dir)
    gated = ex.assign_first_variant(units, ex.first_exposure(rows))
    return fn.funnel_counts(gated, d.FUNNEL_STEPS, GROUPS)


def experiment_membership_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiment counts from undated memberships, every variant of a device."""
    units = fj.funnel_session(spark, tables_dir)
    members = membership_from_events(spark, tables_dir)
    return fn.funnel_counts(ex.assign_memberships(units, members), d.FUNNEL_STEPS, GROUPS)


def experiment_device_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiment counts at device grain, each device in its first variant."""
    units = fj.funnel_device(spark, tables_dir)
    gated = ex.assign_first_variant(units, _first_variant(spark, tables_dir))
    return fn.funnel_counts(gated, d.FUNNEL_STEPS, GROUPS)


def experiment_bootstrap_intervals(spark: SparkSession, tables_dir: str,
                                   replicates: int = 200) -> DataFrame:
    """Bootstrap intervals of each variant's step conversion from step one."""
    return ex.bootstrap_intervals(experiment_funnel(spark, tables_dir), d.FUNNEL_STEPS,
                                  replicates)
