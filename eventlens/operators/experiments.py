"""A/B experiments: exposures, memberships, gating funnels by exposure, and
the tests reported on top.

Exposure comes either from participation events (``experiment_id`` and
``variant`` columns) or from the ``experiments`` tags the client puts on
step-one events.  A dated exposure gates a funnel unit when the device was
exposed on or before the unit's date; an undated membership counts every
unit of the device.  A device in two variants (a crossover) is either
counted in each (``exposure_gate``) or assigned the variant it saw first
(``first_exposure``), by earliest timestamp and then least variant name.

All reductions are group-bys with map-side partial aggregation, so a device
id shared by many real devices collapses before the shuffle.  Statistical
tests run on rows already aggregated to one per variant and step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.dates import check_range, in_days, utc_date
from eventlens.functions.stats import chi_square_p_value, normal_p_value
from eventlens.operators.funnels import funnel_counts, step_labels

PARTICIPATION_EVENT = "experiment_participate"


def participation_rows(events: DataFrame, start, end, experiment_id: str | None = None,
                       event: str = PARTICIPATION_EVENT) -> DataFrame:
    """Participation events in range with device and variant present; one
    experiment when ``experiment_id`` is given, else all of them."""
    lo, hi = check_range(start, end)
    cond = ((F.col("event_name") == F.lit(event)) & in_days(events, "timestamp", lo, hi)
            & F.col("device_id").isNotNull() & F.col("variant").isNotNull()
            & F.col("experiment_id").isNotNull())
    if experiment_id is not None:
        cond = cond & (F.col("experiment_id") == F.lit(experiment_id))
    return events.where(cond).select("device_id", "experiment_id", "variant", "timestamp")


def tag_rows(events: DataFrame, step_name: str, start, end) -> DataFrame:
    """Experiment tags on step-one events in range: one row per tag entry
    with a variant, carrying the event's device and time."""
    lo, hi = check_range(start, end)
    return (events
            .where((F.col("event_name") == F.lit(step_name)) & F.col("device_id").isNotNull()
                   & in_days(events, "timestamp", lo, hi))
            .select("device_id", "timestamp", F.inline_outer("experiments"))
            .where(F.col("variant").isNotNull() & F.col("name").isNotNull())
            .withColumnRenamed("name", "experiment_id"))


def _require(experiment_id: str | None) -> str:
    if not experiment_id:
        raise ValueError("an experiment id is required")
    return experiment_id


def exposures(rows: DataFrame) -> DataFrame:
    """First exposure date per ``(device_id, experiment_id, variant)``."""
    return (rows.groupBy("device_id", "experiment_id", "variant")
            .agg(F.min(utc_date("timestamp")).alias("exp_date")))


def exposure_from_events(events: DataFrame, experiment_id: str, start, end) -> DataFrame:
    """Dated exposures of one experiment from participation events."""
    rows = participation_rows(events, start, end, _require(experiment_id))
    return exposures(rows)


def exposure_from_tags(events: DataFrame, experiment_id: str, step_name: str,
                       start, end) -> DataFrame:
    """Dated exposures of one experiment from tags on step-one events."""
    rows = tag_rows(events, step_name, start, end).where(
        F.col("experiment_id") == F.lit(_require(experiment_id)))
    return exposures(rows)


def membership_from_events(events: DataFrame, experiment_id: str, start, end) -> DataFrame:
    """Undated ``(device_id, variant)`` pairs from participation events."""
    rows = participation_rows(events, start, end, _require(experiment_id))
    return rows.select("device_id", "variant").distinct()


def membership_from_tags(events: DataFrame, pattern: str, step_name: str,
                         start, end) -> DataFrame:
    """Undated ``(device_id, variant)`` pairs from tags whose experiment name
    matches a case-sensitive SQL ``LIKE`` pattern."""
    rows = tag_rows(events, step_name, start, end).where(
        F.col("experiment_id").like(pattern))
    return rows.select("device_id", "variant").distinct()


def first_exposure(rows: DataFrame, by: Sequence[str] = ("device_id",)) -> DataFrame:
    """Each device's first variant: earliest timestamp, then least variant
    name; ``exp_date`` is the UTC date of that first exposure, which is also
    the earliest date of that variant."""
    first = F.min(F.struct("timestamp", "variant"))
    return (rows.groupBy(*by).agg(first.alias("_f"))
            .select(*by, F.col("_f.variant").alias("variant"),
                    utc_date(F.col("_f.timestamp")).alias("exp_date")))


def _gate(units: DataFrame, exposed: DataFrame, dated: bool) -> DataFrame:
    ex = exposed.select(F.col("device_id").alias("_x_device"), "variant",
                        *(["exp_date"] if dated else []))
    cond = units["device_id"] == ex["_x_device"]
    if dated:
        cond = cond & (ex["exp_date"] <= units["date"])
    return units.join(ex, cond, "inner")


def _unit_columns(units: DataFrame) -> list[str]:
    lead = [c for c in ("device_id", "session_id", "date") if c in units.columns]
    rest = [c for c in units.columns if c not in lead]
    return [*lead, "variant", *rest]


def exposure_gate(units: DataFrame, exposed: DataFrame) -> DataFrame:
    """Units of devices exposed on or before the unit's date, once per such
    variant; a crossover device can give a unit two rows."""
    return _gate(units, exposed, dated=True).select(*_unit_columns(units))


def assign_first_variant(units: DataFrame, first: DataFrame) -> DataFrame:
    """Units of devices whose first variant was seen on or before the unit's
    date, with that variant."""
    return _gate(units, first, dated=True).select(*_unit_columns(units))


def assign_memberships(units: DataFrame, members: DataFrame) -> DataFrame:
    """Every unit of a member device, once per variant it belongs to."""
    return _gate(units, members, dated=False).select(*_unit_columns(units))


CROSSOVER_MODES = ("first", "all")


def experiment_rows(units: DataFrame, exposure_rows: DataFrame, crossover: str = "first",
                    dated: bool = True) -> DataFrame:
    """Funnel units of exposed devices with a variant, in one call.

    ``exposure_rows`` holds ``device_id, variant, timestamp`` exposure rows
    (from ``participation_rows`` or ``tag_rows``).  ``crossover="first"``
    gives each device the variant it saw first; ``"all"`` counts a unit once
    in every variant its device saw.  ``dated`` gates units to exposures on
    or before their date; undated membership counts every unit.
    """
    if crossover not in CROSSOVER_MODES:
        raise ValueError(f"unknown crossover {crossover!r}; use one of {CROSSOVER_MODES}")
    if crossover == "first":
        first = first_exposure(exposure_rows)
        if dated:
            return assign_first_variant(units, first)
        return assign_memberships(units, first.select("device_id", "variant"))
    if dated:
        per_variant = (exposure_rows.groupBy("device_id", "variant")
                       .agg(F.min(utc_date("timestamp")).alias("exp_date")))
        return exposure_gate(units, per_variant)
    return assign_memberships(units, exposure_rows.select("device_id", "variant").distinct())


def crossovers(rows: DataFrame) -> DataFrame:
    """``(experiment_id, device_id)`` seen in two or more variants, with the
    sorted distinct variants and the first variant."""
    return (rows.groupBy("experiment_id", "device_id")
            .agg(F.array_sort(F.collect_set("variant")).alias("variants"),
                 F.min(F.struct("timestamp", "variant")).alias("_f"))
            .where(F.size("variants") >= 2)
            .select("experiment_id", "device_id", "variants",
                    F.col("_f.variant").alias("first_variant")))


def sample_ratio(rows: DataFrame) -> DataFrame:
    """Devices per variant of each experiment (each device once, in its
    first variant), its share, and Pearson's chi-square test of equal shares
    over the experiment's observed variants.

    Totals and the statistic come from windows over each experiment's few
    variant rows, so the device-level work runs once.
    """
    firsts = first_exposure(rows, ("experiment_id", "device_id"))
    counts = firsts.groupBy("experiment_id", "variant").agg(
        F.count(F.lit(1)).alias("devices"))
    per_exp = Window.partitionBy("experiment_id")
    total = F.sum("devices").over(per_exp)
    k = F.count(F.lit(1)).over(per_exp)
    with_totals = counts.select("experiment_id", "variant", "devices",
                                total.alias("_total"), k.alias("_k"))
    expected = F.col("_total") / F.col("_k")
    term = F.pow(F.col("devices") - expected, 2) / expected
    out = with_totals.withColumn("chi_square", F.sum(term).over(per_exp))
    return out.select(
        "experiment_id", "variant", F.col("devices").cast("bigint").alias("devices"),
        (F.col("devices") / F.col("_total")).alias("share"),
        F.col("chi_square").cast("double").alias("chi_square"),
        F.when(F.col("_k") <= 1, F.lit(1.0))
        .otherwise(chi_square_p_value(F.col("chi_square"), F.col("_k") - 1))
        .alias("p_value"))


def significance(rows: DataFrame, steps: Sequence | None = None,
                 control: str = "control") -> DataFrame:
    """Per treatment variant and later step: conversion from step one, the
    control's, and a pooled two-proportion z-test with its two-sided p-value.

    Flag sums per variant are computed first; the tests run on that handful
    of rows, reading the control's sums through a window by step name, so
    the funnel rows are computed once.
    """
    labels = step_labels(rows, steps)
    sums = funnel_counts(rows, labels, ("variant",))
    long = sums.select(
        "variant",
        F.inline(F.array(*[F.struct(F.lit(c).alias("step_name"),
                                    F.col(labels[0]).alias("n"), F.col(c).alias("x"))
                           for c in labels[1:]])))
    by_step = Window.partitionBy("step_name")
    is_control = F.col("variant") == F.lit(control)
    tests = (long
             .withColumn("n_c", F.max(F.when(is_control, F.col("n"))).over(by_step))
             .withColumn("x_c", F.max(F.when(is_control, F.col("x"))).over(by_step))
             .where(~is_control | F.col("variant").isNull()))
    n, x, nc, xc = (F.col(c).cast("double") for c in ("n", "x", "n_c", "x_c"))
    rate = F.when(n > 0, x / n)
    control_rate = F.when(nc > 0, xc / nc)
    pooled = (x + xc) / (n + nc)
    var = pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / n + F.lit(1.0) / nc)
    z = F.when((n > 0) & (nc > 0) & (var > 0), (rate - control_rate) / F.sqrt(var))
    return (tests.select("variant", "step_name", rate.alias("rate"),
                         control_rate.alias("control_rate"), z.alias("z"))
            .withColumn("p_value", normal_p_value(F.col("z"))))


# Cumulative Poisson(1) probabilities P(X <= k) for k = 0..11, used to turn a
# uniform draw into a bootstrap weight.
_POISSON1_CDF = tuple(
    sum(math.exp(-1.0) / math.factorial(i) for i in range(k + 1)) for k in range(12))


def _poisson_weight(u: F.Column) -> F.Column:
    w = F.lit(len(_POISSON1_CDF))
    for k in reversed(range(len(_POISSON1_CDF))):
        w = F.when(u < F.lit(_POISSON1_CDF[k]), F.lit(k)).otherwise(w)
    return w


def bootstrap_intervals(rows: DataFrame, steps: Sequence | None = None,
                        replicates: int = 200, level: float = 0.95,
                        seed: int = 7) -> DataFrame:
    """Percentile bootstrap intervals for each variant's step conversion
    (step count over step-one count), resampling devices.

    Units are first summed per device and variant, so the bootstrap works on
    one row per device.  Each device then gets an independent Poisson(1)
    weight per replicate, drawn from a seeded hash, which is the streaming
    form of resampling with replacement and needs no shuffle of the devices.
    Replicate sums are aggregated per variant and replicate; the interval is
    read from their quantiles.
    """
    labels = step_labels(rows, steps)
    per_device = rows.groupBy("variant", "device_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in labels])
    rep = per_device.select(
        "variant", "device_id", *labels,
        F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))
    u = (F.pmod(F.xxhash64(F.lit(seed), "device_id", "replicate"), F.lit(1 << 30))
         / F.lit(float(1 << 30)))
    weighted = rep.withColumn("_w", _poisson_weight(u))
    sums = weighted.groupBy("variant", "replicate").agg(
        *[F.sum(F.col(c) * F.col("_w")).alias(c) for c in labels])
    long = sums.select(
        "variant", "replicate",
        F.inline(F.array(*[F.struct(F.lit(c).alias("step_name"),
                                    F.when(F.col(labels[0]) > 0,
                                           F.col(c) / F.col(labels[0])).alias("rate"))
                           for c in labels[1:]])))
    alpha = (1.0 - level) / 2.0
    q = F.percentile_approx("rate", [alpha, 0.5, 1.0 - alpha], 10_000)
    point = per_device.groupBy("variant").agg(
        *[F.sum(c).alias(c) for c in labels]).select(
        "variant",
        F.inline(F.array(*[F.struct(F.lit(c).alias("step_name"),
                                    F.when(F.col(labels[0]) > 0,
                                           F.col(c) / F.col(labels[0])).alias("rate"))
                           for c in labels[1:]])))
    intervals = (long.groupBy("variant", "step_name")
                 .agg(q.alias("_q"), F.count("rate").alias("replicates"))
                 .select("variant", "step_name", F.col("_q")[0].alias("lower"),
                         F.col("_q")[1].alias("median"), F.col("_q")[2].alias("upper"),
                         "replicates"))
    return point.join(intervals, ["variant", "step_name"], "left").select(
        "variant", "step_name", "rate", "lower", "median", "upper", "replicates")
