"""Ordered conversion funnels.

A funnel is a list of steps.  Its unit is a ``(device_id, date,
session_id)`` that has a step-one event; rows without a session form one
unit per device and day.  ``t1`` is the unit's earliest step-one time and
``tk`` its earliest step-k time at or after ``t(k-1)`` (equal times count),
found only in units with a session.  A missed step leaves every later step
missed, so the 0/1 flags never rise from left to right.  A session that
crosses midnight is two units.

Plan shape.  The event log is scanned once, keeping rows of any step name
in the date range with one boolean per step.  Those narrow rows are
shuffled once by unit key, and chained window minima compute ``t1..tk``
inside each unit.  No step-1 x step-k pairs are formed and no unit is
collected into an array, so the work is linear in the step rows and the
window buffers spill when a unit is large.

Skew.  One device id may carry a large share of all rows (a zeroed
advertising id).  Its sessions are separate units, so they spread over
tasks.  Its rows without a session would be one unit per day, so those
rows, which can only ever set ``t1``, are salted across
``null_session_buckets`` sub-units and merged again by a partially
aggregated group-by over unit rows.  Device grain reduces sessions to one
row per device and day with a partially aggregated ``min`` over a struct,
which also collapses a hot device on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.dates import check_range, in_days, utc_date
from eventlens.functions.steps import Step, as_steps
from eventlens.operators.events import (event_filter, event_normalize, event_scan,
                                        new_old_label)
from eventlens.session import shared_dir

UNIT_KEY = ("device_id", "date", "session_id")
GRAINS = ("session", "device", "event")
STRATEGIES = ("window", "join")


def _t(k: int) -> str:
    return f"_t{k}"


def _step_rows(events: DataFrame, steps: list[Step], start, end,
               null_session_buckets: int, extra: Sequence[str] = ()) -> DataFrame:
    """Rows of any step in range, narrowed to the unit key, time, step-1
    attributes and one boolean per step."""
    lo, hi = check_range(start, end)
    names = sorted({s.name for s in steps})
    flags = [s.matches().alias(f"_s{i}") for i, s in enumerate(steps)]
    rows = (events
            .where(F.col("event_name").isin(names) & F.col("device_id").isNotNull()
                   & in_days(events, "timestamp", lo, hi))
            .select("device_id", "session_id", utc_date("timestamp").alias("date"),
                    "timestamp", "platform",
                    F.lower("country_code").alias("country_code"), *extra, *flags))
    has_session = F.col("session_id").isNotNull()
    any_step = F.lit(False)
    for i in range(len(steps)):
        any_step = any_step | F.col(f"_s{i}")
    salt = F.when(~has_session, F.pmod(
        F.xxhash64("timestamp", "platform", "country_code"),
        F.lit(null_session_buckets))).otherwise(F.lit(0))
    return (rows.where((has_session & any_step) | (~has_session & F.col("_s0")))
            .withColumn("_salt", salt))


def _salted_units(events: DataFrame, steps: list[Step], start, end,
                  null_session_buckets: int, extra: Sequence[str] = ()) -> DataFrame:
    """One row per unit (per salt bucket for session-less units) with
    ``_t0.._t{k-1}`` and ``_first``, the step-one row at ``t1``.

    ``_first`` is ``(t1, platform, country_code)`` with NULL-first flags, so
    among tied step-one rows the least platform, then country, then
    ``extra`` columns, wins.
    """
    rows = _step_rows(events, steps, start, end, null_session_buckets, extra)
    w = Window.partitionBy("device_id", "date", "session_id", "_salt")
    ts = F.col("timestamp")
    has_session = F.col("session_id").isNotNull()
    rows = rows.withColumn(_t(0), F.min(F.when(F.col("_s0"), ts)).over(w))
    for k in range(1, len(steps)):
        reached = F.col(f"_s{k}") & has_session & (ts >= F.col(_t(k - 1)))
        rows = rows.withColumn(_t(k), F.min(F.when(reached, ts)).over(w))
    return (rows.groupBy("device_id", "date", "session_id", "_salt")
            .agg(*[F.min(_t(k)).alias(_t(k)) for k in range(len(steps))],
                 F.min(F.when(F.col("_s0"), _first_struct(extra))).alias("_first"))
            .where(F.col(_t(0)).isNotNull()))


def _first_struct(extra: Sequence[str] = ()) -> Column:
    return F.struct(
        F.col("timestamp").alias("t"),
        F.col("platform").isNotNull().alias("p_set"), F.col("platform").alias("platform"),
        F.col("country_code").isNotNull().alias("c_set"),
        F.col("country_code").alias("country_code"),
        *[c for name in extra for c in (F.col(name).isNotNull().alias(f"{name}_set"), F.col(name))])


def _joined_units(events: DataFrame, steps: list[Step], start, end,
                  null_session_buckets: int) -> DataFrame:
    """The same unit rows as ``_salted_units``, found without a window.

    For a log where one session may hold a large share of all rows, every
    step here is either a group-by with map-side partial aggregation or an
    equi-join whose skewed partitions adaptive execution splits: ``t1`` is
    the minimum step-one time per unit; ``tk`` joins step-k rows to the units
    that reached step k-1 and keeps the minimum time at or after ``t(k-1)``.
    The narrow step rows and each step's unit times are checkpointed to the
    shared folder, so the log is scanned once and each plan stays short.
    """
    shared_dir(events.sparkSession)
    key = list(UNIT_KEY)
    rows = _step_rows(events, steps, start, end, null_session_buckets).drop("_salt")
    rows = rows.checkpoint()
    tables = [rows.where(F.col("_s0")).groupBy(*key)
              .agg(F.min("timestamp").alias(_t(0)), F.min(_first_struct()).alias("_first"))
              .checkpoint()]
    for k in range(1, len(steps)):
        prev = (tables[-1].where(F.col("session_id").isNotNull())
                .select(*key, F.col(_t(k - 1)).alias("_prev")))
        cand = rows.where(F.col(f"_s{k}") & F.col("session_id").isNotNull()).select(
            *key, F.col("timestamp").alias("_ts"))
        reached = (cand.join(prev, key).where(F.col("_ts") >= F.col("_prev"))
                   .groupBy(*key).agg(F.min("_ts").alias(_t(k))))
        tables.append(reached.checkpoint())
    units = tables[0]
    for table in tables[1:]:
        units = units.join(table, key, "left")
    return units.withColumn("_salt", F.lit(0))


def _units(events: DataFrame, steps: list[Step], start, end, null_session_buckets: int,
           strategy: str) -> DataFrame:
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; use one of {STRATEGIES}")
    build = _salted_units if strategy == "window" else _joined_units
    return build(events, steps, start, end, null_session_buckets)


def _session_units(events: DataFrame, steps: list[Step], start, end,
                   null_session_buckets: int, strategy: str = "window") -> DataFrame:
    salted = _units(events, steps, start, end, null_session_buckets, strategy)
    if strategy == "join":
        return salted.drop("_salt")
    return (salted.groupBy(*UNIT_KEY)
            .agg(*[F.min(_t(k)).alias(_t(k)) for k in range(len(steps))],
                 F.min("_first").alias("_first")))


def _flags(steps: list[Step]) -> list[Column]:
    return [F.col(_t(k)).isNotNull().cast("int").alias(s.column)
            for k, s in enumerate(steps)]


def funnel_step_times(events: DataFrame, steps: Sequence, start, end,
                      null_session_buckets: int = 64, strategy: str = "window") -> DataFrame:
    """Per unit, the time each step was first reached in order.

    Columns: ``device_id, session_id, date`` and ``<label>_at`` per step;
    once one time is NULL all later ones are.  ``strategy="join"`` trades
    the single shuffle of the window chain for one join per step that stays
    balanced even when one session holds a large share of all rows.
    """
    steps = as_steps(steps)
    units = _session_units(events, steps, start, end, null_session_buckets, strategy)
    return units.select(
        "device_id", "session_id", "date",
        *[F.col(_t(k)).alias(f"{s.column}_at") for k, s in enumerate(steps)])


def funnel_session(events: DataFrame, installs_by_day: DataFrame, steps: Sequence,
                   start, end, null_session_buckets: int = 64,
                   strategy: str = "window") -> DataFrame:
    """One row per session unit with a 0/1 flag per ordered step.

    ``platform`` and ``country_code`` come from the step-one row at ``t1``;
    ``new_old`` marks a device that installed the app on the unit's date.
    ``strategy`` is ``"window"`` (one shuffle) or ``"join"`` (balanced under
    a hot session; see ``funnel_step_times``).
    """
    steps = as_steps(steps)
    units = _session_units(events, steps, start, end, null_session_buckets, strategy)
    rows = units.select(
        "device_id", "session_id", "date",
        F.col("_first.platform").alias("platform"),
        F.col("_first.country_code").alias("country_code"), *_flags(steps))
    labelled = new_old_label(rows, installs_by_day)
    return labelled.select("device_id", "session_id", "date", "platform",
                           "country_code", "new_old", *[s.column for s in steps])


def funnel_by_first_event(events: DataFrame, steps: Sequence, start, end, column: str,
                          null_session_buckets: int = 64) -> DataFrame:
    """Session units reaching each step by date and by ``column`` of the unit's first event.

    The first event is the step-one row at ``t1`` that also gives a unit its
    platform and country, so later changes of ``column`` do not split a unit.
    """
    steps = as_steps(steps)
    salted = _salted_units(events, steps, start, end, null_session_buckets, (column,))
    units = salted.groupBy(*UNIT_KEY).agg(*[F.min(_t(k)).alias(_t(k)) for k in range(len(steps))],
                                          F.min("_first").alias("_first"))
    rows = units.select("date", F.col(f"_first.{column}").alias(column), *_flags(steps))
    return funnel_counts(rows, steps, ("date", column))


def funnel_device(events: DataFrame, installs_by_day: DataFrame, steps: Sequence,
                  start, end, null_session_buckets: int = 64,
                  strategy: str = "window") -> DataFrame:
    """One row per device and day, following only the session that holds the
    day's first step-one event.

    Among units tied on ``t1`` the one with no ``t2`` wins, then the least
    ``t2``, then the least session id with NULL first.  A conversion in a
    later session of the day is not counted.
    """
    steps = as_steps(steps)
    salted = _units(events, steps, start, end, null_session_buckets, strategy)
    t2 = F.col(_t(1)) if len(steps) > 1 else F.lit(None).cast("timestamp")
    pick = F.struct(
        F.col(_t(0)).alias("t1"), t2.isNotNull().alias("t2_set"), t2.alias("t2"),
        F.col("session_id").isNotNull().alias("s_set"),
        F.col("session_id").alias("session_id"),
        F.col("_first").alias("first"),
        *[F.col(_t(k)).alias(_t(k)) for k in range(len(steps))])
    best = salted.groupBy("device_id", "date").agg(F.min(pick).alias("_pick"))
    rows = best.select(
        "device_id", "date", F.col("_pick.session_id").alias("session_id"),
        F.col("_pick.first.platform").alias("platform"),
        F.col("_pick.first.country_code").alias("country_code"),
        *[F.col(f"_pick.{_t(k)}").isNotNull().cast("int").alias(s.column)
          for k, s in enumerate(steps)])
    labelled = new_old_label(rows, installs_by_day)
    return labelled.select("device_id", "date", "session_id", "platform",
                           "country_code", "new_old", *[s.column for s in steps])


def funnel_single_step(events: DataFrame, installs_by_day: DataFrame, step: Step | str,
                       start, end) -> DataFrame:
    """A one-step funnel at event grain: one row per step event.

    Repeated rows stay repeated; the install side is distinct per device and
    day, so duplicate install records never multiply rows.
    """
    step = as_steps([step])[0]
    scanned = event_filter(event_scan(events, step.name, start, end), step)
    rows = new_old_label(event_normalize(scanned), installs_by_day)
    return (rows.where(F.col("device_id").isNotNull())
            .select("device_id", "session_id", "date", "platform", "country_code",
                    "new_old", F.lit(1).alias(step.column)))


def funnel_rows(events: DataFrame, installs_by_day: DataFrame, steps: Sequence,
                start, end, grain: str = "session", strategy: str = "window") -> DataFrame:
    """Funnel rows at the chosen grain: ``session``, ``device`` or ``event``."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; use one of {GRAINS}")
    if grain == "session":
        return funnel_session(events, installs_by_day, steps, start, end, strategy=strategy)
    if grain == "device":
        return funnel_device(events, installs_by_day, steps, start, end, strategy=strategy)
    steps = as_steps(steps)
    if len(steps) != 1:
        raise ValueError("event grain takes exactly one step")
    return funnel_single_step(events, installs_by_day, steps[0], start, end)


def step_labels(rows: DataFrame, steps: Sequence | None) -> list[str]:
    if steps is not None:
        return [s.column for s in as_steps(steps)]
    fixed = {"device_id", "session_id", "date", "platform", "country_code",
             "new_old", "variant"}
    return [c for c in rows.columns if c not in fixed]


def funnel_counts(rows: DataFrame, steps: Sequence | None = None,
                  by: Sequence[str] = ("date", "new_old")) -> DataFrame:
    """Units reaching each step per group: the sum of each 0/1 flag.

    An empty ``by`` gives one grand-total row.
    """
    labels = step_labels(rows, steps)
    return rows.groupBy(*by).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in labels])


def funnel_rates(rows: DataFrame, steps: Sequence | None = None,
                 by: Sequence[str] = ("date", "new_old")) -> DataFrame:
    """Each step's unit count over step one's, per group, unrounded.

    Relative to step one, not to the previous step; NULL where step one has
    no units.
    """
    labels = step_labels(rows, steps)
    first = F.sum(labels[0])
    return rows.groupBy(*by).agg(
        *[F.try_divide(F.sum(c).cast("double"), first.cast("double")).alias(c)
          for c in labels])


def funnel_dropoff(rows: DataFrame, steps: Sequence | None = None,
                   by: Sequence[str] = ("date",)) -> DataFrame:
    """Per group and step: units, the share kept from the previous step and
    from step one, as one row per step."""
    labels = step_labels(rows, steps)
    counts = funnel_counts(rows, labels, by)
    entries = []
    for i, c in enumerate(labels):
        prev = F.col(labels[i - 1]) if i else F.lit(None).cast("bigint")
        entries.append(F.struct(
            F.lit(i + 1).alias("step"), F.lit(c).alias("step_name"),
            F.col(c).alias("units"), prev.alias("_prev"),
            F.col(labels[0]).alias("_first")))
    long = counts.select(*by, F.inline(F.array(*entries)))
    share = lambda num, den: F.when(den > 0, num.cast("double") / den.cast("double"))
    return long.select(
        *by, "step", "step_name", "units",
        share(F.col("units"), F.col("_prev")).alias("from_previous"),
        share(F.col("units"), F.col("_first")).alias("from_first"))


def funnel_rollup(rows: DataFrame, steps: Sequence | None = None,
                  by: Sequence[str] = ("date", "new_old")) -> DataFrame:
    """Counts per group with hierarchical subtotals and a grand total.

    A NULL in a grouping column marks a subtotal row.
    """
    labels = step_labels(rows, steps)
    return rows.rollup(*by).agg(*[F.sum(c).cast("bigint").alias(c) for c in labels])


def time_to_convert(step_times: DataFrame, first_at: str, last_at: str,
                    by: Sequence[str] = ("date",)) -> DataFrame:
    """Per group, converted units and the mean and max seconds from the
    first step to the last, with microsecond precision."""
    seconds = (F.unix_micros(F.col(last_at)) - F.unix_micros(F.col(first_at))) / F.lit(1e6)
    return (step_times.where(F.col(last_at).isNotNull())
            .groupBy(*by)
            .agg(F.count(F.lit(1)).alias("converted"),
                 F.avg(seconds).alias("mean_seconds"),
                 F.max(seconds).alias("max_seconds")))


def conversion_seconds(step_times: DataFrame, first_at: str, last_at: str) -> DataFrame:
    """Converted units with their duration from the first step to the last."""
    seconds = (F.unix_micros(F.col(last_at)) - F.unix_micros(F.col(first_at))) / F.lit(1e6)
    return (step_times.where(F.col(last_at).isNotNull())
            .select("device_id", "session_id", "date", seconds.alias("seconds")))


def time_to_convert_quantiles(step_times: DataFrame, first_at: str, last_at: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Per date: exact converted count and approximate p50 and p90 seconds.

    ``percentile_approx`` keeps a bounded-size sketch per group (rank error
    about 1/accuracy of the group size), merged across tasks.
    """
    durations = conversion_seconds(step_times, first_at, last_at)
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return (durations.groupBy("date")
            .agg(F.count(F.lit(1)).alias("converted"), q.alias("_q"))
            .select("date", "converted", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def approx_step_devices(rows: DataFrame, steps: Sequence | None = None,
                        by: Sequence[str] = ("date",), rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per group that reached each step in some
    unit.  Each count is a HyperLogLog++ sketch merged across tasks; a step
    nobody reached counts exactly 0."""
    labels = step_labels(rows, steps)
    return rows.groupBy(*by).agg(*[
        F.approx_count_distinct(F.when(F.col(c) == 1, F.col("device_id")), rsd)
        .alias(c) for c in labels])


def sampled_funnel_counts(rows: DataFrame, steps: Sequence | None = None,
                          by: Sequence[str] = ("date",), fraction: float = 0.1,
                          seed: int = 17) -> DataFrame:
    """Funnel counts estimated from a fixed fraction of devices, scaled up.

    A device is in the sample when a seeded hash of its id falls below the
    fraction, so the same devices are chosen on every run and every day;
    all of a sampled device's units are kept.  ``sampled_units`` tells how
    many units the estimate rests on.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    labels = step_labels(rows, steps)
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.lit(seed), F.col("device_id")), F.lit(buckets)) < F.lit(
        int(round(fraction * buckets)))
    scale = 1.0 / fraction
    return (rows.where(keep).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("sampled_units"),
                 *[F.round(F.sum(c) * F.lit(scale)).cast("bigint").alias(c)
                   for c in labels]))
