"""Studies of devices over days and ranges against brute force, hand-worked cases and simulation.

All rows here are made up for the tests, unless a test reads the data folder.
"""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from events_builder import UTC, event, events_df, ts
from pyspark.sql import functions as F

from eventlens.functions.stats import even_split_p
from eventlens.operators import experiment_effects, reach
from eventlens.operators.frequent_paths import frequent_event_paths
from eventlens.operators.limited_funnels import funnel_within_limit
from eventlens.operators.range_effects import events_in_ranges
from eventlens.operators.retention import return_survival
from eventlens.plans import study_jobs
from eventlens.sources import tables
from eventlens.sources.event_store import valid_events, valid_rows

STEPS = ["search", "share", "signup"]


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 10**7])
def test_limited_funnel_equals_every_possible_chain(spark, bucket_seconds):
    rng = random.Random(4)
    start, rows = dt.datetime(2025, 10, 1, tzinfo=UTC), []
    for device in range(40):
        # Coarse times, so that ties happen.
        rows += [event(rng.choice([*STEPS, "error"]), f"d{device}", None, start + dt.timedelta(minutes=20 * rng.randint(0, 60)))
                 for _ in range(rng.randint(1, 9))]
    limit = dt.timedelta(hours=3)
    expected = {}
    for device in {r[2] for r in rows}:
        times = {s: [r[4] for r in rows if r[2] == device and r[1] == s] for s in STEPS}
        for k in range(1, 4):
            chains = [c[-1] - c[0] for c in itertools.product(*[times[s] for s in STEPS[:k]]) if list(c) == sorted(c) and c[-1] - c[0] <= limit]
            if chains:
                expected[device] = (k, min(chains).total_seconds())
    got = funnel_within_limit(events_df(spark, rows + rows[:20]), STEPS, "2025-10-01", "2025-10-31", 3 / 24, bucket_seconds)
    assert {r.device_id: (r.steps_reached, r.seconds) for r in got.collect()} == expected
    with pytest.raises(ValueError):
        funnel_within_limit(events_df(spark, rows), ["search", "search"], "2025-10-01", "2025-10-31")


def test_frequent_paths_equal_all_subsequences(spark):
    rng = random.Random(8)
    rows, sessions = [], []
    for s in range(60):
        names = rng.choices(["search", "share", "signup", "error"], weights=[5, 3, 2, 1], k=rng.randint(1, 7))
        sessions.append(names)
        rows += [event(n, f"d{s % 9}", f"s{s}", ts("2025-10-01 10:00") + dt.timedelta(seconds=i // 2)) for i, n in enumerate(names)]
    rows.append(event("search", "d1", None, "2025-10-01 10:00"))
    followed = Counter(p for names in sessions for p in {c for k in range(2, 8) for c in itertools.combinations(names, k)})
    got = frequent_event_paths(valid_rows(events_df(spark, rows + rows[:30])), 0.1).collect()
    assert {tuple(r.path): r.sessions for r in got} == {p: n for p, n in followed.items() if 10 * n >= 60}
    assert all(r.length == len(r.path) and r.share == r.sessions / 60 for r in got) and max(r.length for r in got) > 3
    assert frequent_event_paths(valid_rows(events_df(spark, [])), 0.1).count() == 0


def test_survival_counts_devices_as_long_as_they_were_seen(spark):
    # Four devices of one month, seen until the 11th: back after 2 days, never back (10 days), never back (4 days), back after 6.
    cohort = [("a", 1, [0, 2, 5]), ("b", 1, [0]), ("c", 7, [0]), ("d", 1, [0, 6]), ("e", 11, [0])]
    rows = spark.createDataFrame([(d, dt.date(2026, 3, day), o) for d, day, offsets in cohort for o in offsets],
                                 "device_id string, action_date date, retain_date int")
    got = {r.day_offset: r for r in return_survival(rows, "2026-03-11").collect()}
    assert [(got[i].at_risk, got[i].returned) for i in range(1, 11)] == [
        (4, 0), (4, 1), (3, 0), (3, 0), (2, 0), (2, 1), (1, 0), (1, 0), (1, 0), (1, 0)]
    assert got[1].not_returned == 1 and got[5].not_returned == 0.75 and got[10].not_returned == 0.375
    assert got[10].std_error == pytest.approx(0.375 * math.sqrt(1 / (4 * 3) + 1 / (2 * 1)))


def test_adjusted_effect_equals_plain_regression(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 30, 200)
    variant = rng.choice(["control", "new"], 200)
    y = 2 * x + rng.integers(0, 5, 200) + 3 * (variant == "new")
    rows = spark.createDataFrame([(str(i), v, int(a), int(b)) for i, (v, a, b) in enumerate(zip(variant, x, y))],
                                 "device_id string, variant string, before long, after long")
    got = {r.variant: r for r in experiment_effects.adjusted_effect(rows).collect()}
    z = y - np.polyfit(x, y, 1)[0] * (x - x.mean())
    own, control = z[variant == "new"], z[variant == "control"]
    assert got["new"].effect == pytest.approx(own.mean() - control.mean())
    assert got["new"].std_error == pytest.approx(math.sqrt(own.var(ddof=1) / len(own) + control.var(ddof=1) / len(control)))
    assert got["new"].std_error < math.sqrt(y.var() / 100) / 3 and got["control"].effect is None
    alone = experiment_effects.adjusted_effect(rows.where("device_id = '0'").withColumn("variant", F.lit("new"))).first()
    assert alone.mean == alone.adjusted_mean == y[0] and alone.effect is None and alone.std_error is None


def test_daily_readings_seldom_raise_false_alarms():
    # Buyers fall to either variant with equal chance, and the test is read after each.
    rng = random.Random(6)
    alarms = 0
    for _ in range(500):
        a = b = 0
        for _ in range(300):
            a, b = (a + 1, b) if rng.random() < 0.5 else (a, b + 1)
            if even_split_p(a, b) <= 0.05:
                alarms += 1
                break
    assert alarms <= 0.05 * 500
    assert even_split_p(0, 0) == 1 and even_split_p(90, 30) < 1e-4


def test_overlapping_ranges_count_a_day_once(spark):
    day = lambda text: dt.date.fromisoformat(text)
    ranges = spark.createDataFrame([
        ("a", "Trial", day("2025-01-01"), day("2025-10-03")), ("a", "trial", day("2025-10-02"), day("2025-10-05")),
        ("a", "trial", day("2025-10-06"), day("2027-01-01")), ("b", "trial", day("2025-10-04"), day("2025-10-04")),
        ("b", None, day("2025-10-01"), day("2025-10-01")), ("c", "promo", day("2025-12-01"), day("2025-12-02"))],
        "device_id string, label string, start_day date, end_day date")
    days = spark.createDataFrame([("a", day("2025-10-07"), 2.0), ("b", day("2025-10-04"), 1.0), ("b", day("2025-10-01"), 0.5)],
                                 "device_id string, event_date date, revenue double")
    got = events_in_ranges(ranges, days, "2025-10-01", "2025-10-10").collect()
    assert {tuple(r) for r in got} == {("trial", 2, 11, 9, 2, 1, 3.0, 0.5), (None, 1, 1, 9, 1, 1, 0.5, 1.0)}


def test_blocks_cover_each_day_of_a_range_once(spark):
    rng = random.Random(1)
    pairs = [(a, a + rng.choice([0, 1, 6, 99, 1500])) for a in rng.sample(range(20_000), 80)]
    rows = spark.createDataFrame(pairs, "first long, last long")
    for r in rows.select("first", "last", reach.covering_blocks(F.col("first"), F.col("last")).alias("blocks")).collect():
        days = [d for b in r.blocks for d in range(b.block << b.level, b.block + 1 << b.level)]
        assert sorted(days) == list(range(r["first"], r["last"] + 1))
        assert len(r.blocks) <= 2 * reach.TOP_LEVEL + 1500 // 256 + 1


def test_reach_is_close_to_exact_counts(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.01")
    got = {(r.range_id, r.region): r for r in study_jobs.reach_by_segment(spark, folder, scratch).collect()}
    regions = {r.country_code: r.region for r in tables.countries(spark, folder).collect()}
    events = valid_events(tables.app_events(spark, folder)).where("event_name in ('push_open', 'export_tap')")
    events = [(r.event_date, regions.get((r.country_code or "").strip().upper()), r.event_name, r.device_id) for r in events.collect()]
    ranges = study_jobs.dr.range_validation(tables.date_ranges(spark, folder)).where("status = 'ok' and label = 'report'").collect()
    assert len(got) == len(ranges) * 5 > 50
    for r in ranges:
        for region in set(regions.values()):
            a, b = ({d for day, where, name, d in events if where == region and name == n and r.start_day <= day <= r.end_day}
                    for n in ("push_open", "export_tap"))
            near = lambda value, exact, of: abs(value - exact) <= max(1, 0.05 * of)
            row = got[r.range_id, region]
            assert near(row.pushed, len(a), len(a)) and near(row.exporters, len(b), len(b))
            assert near(row.in_either, len(a | b), len(a | b)) and near(row.in_both, len(a & b), len(a | b))
