"""Approximate and sampled queries against their exact counterparts."""

import math

from pyspark.sql import functions as F

from eventlens.plans import activity_jobs, funnel_jobs


def test_approx_daily_devices_within_five_percent(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    exact = {r.event_date: r.devices for r in activity_jobs._valid(spark, folder)
             .groupBy("event_date").agg(F.count_distinct("device_id").alias("devices")).collect()}
    approx = {r.event_date: r.devices for r in
              activity_jobs.approx_daily_active_devices(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n and approx[day] >= 1


def test_approx_funnel_devices_within_five_percent(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rows = funnel_jobs.funnel_session(spark, folder)
    steps = ["template_view", "editor_open", "export_tap", "purchase"]
    exact = {r.date: r for r in rows.groupBy("date").agg(*[
        F.count_distinct(F.when(F.col(s) == 1, F.col("device_id"))).alias(s) for s in steps])
        .collect()}
    for r in funnel_jobs.approx_funnel_devices(spark, folder).collect():
        for s in steps:
            want = exact[r.date][s]
            assert (r[s] == 0) if want == 0 else abs(r[s] - want) <= 0.05 * want


def test_quantiles_within_rank_tolerance(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    times = funnel_jobs.funnel_step_times(spark, folder)
    secs = (times.where(F.col("purchase_at").isNotNull())
            .select("date", ((F.unix_micros("purchase_at") - F.unix_micros("template_view_at"))
                             / 1e6).alias("s")))
    by_day = {}
    for r in secs.collect():
        by_day.setdefault(r.date, []).append(r.s)
    for r in funnel_jobs.time_to_convert_quantiles(spark, folder).collect():
        vals = sorted(by_day[r.date])
        n = len(vals)
        assert r.converted == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)


def test_sampled_counts_are_deterministic_and_scaled(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    a = sorted(map(tuple, funnel_jobs.sampled_funnel_counts(spark, folder).collect()))
    b = sorted(map(tuple, funnel_jobs.sampled_funnel_counts(spark, folder).collect()))
    assert a == b
    full = funnel_jobs.sampled_funnel_counts(spark, folder, fraction=1.0)
    report = funnel_jobs.funnel_report_table(spark, folder).groupBy("date").agg(
        F.sum("template_view").alias("t"))
    got = {r.date: r.template_view for r in full.collect()}
    assert got == {r.date: r.t for r in report.collect()}
