"""Stored tables survive reruns: loads, merges, refreshes and streams give
the same rows when run again, in pieces or out of order."""

import os

from pyspark.sql import functions as F

from eventlens.plans import funnel_jobs, store_jobs
from eventlens.sources import snapshots, tables
from eventlens.sources.event_store import read_event_store, valid_rows
from eventlens.streaming import jobs as stream_jobs


def rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_event_load_rerun_is_stable(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    first = rows(store_jobs.event_log_load(spark, folder, scratch))
    again = rows(store_jobs.event_log_load(spark, folder, scratch))
    assert first == again
    assert len({r[0] for r in first}) == len(first)
    version, path = snapshots.current_version(spark, os.path.join(scratch, "quarantine"))
    assert version == 2
    quarantine = spark.read.parquet(path)
    assert quarantine.count() > 0
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    # the first load's folders are still there: nothing was deleted
    assert len([p for p in os.listdir(os.path.join(scratch, "store")) if p.startswith("v")]) == 2


def test_install_merges_are_idempotent_and_order_free(spark, data_dir, scratch):
    installs = tables.installs(spark, str(data_dir / "odd"))
    halves = [installs.where(F.col("install_id") % 2 == k) for k in (0, 1)]
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    store_jobs.merge_installs(spark, a, installs)
    for part in (halves[1], halves[0], halves[1], installs):
        store_jobs.merge_installs(spark, b, part)
    assert rows(store_jobs.read_registry(spark, a)) == rows(store_jobs.read_registry(spark, b))


def test_first_seen_merges_are_idempotent(spark, data_dir, scratch):
    valid = valid_rows(tables.app_events(spark, str(data_dir / "sf0.001")))
    one, two = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    store_jobs.merge_first_seen(spark, one, valid)
    late = valid.where(F.col("event_date") >= "2026-01-01")
    early = valid.where(F.col("event_date") < "2026-01-01")
    for part in (late, early, late):
        store_jobs.merge_first_seen(spark, two, part)
    read = lambda p: store_jobs.read_first_seen(spark, p)
    assert rows(read(one)) == rows(read(two))
    store_jobs.merge_first_seen(spark, two, valid.where(F.lit(False)))
    store_jobs.compact_first_seen(spark, two)
    assert rows(read(one)) == rows(read(two))


def test_daily_refresh_reruns_replace_only_their_dates(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    table = os.path.join(scratch, "funnel")
    days = ["2025-10-01", "2025-10-02", "2025-10-03"]
    for day in days + days[:1]:
        store_jobs.refresh_funnel_day(spark, folder, table, day)
    stored = store_jobs.read_funnel_table(spark, table)
    direct = funnel_jobs.funnel_session(spark, folder, start=days[0], end=days[-1])
    assert rows(stored) == rows(direct)
    store_jobs.refresh_funnel_dates(spark, folder, table, days[1:])
    assert rows(store_jobs.read_funnel_table(spark, table)) == rows(direct)


def test_daily_refresh_runs_each_date_by_itself(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    table = os.path.join(scratch, "funnel")
    stored = store_jobs.funnel_daily_refresh(spark, folder, table, "2025-10-04", "2025-10-06")
    direct = funnel_jobs.funnel_session(spark, folder, start="2025-10-04", end="2025-10-06")
    assert rows(stored) == rows(direct)
    runs = spark.read.parquet(os.path.join(table, "_commits")).orderBy("version").collect()
    assert [r.part for r in runs] == ["2025-10-04", "2025-10-05", "2025-10-06", "2025-10-04"]
    assert len({r.path for r in runs}) == 4


def test_stream_restart_adds_nothing(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    first = rows(stream_jobs.event_stream_load(spark, folder, scratch))
    again = rows(stream_jobs.event_stream_load(spark, folder, scratch))
    assert first == again and len({r[0] for r in first}) == len(first)
    store = read_event_store(spark, os.path.join(scratch, "store"))
    assert store.count() == len(first)


def test_stream_first_seen_restart(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    first = rows(stream_jobs.stream_first_seen(spark, folder, scratch))
    assert first == rows(stream_jobs.stream_first_seen(spark, folder, scratch))
