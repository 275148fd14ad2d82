"""Streams fed in arrival order over several micro-batches: lateness and
re-delivery rules of the event store, and kept-current tables that end
equal to their batch counterparts."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.plans import activity_jobs, funnel_jobs, store_jobs
from eventlens.sources import tables
from eventlens.sources.event_store import is_valid
from eventlens.streaming import jobs as stream_jobs


@pytest.fixture(scope="module")
def landing(spark, data_dir, tmp_path_factory):
    """The odd tables with the event log split into monthly files by arrival,
    appended oldest first so the stream reads them in arrival order."""
    src = str(data_dir / "odd")
    root = str(tmp_path_factory.mktemp("landing"))
    for name in ("installs", "countries", "date_ranges"):
        tables.read_table(spark, src, name).write.parquet(tables.table_path(root, name))
    log = tables.app_events(spark, src).withColumn("_m", F.date_trunc("month", "received_at"))
    months = [r["_m"] for r in log.select("_m").distinct().orderBy("_m").collect()]
    target = tables.table_path(root, "app_events")
    for m in months:
        (log.where(F.col("_m") == F.lit(m)).drop("_m").coalesce(1)
         .write.mode("append").parquet(target))
    return src, root, len(months)


def expected_non_late(raw: pd.DataFrame) -> tuple[set, set]:
    """Event ids with at least one non-late valid copy, and all valid ids."""
    valid = raw[raw["_valid"]].sort_values("received_at", kind="stable")
    keep, best = set(), None
    for eid, ts in zip(valid["event_id"], valid["timestamp"]):
        if best is None or ts >= best - pd.Timedelta(hours=72):
            keep.add(eid)
        best = ts if best is None else max(best, ts)
    return keep, set(valid["event_id"])


def test_store_stream_keeps_every_non_late_event_once(spark, landing, tmp_path):
    src, root, months = landing
    out = stream_jobs.event_stream_load(spark, root, str(tmp_path), max_files_per_trigger=1)
    ids = [r.event_id for r in out.select("event_id").collect()]
    assert len(ids) == len(set(ids))
    raw = tables.app_events(spark, src).withColumn("_valid", is_valid()).toPandas()
    must, allowed = expected_non_late(raw)
    assert must <= set(ids) <= allowed
    assert months > 3


def test_kept_current_tables_equal_batch_results(spark, landing, tmp_path):
    src, root, _ = landing
    rows = lambda df: sorted(tuple(str(x) for x in r) for r in df.collect())
    got = stream_jobs.stream_daily_active_devices(spark, root, str(tmp_path / "dad"), max_files_per_trigger=2)
    assert rows(got) == rows(activity_jobs.daily_active_devices(spark, src))
    got = stream_jobs.stream_first_seen(spark, root, str(tmp_path / "fs"), max_files_per_trigger=2)
    assert rows(got) == rows(store_jobs.first_seen_merge(spark, src, str(tmp_path / "fsb")))
    got = stream_jobs.stream_session_funnel(spark, root, str(tmp_path / "sf"))
    assert rows(got) == rows(funnel_jobs.funnel_session(spark, src))


def test_hourly_counts_lie_between_exact_bounds(spark, landing, tmp_path):
    src, root, _ = landing
    got = stream_jobs.stream_hourly_event_counts(spark, root, str(tmp_path / "h")).toPandas()
    raw = tables.app_events(spark, src).withColumn("_valid", is_valid()).toPandas()
    must, _ = expected_non_late(raw)
    valid = raw[raw["_valid"]].drop_duplicates("event_id").copy()
    valid["hour"] = valid["timestamp"].dt.floor("h")
    upper = valid.groupby(["hour", "event_name"]).size()
    lower = valid[valid["event_id"].isin(must)].groupby(["hour", "event_name"]).size()
    got["hour"] = pd.to_datetime(got["window_start"])
    if got["hour"].dt.tz is None and upper.index.levels[0].tz is not None:
        got["hour"] = got["hour"].dt.tz_localize("UTC")
    seen = {(h, n): v for h, n, v in zip(got["hour"], got["event_name"], got["events"])}
    for key, hi in upper.items():
        lo = lower.get(key, 0)
        value = seen.get(key, 0)
        assert lo <= value <= hi, key
    assert set(seen) <= set(upper.index)


def test_exposure_and_alert_streams_equal_their_sql(spark, landing, tmp_path):
    from eventlens.plans.expected_sql import expected_sql
    from sql_compare import compare, duck

    src, root, _ = landing
    sql, con = expected_sql(), duck(src)
    got = stream_jobs.stream_first_exposures(spark, root, str(tmp_path / "x"), max_files_per_trigger=2)
    assert compare(got, con, sql["stream_first_exposures"]) is None
    got = stream_jobs.stream_late_event_alerts(spark, root, str(tmp_path / "a"), max_files_per_trigger=2)
    assert compare(got, con, sql["stream_late_event_alerts"]) is None
