"""Streams of sessions and activations over several micro-batches, with late rows and repeated batches."""

import datetime as dt

import pytest
from events_builder import event, events_df, install, installs_df, ts
from pyspark.sql import functions as F

from eventlens.plans import activity_jobs
from eventlens.plans.expected_sql import expected_sql
from eventlens.sources import snapshots, tables
from eventlens.sources.event_store import valid_rows
from eventlens.streaming.install_activation import ACTIVATION_SCHEMA, current_activations, merge_activations, stream_install_activation
from eventlens.streaming.live_sessions import merged_sessions, session_parts, stream_live_sessions
from sql_compare import compare, duck


@pytest.fixture(scope="module")
def landing(spark, data_dir, tmp_path_factory):
    """The odd tables, with events and installs in monthly files by arrival."""
    src, root = str(data_dir / "odd"), str(tmp_path_factory.mktemp("landing"))
    for name in ("app_events", "installs"):
        table = tables.read_table(spark, src, name).withColumn("month", F.date_trunc("month", "received_at"))
        for (month,) in table.select("month").distinct().orderBy("month").collect():
            table.where(F.col("month") == F.lit(month)).drop("month").coalesce(1).write.mode("append").parquet(tables.table_path(root, name))
    return src, root


def test_activations_of_both_streams_equal_their_sql(spark, landing, tmp_path):
    src, root = landing
    got = stream_install_activation(spark, root, str(tmp_path), max_files_per_trigger=2)
    assert compare(got, duck(src), expected_sql()["stream_install_activation"]) is None


def test_a_late_install_takes_an_activation_back(spark, scratch):
    # Made-up installs and uses; each step is a micro-batch, and one is repeated.
    none = installs_df(spark, []).select("device_id", "timestamp")
    uses = lambda *times: valid_rows(events_df(spark, [event("editor_open", "a", "s", t) for t in times])).select("device_id", "timestamp", "event_date")
    put = lambda t: installs_df(spark, [install("a", "x", t, 1)]).select("device_id", "timestamp")
    state = lambda: [tuple(r)[1:] for r in current_activations(snapshots.read_current(spark, f"{scratch}/activations", ACTIVATION_SCHEMA)).collect()]
    local = lambda t: ts(t).astimezone().replace(tzinfo=None)
    merge_activations(spark, scratch, none, uses("2025-10-05 10:00", "2025-10-05 09:00"))
    assert state() == []
    for _ in range(2):
        merge_activations(spark, scratch, put("2025-10-05 08:00"), uses())
        assert state() == [(local("2025-10-05 08:00"), local("2025-10-05 09:00"))]
    merge_activations(spark, scratch, none, uses("2025-10-05 08:00", "2025-10-09 08:00"))
    assert state() == [(local("2025-10-05 08:00"), local("2025-10-05 08:00"))]
    merge_activations(spark, scratch, put("2025-10-03 08:00"), uses())
    assert state() == [(local("2025-10-03 08:00"), None)]
    merge_activations(spark, scratch, put("2025-10-07 08:00"), uses("2025-10-04 08:00"))
    assert state() == [(local("2025-10-03 08:00"), local("2025-10-04 08:00"))]


def test_pieces_of_sessions_join_across_a_late_event(spark):
    at = lambda minutes: ts("2025-10-01 10:00") + dt.timedelta(minutes=minutes)
    parts = lambda *minutes: session_parts(spark.createDataFrame([("a", at(m)) for m in minutes], "device_id string, timestamp timestamp"))
    first = merged_sessions(parts(0, 20, 50, 81, 111.5))
    assert sorted(r.events for r in first.collect()) == [1, 1, 3]
    assert [r.events for r in merged_sessions(first.unionByName(parts(60, 90))).collect()] == [7]


def test_live_sessions_equal_rebuilt_ones(spark, landing, tmp_path):
    src, root = landing
    got = stream_live_sessions(spark, root, str(tmp_path), max_files_per_trigger=1).collect()
    assert len({(r.device_id, r.session_start) for r in got}) == len(got)
    rebuilt = activity_jobs.session_rebuild(spark, src).groupBy("device_id", "session_start").agg(
        F.max("timestamp").alias("session_end"), F.count("*").alias("events")).collect()
    valid = valid_rows(tables.app_events(spark, src))
    newest = valid.agg(F.max("timestamp")).first()[0]
    first = valid.groupBy("event_id", "device_id").agg(F.min("received_at").alias("r"), F.min("timestamp").alias("t"))
    late = {r.device_id for r in first.where("r > t + interval 71 hours").select("device_id").distinct().collect()}
    on_time = lambda rows: {(r.device_id, r.session_start, r.session_end, r.events) for r in rows if r.device_id not in late}
    assert on_time(got) == on_time(rebuilt) and len(on_time(got)) > 1000
    assert all(r.closed == (r.session_end < newest - dt.timedelta(minutes=30)) for r in got)
    # A restart finds nothing new and returns the same sessions.
    assert sorted(stream_live_sessions(spark, root, str(tmp_path), max_files_per_trigger=1).collect()) == sorted(got)
