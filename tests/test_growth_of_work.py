"""Work that grows with the log no faster than the log: what is shuffled, and what one task gets.

All rows here are made up for the tests.
"""

import pytest
from events_builder import event, events_df, install, installs_df, ts
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventlens.operators import frequent_paths, reach
from eventlens.plans import store_jobs
from eventlens.sources import event_store, snapshots, tables
from eventlens.sources.event_store import store_rows, valid_rows
from eventlens.streaming import jobs as stream_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_load_shuffles_whole_rows_once(spark, monkeypatch):
    monkeypatch.setattr(event_store, "FOLDER_ROWS", 3)
    rows = [event("search", "d", "s", "2025-10-01 10:00", event_id=i % 8, received=ts(f"2025-10-05 10:{i:02}")) for i in range(16)]
    loaded = store_rows(events_df(spark, rows))
    assert "hashpartitioning(event_id" not in plan_of(loaded)
    # One id whose copies have different dates and names.
    rows += [event("share", "d", "s", "2025-10-02 10:00", event_id=3, received=ts("2025-10-04 10:00"))]
    for got, third in ((loaded, "search"), (store_rows(events_df(spark, rows)), "share")):
        got = {r.event_id: r for r in got.collect()}
        assert len(got) == 8 == store_rows(events_df(spark, rows)).count() and got[3].event_name == third
        assert all(r.received_at.minute == i for i, r in got.items() if i != 3)


def test_stream_load_shuffles_whole_rows_once(spark, scratch, capsys, monkeypatch):
    log, plans = tables.table_path(scratch, "app_events"), []
    copies = event_store.first_copies
    monkeypatch.setattr(event_store, "first_copies", lambda df, *a: plans.append(plan_of(copies(df, *a))) or copies(df, *a))
    events_df(spark, [event("search", "d", "s", "2025-10-01 10:00", event_id=i % 4) for i in range(8)]).write.parquet(log)
    query, _ = stream_jobs.start_event_stream_load(stream_jobs.read_event_stream(spark, scratch), f"{scratch}/store", f"{scratch}/bad", f"{scratch}/progress")
    capsys.readouterr()
    query.explain()
    plans.append(capsys.readouterr().out)
    assert "Scan" in plans[-1] and not any("hashpartitioning(event_id" in p for p in plans)
    assert event_store.read_event_store(spark, f"{scratch}/store").count() == 4


def test_stopped_stream_load_resumes_without_loss_or_repeats(spark, scratch, monkeypatch):
    log = tables.table_path(scratch, "app_events")
    for rows in ([event("search", "d", "s", "2025-10-01 10:00", event_id=1), event("search", "d", "s", "2025-10-10 10:00", event_id=2)],
                 [event("search", "d", "s", "2025-10-10 10:00", event_id=2, received=ts("2025-10-11 10:00")),
                  event("share", "d", "s", "2025-10-06 10:00", event_id=3, received=ts("2025-10-11 10:00")),  # late
                  event("share", "d", "s", "2025-10-08 10:00", event_id=4, received=ts("2025-10-11 10:00")),
                  event("share", "d", "s", "2025-10-20 10:00", event_id=5)]):
        events_df(spark, rows).coalesce(1).write.mode("append").parquet(log)
    load = lambda: stream_jobs.event_stream_load(spark, scratch, f"{scratch}/load", max_files_per_trigger=1)
    commit = snapshots.commit_state

    def stop(_spark, _root, _rows, batch_id):
        raise RuntimeError("stopped after the write")

    # Each micro-batch is stopped once after its rows were written.
    for stopped in (0, 1):
        monkeypatch.setattr(snapshots, "commit_state", lambda *a, n=stopped: (stop if a[3] == n else commit)(*a))
        with pytest.raises(StreamingQueryException):
            load()
    monkeypatch.setattr(snapshots, "commit_state", commit)
    got = load().collect()
    assert sorted(r.event_id for r in got) == [1, 2, 4, 5]
    assert {r.received_at.day for r in got if r.event_id == 2} == {10}


def test_ranges_share_the_sketches_they_need(spark):
    seen = spark.range(600).select(
        F.lit(0).alias("level"), (F.col("id") - 300).alias("block"), F.lit("north").alias("region"),
        F.when(F.col("id") % 2 == 0, "open").otherwise("export").alias("event_name"), F.floor(F.col("id") / 3).alias("device"))
    stored = seen.groupBy("level", "block", "region", "event_name").agg(F.hll_sketch_agg("device", reach.LOG_REGISTERS).alias("devices"))
    blocks = stored
    for level in range(1, reach.TOP_LEVEL + 1):
        blocks = blocks.unionByName(reach.merged_summaries(stored, level))
    pairs = [(1, -300, 299), (2, -5, 70), (3, 63, 64), (4, 10, 10), (5, 63, 64), (6, 400, 500)]
    ranges = spark.createDataFrame(pairs, "range_id long, a int, b int").select(
        "range_id", F.date_from_unix_date("a").alias("start_day"), F.date_from_unix_date("b").alias("end_day"))
    found = reach.reach(blocks, ranges, ["north", "south"], "open", "export")
    assert plan_of(found).count("hll_union_agg(devices") == plan_of(blocks).count("hll_union_agg(devices")
    got = {(r.range_id, r.region): r for r in found.collect()}
    for i, a, b in pairs:
        opened, exported = ({(d + 300) // 3 for d in range(a, min(b, 299) + 1) if d % 2 == k} for k in (0, 1))
        row = got[i, "north"]
        for value, exact in ((row["first"], opened), (row["second"], exported), (row["either"], opened | exported), (row["both"], opened & exported)):
            assert abs(value - len(exact)) <= max(1, 0.05 * len(opened | exported))
        assert got[i, "south"]["either"] == 0


def test_sessions_are_not_gathered_by_path(spark, monkeypatch):
    rows = [event(n, "d", f"s{s}", f"2025-10-01 10:0{i}") for s in range(4) for i, n in enumerate(["search", "share", "signup"])]
    valid, plans = valid_rows(events_df(spark, rows)), []
    kept = type(valid).checkpoint
    monkeypatch.setattr(type(valid), "checkpoint", lambda df, *a: plans.append(plan_of(df)) or kept(df, *a))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert frequent_paths.frequent_event_paths(valid, 0.5).count() == 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert any("BroadcastHashJoin" in p for p in plans) and not any("SortMergeJoin" in p for p in plans)


def test_refresh_reads_one_date_of_the_log(spark, scratch, monkeypatch):
    rows = [event("template_view", "d", f"s{day}", f"2025-10-0{day} 10:00") for day in range(1, 7)]
    events_df(spark, rows).write.parquet(tables.table_path(scratch, "app_events"))
    installs_df(spark, [install("d", "com.example.editor", f"2025-10-0{day} 23:00", day) for day in (1, 3)]).write.parquet(
        tables.table_path(scratch, "installs"))
    read, refresh = [], store_jobs.refresh_funnel_day
    monkeypatch.setattr(store_jobs, "refresh_funnel_day", lambda s, folder, *a: read.append(folder) or refresh(s, folder, *a))
    got = store_jobs.funnel_daily_refresh(spark, scratch, f"{scratch}/funnel", "2025-10-02", "2025-10-04").collect()
    assert {(r.session_id, r.new_old) for r in got} == {("s2", "old"), ("s3", "new"), ("s4", "old")} and len(got) == 3
    assert len(read) == 4 and len(set(read)) == 1
    for log in (tables.app_events(spark, read[0]), tables.installs(spark, read[0])):
        assert "event_date" in log.columns
    assert tables.app_events(spark, read[0]).count() == 3
