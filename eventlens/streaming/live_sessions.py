"""Sessions by inactivity, visible while they run.

Events of one device that fall into the same half hour always share a
session, so a micro-batch first shrinks to one row per device and half hour.
These rows and the running sessions are then merged where the gap is short
enough.  A session that no event can reach any more, because it would be
dropped as late, moves to a table of finished ones; a micro-batch reads and
writes only the sessions of the last days.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.session import run_dir, shared_dir
from eventlens.sources import snapshots
from eventlens.sources.event_store import valid_rows
from eventlens.streaming.jobs import LATENESS, read_event_stream, run_stream, use_rocksdb

GAP_MINUTES = 30
SESSION_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("events", T.LongType()),
])


def session_parts(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``events(device_id, timestamp)``, one row per event, as pieces of sessions no longer than the gap."""
    piece = F.floor(F.unix_micros("timestamp") / (gap_minutes * 60_000_000))
    return events.groupBy("device_id", piece.alias("piece")).agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.count("*").alias("events")).drop("piece")


def merged_sessions(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions from pieces of sessions, which may overlap: those at most ``gap_minutes`` apart become one."""
    in_order = Window.partitionBy("device_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(reached) > gap_minutes * 60_000_000
    numbered = parts.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("number", F.sum("new").over(in_order))
    return numbered.groupBy("device_id", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")).drop("number")


def stream_live_sessions(spark: SparkSession, tables_dir: str, root: str | None = None, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions by a 30-minute inactivity rule, kept current from the event stream.

    Events more than 72 hours behind the latest one of earlier micro-batches
    are left out.  ``closed`` tells sessions that are more than 30 minutes
    behind the latest event.
    """
    use_rocksdb(spark)
    shared_dir(spark)
    root = root or run_dir(spark, "stream_live_sessions")
    running, finished = os.path.join(root, "running"), os.path.join(root, "finished")
    events = (valid_rows(read_event_stream(spark, tables_dir, max_files_per_trigger)).select("event_id", "device_id", "timestamp")
              .withWatermark("timestamp", LATENESS).dropDuplicatesWithinWatermark(["event_id"]))
    late = F.expr(f"interval {LATENESS}")

    def run(batch: DataFrame, batch_id: int) -> None:
        before = snapshots.read_state(spark, running, SESSION_SCHEMA, batch_id)
        latest = before.agg(F.max("session_end")).first()[0]
        on_time = batch if latest is None else batch.where(F.col("timestamp") >= F.lit(latest) - late)
        sessions = merged_sessions(before.unionByName(session_parts(on_time))).checkpoint()
        latest = sessions.agg(F.max("session_end")).first()[0]
        over = F.coalesce(F.col("session_end") < F.lit(latest) - late - F.expr(f"interval {GAP_MINUTES} minutes"), F.lit(False))
        snapshots.append(spark, finished, sessions.where(over))
        snapshots.commit_state(spark, running, sessions.where(~over), batch_id)

    run_stream(events.writeStream.foreachBatch(run), os.path.join(root, "checkpoint"), trigger)
    live = snapshots.read_state(spark, running, SESSION_SCHEMA)
    latest = live.agg(F.max("session_end")).first()[0]
    # A repeated micro-batch may have stored its finished sessions twice.
    sessions = snapshots.read_current(spark, finished, SESSION_SCHEMA).distinct().unionByName(live)
    return sessions.withColumn("closed", F.col("session_end") < F.lit(latest) - F.expr(f"interval {GAP_MINUTES} minutes"))
