"""Jobs that maintain stored tables: the event store, the install registry,
first-seen dates and the daily funnel table.

Each job is safe to re-run, and none deletes files: stored tables are
versioned (see ``sources.snapshots``), merges are idempotent (minimum,
maximum and set union), and the daily refresh publishes new versions of
only the dates it recomputes.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.dates import as_date, check_range, in_days, utc_date
from eventlens.functions.steps import as_steps
from eventlens.operators import activity as act
from eventlens.operators import funnels as fn
from eventlens.operators.events import install_dates
from eventlens.plans import defaults as d
from eventlens.session import run_dir, shared_dir
from eventlens.sources import snapshots, tables
from eventlens.sources.event_store import (QUARANTINE_PARTITIONS, STORE_PARTITIONS,
                                           STORE_SCHEMA, quarantine_rows, store_rows,
                                           valid_rows)

LEDGER_COLUMNS = ["install_id", "device_id", "app", "timestamp"]
LEDGER_SCHEMA = T.StructType([f for f in tables.INSTALLS.fields if f.name in LEDGER_COLUMNS])
REGISTRY_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("app", T.StringType()),
    T.StructField("first_install", T.TimestampType()),
    T.StructField("last_install", T.TimestampType()),
    T.StructField("install_date", T.DateType()),
    T.StructField("installs", T.LongType()),
])
REGISTRY_BUCKETS = 16
FIRST_SEEN_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()),
])


# ---------------------------------------------------------------- event store

def event_log_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the raw log into the clean event store and return the store.

    Publishes a new version of ``<root>/quarantine`` (rejected rows with
    their reason) and then of ``<root>/store`` (partitioned by event date and
    name).  A rerun publishes the same rows again; a stopped run publishes
    nothing.
    """
    root = root or run_dir(spark, "event_store")
    raw = tables.app_events(spark, tables_dir)
    snapshots.commit(spark, os.path.join(root, "quarantine"), quarantine_rows(raw),
                     QUARANTINE_PARTITIONS)
    snapshots.commit(spark, os.path.join(root, "store"), store_rows(raw), STORE_PARTITIONS)
    return read_store_version(spark, root)


def read_store_version(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the event store published under ``root``."""
    return snapshots.read_current(spark, os.path.join(root, "store"), STORE_SCHEMA)


# ------------------------------------------------------------ install registry

def merge_installs(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Merge a batch of install records into the registry at ``root``.

    The registry holds one row per device and app, and a merge replaces the
    rows of the batch's devices and apps.  They are counted from all stored
    records, which tell repeated ones, so merging a batch again, or in another
    order, changes nothing.
    """
    complete = F.lit(True)
    for name in LEDGER_COLUMNS:
        complete = complete & F.col(name).isNotNull()
    records, key = os.path.join(root, "records"), ["device_id", "app"]
    batch = batch.where(complete).select(*LEDGER_SCHEMA.names).distinct()
    snapshots.append(spark, records, batch)
    touched = snapshots.read_current(spark, records, LEDGER_SCHEMA).join(batch.select(*key).distinct(), key, "left_semi")
    snapshots.merge_buckets(spark, os.path.join(root, "registry"), act.install_registry(touched), REGISTRY_SCHEMA,
                            lambda stored, new: stored.join(new.select(*key), key, "left_anti").unionByName(new), buckets=REGISTRY_BUCKETS)


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """The stored registry, one row per device and app."""
    return snapshots.read_buckets(spark, os.path.join(root, "registry"), REGISTRY_SCHEMA)


def install_registry_merge(spark: SparkSession, tables_dir: str,
                           root: str | None = None, period: str = "quarter") -> DataFrame:
    """Build the install registry by merging install records in batches of
    their receipt ``period`` (any ``date_trunc`` unit), oldest first, then
    return the stored registry."""
    root = root or run_dir(spark, "install_registry")
    installs = tables.installs(spark, tables_dir).withColumn(
        "_period", F.date_trunc(period, "received_at"))
    periods = [r["_period"] for r in installs.select("_period").distinct().orderBy("_period")
               .collect()]
    for start in periods:
        merge_installs(spark, root, installs.where(F.col("_period") == F.lit(start))
                       .drop("_period"))
    return read_registry(spark, root)


# ----------------------------------------------------------------- first seen

def first_and_last(seen: DataFrame) -> DataFrame:
    """The earliest first date and latest last date per device and event name."""
    return seen.groupBy("device_id", "event_name").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def merge_first_seen(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Merge valid event rows (with ``event_date``) into the first/last seen table.

    Appends the batch's own dates; readers take the smaller first date and
    the larger last date, so merging a batch twice or out of order changes
    nothing.
    """
    seen = batch.withColumns({"first_date": F.col("event_date"), "last_date": F.col("event_date")})
    snapshots.append(spark, root, first_and_last(seen))


def read_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return first_and_last(snapshots.read_current(spark, root, FIRST_SEEN_SCHEMA))


def compact_first_seen(spark: SparkSession, root: str) -> int:
    """Store one row per device and event name again after many merges."""
    return snapshots.compact(spark, root, FIRST_SEEN_SCHEMA, first_and_last)


def first_seen_merge(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Maintain first and last active dates per device and event name by
    merging the valid log one event date at a time, then return the table."""
    root = root or run_dir(spark, "first_seen")
    events = tables.app_events(spark, tables_dir)
    days = valid_rows(events).select("event_date").distinct().orderBy("event_date").collect()
    for (day,) in days:
        merge_first_seen(spark, root, valid_rows(events.where(in_days(events, "timestamp", day, day))))
    return read_first_seen(spark, root)


# ------------------------------------------------------- daily funnel refresh

def refresh_funnel_dates(spark: SparkSession, tables_dir: str, table_path: str,
                         run_dates: Iterable, steps=d.FUNNEL_STEPS,
                         app: str = d.MAIN_APP) -> None:
    """Recompute session funnel rows for ``run_dates`` and replace exactly
    those dates of the funnel table.

    Units never span dates, so a date's rows depend only on that date's
    events.  The rows are published as a new version of just those date
    partitions; every other date keeps its rows, and a rerun replaces the
    same dates again.  Only installs of these dates can label a unit ``new``.
    """
    days = sorted({as_date(x) for x in run_dates})
    if not days:
        return
    events = tables.app_events(spark, tables_dir)
    installs = tables.installs(spark, tables_dir)
    installs_by_day = install_dates(installs.where(in_days(installs, "timestamp", days[0], days[-1])), app)
    rows = fn.funnel_session(events, installs_by_day, steps, days[0], days[-1])
    rows = rows.where(F.col("date").isin(days))
    snapshots.commit_partitions(spark, table_path, rows, "date", days)


def refresh_funnel_day(spark: SparkSession, tables_dir: str, table_path: str,
                       run_date: str | dt.date, **params) -> None:
    """The daily entry point: refresh one event date's funnel rows."""
    refresh_funnel_dates(spark, tables_dir, table_path, [run_date], **params)


FUNNEL_TABLE_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("new_old", T.StringType()),
    *[T.StructField(s, T.IntegerType()) for s in d.FUNNEL_STEPS],
    T.StructField("date", T.DateType()),
])


def read_funnel_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored funnel table in funnel-row column order."""
    df = snapshots.read_partitions(spark, table_path, FUNNEL_TABLE_SCHEMA, "date")
    return df.select("device_id", "session_id", "date", "platform", "country_code",
                     "new_old", *d.FUNNEL_STEPS)


def split_by_day(spark: SparkSession, tables_dir: str, folder: str, start, end, steps=d.FUNNEL_STEPS) -> None:
    """Copy the step events and installs of ``[start, end]`` to a new folder, one partition per UTC date.

    Refreshing a date from there reads that date's files instead of the whole log.
    """
    names = sorted({s.name for s in as_steps(steps)})
    events, installs = tables.app_events(spark, tables_dir), tables.installs(spark, tables_dir)
    for name, rows in (("app_events", events.where(F.col("event_name").isin(names))), ("installs", installs)):
        (rows.where(in_days(rows, "timestamp", start, end)).withColumn("event_date", utc_date("timestamp"))
         .hint("rebalance", "event_date").write.mode("errorifexists").partitionBy("event_date")
         .parquet(tables.table_path(folder, name)))


def funnel_daily_refresh(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                         start: str = d.FUNNEL_START, end: str = d.FUNNEL_END) -> DataFrame:
    """Run the daily refresh for each date of ``[start, end]`` in turn, then
    for the first date again (as a rerun after late rows would), and return
    the stored table.  The log is read once, to split it by date."""
    lo, hi = check_range(start, end)
    table_path = table_path or run_dir(spark, "funnel_table")
    by_day = run_dir(spark, "funnel_days")
    split_by_day(spark, tables_dir, by_day, lo, hi)
    days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    for day in [*days, lo]:
        refresh_funnel_day(spark, by_day, table_path, day)
    return read_funnel_table(spark, table_path)
