"""Structured Streaming jobs over the arriving event log.

The source is the raw log read as a file stream with the declared schema;
files are taken in arrival order.  Every job keeps its progress in a
checkpoint folder, so stopping and restarting resumes where it left off.
By default a run uses the ``availableNow`` trigger (process what has
arrived, then stop), which is how a scheduler runs an incremental job; pass
``trigger={"processingTime": "1 minute"}`` to keep a job running.

Three kinds of sink are used:

* The quarantine uses Spark's file sink, whose commit log makes each
  micro-batch land exactly once.
* The event store is appended to by ``foreachBatch``; a micro-batch leaves out
  the events that the store already holds, so a repeated one adds nothing.
* Tables kept current by key use ``foreachBatch`` and an idempotent upsert
  into a versioned table, so a micro-batch replayed after a failure leaves
  the same rows.  First-seen dates and first exposures are appended and
  combined on read; daily active devices are recounted for the dates that a
  micro-batch touches; the funnel table is replaced by device-hash bucket.

Large streaming state (re-delivery ids of the hourly counts) goes to the RocksDB
state store, which keeps it on local disk with checkpointed changes rather
than in executor memory.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.dates import check_range, utc_date
from eventlens.operators import funnels as fn
from eventlens.operators.activity import daily_active_devices
from eventlens.operators.events import install_dates
from eventlens.plans import defaults as d
from eventlens.plans.store_jobs import merge_first_seen, read_first_seen
from eventlens.session import run_dir, shared_dir
from eventlens.sources import snapshots, tables
from eventlens.sources.event_store import (STORE_COLUMNS, STORE_PARTITIONS, STORE_SCHEMA,
                                           first_copies_by_folder, rejected_rows, valid_rows)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LATENESS = "72 hours"
LATENESS_MICROS = 72 * 3_600_000_000
# The streamed funnel table is split into this many device-hash buckets.
STATE_BUCKETS = 64


def use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith(
            "RocksDBStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def read_event_stream(spark: SparkSession, tables_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw event log as a stream, files in arrival order."""
    return read_table_stream(spark, tables_dir, "app_events", max_files_per_trigger)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table as a stream, files in arrival order.

    ``<tables_dir>/<name>.parquet`` may be a folder that receives new
    part files (a landing folder) or a single file; a single file is
    streamed from its folder with a file-name filter, since a file stream
    source reads folders.
    """
    path = tables.table_path(tables_dir, name)
    files = spark.read.schema(tables.SCHEMAS[name]).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if single:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables_dir if single else path)


def run_stream(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    trig = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trig).start()
    if "availableNow" in trig or "once" in trig:
        query.awaitTermination()
    return query


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType,
                  base: str | None = None) -> DataFrame:
    """The rows stored at ``path``, a part of the table ``base``; none before the first write."""
    try:
        return spark.read.schema(schema).option("basePath", base or path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _upsert(spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
            merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that upserts each micro-batch by ``keys``.

    Without ``merge`` a batch row replaces the stored row of its key (the
    batch holds running totals); with it, stored and batch rows of a key are
    combined by ``merge(stored_rows, batch_rows)``.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        current = snapshots.read_current(spark, root, schema)
        incoming = batch.select(*schema.names)
        if merge is None:
            merged = current.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming)
        else:
            merged = merge(current, incoming)
        snapshots.commit(spark, root, merged)
    return run


# ------------------------------------------------------------- event store

LATEST_SCHEMA = T.StructType([T.StructField("latest", T.LongType())])


def stored_since(spark: SparkSession, store_path: str, latest: int | None, newest: int) -> DataFrame:
    """The stored events that a micro-batch may hold copies of.

    ``latest`` and ``newest`` are the greatest event times before and after it,
    in microseconds.  Only the folders of dates within twice the lateness bound
    are listed, since the times of two copies may differ by that bound, too.
    """
    if latest is None:
        return read_or_empty(spark, store_path, STORE_SCHEMA)
    first, last = ((dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=t)).date()
                   for t in (latest - 2 * LATENESS_MICROS, newest))
    days = ",".join(str(first + dt.timedelta(days=i)) for i in range((last - first).days + 1))
    return read_or_empty(spark, f"{store_path}/event_date={{{days}}}", STORE_SCHEMA, store_path)


def new_events(batch: DataFrame, stored: DataFrame, latest: int | None) -> DataFrame:
    """The events of a micro-batch that are neither late nor stored, once each.

    Stored events take part as narrow rows without ``received_at``, which sort
    before every copy in the batch; so whole rows are shuffled only once, by
    store folder.
    """
    if latest is not None:
        batch = batch.where(F.unix_micros("timestamp") >= latest - LATENESS_MICROS)
    known = stored.select("event_id", *STORE_PARTITIONS)
    return (first_copies_by_folder(batch.unionByName(known, allowMissingColumns=True))
            .where(F.col("received_at").isNotNull()).select(*STORE_COLUMNS))


def start_event_stream_load(events: DataFrame, store_path: str, quarantine_path: str,
                            checkpoint_root: str, trigger: dict | None = None
                            ) -> tuple[StreamingQuery, StreamingQuery]:
    """Append valid events to the store and rejected rows to quarantine.

    Events more than 72 hours older than the latest event time of earlier
    micro-batches are dropped as late; re-deliveries within that bound are
    dropped by ``event_id``, compared with the store itself.  The latest event
    time is kept per micro-batch, so one that is repeated after a failure
    drops the same late events and adds only what is missing.
    """
    latest_path = os.path.join(checkpoint_root, "latest")

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = batch.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        if newest is None:
            return
        before = snapshots.read_state(spark, latest_path, LATEST_SCHEMA, before=batch_id).first()
        latest = before and before["latest"]
        newest = max(newest, latest or newest)
        (new_events(batch, stored_since(spark, store_path, latest, newest), latest)
         .write.mode("append").partitionBy(*STORE_PARTITIONS).parquet(store_path))
        snapshots.commit_state(spark, latest_path, spark.createDataFrame([(newest,)], LATEST_SCHEMA).coalesce(1), batch_id)

    store_q = run_stream(valid_rows(events).writeStream.foreachBatch(append),
                         os.path.join(checkpoint_root, "store"), trigger)
    bad = (rejected_rows(events).withColumn("received_date", utc_date("received_at"))
           .repartition("received_date"))
    quarantine_q = run_stream(bad.writeStream.format("parquet").outputMode("append")
                        .partitionBy("received_date").option("path", quarantine_path),
                        os.path.join(checkpoint_root, "quarantine"), trigger)
    return store_q, quarantine_q


def event_stream_load(spark: SparkSession, tables_dir: str, root: str | None = None,
                      trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log into the clean event store; returns the store."""
    root = root or run_dir(spark, "event_stream")
    store = os.path.join(root, "store")
    start_event_stream_load(read_event_stream(spark, tables_dir, max_files_per_trigger), store,
                            os.path.join(root, "quarantine"),
                            os.path.join(root, "checkpoints"), trigger)
    return read_or_empty(spark, store, STORE_SCHEMA).select(*STORE_COLUMNS)


# ------------------------------------------------------- kept-current tables

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("events", T.LongType()),
])


def stream_hourly_event_counts(spark: SparkSession, tables_dir: str,
                               root: str | None = None, trigger: dict | None = None
                               ) -> DataFrame:
    """Distinct events per event name and UTC hour, kept current.

    Re-deliveries are removed by ``event_id`` within the 72-hour lateness
    bound; events later than that may be left out.
    """
    use_rocksdb(spark)
    root = root or run_dir(spark, "stream_hourly_event_counts")
    events = (valid_rows(read_event_stream(spark, tables_dir))
              .withWatermark("timestamp", LATENESS)
              .dropDuplicatesWithinWatermark(["event_id"]))
    counts = (events.groupBy(F.window("timestamp", "1 hour"), "event_name")
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("window.start").alias("window_start"), "event_name", "events"))
    sink = os.path.join(root, "table")
    run_stream(counts.writeStream.outputMode("update").foreachBatch(
        _upsert(spark, sink, HOURLY_SCHEMA, ["window_start", "event_name"])),
        os.path.join(root, "checkpoint"), trigger)
    return snapshots.read_current(spark, sink, HOURLY_SCHEMA)


DAILY_ACTIVE_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("platform", T.StringType()),
    T.StructField("devices", T.LongType()),
])


RECEIPT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
])


def stream_daily_active_devices(spark: SparkSession, tables_dir: str,
                                root: str | None = None, trigger: dict | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct active devices per day and platform, kept current; no row
    is dropped for lateness.

    A micro-batch appends its narrow receipts to a store partitioned by event
    date and recounts only the dates it touches, each event by the copy
    received first.  No streaming state is kept.
    """
    root = root or run_dir(spark, "stream_daily_active_devices")
    receipts, sink = os.path.join(root, "receipts"), os.path.join(root, "table")
    events = valid_rows(read_event_stream(spark, tables_dir, max_files_per_trigger)).select(*RECEIPT_SCHEMA.names)

    def run(batch: DataFrame, _id: int) -> None:
        dates = [r["event_date"] for r in batch.select("event_date").distinct().collect()]
        if dates:
            batch.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(receipts)
            stored = spark.read.schema(RECEIPT_SCHEMA).parquet(receipts).where(F.col("event_date").isin(dates))
            snapshots.commit_partitions(spark, sink, daily_active_devices(stored), "event_date", dates)

    run_stream(events.writeStream.foreachBatch(run), os.path.join(root, "checkpoint"), trigger)
    return snapshots.read_partitions(spark, sink, DAILY_ACTIVE_SCHEMA, "event_date")


def stream_first_seen(spark: SparkSession, tables_dir: str, root: str | None = None,
                      trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """First and last active date per device and event name, kept current by
    merging every micro-batch into the stored table (no streaming state);
    a micro-batch writes only its own dates."""
    root = root or run_dir(spark, "stream_first_seen")
    sink = os.path.join(root, "table")
    events = valid_rows(read_event_stream(spark, tables_dir, max_files_per_trigger))
    run_stream(events.writeStream.foreachBatch(
        lambda batch, _id: merge_first_seen(spark, sink, batch)),
        os.path.join(root, "checkpoint"), trigger)
    return read_first_seen(spark, sink)


EXPOSURE_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("exp_date", T.DateType()),
])


def earliest_exposures(rows: DataFrame) -> DataFrame:
    """The earliest exposure date per device, experiment and variant."""
    return rows.groupBy("device_id", "experiment_id", "variant").agg(F.min("exp_date").alias("exp_date"))


def stream_first_exposures(spark: SparkSession, tables_dir: str, root: str | None = None,
                           trigger: dict | None = None,
                           max_files_per_trigger: int | None = None,
                           event: str = d.PARTICIPATION_EVENT) -> DataFrame:
    """First exposure date per device, experiment and variant, kept current;
    an exposure arriving late with an earlier date lowers ``exp_date``.

    Each micro-batch appends its earliest date per key; readers take the
    earliest of all.
    """
    root = root or run_dir(spark, "stream_first_exposures")
    sink = os.path.join(root, "table")
    rows = (valid_rows(read_event_stream(spark, tables_dir, max_files_per_trigger))
            .where((F.col("event_name") == F.lit(event))
                   & F.col("experiment_id").isNotNull() & F.col("variant").isNotNull()))

    def run(batch: DataFrame, _id: int) -> None:
        snapshots.append(spark, sink, earliest_exposures(batch.withColumnRenamed("event_date", "exp_date")))

    run_stream(rows.writeStream.foreachBatch(run), os.path.join(root, "checkpoint"), trigger)
    return earliest_exposures(snapshots.read_current(spark, sink, EXPOSURE_SCHEMA))


ALERT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("delay_seconds", T.LongType()),
])
SEEN_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_date", T.DateType()),
])


def stream_late_event_alerts(spark: SparkSession, tables_dir: str, root: str | None = None,
                             trigger: dict | None = None,
                             max_files_per_trigger: int | None = None,
                             late_after_seconds: int = 86_400) -> DataFrame:
    """Emit each event whose first copy reached the collector more than a
    day after it happened.

    Each micro-batch keeps the first receipt of each event, drops events
    already seen (a table of first receipts partitioned by event date, of
    which only the batch's dates are read), appends the late ones to the
    alert table and then records the batch's events as seen.  A replayed
    batch finds its alerts and receipts already stored and adds nothing.
    """
    root = root or run_dir(spark, "stream_late_event_alerts")
    alerts_path = os.path.join(root, "alerts")
    seen_path = os.path.join(root, "seen")
    events = valid_rows(read_event_stream(spark, tables_dir, max_files_per_trigger))

    def run(batch: DataFrame, _id: int) -> None:
        firsts = (batch.groupBy("event_id")
                  .agg(F.min(F.struct("received_at", "event_name", "device_id",
                                      "event_date", "timestamp")).alias("_f"))
                  .select("event_id", "_f.*"))
        dates = [r["event_date"] for r in batch.select("event_date").distinct().collect()]
        seen = read_or_empty(spark, seen_path, SEEN_SCHEMA).where(F.col("event_date").isin(dates))
        fresh = firsts.join(seen, ["event_id", "event_date"], "left_anti")
        micros = F.unix_micros("received_at") - F.unix_micros("timestamp")
        late = (fresh.withColumn("delay_seconds",
                                 F.floor(micros / F.lit(1_000_000)).cast("bigint"))
                .where(F.col("delay_seconds") > late_after_seconds)
                .select(*ALERT_SCHEMA.names))
        already = (read_or_empty(spark, alerts_path, ALERT_SCHEMA)
                   .where(F.col("event_date").isin(dates)).select("event_id"))
        late.join(already, "event_id", "left_anti").write.mode("append").parquet(alerts_path)
        (fresh.select("event_id", "event_date").write.mode("append")
         .partitionBy("event_date").parquet(seen_path))

    run_stream(events.writeStream.foreachBatch(run), os.path.join(root, "checkpoint"), trigger)
    return read_or_empty(spark, alerts_path, ALERT_SCHEMA)


FUNNEL_ROW_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("platform", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("new_old", T.StringType()),
    *[T.StructField(s, T.IntegerType()) for s in d.FUNNEL_STEPS],
])


def stream_session_funnel(spark: SparkSession, tables_dir: str, root: str | None = None,
                          trigger: dict | None = None, start: str = d.FUNNEL_START,
                          end: str = d.FUNNEL_END, app: str = d.MAIN_APP) -> DataFrame:
    """The session funnel kept current as events arrive.

    Each micro-batch appends its step events to a step-event store
    partitioned by date and device bucket, then recomputes the funnel rows of
    just the (device, date) pairs it touched, reading only the touched
    buckets of the touched dates, and replaces those pairs' rows in the
    bucketed funnel table.  Units never span dates, so a late step event
    corrects its unit; repeated rows change nothing because step times are
    minima.  Installs are read as a table on every batch.
    """
    steps = d.FUNNEL_STEPS
    lo, hi = check_range(start, end)
    root = root or run_dir(spark, "stream_session_funnel")
    store_path = os.path.join(root, "step_events")
    table_path = os.path.join(root, "funnel")
    bucket = snapshots.BUCKET_COLUMN
    events = (read_event_stream(spark, tables_dir)
              .where(F.col("event_name").isin(list(steps)) & F.col("device_id").isNotNull()
                     & F.col("timestamp").isNotNull())
              .withColumn("event_date", utc_date("timestamp"))
              .where(F.col("event_date").between(F.lit(lo), F.lit(hi)))
              .withColumn(bucket, snapshots.bucket_of("device_id", STATE_BUCKETS)))
    store_schema = T.StructType(STORE_SCHEMA.fields + [T.StructField(bucket, T.IntegerType())])
    pair = ["device_id", "date"]

    def replace_pairs(current: DataFrame, staged: DataFrame) -> DataFrame:
        return (current.join(staged.select(*pair).distinct(), pair, "left_anti")
                .unionByName(staged))

    def run(batch: DataFrame, _id: int) -> None:
        batch = batch.persist()
        touched = (batch.select("event_date", bucket).distinct().collect())
        if touched:
            (batch.hint("rebalance", "event_date", bucket).write.mode("append")
             .partitionBy("event_date", bucket).parquet(store_path))
            dates = sorted({r["event_date"] for r in touched})
            buckets = sorted({r[bucket] for r in touched})
            pairs = batch.select("device_id", "event_date").distinct()
            stored = (spark.read.schema(store_schema).parquet(store_path)
                      .where(F.col("event_date").isin(dates) & F.col(bucket).isin(buckets))
                      .join(pairs, ["device_id", "event_date"], "left_semi"))
            installs_by_day = install_dates(tables.installs(spark, tables_dir), app)
            rows = fn.funnel_session(stored, installs_by_day, steps, dates[0], dates[-1])
            snapshots.merge_buckets(spark, table_path, rows, FUNNEL_ROW_SCHEMA, replace_pairs,
                                    buckets=STATE_BUCKETS)
        batch.unpersist()

    shared_dir(spark)
    run_stream(events.writeStream.foreachBatch(run), os.path.join(root, "checkpoint"), trigger)
    return snapshots.read_buckets(spark, table_path, FUNNEL_ROW_SCHEMA)
