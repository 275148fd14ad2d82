"""The clean event store.

The raw log carries rows that cannot be analysed (no device, no time, a
reset device clock, a time after receipt) and re-deliveries of the same
event.  ``reject_reason`` names the first problem of a row,
``valid_rows`` keeps the analysable rows with their UTC ``event_date``, and
``valid_events`` keeps one row per ``event_id``: the copy received first.

``store_rows`` and ``quarantine_rows`` are the two tables of a load: the
store partitioned by ``event_date`` and ``event_name``, and the rejected
rows with their reason.  ``load_event_log`` writes them to new folders; the
load job publishes them as versions of stored tables, so re-running it,
including after a stop part-way, gives the same rows with no duplicates.

Scale notes: validation is a narrow projection and filter that stays inside
whole-stage code generation.  Re-delivery removal is a top-1-per-``event_id``
window; Spark applies that limit inside every map task before the shuffle,
so even an event delivered millions of times sends at most one row per task
across the network.  A load removes copies inside the store's folders instead,
so that whole rows are shuffled once (see ``first_copies_by_folder``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.dates import utc_date
from eventlens.session import shared_dir
from eventlens.sources.tables import APP_EVENTS

EARLIEST_VALID = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)

# Reasons a raw row is set aside, in the order they are tested.
REJECT_REASONS = ("null_device", "null_timestamp", "old_clock", "future_timestamp",
                  "null_event_id", "null_event_name")

STORE_COLUMNS = [f.name for f in APP_EVENTS.fields] + ["event_date"]
STORE_SCHEMA = T.StructType(APP_EVENTS.fields + [T.StructField("event_date", T.DateType())])


def reject_reason(df: DataFrame) -> Column:
    """The first reason the row is not analysable, NULL for a valid row."""
    ts = F.col("timestamp")
    return (F.when(F.col("device_id").isNull(), "null_device")
            .when(ts.isNull(), "null_timestamp")
            .when(ts < F.lit(EARLIEST_VALID), "old_clock")
            .when(ts > F.col("received_at"), "future_timestamp")
            .when(F.col("event_id").isNull(), "null_event_id")
            .when(F.col("event_name").isNull(), "null_event_name"))


def is_valid(df: DataFrame | None = None) -> Column:
    """TRUE for rows the store accepts."""
    ts = F.col("timestamp")
    return (F.col("event_id").isNotNull() & F.col("event_name").isNotNull()
            & F.col("device_id").isNotNull() & ts.isNotNull()
            & (ts >= F.lit(EARLIEST_VALID)) & (ts <= F.col("received_at")))


def valid_rows(raw: DataFrame) -> DataFrame:
    """Analysable rows, copies included, with their UTC ``event_date``.

    Aggregates that count distinct ``event_id`` or ``device_id`` can use this
    directly: copies of one event agree on every column but ``received_at``.
    """
    return raw.where(is_valid()).withColumn("event_date", utc_date("timestamp"))


def first_copies(rows: DataFrame, key: str | list[str] = "event_id",
                 order: str = "received_at") -> DataFrame:
    """One row per ``key``: the one with the least ``order``."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return (rows.withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1).drop("_copy"))


def valid_events(raw: DataFrame) -> DataFrame:
    """The store's rows: one per valid ``event_id``, the first-received copy."""
    return first_copies(valid_rows(raw)).select(*STORE_COLUMNS)


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Rows the store refuses, with the reason."""
    return (raw.withColumn("reason", reject_reason(raw))
            .where(F.col("reason").isNotNull()))


STORE_PARTITIONS = ("event_date", "event_name")
QUARANTINE_PARTITIONS = ("received_date",)
FOLDER_ROWS = 1_000_000
SMALL_LIST = 200_000


def first_copies_by_folder(valid: DataFrame) -> DataFrame:
    """The first-received copy of each event, with rows of one store folder together.

    Copies of an event normally share date and name, so whole rows are shuffled
    only once, by folder, and copies are dropped there.  Ids whose copies lie in
    several folders are found from narrow columns and settled before.  A folder
    of over ``FOLDER_ROWS`` rows is dealt out to several tasks by ``event_id``.
    """
    shared_dir(valid.sparkSession)
    folder = F.xxhash64(*STORE_PARTITIONS)
    spread = (valid.groupBy("event_id").agg(F.min(folder).alias("a"), F.max(folder).alias("b"))
              .where("a <> b").select("event_id").checkpoint())
    count = spread.limit(SMALL_LIST + 1).count()
    if count:
        ids = F.broadcast(spread) if count <= SMALL_LIST else spread
        valid = valid.join(ids, "event_id", "left_anti").unionByName(
            first_copies(valid.join(ids, "event_id", "left_semi")))
    busy = (valid.groupBy(*STORE_PARTITIONS).agg(F.ceil(F.count("*") / FOLDER_ROWS).alias("_parts"))
            .where("_parts > 1"))
    part = F.pmod(F.xxhash64("event_id"), F.coalesce("_parts", F.lit(1)))
    rows = (valid.join(F.broadcast(busy), list(STORE_PARTITIONS), "left").withColumn("_part", part)
            .drop("_parts").repartition(*STORE_PARTITIONS, "_part"))
    return first_copies(rows, [*STORE_PARTITIONS, "_part", "event_id"])


def store_rows(raw: DataFrame) -> DataFrame:
    """The store's rows, arranged by its partition columns.

    The store is partitioned by ``event_date`` and ``event_name`` so date
    and name filters prune whole folders; each folder gets few files.
    """
    return first_copies_by_folder(valid_rows(raw)).select(*STORE_COLUMNS)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rejected rows with their reason and arrival date."""
    return (rejected_rows(raw).withColumn("received_date", utc_date("received_at"))
            .hint("rebalance", *QUARANTINE_PARTITIONS))


def load_event_log(raw: DataFrame, store_path: str, quarantine_path: str) -> None:
    """Write the clean store and the quarantine table to two new folders."""
    (quarantine_rows(raw).write.mode("errorifexists").partitionBy(*QUARANTINE_PARTITIONS)
     .parquet(quarantine_path))
    (store_rows(raw).write.mode("errorifexists").partitionBy(*STORE_PARTITIONS)
     .parquet(store_path))


def read_event_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the store back with its declared schema, in source column order."""
    return spark.read.schema(STORE_SCHEMA).parquet(store_path).select(*STORE_COLUMNS)
