"""New installs matched with the first use of the app, as both arrive.

Installs and events are two streams; either may be ahead, and a late install
record can move a device's first install back.  Two tables are only ever
appended to.  One holds the times of use by day.  The other holds a device's
first install with the use that followed; of several rows the earliest
install counts, and then the earliest use.  A new install looks up the days
around it, and new use looks up its device's install, so no other data is read
again, and a repeated micro-batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.dates import utc_date
from eventlens.plans import defaults as d
from eventlens.session import run_dir
from eventlens.sources import snapshots
from eventlens.sources.event_store import valid_rows
from eventlens.streaming.jobs import read_event_stream, read_table_stream, run_stream

ACTIVATION_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("first_install", T.TimestampType()),
    T.StructField("activated_at", T.TimestampType()),
])
USE_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
])


def current_activations(rows: DataFrame) -> DataFrame:
    """One row per device: its earliest install, and the earliest use recorded for that install."""
    used = F.col("activated_at")
    best = F.min(F.struct("first_install", used.isNull().alias("unused"), used.alias("activated_at")))
    return rows.groupBy("device_id").agg(best.alias("best")).select("device_id", "best.first_install", "best.activated_at")


def _days_after(hours: int) -> int:
    """How many days after a time's own may hold one that is ``hours`` later."""
    return -(-hours // 24)


def _first_use(installed: DataFrame, used: DataFrame, hours: int) -> DataFrame:
    """``installed(device_id, first_install)`` with the earliest use (of ``USE_SCHEMA``) within ``hours``.

    Joined by device and day, so that a busy device's uses are dealt over many
    tasks and those of other days fall away.
    """
    day = utc_date("first_install")
    days = installed.select("device_id", "first_install", F.explode(F.sequence(day, F.date_add(day, _days_after(hours)))).alias("day"))
    uses = used.select(F.col("device_id").alias("user"), F.col("timestamp").alias("used_at"), "event_date")
    late = F.unix_micros("used_at") - F.unix_micros("first_install")
    joined = days.join(uses, (F.col("device_id") == F.col("user")) & (F.col("day") == F.col("event_date"))
                       & late.between(0, hours * 3_600_000_000), "left")
    return joined.groupBy("device_id", "first_install").agg(F.min("used_at").alias("activated_at"))


def merge_activations(spark: SparkSession, root: str, installs: DataFrame, used: DataFrame, hours: int = 24) -> None:
    """Merge new ``installs(device_id, timestamp)`` and times of use (``USE_SCHEMA``) into the tables under ``root``."""
    uses_path, table = os.path.join(root, "uses"), os.path.join(root, "activations")
    used.distinct().hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(uses_path)
    firsts = installs.groupBy("device_id").agg(F.min("timestamp").alias("first_install"))
    devices = firsts.select("device_id").union(used.select("device_id")).distinct()
    known = current_activations(snapshots.read_current(spark, table, ACTIVATION_SCHEMA).join(devices, "device_id", "left_semi"))
    before = known.select(F.col("device_id").alias("known_device"), F.col("first_install").alias("known_install"))
    earlier = (firsts.join(before, F.col("device_id") == F.col("known_device"), "left")
               .where("known_install is null or first_install < known_install").select("device_id", "first_install").checkpoint())
    # At most one date per calendar day.
    dates = {r.day for r in earlier.select(utc_date("first_install").alias("day")).distinct().collect()}
    days = sorted({day + dt.timedelta(days=i) for day in dates for i in range(_days_after(hours) + 1)})
    try:
        stored = spark.read.schema(USE_SCHEMA).parquet(uses_path).where(F.col("event_date").isin(days))
    except AnalysisException:
        stored = spark.createDataFrame([], USE_SCHEMA)
    matched = _first_use(earlier, stored, hours)
    followed = _first_use(known.select("device_id", "first_install"), used, hours).where("activated_at is not null")
    snapshots.append(spark, table, matched.unionByName(followed))


def stream_install_activation(spark: SparkSession, tables_dir: str, root: str | None = None, trigger: dict | None = None,
                              max_files_per_trigger: int | None = None, app: str = d.MAIN_APP,
                              event: str = "editor_open", hours: int = 24) -> DataFrame:
    """First use within a day of each device's first install, kept current from both streams."""
    root = root or run_dir(spark, "stream_install_activation")
    uses = valid_rows(read_event_stream(spark, tables_dir, max_files_per_trigger)).where(F.col("event_name") == event)
    installs = read_table_stream(spark, tables_dir, "installs", max_files_per_trigger).where(
        (F.col("app") == app) & F.col("device_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("install_id").isNotNull())
    both = uses.select("device_id", "timestamp", "event_date").unionByName(
        installs.select("device_id", "timestamp", F.lit(None).cast("date").alias("event_date")))

    def run(batch: DataFrame, _id: int) -> None:
        batch = batch.persist()
        merge_activations(spark, root, batch.where("event_date is null").drop("event_date"), batch.where("event_date is not null"), hours)
        batch.unpersist()

    run_stream(both.writeStream.foreachBatch(run), os.path.join(root, "checkpoint"), trigger)
    return current_activations(snapshots.read_current(spark, os.path.join(root, "activations"), ACTIVATION_SCHEMA))
