"""Activity and log-health reports over the clean event rows.

Most reports count distinct events or devices by device, date or event name.
Copies of an event agree on these, so the reports run on valid rows without
first removing copies: a distinct count is the same either way, and Spark
plans it as a two-level aggregation whose first level collapses copies on the
map side.  A copy may lack the country or platform, so reports by these, and
arrival delays, take the copy received first; it is found with a ``min`` per
event, not a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.dates import utc_date
from eventlens.session import shared_dir
from eventlens.sources.event_store import is_valid, reject_reason


def first_copies(valid: DataFrame, *columns: str) -> DataFrame:
    """``event_id`` and ``columns`` of each event's copy that was received first."""
    first = valid.groupBy("event_id").agg(F.min(F.struct("received_at", *columns)).alias("first"))
    return first.select("event_id", *[f"first.{c}" for c in columns])


def daily_active_devices(valid: DataFrame, by=("event_date", "platform")) -> DataFrame:
    """Distinct devices per day and platform (platform as given)."""
    return first_copies(valid, *by, "device_id").groupBy(*by).agg(F.count_distinct("device_id").alias("devices"))


def approx_daily_active_devices(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per day with HyperLogLog++ sketches,
    merged across tasks; relative standard error about ``rsd``."""
    return valid.groupBy("event_date").agg(
        F.approx_count_distinct("device_id", rsd).alias("devices"))


def daily_event_counts(valid: DataFrame) -> DataFrame:
    """Distinct events and devices per day and event name."""
    return valid.groupBy("event_date", "event_name").agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("device_id").alias("devices"))


def first_receipts(valid: DataFrame) -> DataFrame:
    """One row per event: its time and the earliest time it was received.

    Partial aggregation keeps only one row per event and task before the
    shuffle, however often an event was re-delivered.
    """
    return (valid.groupBy("event_id")
            .agg(F.min("timestamp").alias("timestamp"),
                 F.min("received_at").alias("received_at"),
                 F.min("event_date").alias("event_date")))


def delay_seconds(received: str = "received_at", happened: str = "timestamp") -> F.Column:
    """Whole seconds from ``happened`` to ``received``, rounded down."""
    micros = F.unix_micros(F.col(received)) - F.unix_micros(F.col(happened))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def late_arrival_report(valid: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per event date: events, those first received over a day late, and the
    worst delay in seconds."""
    firsts = first_receipts(valid).withColumn("_delay", delay_seconds())
    return firsts.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("_delay") > late_after_seconds, F.lit(1))).alias("late_events"),
        F.max("_delay").alias("max_delay_seconds"))


def late_events(valid: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Each event whose first valid copy arrived over a day after it happened."""
    firsts = (valid.groupBy("event_id")
              .agg(F.min(F.struct("received_at", "event_name", "device_id",
                                  "event_date", "timestamp")).alias("_f"))
              .select("event_id", "_f.*"))
    return (firsts.withColumn("delay_seconds", delay_seconds())
            .where(F.col("delay_seconds") > late_after_seconds)
            .select("event_id", "event_name", "device_id", "event_date", "received_at",
                    "delay_seconds"))


def top_devices_by_events(valid: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` devices with the most distinct events, ranked 1..n, ties by
    device id.  Spark keeps only the top ``n`` of each task before the
    final merge, so the ranking never gathers all devices in one place."""
    counts = valid.groupBy("device_id").agg(F.count_distinct("event_id").alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("device_id").asc()).limit(n)
    w = Window.orderBy(F.col("events").desc(), F.col("device_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "device_id", "events")


def events_by_country(valid: DataFrame, countries: DataFrame) -> DataFrame:
    """Events and devices per country code (trimmed, upper-cased), with the
    country's name and region.

    The country list is a fixed dimension of a few dozen rows; Spark
    broadcasts it when its measured size is under the broadcast threshold.
    The aggregation runs first, so the join sees one row per country.
    """
    trimmed = F.regexp_replace("country_code", r"^\s+|\s+$", "")
    counts = (first_copies(valid, "country_code", "device_id").withColumn("country", F.upper(trimmed))
              .groupBy("country")
              .agg(F.count_distinct("event_id").alias("events"),
                   F.count_distinct("device_id").alias("devices")))
    dim = countries.select(F.col("country_code").alias("_code"), "country_name", "region")
    return (counts.join(dim, counts["country"] == dim["_code"], "left")
            .select("country", "country_name", "region", "events", "devices"))


def event_quality_report(raw: DataFrame) -> DataFrame:
    """Rows set aside per arrival date and reason.

    Rejected rows take the first reason that applies.  Among valid rows,
    every copy of an event but the first received is a ``duplicate``, so the
    duplicates received on a day are the valid rows received that day minus
    the events first received that day.  One group-by over the raw rows
    counts rejected reasons and valid rows per day; a partially aggregated
    ``min`` per event finds first receipts.  No row-level join is needed,
    and however often one event is re-delivered, each task sends at most
    one row for it.
    """
    valid_mark = "_valid"
    reason = F.coalesce(reject_reason(raw), F.lit(valid_mark))
    per_day = (raw.groupBy(utc_date("received_at").alias("received_date"),
                           reason.alias("reason"))
               .agg(F.count(F.lit(1)).alias("rows")))
    firsts = (raw.where(is_valid()).groupBy("event_id")
              .agg(F.min("received_at").alias("_first"))
              .groupBy(utc_date("_first").alias("received_date"))
              .agg((-F.count(F.lit(1))).alias("rows"))
              .select("received_date", F.lit(valid_mark).alias("reason"), "rows"))
    combined = (per_day.unionByName(firsts)
                .groupBy("received_date", "reason").agg(F.sum("rows").alias("rows")))
    return combined.where(F.col("rows") > 0).select(
        "received_date",
        F.when(F.col("reason") == valid_mark, F.lit("duplicate"))
        .otherwise(F.col("reason")).alias("reason"),
        F.col("rows").cast("bigint").alias("rows"))


def session_rebuild(events: DataFrame, gap_minutes: int = 30,
                    bucket_seconds: int = 3600, materialize: bool = True) -> DataFrame:
    """Rebuild sessions by an inactivity rule: per device, an event starts a
    session when it is the device's first or comes more than ``gap_minutes``
    after the device's previous event.  Equal times share a session.

    ``events`` holds one row per event (``event_id, device_id, timestamp``).
    A busy device is not sorted in one task: its events are split into time
    buckets of ``bucket_seconds``, gaps are found inside each bucket, and a
    small per-bucket summary (first and last time, starts, last start),
    windowed per device, stitches buckets together: whether a bucket's first
    event starts a session, how many sessions began earlier, and which start
    an ongoing session carries over.

    The bucketed rows feed both the summary and the final pass, so with
    ``materialize`` they are checkpointed once to the shared checkpoint
    folder (keeping their partitioning) instead of being read and shuffled
    twice.
    """
    gap = gap_minutes * 60 * 1_000_000
    micros = F.unix_micros("timestamp")
    rows = events.select("event_id", "device_id", "timestamp",
                         F.floor(micros / F.lit(bucket_seconds * 1_000_000)).alias("_bucket"))
    in_bucket = Window.partitionBy("device_id", "_bucket").orderBy("timestamp")
    prev = F.lag("timestamp").over(in_bucket)
    rows = rows.withColumn(
        "_local_start",
        F.when(prev.isNotNull(), (micros - F.unix_micros(prev)) > F.lit(gap)))
    if materialize:
        shared_dir(events.sparkSession)
        rows = rows.checkpoint()
    summary = (rows.groupBy("device_id", "_bucket")
               .agg(F.min("timestamp").alias("_b_min"), F.max("timestamp").alias("_b_max"),
                    F.count(F.when(F.col("_local_start"), F.lit(1))).alias("_b_starts"),
                    F.max(F.when(F.col("_local_start"), F.col("timestamp"))).alias("_b_last")))
    by_device = Window.partitionBy("device_id").orderBy("_bucket")
    before = by_device.rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.lag("_b_max").over(by_device)
    head_starts = (prev_max.isNull()
                   | ((F.unix_micros("_b_min") - F.unix_micros(prev_max)) > F.lit(gap)))
    summary = summary.withColumn("_head_start", head_starts)
    summary = (summary
               .withColumn("_starts", F.col("_b_starts") + F.col("_head_start").cast("int"))
               .withColumn("_last_start", F.coalesce(
                   "_b_last", F.when(F.col("_head_start"), F.col("_b_min"))))
               .withColumn("_starts_before",
                           F.coalesce(F.sum("_starts").over(before), F.lit(0)))
               .withColumn("_carry", F.max("_last_start").over(before))
               .select("device_id", "_bucket", "_head_start", "_starts_before", "_carry"))
    joined = rows.join(summary, ["device_id", "_bucket"])
    is_start = F.coalesce(F.col("_local_start"), F.col("_head_start"))
    upto = Window.partitionBy("device_id", "_bucket").orderBy("timestamp").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = joined.withColumn("_is_start", is_start)
    local_n = F.count(F.when(F.col("_is_start"), F.lit(1))).over(upto)
    local_start = F.max(F.when(F.col("_is_start"), F.col("timestamp"))).over(upto)
    return joined.select(
        "event_id", "device_id", "timestamp",
        (F.col("_starts_before") + local_n).cast("int").alias("session_number"),
        F.coalesce(local_start, F.col("_carry")).alias("session_start"))


def install_registry(installs: DataFrame) -> DataFrame:
    """One row per ``(device_id, app)``: first and last install time, the
    UTC date of the first, and the number of distinct install records."""
    rows = installs.where(F.col("device_id").isNotNull() & F.col("app").isNotNull()
                          & F.col("timestamp").isNotNull())
    return (rows.groupBy("device_id", "app")
            .agg(F.min("timestamp").alias("first_install"),
                 F.max("timestamp").alias("last_install"),
                 F.count_distinct("install_id").alias("installs"))
            .select("device_id", "app", "first_install", "last_install",
                    utc_date("first_install").alias("install_date"), "installs"))


def daily_installs(installs: DataFrame) -> DataFrame:
    """First installs and reinstalls per install date, app and store.

    A record is first when it is the earliest of its ``(device_id, app)``,
    ties to the least ``install_id``; other distinct records are reinstalls.
    The first record per key is found with a partially aggregated ``min``.
    """
    rows = (installs.where(F.col("device_id").isNotNull() & F.col("app").isNotNull()
                           & F.col("timestamp").isNotNull())
            .select("install_id", "device_id", "app", "timestamp", "store").distinct())
    firsts = (rows.groupBy("device_id", "app")
              .agg(F.min(F.struct("timestamp", "install_id")).alias("_f"))
              .select("device_id", "app", F.col("_f.install_id").alias("_first_id")))
    marked = rows.join(firsts, ["device_id", "app"]).withColumn(
        "_is_first", F.col("install_id") == F.col("_first_id"))
    return (marked.groupBy(utc_date("timestamp").alias("install_date"), "app", "store")
            .agg(F.count_distinct(F.when(F.col("_is_first"), F.col("install_id")))
                 .alias("first_installs"),
                 F.count_distinct(F.when(~F.col("_is_first"), F.col("install_id")))
                 .alias("reinstalls")))
