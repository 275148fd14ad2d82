"""Versioned tables: stored results that are replaced without deleting.

A table is a folder holding a commit log (``_commits``, a small Parquet table
appended one row per commit) and one new, uniquely named folder per write.
A write lands in its own folder first; only after it has committed is it
recorded in the log.  Readers open what the log names, so a job stopped
part-way leaves the table as it was, re-running a job publishes the same rows
again, and no file of an earlier run is ever removed.

These shapes are kept:

* whole-table versions (``commit`` / ``read_current``), for merged state
  such as a registry, where the highest version is the table;
* per-partition versions (``commit_partitions`` / ``read_partitions``), for
  tables refreshed one date at a time: each partition value reads from the
  latest write that refreshed it, so refreshing one date leaves every other
  date as it was;
* changes that are combined on read (``append`` / ``read_current``), for keyed
  state that only needs minima, maxima or distinct records, such as first-seen
  dates: a merge writes its batch's rows and nothing else.  ``compact`` writes
  the combined rows as a new version from time to time;
* the state of a stream after each micro-batch (``commit_state`` /
  ``read_state``), so that a repeated micro-batch starts where it did before;
* keyed state in hash buckets (``merge_buckets`` / ``read_buckets``), for rows
  that replace older ones: a merge rewrites the buckets its batch touches.

Writing every version in full also cuts the lineage of iterative jobs: the
next merge starts from written files, not from a growing plan.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("part", T.StringType()),
])
# For whole-table versions ``path`` is the version's folder; for partition
# versions it is the run name and ``part`` the partition value refreshed.


def _log_path(root: str) -> str:
    return os.path.join(root, "_commits")


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(root))
    except AnalysisException:
        return None


def current_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The highest committed ``(version, path)``, or None for a new table."""
    log = _log(spark, root)
    if log is None:
        return None
    top = log.orderBy(F.col("version").desc()).limit(1).collect()
    return (top[0]["version"], top[0]["path"]) if top else None


def _next_version(spark: SparkSession, root: str) -> int:
    cur = current_version(spark, root)
    return 1 if cur is None else cur[0] + 1


def _new_folder(spark: SparkSession, root: str) -> tuple[int, str]:
    version = _next_version(spark, root)
    return version, os.path.join(root, f"v{version:08d}-{uuid.uuid4().hex[:12]}")


def _record(spark: SparkSession, root: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        _log_path(root))


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current version's rows; an empty frame for a new table."""
    cur = current_version(spark, root)
    if cur is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(cur[1]).select(*schema.names)


def commit(spark: SparkSession, root: str, rows: DataFrame,
           partition_by: Sequence[str] = ()) -> int:
    """Write ``rows`` as the next whole-table version; returns the version."""
    version, path = _new_folder(spark, root)
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _record(spark, root, [(version, path, None)])
    return version


def append(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Add ``rows`` to the current version; the first call creates the table.

    A stopped and repeated call may store rows twice, so readers must combine
    them in a way that repeats do not change.
    """
    current = current_version(spark, root)
    if current is None:
        commit(spark, root, rows)
    else:
        rows.write.mode("append").parquet(current[1])


def compact(spark: SparkSession, root: str, schema: T.StructType,
            combine: Callable[[DataFrame], DataFrame]) -> int:
    """Publish the combined rows of an appended table as its next version.

    Run it while nothing appends to the table; rows appended meanwhile would
    stay in the old version.
    """
    return commit(spark, root, combine(read_current(spark, root, schema)).select(*schema.names))


def commit_state(spark: SparkSession, root: str, rows: DataFrame, batch_id: int) -> None:
    """Write ``rows`` as the state that a stream's micro-batch leaves behind."""
    version, path = _new_folder(spark, root)
    rows.write.mode("errorifexists").parquet(path)
    _record(spark, root, [(version, path, str(batch_id))])


def read_state(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The latest state, or the one that the micro-batch ``before`` started from.

    A micro-batch that is run again after a failure so starts from the same
    rows, whether or not it had committed.
    """
    log = _log(spark, root)
    if log is not None and before is not None:
        log = log.where(F.col("part").cast("long") < before)
    last = [] if log is None else log.orderBy(F.col("version").desc()).limit(1).collect()
    return spark.read.schema(schema).parquet(last[0]["path"]) if last else spark.createDataFrame([], schema)


RUN_COLUMN = "run"


def commit_partitions(spark: SparkSession, root: str, rows: DataFrame, column: str,
                      values: Iterable) -> int:
    """Replace the partitions ``values`` of ``column`` with ``rows``.

    ``rows`` must hold only those partition values.  They are written under
    ``<root>/run=<version>-<id>/<column>=<value>``, rebalanced by ``column``
    first so each partition gets few, well-sized files (adaptive execution
    splits a large one across tasks).  A value with no rows is recorded too,
    so it reads as empty afterwards.
    """
    version = _next_version(spark, root)
    run = f"{version:08d}-{uuid.uuid4().hex[:12]}"
    path = os.path.join(root, f"{RUN_COLUMN}={run}")
    (rows.hint("rebalance", column)
     .write.mode("errorifexists").partitionBy(column).parquet(path))
    _record(spark, root, [(version, run, str(v)) for v in values])
    return version


def read_partitions(spark: SparkSession, root: str, schema: T.StructType,
                    column: str) -> DataFrame:
    """Each partition value's rows from the latest write that refreshed it.

    Only run folders that still hold a latest partition are listed.  The
    manifest has one row per partition value (for a date-partitioned table,
    one per date), so it is broadcast; rows that a later run replaced are
    read and left out by the semi-join.
    """
    log = _log(spark, root)
    if log is None:
        return spark.createDataFrame([], schema)
    latest = (log.where(F.col("part").isNotNull())
              .groupBy("part").agg(F.max(F.struct("version", "path")).alias("_l"))
              .select(F.col("part").cast(schema[column].dataType).alias(column),
                      F.col("_l.path").alias(RUN_COLUMN)))
    runs = [r[RUN_COLUMN] for r in latest.select(RUN_COLUMN).distinct().collect()]
    if not runs:
        return spark.createDataFrame([], schema)
    stored = (spark.read.schema(T.StructType(
        schema.fields + [T.StructField(RUN_COLUMN, T.StringType())]))
        .option("basePath", root)
        .parquet(*[os.path.join(root, f"{RUN_COLUMN}={r}") for r in runs]))
    return (stored.join(F.broadcast(latest), [column, RUN_COLUMN], "left_semi")
            .select(*schema.names))


BUCKET_COLUMN = "bucket"


def bucket_of(column: str, buckets: int) -> F.Column:
    """The state bucket of a key column: a stable hash modulo ``buckets``."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def _bucketed(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BUCKET_COLUMN, T.IntegerType())])


def read_buckets(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current rows of a bucketed keyed-state table."""
    return read_partitions(spark, root, _bucketed(schema), BUCKET_COLUMN).select(*schema.names)


def merge_buckets(spark: SparkSession, root: str, incoming: DataFrame, schema: T.StructType,
                  merge, key_column: str = "device_id", buckets: int = 64) -> int | None:
    """Upsert ``incoming`` rows into the bucketed state table at ``root``.

    Rows are assigned to buckets by ``key_column``.  The incoming rows are
    checkpointed once (to the session's checkpoint folder), the buckets they
    touch (at most ``buckets`` small integers) are read from it, and only
    those buckets of the current state are read, combined with
    ``merge(current_rows, incoming_rows)`` (both carrying the bucket column)
    and published as their new versions.  Returns the version, or None for an
    empty batch.
    """
    staged = incoming.select(*schema.names).withColumn(
        BUCKET_COLUMN, bucket_of(key_column, buckets)).checkpoint()
    touched = [r[BUCKET_COLUMN] for r in staged.select(BUCKET_COLUMN).distinct().collect()]
    if not touched:
        return None
    current = (read_partitions(spark, root, _bucketed(schema), BUCKET_COLUMN)
               .where(F.col(BUCKET_COLUMN).isin(touched)))
    merged = merge(current, staged)
    return commit_partitions(spark, root, merged.select(*_bucketed(schema).names),
                             BUCKET_COLUMN, touched)
