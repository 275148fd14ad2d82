"""Declared schemas and readers for the input tables.

Reading with a declared schema skips schema inference, fixes column types
across files and days, and lets Catalyst prune columns and push filters
into the Parquet scan.  Every table lives in a folder as ``<name>.parquet``
(a file or a directory of part files).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPERIMENT_TAG = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("variant", T.StringType()),
])

APP_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("platform", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("screen", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("experiments", T.ArrayType(EXPERIMENT_TAG)),
    T.StructField("params", T.StringType()),
])

INSTALLS = T.StructType([
    T.StructField("install_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("app", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("store", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

COUNTRIES = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("region", T.StringType()),
])

DATE_RANGES = T.StructType([
    T.StructField("range_id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("label", T.StringType()),
])

SCHEMAS = {
    "app_events": APP_EVENTS,
    "installs": INSTALLS,
    "countries": COUNTRIES,
    "date_ranges": DATE_RANGES,
}


def conform(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None
            ) -> DataFrame:
    """Shape another log or install table to a declared schema.

    ``renames`` maps source column names to the schema's names (for example
    ``{"user_id": "device_id", "ts": "timestamp"}``); columns are then cast
    to the declared types, and missing ones are added as NULL, so every
    operator can run on it.
    """
    renamed = df.withColumnsRenamed(renames or {})
    return renamed.select(*[
        (renamed[f.name].cast(f.dataType) if f.name in renamed.columns
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def app_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_events")


def installs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "installs")


def countries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "countries")


def date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "date_ranges")
