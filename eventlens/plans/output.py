"""Writing result tables.

Reports are written as Parquet under a path the caller gives, or under a
new run folder inside the session's shared folder.  A given path must not
hold data yet: a report never replaces files it did not write.  The
returned DataFrame reads the written table back, so callers see exactly
what was stored and the lineage of the report is cut at the write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import run_dir


def write_report(spark: SparkSession, df: DataFrame, name: str,
                 path: str | None = None,
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new table at ``path`` and return it read back."""
    target = path or run_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    back = spark.read.schema(df.schema).parquet(target)
    return back.select(*df.columns)
