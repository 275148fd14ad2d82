"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import cut_lineage, fresh_name, small_side


def hash_bucket(value: Column, rows: int) -> Column:
    """Ordered bucket of a hash: its leading bits, about ``sqrt(rows)`` buckets."""
    bits = max(1, (max(rows, 1).bit_length() + 1) // 2)
    return F.shiftrightunsigned(value, 64 - bits)


def total_before(df: DataFrame, group: Sequence[str], buckets: Sequence[str], order: Sequence[str],
                 amount: str, name: str) -> DataFrame:
    """``df`` with the sum of ``amount`` over the rows before each row, as ``name``.

    Rows of a ``group`` are ordered by ``buckets``, then by ``order``.  Only
    one bucket is sorted in one task; the buckets' own totals are added from
    a small table, so a group may hold most of the rows.  Rows that agree on
    all order columns take any order among themselves.  Key columns must not
    hold NULL.
    """
    keys = [*group, *buckets]
    inside, base = fresh_name(df, "total_inside"), fresh_name(df, "total_base")
    earlier = Window.partitionBy(*group).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    bases = df.groupBy(*keys).agg(F.sum(amount).alias(base))
    bases = bases.select(*keys, F.coalesce(F.sum(base).over(earlier), F.lit(0)).alias(base))
    above = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn(inside, F.coalesce(F.sum(amount).over(above), F.lit(0)))
            .join(small_side(bases), keys)
            .withColumn(name, F.col(base) + F.col(inside)).drop(base, inside))


def places(names: DataFrame, column: str, name: str) -> DataFrame:
    """The distinct values of ``column`` with their place in order, from 0, as ``name``.

    The values are range-sorted over many tasks; only the number of values in
    each range is added up in one place.
    """
    part, inside = fresh_name(names, "place_part"), fresh_name(names, "place_inside")
    ranges = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Within a partition the increasing ids count up by one, in the order of the rows.
    ordered = cut_lineage(
        names.select(column).distinct().repartitionByRange(ranges, column).sortWithinPartitions(column)
        .withColumns({part: F.spark_partition_id(), inside: F.monotonically_increasing_id()}))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = ordered.groupBy(part).agg(F.count("*").alias("held"), F.min(inside).alias("first"))
    bases = bases.select(part, (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ordered.join(F.broadcast(bases), part).select(column, (F.col(inside) + F.col("shift")).alias(name))
