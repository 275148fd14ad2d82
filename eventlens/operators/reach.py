"""How many devices an audience reached in any range of days, from stored summaries.

A summary is a sketch of the distinct devices of one day, region and event.
Sketches of neighbouring days are also stored merged, in blocks of 2, 4, 8
and more days, so a range of any length needs only a few of them.

Ranges that start and end in the same stretches of days are answered together:
the sketches they need are sent once per such group, not once per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.activity import first_copies

# Sketches have 2^15 registers: about 0.6 % standard error, at most 16 KB.
LOG_REGISTERS = 15
TOP_LEVEL = 8
# Days per stretch: a group of ranges needs at most some 130 blocks below the top level.
STRETCH_DAYS = 64
SUMMARY_SCHEMA = T.StructType([
    T.StructField("level", T.IntegerType()), T.StructField("block", T.LongType()), T.StructField("region", T.StringType()),
    T.StructField("event_name", T.StringType()), T.StructField("devices", T.BinaryType())])


def daily_summaries(valid: DataFrame, countries: DataFrame, event_names: list[str]) -> DataFrame:
    """Sketches of distinct devices per day, region and event name, as blocks of one day."""
    code = F.upper(F.regexp_replace("country_code", r"^\s+|\s+$", ""))
    events = first_copies(valid.where(F.col("event_name").isin(event_names)), "event_name", "event_date", "country_code", "device_id")
    regions = countries.select(F.col("country_code").alias("code"), "region")
    located = events.withColumn("code", code).join(regions, "code")
    return located.groupBy(F.lit(0).alias("level"), F.unix_date("event_date").cast("long").alias("block"), "region", "event_name").agg(
        F.hll_sketch_agg("device_id", LOG_REGISTERS).alias("devices"))


def merged_summaries(days: DataFrame, level: int) -> DataFrame:
    """Day sketches merged into blocks of ``2 ** level`` days."""
    return days.groupBy(F.lit(level).alias("level"), F.floor(F.col("block") / (1 << level)).alias("block"), "region", "event_name").agg(
        F.hll_union_agg("devices").alias("devices"))


def _inside(first: Column, last: Column, level: int) -> tuple[Column, Column]:
    """The first block of a level that lies inside the days, and the one after the last."""
    return F.ceil(first / (1 << level)), F.floor((last + 1) / (1 << level))


def _blocks_of_level(first: Column, last: Column, level: int) -> Column:
    lo, after = _inside(first, last, level)
    if level == TOP_LEVEL:
        blocks = F.sequence(lo, after - 1)
    else:
        up_lo, up_after = _inside(first, last, level + 1)
        blocks = F.filter(F.array_distinct(F.array(lo, after - 1)), lambda b: ~F.floor(b / 2).between(up_lo, up_after - 1))
    found = F.when(lo < after, blocks).otherwise(F.array().cast("array<bigint>"))
    return F.transform(found, lambda b: F.struct(F.lit(level).alias("level"), b.alias("block")))


def covering_blocks(first: Column, last: Column) -> Column:
    """Array of the fewest ``(level, block)`` that make up the days from ``first`` to ``last``.

    A block inside the range is used unless the one twice its size around it
    is inside as well; below the top level that leaves at most two per level.
    """
    return F.concat(*[_blocks_of_level(first, last, level) for level in range(TOP_LEVEL + 1)])


def _union(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def _estimates(asked: Column, first_event: str, second_event: str) -> Column:
    """One range's days and estimates, from the sketches in the row's ``stored``."""
    def devices(name: str) -> Column:
        own = F.filter("stored", lambda s: (s["event_name"] == name) & F.array_contains(asked["blocks"], s["key"]))
        return F.aggregate(own, F.lit(None).cast("binary"), lambda union, s: _union(union, s["devices"]))

    both = F.array(F.struct(devices(first_event).alias("first"), devices(second_event).alias("second")))
    return F.get(F.transform(both, lambda u: F.struct(
        asked["start_day"].alias("start_day"), asked["end_day"].alias("end_day"),
        F.hll_sketch_estimate(u["first"]).alias("first"), F.hll_sketch_estimate(u["second"]).alias("second"),
        F.hll_sketch_estimate(_union(u["first"], u["second"])).alias("either"))), F.lit(0))


def reach(summaries: DataFrame, ranges: DataFrame, regions: list[str], first_event: str, second_event: str) -> DataFrame:
    """Estimated devices per range and region: with either event, with each, and with both.

    ``summaries`` follow ``SUMMARY_SCHEMA``; ``ranges(range_id, start_day,
    end_day)``.  Ranges with the same days are answered once.
    """
    days, group = ["start_day", "end_day"], ["first_stretch", "last_stretch"]
    first_day, last_day = (F.unix_date(c).cast("long") for c in days)
    asked = ranges.select(*days).distinct().select(
        *days, *[F.floor(day / STRETCH_DAYS).alias(c) for day, c in zip((first_day, last_day), group)],
        covering_blocks(first_day, last_day).alias("blocks"))
    needed = asked.select(*group, F.inline("blocks")).distinct()
    sketch = F.struct(F.struct("level", "block").alias("key"), "event_name", "devices")
    stored = needed.join(summaries, ["level", "block"]).groupBy(*group, "region").agg(F.collect_list(sketch).alias("stored"))
    together = asked.groupBy(*group).agg(F.collect_list(F.struct(*days, "blocks")).alias("asked"))
    found = stored.join(together, group).select("region", F.inline(F.transform("asked", lambda r: _estimates(r, first_event, second_event))))
    wanted = ranges.select("range_id", *days, F.explode(F.lit(regions).cast("array<string>")).alias("region"))
    known = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    rows = wanted.join(found, [*days, "region"], "left").select(
        "range_id", "region", *[known(n).alias(n) for n in ("first", "second", "either")])
    both = F.greatest(F.lit(0), F.least("first", "second", F.col("first") + F.col("second") - F.col("either")))
    return rows.withColumn("both", both)
