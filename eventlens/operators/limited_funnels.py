"""Funnels across sessions and days, with a time limit from first to last step.

Any step-one event may begin a chain, so taking the earliest event of each
step is not enough: a later start may fit the limit where the first does not.
For every event the latest start of a chain that ends there is carried along
in time order; no pairs of events are formed.

A busy device is not sorted in one task.  Its events are split into buckets
of time.  Inside a bucket two things are found: chains of its own, and how
early it completes a chain that comes in with some steps done.  A small table
of buckets, ordered per device, then puts the two together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.dates import check_range, in_days
from eventlens.functions.steps import Step, as_steps

MICROS = 1_000_000


def _bucket_chains(rows: DataFrame, steps: int) -> DataFrame:
    """Per device and bucket of ``rows(device_id, bucket, t, step)``:

    ``start_k``: latest start of a chain of ``k`` steps inside the bucket;
    ``took_k``: shortest time of such a chain; ``end_i_k``: earliest time at
    which a chain that comes in with ``i`` steps has ``k``.
    """
    bucket = Window.partitionBy("device_id", "bucket")
    upto = bucket.orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    step, t = F.col("step"), F.col("t")
    rows = rows.withColumn("start", F.when(step == 1, t))
    for k in range(2, steps + 1):
        earlier = F.max(F.when(step == k - 1, F.col("start"))).over(upto)
        rows = rows.withColumn("start", F.when(step == k, earlier).otherwise(F.col("start")))
    for gap in range(1, steps):
        ends = {}
        for i in range(1, steps - gap + 1):
            reached = (step == i + gap) if gap == 1 else (step == i + gap) & (t >= F.col(f"end_{i}_{i + gap - 1}"))
            ends[f"end_{i}_{i + gap}"] = F.min(F.when(reached, t)).over(bucket)
        rows = rows.withColumns(ends)
    per_step = [f(F.when(step == k, c)).alias(f"{name}_{k}") for k in range(1, steps + 1)
                for f, c, name in ((F.max, F.col("start"), "start"), (F.min, t - F.col("start"), "took"))]
    ends = [F.min(f"end_{i}_{k}").alias(f"end_{i}_{k}") for k in range(2, steps + 1) for i in range(1, k)]
    return rows.groupBy("device_id", "bucket").agg(*per_step, *ends)


def _least(columns: list) -> F.Column:
    return F.least(*columns) if len(columns) > 1 else columns[0]


def funnel_within_limit(events: DataFrame, steps: Sequence[Step | str], start, end, limit_days: float = 7,
                        bucket_seconds: int = 3600) -> DataFrame:
    """How many steps each device got through within ``limit_days``, and how fast.

    Uses events dated from ``start`` to ``end``; sessions don't matter.  Returns
    one row per device with a step-one event: ``steps_reached`` of its longest
    chain in order (equal times count) and ``seconds`` of the fastest chain of
    that length.  Steps need different event names, since no event may stand
    for two steps.
    """
    steps = as_steps(steps)
    if len({s.name for s in steps}) < len(steps):
        raise ValueError("steps need different event names")
    number = F.coalesce(*[F.when(s.matches(), F.lit(k)) for k, s in enumerate(steps, 1)])
    rows = (events.where(F.col("event_name").isin([s.name for s in steps]) & F.col("device_id").isNotNull()
                         & in_days(events, "timestamp", *check_range(start, end)))
            .select("device_id", F.unix_micros("timestamp").alias("t"), number.alias("step")).where("step is not null"))
    rows = rows.withColumn("bucket", F.floor(F.col("t") / (bucket_seconds * MICROS)))
    buckets = _bucket_chains(rows, len(steps))
    before = Window.partitionBy("device_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    took = [F.col("took_1")]
    for k in range(1, len(steps)):
        # Chains of k steps that end in this bucket start there, or came in with fewer steps.
        starts = [F.col(f"start_{k}"), *[F.when(F.col(f"end_{i}_{k}").isNotNull(), F.col(f"carried_{i}")) for i in range(1, k)]]
        latest = F.greatest(*starts) if k > 1 else starts[0]
        buckets = buckets.withColumn(f"carried_{k}", F.max(latest).over(before))
    for k in range(2, len(steps) + 1):
        took.append(_least([F.col(f"took_{k}"), *[F.col(f"end_{i}_{k}") - F.col(f"carried_{i}") for i in range(1, k)]]))
    limit = int(limit_days * 86_400 * MICROS)
    fastest = buckets.groupBy("device_id").agg(*[F.min(c).alias(f"took_{k}") for k, c in enumerate(took, 1)]).where("took_1 is not null")
    reached = F.coalesce(*[F.when(F.col(f"took_{k}") <= limit, F.struct(F.lit(k).alias("steps"), F.col(f"took_{k}").alias("took")))
                           for k in range(len(steps), 0, -1)])
    return fastest.select("device_id", reached.alias("best")).select(
        "device_id", F.col("best.steps").alias("steps_reached"), (F.col("best.took") / MICROS).alias("seconds"))
