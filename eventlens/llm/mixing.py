"""A training order that mixes sources by weights which change over time.

Each source gets a token target from its weight.  Its weight over training
time is a straight line, whose integral is the source's cumulative token
demand.  Documents of a source are laid end to end in a fixed random order,
over again while the target asks for more; the time at which demand reaches
a document is its training position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import cut_lineage, fresh_name, row_key, small_side, word_count
from eventlens.llm.running_totals import hash_bucket, total_before

WEIGHTS = (5, 2, 1)
RAMPS = (-0.5, 0.0, 0.5)


def _repeating(values: Sequence[float], rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                        (F.pmod(rank, F.lit(len(values))) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[float] = RAMPS,
                   share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Token target of each source of ``sizes(source, source_size)``.

    Sources in code-point order, NULL last, take ``weights`` and ``ramps`` in
    turn.  Together they get ``share`` times all tokens (at most
    ``max_repeats`` times); a source whose part would exceed ``max_repeats``
    times its size stops there, and the others share the excess by weight.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = (sizes.withColumn("place", place)
              .withColumn("weight", _repeating(weights, F.col("place")))
              .withColumn("ramp", _repeating(ramps, F.col("place")))
              .withColumn("most", F.lit(float(max_repeats)) * F.col("source_size"))
              .withColumn("wanted", F.lit(float(min(share, max_repeats))) * F.sum("source_size").over(everything)))
    level = F.col("most") / F.col("weight")
    upto = Window.orderBy(level, "place").rowsBetween(Window.unboundedPreceding, 0)
    above = F.sum("weight").over(everything) - F.sum("weight").over(upto)
    full = F.sum("most").over(upto) + level * above <= F.col("wanted")
    filled = ranked.withColumn("full", full)
    rest = F.col("wanted") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(
        F.least(F.col("most"), F.col("weight") * F.try_divide(rest, open_weight)))
    return filled.withColumn("target", target).select("source", "source_size", "target", "ramp")


def time_of_demand(part: Column, ramp: Column) -> Column:
    """When a source has delivered ``part`` (0 to 1) of its target.

    The weight at time t is ``1 + ramp * (2t - 1)``, so demand up to t is
    ``t + ramp * (t*t - t)``; this is its inverse on 0 to 1.
    """
    flat = F.lit(1.0) - ramp
    return F.coalesce(F.try_divide(2 * part, flat + F.sqrt(flat * flat + 4 * ramp * part)), F.lit(0.0))


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, ramps: Sequence[float] = RAMPS,
             share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Where each row of ``docs(doc_id, text, source)`` stands in training.

    Returns ``doc_id, key, size, source_size, target, positions``: the
    positions (0 to 1) at which training reads the document, in order.  An
    empty list leaves it out.  Documents are read whole; a source's total
    misses its target by at most half a document.  Texts without words are
    never read.  The order depends on the rows alone, so reruns agree.
    """
    sized = cut_lineage(docs.select(
        "doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), "source",
        word_count(F.col("text")).alias("size")))
    totals = cut_lineage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                        weights, ramps, share, max_repeats))
    named = sized.withColumn("group", F.struct(F.col("source").isNull().alias("none"),
                                               F.coalesce("source", F.lit("")).alias("name")))
    named = named.withColumn("bucket", hash_bucket(F.col("key.a"), sized.count()))
    placed = total_before(named, ["group"], ["bucket"], ["key"], "size", "before").drop("group", "bucket")
    known = small_side(totals.withColumnRenamed("source", "of"))
    placed = placed.join(known, F.col("source").eqNullSafe(F.col("of")))
    middle = F.col("before") + F.col("size") / 2
    reads = F.transform(F.array(*[F.lit(n) for n in range(max_repeats)]),
                        lambda n: n * F.col("source_size") + middle)
    reads = F.filter(reads, lambda at: (at <= F.col("target")) & (F.col("size") > 0))
    positions = F.transform(reads, lambda at: time_of_demand(at / F.col("target"), F.col("ramp")))
    return placed.select("doc_id", "key", "size", "source_size", "target", positions.alias("positions"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` in training order: each row as often as the mix reads it.

    Takes the settings of ``mix_plan``.  Rows are range-sorted by position;
    all columns are kept and none is added.  Fully repeated rows are each
    placed on their own.
    """
    plan = mix_plan(docs, **settings)
    key, at = fresh_name(docs, "mix_key"), fresh_name(docs, "mix_position")
    times = cut_lineage(plan.groupBy("key").agg(F.count("*").alias("n"), F.array_sort(
        F.flatten(F.collect_list("positions"))).alias("positions")).where(F.size("positions") > 0))
    keyed = docs.withColumn(key, row_key(docs["doc_id"], docs["text"]))
    repeated = times.where("n > 1").select(F.col("key").alias(key))
    if not repeated.isEmpty():
        repeated = small_side(repeated)
        keyed = keyed.join(repeated, key, "left_anti").unionByName(
            keyed.join(repeated, key, "left_semi").dropDuplicates([key]))
    placed = keyed.join(small_side(times.select(F.col("key").alias(key), F.col("positions").alias(at))), key)
    return placed.withColumn(at, F.explode(at)).orderBy(at, key).drop(at, key)
