"""Training shards of near equal bytes by k-d tree partitioning.

Documents are points in metadata space: source, language and length.  A
node that must yield several shards is split at the byte-weighted median of
the dimension in which its points spread most, until each leaf has the
target bytes.  Neighbouring documents so share a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import cut_lineage, fresh_name, small_side, text_key
from eventlens.llm.running_totals import hash_bucket, places, total_before

STEPS = 1024
# A step's points are ordered in at least this many parts, and in more if there
# are over this many points per part.
STEP_PARTS = 256
PART_POINTS = 1 << 20
DIMENSIONS = ("source_at", "lang_at", "length_at")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one; NULL has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _with_places(meta: DataFrame) -> DataFrame:
    """``meta`` with each source's and language's place in order; NULL counts as the empty name."""
    for name in ("source", "lang"):
        known = small_side(cut_lineage(places(meta, name, f"{name}_at")))
        meta = meta.join(known, name).withColumn(f"{name}_at", F.col(f"{name}_at").cast("double")).drop(name)
    return meta


def _cut_heavy(docs: DataFrame, heavy: DataFrame) -> DataFrame:
    """``docs`` with ``piece``: which part of its group of equal texts a row is in."""
    return docs.join(F.broadcast(heavy), "text_key", "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("tie"), F.col("pieces")), F.lit(0).cast("long"))).drop("pieces")


def _spread(points: DataFrame, over: list[str]) -> DataFrame:
    return points.groupBy(*over).agg(
        *[F.min(d).alias(f"low_{d}") for d in DIMENSIONS], *[F.max(d).alias(f"high_{d}") for d in DIMENSIONS],
        F.sum("weight").alias("node_weight"))


def kd_leaves(points: DataFrame, leaves: int) -> DataFrame:
    """``leaf`` (from 0) for ``points(text_key, piece, weight, <dimensions>)``.

    Each pass splits every node that still has several leaves to yield.  A
    node's points are ordered by the widest dimension in ``STEPS`` steps,
    then by text, and go left while the weight before them is under the left
    side's part.
    """
    world = {f: v or 0.0 for f, v in _spread(points, []).first().asDict().items()}
    width = {d: max(world[f"high_{d}"] - world[f"low_{d}"], 1e-9) for d in DIMENSIONS}
    tree = points.withColumns({"leaf": F.lit(0), "todo": F.lit(leaves), "order": F.col("text_key.a")})
    part_bits = max(STEP_PARTS, tree.count() // PART_POINTS).bit_length() - 1
    for _ in range(max(leaves - 1, 0).bit_length()):
        tree = cut_lineage(tree)
        nodes = small_side(cut_lineage(_spread(tree, ["leaf"])))
        spread = [(F.col(f"high_{d}") - F.col(f"low_{d}")) / width[d] for d in DIMENSIONS]
        widest = F.greatest(*spread)
        step = F.lit(0)
        for d, wide in reversed([*zip(DIMENSIONS, spread)]):
            at = F.coalesce(F.try_divide(F.col(d) - F.col(f"low_{d}"), F.col(f"high_{d}") - F.col(f"low_{d}")),
                            F.lit(0.0))
            step = F.when(wide == widest, F.floor(at * (STEPS - 1)).cast("int")).otherwise(step)
        placed = tree.join(nodes, "leaf").withColumns(
            {"step": step, "part": F.shiftrightunsigned("order", 64 - part_bits)})
        placed = total_before(placed, ["leaf"], ["step", "part"], ["order", "piece"], "weight", "before")
        left = F.floor(F.col("todo") / 2).cast("int")
        goes_left = (F.col("before") + F.col("weight") / 2) * F.col("todo") < F.col("node_weight") * left
        tree = placed.select(
            *points.columns, "order",
            F.when(goes_left | (F.col("todo") == 1), F.col("leaf")).otherwise(F.col("leaf") + left).alias("leaf"),
            F.when(F.col("todo") == 1, 1).when(goes_left, left).otherwise(F.col("todo") - left).alias("todo"))
    return tree.select("text_key", "piece", "leaf")


def assign_shards(docs: DataFrame, shards: int, whole_share: float = 0.05) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards - 1``) and ``slot``.

    Reads ``doc_id``, ``text``, ``source`` and ``lang``.  ``size`` is the
    text's UTF-8 bytes plus one, and the shards' sums of it are near equal.
    Slots count each shard's rows from 0 without gaps.  Equal texts share a
    shard unless they are over ``whole_share`` of one; such groups are cut by
    id.  Columns of ``docs`` named like a result are replaced.
    """
    docs = docs.drop("size", "shard", "slot")
    key, tie, piece = (fresh_name(docs, n) for n in ("shard_text", "shard_tie", "shard_piece"))
    meta = cut_lineage(docs.select(
        text_key(docs["text"]).alias("text_key"), F.xxhash64(docs["doc_id"]).alias("tie"),
        text_bytes(docs["text"]).alias("size"), F.coalesce(docs["source"], F.lit("")).alias("source"),
        F.coalesce(docs["lang"], F.lit("")).alias("lang")))
    meta = cut_lineage(_with_places(meta))
    leaf_bytes = (meta.agg(F.sum("size")).first()[0] or 0) / shards
    rows = meta.count()
    share = F.ceil(F.sum("size") / F.lit(max(leaf_bytes * whole_share, 1.0)))
    heavy = cut_lineage(meta.groupBy("text_key").agg(share.alias("pieces")).where("pieces > 1"))
    points = cut_lineage(_cut_heavy(meta, heavy).groupBy("text_key", "piece").agg(
        F.sum("size").alias("weight"), F.min("source_at").alias("source_at"), F.min("lang_at").alias("lang_at"),
        F.log(F.max("size").cast("double")).alias("length_at")))
    leaves = cut_lineage(kd_leaves(points, shards))

    keyed = docs.withColumns({key: text_key(docs["text"]), tie: F.xxhash64(docs["doc_id"]),
                              "size": text_bytes(docs["text"])})
    keyed = keyed.join(F.broadcast(heavy.select(F.col("text_key").alias(key), "pieces")), key, "left")
    keyed = keyed.withColumn(piece, F.coalesce(F.pmod(F.xxhash64(tie), F.col("pieces")), F.lit(0).cast("long")))
    placed = keyed.drop("pieces").join(small_side(leaves.select(
        F.col("text_key").alias(key), F.col("piece").alias(piece), F.col("leaf").alias("shard"))), [key, piece])
    one, bucket = fresh_name(placed, "shard_one"), fresh_name(placed, "shard_bucket")
    placed = placed.withColumns({one: F.lit(1), bucket: hash_bucket(F.xxhash64(tie, key), rows)})
    return total_before(placed, ["shard"], [bucket], [tie, key], one, "slot").drop(key, tie, piece, one, bucket)
