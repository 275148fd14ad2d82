"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import cut_lineage


def _point_to_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """One half step: every node hands its smallest neighbour to the others.

    With ``only_larger`` the larger neighbours receive it (and keep their
    distance to it at one), else the node itself and its smaller neighbours.
    """
    if only_larger:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    else:
        both = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    smallest = both.groupBy("src").agg(F.min("dst").alias("low"))
    smallest = smallest.select("src", F.least("src", "low").alias("low"))
    moved = both.join(smallest, "src")
    if only_larger:
        moved = moved.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = moved.select(F.col("dst").alias("src"), F.col("low").alias("dst")).unionByName(
            smallest.select("src", F.col("low").alias("dst")))
    return moved.where("src <> dst").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(src, dst)``.

    ``component`` is the smallest node reachable.  Alternates large-star and
    small-star steps, which need about log(n) passes whatever the shape of
    the graph, and checkpoints each pass.  Self-links are ignored; a table
    without links gives no rows.
    """
    links = cut_lineage(links.where("src <> dst").select("src", "dst").distinct())
    before = None
    while True:
        links = cut_lineage(_point_to_smallest(_point_to_smallest(links, True), False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
