"""How quality filters overlap, and what each removes in every order.

A document's failures form a bit mask, so a corpus shrinks to one cell per
part and mask.  Each cell is folded over all orders of the filters at once,
with higher-order functions: every order and step gets the cell's weights
under what happens to the cell there.  Cells of a part are then added up
element by element.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import SPACE, cut_lineage, text_key, with_value

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
TEXT_FILTERS = ("A", "B", "C", "D")
REPEATS = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone; TRUE where it fails, NULL counts as empty.

    ``A``: under 100 words.  ``B``: under 80 % of the words are distinct.
    ``C``: over 10 % of the characters are capitals A-Z.  ``D``: any of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = with_value(F.array_remove(F.split(text, SPACE), ""),
                       lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))
    return {"A": words["n"] < 100, "B": 100 * words["distinct"] < 80 * words["n"],
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text), "D": text.rlike("[#$%&*|]")}


def mask_of(failures: dict[str, Column], filters: Sequence[str]) -> Column:
    """Failures as one number, a bit per filter in the order of ``filters``."""
    mask = F.lit(0)
    for bit, name in enumerate(filters):
        mask = mask + F.when(failures[name], F.lit(1 << bit)).otherwise(0)
    return mask


def _folded(orders: Column) -> Column:
    """The ``COUNTS`` of one cell ``(mask, n, good, toxic)`` for every order and step, in one array."""
    def step(state: Column, bit: Column) -> Column:
        fails = F.col("mask").bitwiseAND(bit) != 0
        gone, here = state["gone"], fails & ~state["gone"]
        values = [F.when(~gone & ~fails, F.col("n")), F.when(here, F.col("n")), F.when(gone & fails, F.col("n")),
                  F.when(F.col("mask") == bit, F.col("n")), F.when(here, F.col("good")), F.when(here, F.col("toxic"))]
        counts = F.struct(*[F.coalesce(v, F.lit(0).cast("long")).alias(c) for c, v in zip(COUNTS, values)])
        return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(counts)).alias("steps"))
    none = f"array<struct<{','.join(f'{c}:bigint' for c in COUNTS)}>>"
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(none).alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def _added(folded: Column) -> Column:
    """Element-wise sums of several cells' arrays."""
    def add(total: Column, cell: Column) -> Column:
        return F.zip_with(total, cell, lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS]))
    return F.aggregate(F.slice(folded, 2, F.size(folded)), F.get(folded, F.lit(0)), add)


def filter_interactions(cells: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter does there.

    ``cells(part, mask, n, good, toxic)`` holds counts of documents by the
    mask of filters that they fail (see ``mask_of``); several rows of a part
    and mask add up.  Returns ``part, filter_order, step`` with ``COUNTS`` and
    ``shapley``, the filter's removals summed over all orders.  The number of
    orders is the factorial of the number of filters, so keep these few.
    """
    orders = list(permutations(range(len(filters))))
    bits = F.lit([[1 << i for i in order] for order in orders])
    names = F.lit(["".join(filters[i] for i in order) for order in orders])
    cells = cells.groupBy("part", "mask").agg(*[F.sum(c).cast("long").alias(c) for c in ("n", "good", "toxic")])
    folded = cut_lineage(cells).select("part", _folded(bits).alias("steps"))
    whole = folded.groupBy("part").agg(_added(F.collect_list("steps")).alias("steps"))
    rows = whole.select("part", F.posexplode("steps").alias("at", "counts"))
    rows = rows.select("part", F.get(names, F.floor(F.col("at") / len(filters)).cast("int")).alias("filter_order"),
                       (F.col("at") % len(filters) + 1).alias("step"), "counts.*")
    letter = F.substring(F.col("filter_order"), F.col("step"), F.lit(1))
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by language and failures of ``TEXT_FILTERS`` and ``REPEATS``, as ``filter_interactions`` takes them.

    ``docs(doc_id, text, lang)``; ``labels(doc_id, quality, toxic)`` may miss
    documents or repeat them.  A document fails ``REPEATS`` if one with a
    smaller id has the same text, in any language.  Rows that share the
    smallest id of a text pass; rows without an id come after all others.

    Every row first counts as a repeat.  The first rows of each text, few per
    task even for a text that fills the corpus, are then moved to those that
    pass.  So no row is joined back to its text.
    """
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(mark) for c, mark in (
        ("quality", "good"), ("toxic", "toxic"))])
    filters = [*TEXT_FILTERS, REPEATS]
    mask = mask_of(text_failures(docs["text"]) | {REPEATS: F.lit(True)}, filters)
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_key(docs["text"]).alias("key"), mask.alias("mask"))
    marked = rows.join(marks, "doc_id", "left").select(
        "doc_id", "part", "key", "mask", F.lit(1).alias("n"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")])
    marked = cut_lineage(marked)
    place = F.rank().over(Window.partitionBy("key").orderBy(F.col("doc_id").asc_nulls_last()))
    first = marked.withColumn("place", place).where("place = 1")
    weights = ["n", "good", "toxic"]
    moved = first.select("part", F.inline(F.array(
        F.struct(F.col("mask"), *weights),
        F.struct((F.col("mask") - (1 << filters.index(REPEATS))).alias("mask"), *weights))).alias("mask", *weights))
    sign = F.when(F.col("mask") >= 1 << filters.index(REPEATS), -1).otherwise(1)
    moved = moved.select("part", "mask", *[(F.col(w) * sign).alias(w) for w in weights])
    return marked.select("part", "mask", *weights).unionByName(moved)
