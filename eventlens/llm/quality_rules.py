"""Quality rules whose cutoffs follow each language and source.

Every rule bounds one ratio of a text.  The bound is not fixed: quantile
sketches of the ratio, one per language and source, give the middle half of
its values, and a text is an outlier when it lies several times that width
outside.  Sketches merge, so a small group borrows those of its language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import cut_lineage, fresh_name, small_side
from eventlens.llm.text_metrics import text_counts

#: Ratio: its two counts, and the least width that its middle half counts as.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words", 0.5),
    "symbols_per_word": ("n_symbols", "n_words", 0.05),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.05),
    "repeated_words": ("n_repeat_words", "n_words", 0.05),
}
WIDTHS_OUTSIDE = 3.0
MIN_GROUP_TEXTS = 200
SKETCH_SIZE = 800


def _ratio(counts: Column, name: str) -> Column:
    part, whole, _ = RATIOS[name]
    return F.try_divide(counts[part].cast("double"), counts[whole].cast("double"))


def base_failed(counts: Column) -> Column:
    """Under 20 words, or over 30 % of the words in repeated runs."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def adaptive_bounds(measured: DataFrame, widths: float = WIDTHS_OUTSIDE,
                    min_texts: int = MIN_GROUP_TEXTS) -> DataFrame:
    """``(lang, source, low_*, high_*)`` from ``measured(lang, source, counts)``.

    A language and source with fewer than ``min_texts`` texts takes the merged
    sketches of its whole language.  NULL is a group of its own.
    """
    usable = measured.where(~base_failed(F.col("counts")))
    sketches = cut_lineage(usable.groupBy("lang", "source").agg(F.count("*").alias("n"), *[
        F.kll_sketch_agg_double(F.coalesce(_ratio(F.col("counts"), r), F.lit(0.0)), F.lit(SKETCH_SIZE)).alias(r)
        for r in RATIOS]))
    merged = sketches.groupBy(F.col("lang").alias("of")).agg(*[
        F.kll_merge_agg_double(r).alias(f"all_{r}") for r in RATIOS])
    bounds = []
    for name, (_, _, least) in RATIOS.items():
        own = F.when(F.col("n") >= min_texts, F.col(name)).otherwise(F.col(f"all_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(own, F.lit(q)) for q in (0.25, 0.75))
        width = widths * F.greatest(high - low, F.lit(least))
        bounds += [(low - width).alias(f"low_{name}"), (high + width).alias(f"high_{name}")]
    return cut_lineage(sketches.join(merged, F.col("lang").eqNullSafe(F.col("of")))
                       .select("lang", "source", *bounds))


def within_bounds(counts: Column, bounds: Column) -> Column:
    """Whether every ratio of a text lies inside its group's bounds; no bounds set none."""
    inside = F.lit(True)
    for name in RATIOS:
        value = F.coalesce(_ratio(counts, name), F.lit(0.0))
        inside = inside & value.between(bounds[f"low_{name}"], bounds[f"high_{name}"])
    return F.coalesce(inside, F.lit(True))


def _with_bounds(docs: DataFrame, bounds: DataFrame, name: str) -> DataFrame:
    """``docs`` with the bounds of each row's language and source as struct ``name``."""
    own = small_side(bounds.select(F.struct("*").alias(name)))
    return docs.join(own, docs["lang"].eqNullSafe(own[name]["lang"])
                     & docs["source"].eqNullSafe(own[name]["source"]), "left")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``doc_id, counts, base_failed, kept`` for each row of ``docs(doc_id, text, lang, source)``.

    ``counts`` holds the text's counts; NULL and empty texts have no words
    and fail the base rules.
    """
    measured = cut_lineage(docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("counts")))
    failed = base_failed(F.col("counts"))
    return _with_bounds(measured, adaptive_bounds(measured), "bounds").select(
        "doc_id", "counts", failed.alias("base_failed"),
        (~failed & within_bounds(F.col("counts"), F.col("bounds"))).alias("kept"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns.

    Texts are measured twice, once for the bounds and once to filter; that
    needs no copy and no shuffle of the texts.
    """
    bounds = adaptive_bounds(docs.select("lang", "source", text_counts(F.col("text")).alias("counts")))
    counts, own = fresh_name(docs, "text_counts"), fresh_name(docs, "text_bounds")
    measured = _with_bounds(docs.withColumn(counts, text_counts(docs["text"])), bounds, own)
    return measured.where(~base_failed(F.col(counts)) & within_bounds(F.col(counts), F.col(own))).drop(counts, own)
