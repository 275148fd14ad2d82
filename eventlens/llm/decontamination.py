"""Benchmark text inside training documents, found by winnowing.

Both sides hash every run of several words and keep the smallest hash
of each window.  Two texts that share a whole window share its smallest
hash, so joining the kept hashes finds every text with a shared window; in
these texts the hits are then extended to whole windows and compared word by
word.  Items shorter than a window are found by their first words.
Everything is a function of the text, so copies of a document share one
result.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import count_parts, cut_lineage, fresh_name, small_side, text_key

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_GRAMS = 4
HEAD_WORDS = 3


def words(text: Column) -> Column:
    """Words of a text, A-Z lower-cased: letters, digits and all non-ASCII characters."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, GAP), "")


def _fingerprints(texts: DataFrame, window_words: int, gram_words: int) -> DataFrame:
    """``texts(key, words)`` with ``start, gram`` for each window of ``window_words`` words.

    ``gram`` is the smallest hash of the runs of ``gram_words`` words in the window.
    """
    hashed = texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    placed = hashed.select("*", F.posexplode("hashes").alias("start", "own"))
    grams = [F.xxhash64(*[F.get("hashes", F.col("start") + (first + i)) for i in range(gram_words)])
             for first in range(window_words - gram_words + 1)]
    return (placed.where(F.col("start") + window_words <= F.size("hashes"))
            .withColumn("gram", F.least(*grams) if len(grams) > 1 else grams[0]).drop("hashes", "own"))


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    """Distinct ``(item, length, window)`` of ``items(item, words)``; a short item is one window."""
    length = F.least(F.size("words"), F.lit(window_words))
    return items.select("item", "words", length.alias("length"), F.explode(
        F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start")).select(
        "item", "length", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("window")).distinct()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = 13) -> DataFrame:
    """Per text of ``docs(text)`` that holds benchmark windows: what they cover.

    Returns ``(key, n_hit, item_ids)``: the text's key, how many of its words
    lie in an occurrence of a window of ``benchmark(item_id, text)``, and the
    sorted distinct ids of the items these windows come from.  A window is
    ``window_words`` consecutive words, or a whole shorter item.  Items
    without words match nothing; an item without an id counts as a hit but
    adds no id.
    """
    items = cut_lineage(benchmark.select(words(F.col("text")).alias("words"), "item_id").where(F.size("words") > 0)
                        .groupBy("words").agg(F.collect_set("item_id").alias("ids"))
                        .withColumn("item", F.xxhash64("words")))
    windows = cut_lineage(_windows(items, window_words))
    texts = docs.select(text_key(F.col("text")).alias("key"), "text")
    split = texts.select("key", words(F.col("text")).alias("words"))

    size = F.size("words")
    full, short = items.where(size >= window_words), items.where(size < window_words)
    head = F.least(size, F.lit(HEAD_WORDS))
    heads = sorted(r[0] for r in short.select(head).distinct().collect())
    gram_words = max(1, window_words - WINDOW_GRAMS + 1)
    found = []
    for window, gram, group in [(window_words, gram_words, full), *[(n, n, short.where(head == n)) for n in heads]]:
        own = group.withColumn("length", F.least(size, F.lit(window_words)))
        if window < window_words:
            own = own.withColumn("words", F.slice("words", 1, window))
        grams = small_side(cut_lineage(_fingerprints(own, window, gram).select("gram", "length").distinct()))
        hit_keys = small_side(cut_lineage(_fingerprints(split, window, gram).select("key", "gram")
                                          .join(grams, "gram", "left_semi").select("key").distinct()))
        hit_texts = texts.join(hit_keys, "key", "left_semi").dropDuplicates(["key"])
        hits = _fingerprints(hit_texts.select("key", words(F.col("text")).alias("words")), window, gram).join(grams, "gram")
        found.append(hits.select("key", "start", "length", F.array_join(
            F.slice("words", F.col("start") + 1, F.col("length")), " ").alias("window"))
            .join(small_side(windows), ["length", "window"]).select("key", "start", "length", "item"))
    found = cut_lineage(reduce(DataFrame.unionByName, found))

    span = F.struct(F.col("start"), (F.col("start") + F.col("length")).alias("end"))
    covered = F.aggregate(
        F.array_sort(F.collect_set(span)), F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["reach"]))).alias("n"),
            F.greatest(done["reach"], s["end"]).alias("reach")),
        lambda done: done["n"].cast("long"))
    cover = found.groupBy("key").agg(covered.alias("n_hit"))
    ids = (found.select("key", "item").distinct().join(small_side(items.select("item", "ids")), "item")
           .groupBy("key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(
               F.transform("ids", lambda i: i.cast("string")))))).alias("item_ids")))
    return cover.join(ids, "key")


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 13,
                  max_share: float = 0.05) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: its benchmark words and items.

    Returns ``doc_id, n_words, n_hit, item_ids, contaminated``; a document is
    contaminated when benchmark windows cover at least ``max_share`` of its
    words.  NULL and empty texts have no words and are clean.
    """
    hits = cut_lineage(benchmark_hits(docs, benchmark, window_words))
    n_words = count_parts(F.col("text"), ANY_CASE_GAP)
    counted = docs.select("doc_id", text_key(F.col("text")).alias("key"), n_words.alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(small_side(hits), "key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit >= F.lit(max_share) * F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 13,
                      max_share: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    hits = benchmark_hits(docs, benchmark, window_words)
    key = fresh_name(docs, "benchmark_key")
    n_words = count_parts(docs["text"], ANY_CASE_GAP)
    texts = docs.select(text_key(F.col("text")).alias("key"), n_words.alias("n_words"))
    bad = cut_lineage(texts.join(small_side(cut_lineage(hits)), "key")
                      .where(F.col("n_hit") >= F.lit(max_share) * F.col("n_words"))
                      .select(F.col("key").alias(key)).distinct())
    return docs.withColumn(key, text_key(docs["text"])).join(small_side(bad), key, "left_anti").drop(key)
