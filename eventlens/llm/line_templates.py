"""Recurring line templates: boilerplate that differs only in a few fields.

Lines are parsed by a tree of fixed depth.  Its first level is the number of
words, the next ones the leading words, with digits generalised.  Inside a
leaf, a position whose word few texts share is a variable field.  A template
that many different texts use, and that fixes enough of its words, is
boilerplate; its lines are dropped.  The leading words are alike in the whole
leaf, so a line with fields must also fix enough of the words behind them.
For long lines two texts are enough, since such passages do not recur by
chance; one of the texts keeps the passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import cut_lineage, fresh_name, small_side, text_key, with_value

DEPTH = 3
MIN_TEXTS = 5
MIN_FIXED = 0.6
LONG_WORDS = 50
LONG_MIN_TEXTS = 2
FIELD = "<*>"


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, r"[\x20\x09-\x0D]+"), "")


def _general(word: Column) -> Column:
    return F.when(word.rlike("[0-9]"), F.lit(FIELD)).otherwise(word)


def _lines(texts: DataFrame, min_texts: int, depth: int) -> DataFrame:
    """``(key, at, line, words, leaf, least)`` for each line with words of ``texts(key, text)``.

    ``least`` is how many texts make a template of the leaf recur.
    """
    lines = texts.select("key", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    words = _words(F.col("line"))
    leaf = F.xxhash64(F.size("words"), F.transform(F.slice("words", 1, depth), _general))
    least = F.when(F.size("words") > LONG_WORDS, min(LONG_MIN_TEXTS, min_texts)).otherwise(min_texts)
    return (lines.select("key", "at", "line", words.alias("words")).where(F.size("words") > 0)
            .select("key", "at", "line", "words", leaf.alias("leaf"), least.alias("least")))


def _enough(groups: DataFrame, by: str) -> DataFrame:
    """Values of ``by`` that enough different texts use, from ``groups(least, bundle, texts, <by>)``.

    All lines of a bundle belong to the same texts, which count once.
    """
    texts = F.when(F.col("bundle").isNull(), F.sum("texts")).otherwise(F.max("texts"))
    return (groups.groupBy(by, "least", "bundle").agg(texts.alias("texts"))
            .groupBy(by, "least").agg(F.sum("texts").alias("texts"))
            .where(F.col("texts") >= F.col("least")).select(by))


def _line_units(found: DataFrame) -> DataFrame:
    """Distinct lines of ``found`` with the number of different texts that hold them.

    Lines of texts with several lines in a leaf are kept apart, by a
    ``bundle`` that stands for the set of these lines.
    """
    line = ["leaf", "least", "id"]
    several = cut_lineage(found.select("leaf", "key", "id").distinct().groupBy("leaf", "key")
                          .agg(F.count("*").alias("n"), F.bit_xor("id").alias("bundle")).where("n > 1").drop("n"))
    return (found.join(small_side(several), ["leaf", "key"], "left").select("key", *line, "places", "bundle").distinct()
            .groupBy(*line, "places", "bundle").agg(F.count("*").alias("texts")))


def recurring_lines(texts: DataFrame, min_texts: int = MIN_TEXTS, min_fixed: float = MIN_FIXED,
                    depth: int = DEPTH) -> DataFrame:
    """``(key, at)`` of the lines of ``texts(key, text)`` that follow a recurring template.

    A template recurs when lines of at least ``min_texts`` different texts
    follow it (two for lines of over ``LONG_WORDS`` words) and at least
    ``min_fixed`` of its words are fixed, also of those behind the leading
    ``depth`` words unless the very same line recurs.  Copies of a whole text
    count once, and so do several lines of one text.  Of the texts with a long
    passage, the one with the least key keeps it.

    Behind the first look at a line its words are numbers: a hash of leaf,
    place and word for each, or zero for a word with digits.
    """
    lines = _lines(texts, min_texts, depth)
    busy = cut_lineage(lines.select("leaf", "least", "key").distinct().groupBy("leaf", "least").count()
                       .where(F.col("count") >= F.col("least")).select("leaf"))
    places = F.transform("words", lambda w, i: F.when(w.rlike("[0-9]"), F.lit(0).cast("long")).otherwise(F.xxhash64("leaf", i, w)))
    found = cut_lineage(lines.join(small_side(busy), "leaf", "left_semi").select(
        "key", "at", "leaf", "least", F.xxhash64("leaf", "line").alias("id"), places.alias("places")))
    units = cut_lineage(_line_units(found).withColumn("unit", F.xxhash64("id", "bundle")))

    words = units.select("unit", "least", "bundle", "texts", F.posexplode("places").alias("at", "place")).where("place <> 0")
    fixed = cut_lineage(_enough(words, "place"))
    kept = words.select("unit", "at", "place").join(small_side(fixed), "place", "left_semi")
    behind = F.count(F.when(F.col("at") >= depth, 1))
    parsed = kept.groupBy("unit").agg(F.count("*").alias("n"), behind.alias("n_behind"), F.bit_xor("place").alias("template"))
    size = F.size("places")
    parsed = cut_lineage(units.join(parsed, "unit").where(F.col("n") >= min_fixed * size).select(
        "id", "least", "bundle", "texts", F.xxhash64("leaf", "template").alias("template"),
        ((F.col("n") == size) | (F.col("n_behind") >= min_fixed * F.greatest(size - depth, F.lit(1)))).alias("telling")))
    same = cut_lineage(parsed.groupBy("id", "least").agg(F.sum("texts").alias("n")).where(F.col("n") >= F.col("least")).select("id", F.lit(True).alias("same")))
    parsed = parsed.join(small_side(same), "id", "left").where("telling or same")
    dropped = cut_lineage(parsed.join(_enough(parsed, "template"), "template", "left_semi").select("id", "template").distinct())

    hits = found.select("key", "at", "id", F.size("places").alias("size")).join(small_side(dropped), "id")
    long = F.col("size") > LONG_WORDS
    keeper = cut_lineage(hits.where(long).groupBy("template").agg(F.min("key").alias("keeper")))
    hits = hits.join(small_side(keeper), "template", "left")
    return hits.where(~long | (F.col("key") != F.col("keeper"))).select("key", "at").distinct()


def drop_recurring_lines(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` without recurring lines in ``text``, and with ``n_lines`` and ``n_dropped``.

    Takes the settings of ``recurring_lines``.  ``n_lines`` counts all lines
    of the text before.  Texts without such lines, NULL included, stay as
    they are; a text may become empty.
    """
    docs = docs.drop("n_lines", "n_dropped")
    key, at = fresh_name(docs, "line_key"), fresh_name(docs, "dropped_lines")
    hits = recurring_lines(docs.select(text_key(docs["text"]).alias("key"), "text"), **settings)
    hits = cut_lineage(hits.groupBy("key").agg(F.collect_set("at").alias("at")))
    joined = docs.withColumn(key, text_key(docs["text"])).join(
        small_side(hits.select(F.col("key").alias(key), F.col("at").alias(at))), key, "left")
    lines = F.split(joined["text"], "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(at))
    rest = with_value(lines, lambda own: F.transform(kept, lambda i: F.get(own, i)))
    text = F.when(F.col(at).isNull(), joined["text"]).otherwise(F.array_join(rest, "\n"))
    return joined.withColumns({
        "n_lines": F.coalesce(F.size(lines), F.lit(0)).cast("long"),
        "n_dropped": F.coalesce(F.size(at), F.lit(0)).cast("long"), "text": text}).drop(key, at)
