"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import shared_dir

SPACE = r"[\x20\x09-\x0D]+"
SMALL_TABLE_ROWS = 200_000
SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS, max_bytes: int = SMALL_TABLE_BYTES) -> DataFrame:
    """A narrow, already computed table as the small side of a join.

    It is broadcast if it has up to ``max_rows`` rows and their values, written
    as JSON, take up to ``max_bytes``.  Beyond that it is spread anew, so that
    the join starts from fresh shuffles and Spark can split skewed keys.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    rows, used = df.limit(max_rows + 1).agg(F.count("*"), F.sum(size.cast("long"))).first()
    return F.broadcast(df) if rows <= max_rows and (used or 0) <= max_bytes else df.hint("rebalance")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    A lambda that refers to a computed column would else compute it anew for
    every element, because Spark merges projections.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def count_parts(text: Column, gap: str) -> Column:
    """Number of non-empty parts of a text between matches of ``gap``; NULL has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, gap), "")), F.lit(0)).cast("long")


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; NULL has none."""
    return count_parts(text, SPACE)


def row_key(doc_id: Column, text: Column) -> Column:
    """128 bits that tell rows apart by id and text; repeated rows agree."""
    return F.struct(F.xxhash64(doc_id, text).alias("a"),
                    F.xxhash64(F.lit(1), text, F.length(text), doc_id).alias("b"))


def text_key(text: Column) -> Column:
    """128 bits that stand for a text; NULL counts as the empty text."""
    whole = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(whole).alias("a"), F.xxhash64(F.lit(1), whole).alias("b"))


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first numbered variant that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    name, n = wanted, 0
    while name.lower() in taken:
        n += 1
        name = f"{wanted}_{n}"
    return name


def grouped(texts: list[str], most_texts: int, most_chars: int) -> Iterator[list[str]]:
    """``texts`` in groups of bounded number and length; a longer text is alone."""
    group, chars = [], 0
    for text in texts:
        if group and (len(group) == most_texts or chars + len(text) > most_chars):
            yield group
            group, chars = [], 0
        group.append(text)
        chars += len(text)
    if group:
        yield group
