"""Near-duplicate documents by SimHash and a Gray-ordered bit-pattern index.

A document's fingerprint holds, per bit, the majority of the hashes of its
word shingles.  Two fingerprints link when few bits differ.  The index finds
all such links without comparing all pairs:

* The 64 bits fall into blocks.  With ``max_distance + 2`` blocks, two
  linked fingerprints agree on at least two whole blocks, so each choice of
  two blocks is one table whose top nodes are the patterns of these blocks.
* Inside a top node, fingerprints are sorted by Gray rank of the remaining
  bits.  Entries that share the next block's bits are neighbours then and
  form one node per shared pattern, level after level.
* The search descends on pairs of nodes, adds up the bits by which their
  patterns differ, and drops a whole pair of groups once the sum exceeds the
  limit.

A top node with very many fingerprints is cut into pieces, and each pair of
pieces is searched by another task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.common import cut_lineage, fresh_name, row_key, small_side
from eventlens.llm.components import components

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 21


def simhash(data: bytes, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text; 0 without words.

    Lower-cases A-Z and splits at ASCII white space.  A text shorter than a
    shingle is one shingle.
    """
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    starts, ends = starts[:last], ends[min(shingle_words, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, last, SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[part].tolist(), ends[part].tolist())], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as a 64-bit long; NULL counts as no words."""
    @F.pandas_udf(T.LongType())
    def of_texts(texts: pd.Series) -> pd.Series:
        found = (simhash(t.encode() if t else b"", shingle_words) for t in texts)
        return pd.Series(np.fromiter(found, np.uint64, len(texts)).astype(np.int64))
    return of_texts(text)


def fingerprint_hex(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


class BlockTables:
    """How 64 bits fall into blocks, and which blocks each table matches on."""

    def __init__(self, max_distance: int):
        count = max_distance + 2
        if not 0 <= max_distance <= 30:
            raise ValueError("max_distance must be between 0 and 30 bits")
        edges = [round(i * 64 / count) for i in range(count + 1)]
        self.blocks = [(a, b - a) for a, b in zip(edges, edges[1:])]
        self.tables = list(combinations(range(count), 2))
        self.max_distance = max_distance

    def top_patterns(self, value: Column) -> Column:
        """Array of ``(table, pattern)``: the nodes that hold a fingerprint."""
        def bits(block):
            at, width = self.blocks[block]
            return F.shiftrightunsigned(value, at).bitwiseAND(F.lit((1 << width) - 1))
        return F.array(*[
            F.struct(F.lit(t).alias("table"),
                     F.shiftleft(bits(a), self.blocks[b][1]).bitwiseOR(bits(b)).alias("pattern"))
            for t, (a, b) in enumerate(self.tables)])

    def lower_levels(self, table: np.ndarray, values: np.ndarray
                     ) -> tuple[list[np.ndarray], np.ndarray]:
        """The remaining blocks' bits, one array per level, and all of them as one code."""
        rest = [[self.blocks[b] for b in range(len(self.blocks)) if b not in pair]
                for pair in self.tables]
        levels, code = [], np.zeros(len(values), np.uint64)
        for level in range(len(self.blocks) - 2):
            at = np.array([r[level][0] for r in rest], np.uint64)[table]
            width = np.array([r[level][1] for r in rest], np.uint64)[table]
            levels.append((values >> at) & ((np.uint64(1) << width) - np.uint64(1)))
            code = (code << width) | levels[-1]
        return levels, code


def gray_rank(code: np.ndarray) -> np.ndarray:
    """Position of each code word in the Gray sequence."""
    rank = code.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked entries and all that share their labels one label."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        target = np.arange(len(label))
        np.minimum.at(target, np.maximum(x, y), np.minimum(x, y))
        while (target[target] != target).any():
            target = target[target]
        label = target[label]


def link_groups(group: np.ndarray, levels: list[np.ndarray], max_distance: int) -> np.ndarray:
    """Label entries of the same group that link, directly or over others.

    ``group`` numbers the top node of each entry; entries are sorted by group
    and Gray rank.  Returns for each entry the position of the first entry
    of its part.
    """
    size = len(group)
    label = np.arange(size)
    changed = np.concatenate(([True], group[1:] != group[:-1]))
    firsts = [np.flatnonzero(changed)]
    for bits in levels:
        changed = changed | np.concatenate(([True], bits[1:] != bits[:-1]))
        firsts.append(np.flatnonzero(changed))
    firsts[-1] = np.arange(size)
    bounds = [np.append(f, size) for f in firsts]
    nodes = np.flatnonzero(np.diff(bounds[0]) > 1)
    stack = [(0, nodes, nodes, np.zeros(len(nodes), np.int64))]
    while stack:
        level, a, b, differ = stack.pop()
        if level == len(levels):
            label = _merge(label, a, b)
            continue
        child = np.searchsorted(firsts[level + 1], bounds[level])
        wide_a, wide_b = np.diff(child)[a], np.diff(child)[b]
        total = np.cumsum(wide_a * wide_b)
        if len(a) > 1 and total[-1] > PAIRS_AT_ONCE:
            half = len(a) // 2
            stack += [(level, a[half:], b[half:], differ[half:]), (level, a[:half], b[:half], differ[:half])]
            continue
        pair = np.repeat(np.arange(len(a)), wide_a * wide_b)
        nth = np.arange(len(pair)) - np.repeat(total - wide_a * wide_b, wide_a * wide_b)
        x, y = child[a][pair] + nth // wide_b[pair], child[b][pair] + nth % wide_b[pair]
        bits = levels[level][firsts[level + 1]]
        sums = differ[pair] + np.bitwise_count(bits[x] ^ bits[y])
        keep = (sums <= max_distance) & (x <= y)
        if level + 1 == len(levels):
            keep &= x < y
        if keep.any():
            stack.append((level + 1, x[keep], y[keep], sums[keep]))
    return label


def _partition_links(index: BlockTables):
    """Links inside each top node, for partitions sorted by node."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows["table"].to_numpy()
        values = rows["value"].to_numpy().view(np.uint64)
        levels, code = index.lower_levels(table, values)
        node = rows["node"].to_numpy()
        order = np.lexsort((gray_rank(code), node))
        label = link_groups(node[order], [x[order] for x in levels], index.max_distance)
        values = values[order].view(np.int64)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pd.DataFrame({"src": values[linked], "dst": values[label[linked]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            unit = rows[["table", "pattern", "low", "high"]].to_numpy()
            changed = np.concatenate(([False], (unit[1:] != unit[:-1]).any(axis=1)))
            rows["node"] = np.cumsum(changed)
            last = int(np.flatnonzero(changed)[-1]) if changed.any() else 0
            rest = rows.iloc[last:].drop(columns="node")
            if last:
                yield search(rows.iloc[:last])
        if rest is not None and len(rest):
            yield search(rest.assign(node=0))
    return run


def fingerprint_links(prints: DataFrame, max_distance: int, node_rows: int = 8192) -> DataFrame:
    """Links ``(src, dst)`` that connect all of ``prints(value)`` within ``max_distance``.

    ``prints`` holds distinct fingerprints.  Inside a node each entry is
    linked to one representative, not to every neighbour, so the links grow
    with the entries.  A node of over ``node_rows`` entries is searched as
    pairs of pieces.
    """
    index = BlockTables(max_distance)
    entries = prints.select("value", F.inline(index.top_patterns(F.col("value"))))
    crowded = cut_lineage(entries.groupBy("table", "pattern").count().where(F.col("count") > node_rows)
                          .select("table", "pattern", F.ceil(F.col("count") / node_rows).alias("pieces")))
    pieces = F.coalesce("pieces", F.lit(1))
    units = (entries.join(small_side(crowded), ["table", "pattern"], "left")
             .select("value", "table", "pattern", F.pmod(F.xxhash64("value"), pieces).alias("own"),
                     F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("other"))
             .select("value", "table", "pattern", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    unit = ["table", "pattern", "low", "high"]
    return (units.repartition(*unit).sortWithinPartitions(*unit)
            .mapInPandas(_partition_links(index), "src long, dst long"))


def group_fingerprints(signed: DataFrame, max_distance: int) -> DataFrame:
    """``(fingerprint, part, component_id)`` for each distinct fingerprint of ``signed``.

    ``part`` names the connected component, ``component_id`` is the smallest
    ``doc_id`` in it (NULL only if it has no id at all).
    """
    firsts = cut_lineage(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    parts = components(fingerprint_links(firsts.select(F.col("fingerprint").alias("value")), max_distance))
    named = firsts.join(parts, F.col("node") == F.col("fingerprint"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("part"))
    smallest = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    return named.join(smallest, "part").select("fingerprint", "part", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """One row ``(doc_id, fingerprint, component_id)`` per row of ``docs(doc_id, text)``.

    ``fingerprint`` is 16 hex digits.  Texts without words, NULL included,
    have fingerprint zero and link like any other.
    """
    signed = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    groups = group_fingerprints(signed, max_distance)
    return signed.join(groups, "fingerprint").select(
        "doc_id", fingerprint_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate group.

    The document with the smallest id stays (without ids, the one with the
    smallest hash); of fully repeated rows one stays.  All columns are kept.
    """
    own = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("key"))
    signed = cut_lineage(docs.select(
        "doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"),
        fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    rows = signed.groupBy("fingerprint", "doc_id", "key").agg(F.count("*").alias("copies"))
    parts = cut_lineage(rows.join(group_fingerprints(signed, max_distance), "fingerprint"))
    best = small_side(cut_lineage(
        parts.groupBy("part").agg(F.min(own).alias("best"), F.sum("copies").alias("members"))
        .where("members > 1").drop("members")))
    judged = cut_lineage(parts.join(best, "part").select(
        "key", (own != F.col("best")).alias("drop"), (F.col("copies") > 1).alias("repeated"))
        .where("drop or repeated"))
    key = fresh_name(docs, "near_duplicate_key")
    keyed = docs.withColumn(key, row_key(docs["doc_id"], docs["text"]))
    dropped = small_side(judged.where("drop").select(F.col("key").alias(key)))
    kept = keyed.join(dropped, key, "left_anti")
    repeated = judged.where("not drop").select(F.col("key").alias(key))
    if not repeated.isEmpty():
        repeated = small_side(repeated)
        kept = kept.join(repeated, key, "left_anti").unionByName(
            kept.join(repeated, key, "left_semi").dropDuplicates([key]))
    return kept.drop(key)
