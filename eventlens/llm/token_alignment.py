"""Which tokens of two tokenizers belong together, in every text of a corpus.

Tokens cover the bytes of a text.  One 0/1 matrix per tokenizer says which
token (row) covers which byte (column); it is stored as compressed rows.  The
product of one with the other's transpose links the tokens that share bytes.
Where tokens of both end at the same byte, the text is cut into groups, and
the product of the token-by-group matrices links all tokens of a group.

Neither tokenizer joins characters across the start of white space, so texts
are cut there, and each distinct piece of a batch is encoded and aligned once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from eventlens.llm.common import cut_lineage, grouped

GROUP_TEXTS = 512
GROUP_CHARS = 1_000_000
REMEMBERED_PIECES = 400_000
RUN = re.compile(r"\s[ \n]")
# How byte-level tokenizers part a text before they join bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KINDS = ("overlap", "end", "group")


@dataclass(frozen=True)
class Incidence:
    """A 0/1 matrix: row ``i`` has its ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_spans(cls, sizes: np.ndarray) -> Incidence:
        """Every row covers the next ``sizes[i]`` columns."""
        starts = np.concatenate(([0], np.cumsum(sizes)))
        return cls(starts, np.arange(starts[-1]), int(starts[-1]))

    @classmethod
    def of_members(cls, columns: np.ndarray, width: int) -> Incidence:
        """Every row has a single one."""
        return cls(np.arange(len(columns) + 1), columns, width)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Incidence:
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=self.width))))
        return Incidence(starts, self.rows()[order], len(self.starts) - 1)


def row_products(left: Incidence, right: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of the product's entries, in order of row and column.

    Every one of a left row brings in a whole right row; equal entries add up.
    """
    sizes = np.diff(right.starts)[left.columns]
    first = np.repeat(right.starts[left.columns] - np.cumsum(sizes) + sizes, sizes)
    keys = np.repeat(left.rows(), sizes) * right.width + right.columns[first + np.arange(len(first))]
    keys.sort(kind="stable")
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[new] // right.width, keys[new] % right.width, np.diff(new, append=len(keys))


def token_links(first_sizes: np.ndarray, second_sizes: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked tokens, given both tokenizers' token sizes in bytes over the same text.

    ``overlap`` links tokens that share a byte, ``end`` those of them that end
    at the same byte, ``group`` all tokens between two such shared ends.
    """
    first, second, _ = row_products(Incidence.of_spans(first_sizes), Incidence.of_spans(second_sizes).transposed())
    if kind == "overlap":
        return first, second
    first_ends, second_ends = np.cumsum(first_sizes), np.cumsum(second_sizes)
    together = first_ends[first] == second_ends[second]
    first, second = first[together], second[together]
    if kind == "end":
        return first, second
    cuts = first_ends[first]
    members = [Incidence.of_members(np.searchsorted(cuts, ends), len(cuts)) for ends in (first_ends, second_ends)]
    return row_products(members[0], members[1].transposed())[:2]


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns a byte-level tokenizer (first) with a SentencePiece model (second).

    The first one's definition numbers its vocabulary in the order of merging.
    Special tokens' strings are plain text to both.  Aligned pieces are
    numbered and remembered, up to a bounded number; 0 stands for all pieces
    that the model doesn't give back byte by byte.
    """

    def __init__(self, definition: str, model: bytes, kind: str):
        self.kind = kind
        byte_of = _byte_of_symbol()
        entries = {i: bytes(byte_of[c] for c in entry) for entry, i in json.loads(definition)["model"]["vocab"].items()}
        self.first = Encoding("bytes", pat_str=WORDS, special_tokens={}, mergeable_ranks={b: i for i, b in entries.items()})
        self.second = SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(i) for i in range(len(self.second))]
        self.bytes = ([entries.get(i, b"") for i in range(max(entries) + 1)],
                      [bytes([int(p[1:-1], 16)]) if self.second.is_byte(i) else p.replace("\u2581", " ").encode()
                       for i, p in enumerate(pieces)])
        self.sizes = [np.array([len(b) for b in own]) for own in self.bytes]
        # Ids as they stand in a group's text: before another of the same tokenizer, and last of it.
        self.names = np.array([f"{i}{mark}" for own, marks in zip(self.bytes, (",|", ",;")) for mark in marks for i in range(len(own))], object)
        self.name_sizes = np.array([len(n) for n in self.names])
        self.at_lines = not any("\n" in p[1:] for p in pieces)
        self.cut = re.compile(rf"(?<=\S)(?=[ {'\n' * self.at_lines}])")
        self.pair_type = np.dtype(np.uint32 if len(self.bytes[0]) * len(pieces) <= 1 << 32 else np.uint64)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.first_tokens, self.texts, self.pairs = [0], [""], [b""]

    def split(self, text: str) -> list[str]:
        """A space and the text, cut before each run of white space that starts with a space or a new line."""
        text = " " + text
        if "\0" in text or RUN.search(text):
            pieces = self.cut.split(text)
        else:
            text = text.replace(" ", "\0 ")
            pieces = (text.replace("\n", "\0\n") if self.at_lines else text).split("\0")[1:]
        # The model drops a text that is a single space.
        return pieces if pieces[-1] != " " else [*pieces[:-2], pieces[-2] + " "]

    def _flat(self, ids: list[list[int]], own: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces, their sizes in bytes, and how many ids there are up to the end of each piece."""
        upto = np.cumsum(list(map(len, ids)))
        flat = np.fromiter(chain.from_iterable(ids), np.int64, upto[-1])
        return flat, self.sizes[own][flat], upto

    def _learn(self, pieces: list[str]) -> None:
        """Encode and align new pieces, all in one pair of matrices."""
        # The model puts a space before a text, which stands for the piece's own or goes again.
        first = list(map(self.first.encode_ordinary, pieces))
        second = self.second.encode([p.removeprefix(" ") for p in pieces], num_threads=1)
        second = [b if p[0] == " " else b[1:] for p, b in zip(pieces, second)]
        given = [b"".join(map(own.__getitem__, chain.from_iterable(ids))) for own, ids in zip(self.bytes, (first, second))]
        flat = [self._flat(ids, own) for own, ids in enumerate((first, second))]
        piece_ends = [np.concatenate(([0], np.cumsum(sizes)))[upto] for _, sizes, upto in flat]
        if given[0] != given[1] or not np.array_equal(*piece_ends):
            exact = [b"".join(map(self.bytes[1].__getitem__, b)) == p.encode() for p, b in zip(pieces, second)]
            self.known.update((p, 0) for p, e in zip(pieces, exact) if not e)
            pieces, first, second = (list(compress(x, exact)) for x in (pieces, first, second))
            if not pieces:
                return
            flat = [self._flat(ids, own) for own, ids in enumerate((first, second))]
        tokens, sizes, last = zip(*flat)
        x, y = token_links(*sizes, self.kind)
        pairs = (tokens[0][x] * len(self.bytes[1]) + tokens[1][y]).astype(self.pair_type).tobytes()

        ends = [np.cumsum(s) for s in sizes]
        shared = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(shared, e) for e in ends]
        closed = [np.searchsorted(e, shared) + 1 for e in ends]
        # A token comes after all of its own tokenizer before it, and the other's of earlier groups (first) or up to its own (second).
        place = [np.arange(len(group[0])) + np.concatenate(([0], closed[1]))[group[0]], np.arange(len(group[1])) + closed[0][group[1]]]
        names = np.empty(len(place[0]) + len(place[1]), np.int64)
        offset = 0
        for own, ids in enumerate(tokens):
            is_last = np.isin(ends[own], shared, assume_unique=True)
            names[place[own]] = offset + ids + is_last * len(self.bytes[own])
            offset += 2 * len(self.bytes[own])
        text = "".join(self.names[names].tolist())
        text_upto = np.cumsum(self.name_sizes[names])[last[0] + last[1] - 1]
        link_upto = np.searchsorted(x, last[0]) * self.pair_type.itemsize
        self.known.update(zip(pieces, range(len(self.texts), len(self.texts) + len(pieces))))
        self.first_tokens += map(len, first)
        self.texts += [text[i:j] for i, j in pairwise([0, *text_upto.tolist()])]
        self.pairs += [pairs[i:j] for i, j in pairwise([0, *link_upto.tolist()])]

    def align(self, texts: list[str]) -> list[tuple]:
        """Tokens of both, groups, links, the groups' text and the links' pair numbers, per text."""
        split = [self.split(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        distinct = dict.fromkeys(chain.from_iterable(split))
        if new := [p for p in distinct if p not in self.known]:
            self._learn(new)
        numbers = [self.known[p] for p in distinct]
        place = dict(zip(distinct, range(len(distinct))))
        of_first, of_text, of_pairs = ([own[i] for i in numbers].__getitem__ for own in (self.first_tokens, self.texts, self.pairs))
        lost = {i for i, number in enumerate(numbers) if not number}
        rows = []
        for pieces in split:
            found = list(map(place.__getitem__, pieces))
            if not found or not lost.isdisjoint(found):
                rows.append((0, 0, 0, 0, "", b""))
                continue
            n, text, pairs = sum(map(of_first, found)), "".join(map(of_text, found)), b"".join(map(of_pairs, found))
            groups = text.count("|")
            rows.append((n, text.count(",") + 2 * groups - n, groups, len(pairs) // self.pair_type.itemsize, text[:-1], pairs))
        return rows


def aligned_texts(docs: DataFrame, definition: str, model: bytes, kind: str = "end") -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, pairs`` for every row of ``docs(doc_id, text)``.

    ``groups`` lists the token ids of both tokenizers, as ``a1,a2|b1;a3|b2``;
    ``pairs`` holds the linked ids as packed numbers.  A text that is NULL or
    empty, or that a tokenizer doesn't give back byte by byte after one space,
    has no tokens: zeros and empty values.
    """
    if kind not in KINDS:
        raise ValueError(f"unknown kind of link {kind!r}; use one of {KINDS}")
    sent = docs.sparkSession.sparkContext.broadcast((definition, model))
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs"]
    types = [*[T.LongType()] * 4, T.StringType(), T.BinaryType()]
    schema = T.StructType([docs.schema["doc_id"], *map(T.StructField, columns, types)])

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*sent.value, kind)
        for batch in batches:
            start = 0
            for texts in grouped([t or "" for t in batch["text"]], GROUP_TEXTS, GROUP_CHARS):
                rows = pd.DataFrame(aligner.align(texts), columns=columns)
                rows.insert(0, "doc_id", batch["doc_id"].iloc[start:start + len(texts)].array)
                start += len(texts)
                yield rows
    return docs.select("doc_id", "text").mapInPandas(align, schema)


@dataclass(frozen=True)
class PairCounts:
    """How many links hold each pair of ids, and whether no other pair with the same second id has more."""

    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def look_up(self, pairs: Column) -> Column:
        """Struct of ``n_best`` and ``count_sum`` over a text's links."""
        known, counts, best = self.pairs, self.counts, self.best

        @F.pandas_udf("n_best long, count_sum long")
        def of_texts(column: pd.Series) -> pd.DataFrame:
            rows = []
            for data in column:
                at = np.searchsorted(known, np.frombuffer(data, known.dtype))
                rows.append((int(best[at].sum()), int(counts[at].sum())))
            return pd.DataFrame(rows, columns=["n_best", "count_sum"])
        return of_texts(pairs)


def count_pairs(aligned: DataFrame, model: bytes, definition: str) -> PairCounts:
    """Count the linked id pairs of all texts.

    The table goes through the driver.  Of two tokens that end together one is
    the end of the other, so there are at most as many pairs as both
    vocabularies have bytes, whatever the corpus.
    """
    pair_type, width = Aligner(definition, model, "end").pair_type, len(SentencePieceProcessor(model_proto=model))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch["pairs"]), pair_type), return_counts=True)
            yield pd.DataFrame({"pair": pairs.astype(np.int64), "n": n})
    counted = (aligned.select("pairs").mapInPandas(count, "pair long, n long").groupBy("pair")
               .agg(F.sum("n").alias("n")).toPandas().sort_values("pair"))
    most = counted.groupby(counted["pair"] % width)["n"].transform("max")
    return PairCounts(counted["pair"].to_numpy().astype(pair_type), counted["n"].to_numpy(), (counted["n"] == most).to_numpy())


def token_alignment(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Alignment of every row of ``docs(doc_id, text)``, with how usual its links are in the whole corpus.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``: links join tokens that end together, ``count_sum`` adds up
    how often the corpus links each link's ids, and ``n_best`` counts the links
    whose first id is the commonest partner of the second.  ``groups_sha256``
    stands for the groups' text, and is empty for a text without tokens.
    """
    aligned = aligned_texts(docs, definition, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = cut_lineage(aligned.withColumn("groups_sha256", digest).drop("groups"))
    usual = count_pairs(aligned, model, definition).look_up(F.col("pairs"))
    return aligned.withColumn("usual", usual).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "usual.n_best", "usual.count_sum", "groups_sha256")
