"""Log-probability of texts under an n-gram backoff automaton.

The model learns from the texts' words and an end mark, and keeps every
n-gram of the training texts, however rare.  No machine holds the whole
model.  Documents are packed into blocks of a bounded number of words.  Each
block sends the hashes of its distinct n-grams, with its own counts of them,
to the tasks that add up the counts of all blocks, and gets the totals back.
They make up the part of the automaton that the block's texts can reach: a
state is a context, an arc reads a word with its smoothed log-probability,
and a failure arc leads to the next shorter context at the price of its
backoff weight.

A word ``w`` after a context ``h`` has the probability
``(1 - b) * count(h w) / count(h) + b * p(w | shorter h)``, which adds up to one
over all words.  The backoff weight ``b`` falls slowly as ``count(h)`` grows,
like the share of new words after a context.  Each n-gram leaves a block
once, so frequent words and repeated texts do not crowd one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import cut_lineage

ADDED = 0.1
BACKOFF = 0.85
BACKOFF_FALL = 0.05
ORDER = 3
BLOCK_WORDS = 2_000_000
PART_WORDS = 1_000_000
END = 0
SPARE_BITS = 20


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return (text or "").encode().lower().split()


def packed(values: np.ndarray) -> bytes:
    """Integers from 0 on, compressed; their high bytes lie together."""
    return zstandard.compress(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    by_place = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(by_place.T).reshape(-1).view(np.uint64)


class Grams(NamedTuple):
    """The distinct n-grams of one length in a block.

    ``at`` tells for each word of the block which n-gram ends there, -1 for
    none.  ``context`` and ``suffix`` are the n-grams without their last and
    their first word, among those one word shorter.
    """

    hashes: np.ndarray
    at: np.ndarray
    context: np.ndarray
    suffix: np.ndarray


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two hashes, in this order."""
    value = left * np.uint64(0x9E3779B97F4A7C15) + right
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ (value >> np.uint64(shift))) * np.uint64(factor)
    return value ^ (value >> np.uint64(31))


def block_grams(numbers: np.ndarray, words: np.ndarray, order: int) -> list[Grams]:
    """n-grams of 1 to ``order`` words, from word numbers and the words' hashes.

    An n-gram never reaches beyond the end mark before it.
    """
    none = np.zeros(0, np.int32)
    found = [Grams(words, numbers, none, none)]
    for _ in range(order - 1):
        shorter = found[-1]
        ends = np.flatnonzero((shorter.at[:-1] >= 0) & (numbers[:-1] != END)) + 1
        keys, inverse = np.unique(shorter.at[ends - 1].astype(np.int64) * len(words) + numbers[ends], return_inverse=True)
        at, suffix = np.full(len(numbers), -1, np.int32), np.zeros(len(keys), np.int32)
        at[ends] = inverse
        suffix[inverse] = shorter.at[ends]
        context, last = np.divmod(keys, len(words))
        found.append(Grams(_mixed(shorter.hashes[context], words[last]), at, context.astype(np.int32), suffix))
    return found


def _blocks(docs: DataFrame, most_words: int) -> DataFrame:
    """``docs(doc_id, held_out, text)`` packed into rows of about ``most_words`` words.

    ``words`` holds the hashes of a block's distinct words, ``numbers`` which
    of them stand in its texts, ``lengths`` the words of each text with its
    end mark.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, rows, texts, size = {b"": END}, [], [], 0

        def block() -> pd.DataFrame:
            doc_ids, held_out = map(list, zip(*rows))
            lengths = np.array([len(t) for t in texts])
            numbers = np.concatenate(texts)
            # Small numbers for frequent words, which compress better; the end mark stays first.
            uses = np.bincount(numbers, minlength=len(number))
            uses[END] = len(numbers) + 1
            by_use = np.argsort(-uses)
            place = np.argsort(by_use)
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in number], np.uint64)
            return pd.DataFrame({
                "doc_ids": [doc_ids], "held_out": [held_out], "lengths": [lengths],
                "n_words": [lengths.sum()], "n_trained": [lengths[~np.array(held_out)].sum()],
                "words": [packed(hashes[by_use])], "numbers": [packed(place[numbers])]})

        for batch in batches:
            for doc_id, held_out, text in zip(batch["doc_id"], batch["held_out"], batch["text"]):
                rows.append((doc_id, held_out))
                texts.append(np.array([*[number.setdefault(w, len(number)) for w in words_of(text)], END], np.uint32))
                size += len(texts[-1])
                if size >= most_words:
                    yield block()
                    number, rows, texts, size = {b"": END}, [], [], 0
        if rows:
            yield block()

    return docs.select("doc_id", "held_out", "text").mapInPandas(
        pack, "doc_ids array<string>, held_out array<boolean>, lengths array<long>, n_words long, n_trained long, "
              "words binary, numbers binary").withColumn("block", F.monotonically_increasing_id())


def _asked(blocks: DataFrame, lengths: range, bits: int, part_bits: int) -> DataFrame:
    """Each block's distinct n-grams of some lengths and its training texts' counts of them.

    They come by part of the range of hashes, which are ``bits`` wide.
    """
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                numbers = unpacked(row.numbers).astype(np.int32)
                trained = np.repeat(~np.array(row.held_out, bool), row.lengths)
                found = block_grams(numbers, unpacked(row.words), lengths.stop - 1)
                for length in lengths:
                    grams = found[length - 1]
                    by_hash = np.argsort(grams.hashes)
                    hashes = grams.hashes[by_hash] >> np.uint64(64 - bits)
                    n = np.bincount(grams.at[trained & (grams.at >= 0)], minlength=len(hashes))[by_hash]
                    starts = np.arange(1, 1 << part_bits, dtype=np.uint64) << np.uint64(bits - part_bits)
                    cuts = [0, *np.searchsorted(hashes, starts).tolist(), len(hashes)]
                    yield pd.DataFrame([
                        (row.block, length, part, packed(np.diff(hashes[a:b], prepend=np.uint64(0))), packed(n[a:b]))
                        for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b],
                        columns=["block", "length", "part", "steps", "n"])
    return blocks.select("block", "held_out", "lengths", "words", "numbers").mapInPandas(
        ask, "block long, length int, part int, steps binary, n binary")


def _totals(asked: DataFrame) -> DataFrame:
    """The corpus counts of the n-grams that each block asked for, in its order.

    ``kinds`` adds up to the number of distinct n-grams in training texts.
    """
    def add(group: pd.DataFrame) -> pd.DataFrame:
        hashes = [np.cumsum(unpacked(s), dtype=np.uint64) for s in group["steps"]]
        found, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
        n = np.bincount(inverse, np.concatenate([unpacked(n) for n in group["n"]]), len(found)).astype(np.int64)
        cuts = np.cumsum([len(h) for h in hashes])[:-1]
        return group[["block", "length", "part"]].assign(
            totals=[packed(n[i]) for i in np.split(inverse, cuts)],
            kinds=[np.count_nonzero(n), *[0] * (len(group) - 1)])
    return asked.groupBy("length", "part").applyInPandas(
        add, "block long, length int, part int, totals binary, kinds long")


def backoff_weight(count: np.ndarray) -> np.ndarray:
    """The part of the probability after a context that shorter contexts decide."""
    return BACKOFF * np.maximum(count, 1) ** -BACKOFF_FALL


class Automaton:
    """The states and arcs that a block's texts can reach.

    State 0 is the root.  Each n-gram seen in training has a number, for the
    arc that reads its last word and, if it is shorter than ``order``, for
    the state that it leads to.
    """

    def __init__(self, levels: list[Grams], counts: list[np.ndarray], tokens: int, kinds: int):
        first = np.cumsum([1, *map(len, counts)]).tolist()
        states = first[-2]
        log_p, target = np.zeros(first[-1]), np.zeros(first[-1], np.int32)
        backoff, failure, length = np.zeros(states), np.zeros(states, np.int32), np.zeros(states, np.int8)
        p, self.arcs = (counts[0] + ADDED) / (tokens + ADDED * (kinds + 1)), []
        for size, (grams, n) in enumerate(zip(levels, counts), 1):
            own, shorter = slice(first[size - 1], first[size]), 0
            if size > 1:
                total = counts[size - 2][grams.context]
                weight = backoff_weight(total)
                p = (1 - weight) * n / np.maximum(total, 1) + weight * p[grams.suffix]
                shorter = grams.suffix + first[size - 2]
            log_p[own] = np.log10(p)
            if size < len(levels):
                target[own] = np.where(n > 0, np.arange(own.start, own.stop), 0)
                backoff[own], failure[own], length[own] = np.log10(backoff_weight(n)), shorter, size
            else:
                target[own] = shorter
            # The root reads every word; a longer context reads only what training has seen after it.
            seen = np.append(n > 0, False)[grams.at] | (size == 1)
            self.arcs.append(np.where(seen, grams.at + np.int32(own.start), np.int32(-1)))
        # Views give plain numbers one at a time, at an eighth of the memory of lists.
        self.log_p, self.target, self.backoff, self.failure, self.length = map(
            memoryview, (log_p, target, backoff, failure, length))

    def read(self, start: int, end: int) -> float:
        """Log-probability of the text between two places of the block, in one pass from left to right."""
        score, state = 0.0, 0
        for arcs in zip(*[a[start:end].tolist() for a in self.arcs]):
            arc = arcs[self.length[state]]
            while arc < 0:
                score += self.backoff[state]
                state = self.failure[state]
                arc = arcs[self.length[state]]
            score += self.log_p[arc]
            state = self.target[arc]
        return score


def _block_scores(row: NamedTuple, totals: Iterable[np.ndarray], order: int, tokens: int, kinds: int) -> pd.DataFrame:
    """Scores of a block's documents, from the totals per n-gram length in the order of the hashes."""
    numbers = unpacked(row.numbers).astype(np.int32)
    levels, counts = block_grams(numbers, unpacked(row.words), order), []
    for grams, total in zip(levels, totals):
        counts.append(np.zeros(len(grams.hashes), np.int64))
        counts[-1][np.argsort(grams.hashes)] = total
    model = Automaton(levels, counts, tokens, kinds)
    ends = np.cumsum(row.lengths)
    starts = ends - row.lengths
    return pd.DataFrame({
        "doc_id": row.doc_ids, "held_out": row.held_out, "n_tokens": row.lengths,
        "n_known": np.add.reduceat((counts[0] > 0)[numbers].astype(np.int64), starts), "train_tokens": tokens,
        "base_score": np.add.reduceat(np.asarray(model.log_p)[numbers + 1], starts),
        "score": [model.read(a, b) for a, b in zip(starts.tolist(), ends.tolist())]})


def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Train on the rows of ``docs(doc_id, text)`` that are not ``held_out``; score all.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``; the scores are base-10 log-probabilities of the whole text and
    its end, by word frequency alone and by the automaton.  NULL counts as
    the empty text, which is one end mark.  Repeated rows count and are
    scored each time; an empty table gives an empty result.  A text longer
    than ``block_words`` fills a block of its own.

    Hashes of n-grams grow with the corpus, so that about one n-gram in a
    million at most shares its hash; words always have 64 bits.
    """
    marked = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text",
                         F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = cut_lineage(_blocks(marked, block_words))
    words, tokens = (n or 0 for n in blocks.agg(F.sum("n_words"), F.sum("n_trained")).first())
    part_bits = (words // PART_WORDS).bit_length()
    word_totals = cut_lineage(_totals(_asked(blocks, range(1, 2), 64, part_bits)))
    kinds = word_totals.agg(F.sum("kinds")).first()[0] or 0
    bits = min(64, words.bit_length() + SPARE_BITS)
    totals = word_totals.union(_totals(_asked(blocks, range(2, order + 1), bits, part_bits))) if order > 1 else word_totals

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values(["length", "part"])
        by_length = [np.concatenate([np.zeros(0, np.uint64), *map(unpacked, answers["totals"][answers["length"] == n])])
                     for n in range(1, order + 1)]
        return _block_scores(next(block.itertuples()), by_length, order, tokens, kinds)

    scored = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(
        score, "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
