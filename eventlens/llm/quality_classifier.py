"""A quality score from how well good and bad text predict a document.

Two zstandard dictionaries are built from labelled good and bad texts.  A
document that looks like the good texts compresses better with the good
dictionary.  It is compressed in blocks, so that the dictionary keeps its
weight in long texts.  The normalised difference of the two sizes, with the
compressed share as a second measure, goes through a logistic curve fitted
on other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 65_536
BLOCK_BYTES = 1024
LEVEL = 3
DICTIONARY_TEXTS = 600
CURVE_TEXTS = 4000
SAMPLE_CHARS = 20_000
MEASURES = "difference double, share double"


def blocks(data: bytes) -> list[bytes]:
    return [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)] or [b""]


def drawn_blocks(text: Column, seed: Column, most: int) -> Column:
    """At most ``most`` characters of a text: blocks from all over it, in their own order.

    A hash of ``seed`` and the block's number decides which blocks are drawn.
    """
    last = F.greatest(F.ceil(F.length(text) / BLOCK_BYTES) - 1, F.lit(0))
    order = F.array_sort(F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.struct(F.xxhash64(seed, i).alias("h"), i.alias("i"))))
    drawn = F.array_sort(F.transform(F.slice(order, 1, max(most // BLOCK_BYTES, 1)), lambda b: b["i"]))
    return F.array_join(F.transform(drawn, lambda i: text.substr((i * BLOCK_BYTES + 1).cast("int"), F.lit(BLOCK_BYTES))), "")


def build_dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary; from too few texts to train on, their last bytes."""
    samples = [b for t in texts for b in blocks(t.encode())]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b" "


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def measures(text: Column, good: bytes, bad: bytes) -> Column:
    """Struct of ``MEASURES`` for a text column; NULL counts as empty."""
    @F.pandas_udf(MEASURES)
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        as_good, as_bad = _compressor(good), _compressor(bad)
        for texts in batches:
            rows = []
            for text in texts:
                data = (text or "").encode()
                a = sum(len(as_good.compress(b)) for b in blocks(data))
                b = sum(len(as_bad.compress(b)) for b in blocks(data))
                rows.append(((b - a) / (a + b), (a + b) / 2 / max(len(data), 1)))
            yield pd.DataFrame(rows, columns=["difference", "share"], dtype="float64")
    return of_texts(text)


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and the logistic curve over the two standardised measures."""

    good: bytes
    bad: bytes
    centre: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a text is good."""
        found = measures(text, self.good, self.bad)
        total = F.lit(self.weights[0])
        for name, centre, scale, weight in zip(("difference", "share"), self.centre, self.scale, self.weights[1:]):
            total = total + F.lit(weight) * (found[name] - F.lit(centre)) / F.lit(scale)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, scale and weights of a ridge logistic regression by Newton steps."""
    centre = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
    scale = np.maximum(x.std(axis=0), 1e-6) if len(x) else np.ones(x.shape[1])
    x = np.column_stack([np.ones(len(x)), (x - centre) / scale])
    weights, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(slope, x.T @ (y - p) - penalty @ weights)
        weights = weights + np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-8:
            break
    return centre, scale, weights


def train(docs: DataFrame, labels: DataFrame, dictionary_texts: int = DICTIONARY_TEXTS,
          curve_texts: int = CURVE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> QualityModel:
    """Fit on ``docs(doc_id, text)`` with ``labels(doc_id, quality)``, where quality is 0 or 1.

    Uses a bounded sample in a fixed random order: up to ``dictionary_texts``
    texts of each class for the dictionaries (``sample_chars``
    characters from all over each) and up to ``curve_texts`` other texts, in the classes' true
    proportion, for the curve.  The sample is drawn from the labels, so only
    its own texts leave the scan.  Without labels every score is one half.
    """
    order = F.xxhash64("doc_id", F.lit("sample"))
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(2)) == 0
    known = labels.select("doc_id", "quality").where("quality in (0, 1) and doc_id is not null").distinct()
    texts = docs.select("doc_id", "text").where("text is not null")

    def sample(rows: DataFrame, most: int) -> DataFrame:
        drawn = rows.orderBy(order, "doc_id", "quality").limit(most)
        return texts.join(F.broadcast(drawn), "doc_id")

    def dictionary(quality: int) -> bytes:
        rows = sample(known.where(~for_curve & (F.col("quality") == quality)), dictionary_texts)
        found = rows.select("doc_id", drawn_blocks(F.col("text"), F.col("doc_id"), sample_chars).alias("text")).limit(dictionary_texts).collect()
        return build_dictionary([r.text for r in sorted(found)])

    good, bad = dictionary(1), dictionary(0)
    rows = (sample(known.where(for_curve), curve_texts).select(measures(F.col("text"), good, bad).alias("m"), "quality")
            .select("m.*", "quality").toPandas())
    centre, scale, weights = fit_curve(rows[["difference", "share"]].to_numpy(float), rows["quality"].to_numpy(float))
    return QualityModel(good, bad, *(tuple(map(float, v)) for v in (centre, scale, weights)))
