"""Language identification with high-dimensional random vectors.

Every letter has a fixed random vector of +1 and -1.  The vectors of three
neighbouring letters, each rotated by its place, are multiplied into the
vector of the three.  A text's profile is the sum of these, scaled to length
one, and a language's prototype is the sum of its texts' profiles.  A text
has the language whose prototype points most nearly in its own direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import cut_lineage, grouped

SIZE = 512
GROUP_TEXTS = 64
GROUP_CHARS = 1_000_000
BLOCK_GRAMS = 16_384
UNKNOWN = "und"


class Profiles:
    """Profiles of texts, with numbers for the letters met so far; 0 stands for all other characters."""

    def __init__(self, size: int = SIZE):
        self.number = np.full(0x110000, -1, np.int32)
        self.letters = [np.ones(size, np.int8)]

    def _numbers(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        found = self.number[codes]
        for code in np.unique(codes[found < 0]).tolist():
            self.number[code] = 0
            if chr(code).isalpha():
                self.number[code] = len(self.letters)
                self.letters.append(np.random.default_rng(code).choice(np.array([-1, 1], np.int8), len(self.letters[0])))
        return self.number[codes] if (found < 0).any() else found

    def of_texts(self, texts: list[str]) -> np.ndarray:
        """One row per text; all zeros for a text without letters.

        Counts distinct letter triples per text first, so that a triple's
        vector is made once and added by a matrix product.
        """
        letters = self._numbers("".join(f"  {t.lower()} " for t in texts))
        sizes = np.array([len(t.lower()) + 3 for t in texts])
        owner = np.repeat(np.arange(len(texts)), sizes)[1:-1]
        base = len(self.letters)
        triples = (letters[:-2].astype(np.int64) * base + letters[1:-1]) * base + letters[2:]
        middle = letters[1:-1] > 0
        triples, owner = triples[middle], owner[middle]
        distinct, place = np.unique(triples, return_inverse=True)
        table = np.array(self.letters)
        total = np.zeros((len(texts), table.shape[1]), np.float32)
        for start in range(0, len(distinct), BLOCK_GRAMS):
            block = distinct[start:start + BLOCK_GRAMS]
            vectors = (np.roll(table, 2, 1)[block // base // base] * np.roll(table, 1, 1)[block // base % base] * table[block % base])
            inside = (place >= start) & (place < start + len(block))
            counts = np.bincount(owner[inside] * len(block) + place[inside] - start, minlength=len(texts) * len(block))
            total += counts.reshape(len(texts), -1).astype(np.float32) @ vectors.astype(np.float32)
        return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def profile(text: Column) -> Column:
    """A text's profile as 16-bit floats; NULL for a NULL text and one without letters."""
    @F.pandas_udf("binary")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        profiles = Profiles()
        for batch in batches:
            rows = [row for group in grouped([t or "" for t in batch], GROUP_TEXTS, GROUP_CHARS) for row in profiles.of_texts(group)]
            yield pd.Series([row.astype(np.float16).tobytes() if row.any() else None for row in rows], dtype=object)
    return of_batches(text)


def _rows(profiles: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(profiles), np.float16).reshape(len(profiles), -1).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """The languages' names in order, and a unit vector for each."""

    names: list[str]
    prototypes: np.ndarray

    def predict(self, profiles: Column) -> Column:
        """Struct of ``lang``, the nearest language, and ``score``, its cosine from 0 to 1.

        Of equally near languages the first by name wins.  Without a profile,
        or where nothing was learnt, the language is ``und`` and the score 0.
        """
        names, prototypes = self.names, self.prototypes

        @F.pandas_udf("lang string, score double")
        def nearest(column: pd.Series) -> pd.DataFrame:
            found = pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=column.index)
            known = column.notna()
            if names and known.any():
                cosines = _rows(column[known]) @ prototypes.T
                found.loc[known, "lang"] = np.array(names, object)[cosines.argmax(axis=1)]
                found.loc[known, "score"] = np.clip(cosines.max(axis=1), 0, 1).astype(float)
            return found
        return nearest(profiles)


def learn(profiled: DataFrame) -> LanguageModel:
    """The model of all rows of ``profiled(lang, profile)`` that have both.

    Tasks add up profiles per language, so the driver gets one vector per
    language.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang")["profile"]:
                total = _rows(own).sum(axis=0, dtype=np.float64)
                yield pd.DataFrame({"lang": lang, "place": range(len(total)), "value": total})
    parts = profiled.select("lang", "profile").dropna().mapInPandas(add, "lang string, place int, value double")
    # Rounded, so that the order of the sums does not show.
    sums = parts.groupBy("lang", "place").agg(F.round(F.sum("value"), 6).alias("value")).toPandas()
    table = sums.pivot(index="lang", columns="place", values="value").sort_index()
    vectors = table.to_numpy(np.float32)
    return LanguageModel(list(table.index), vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs(doc_id, text, lang)``.

    Learns from the rows that are not ``held_out`` and have a language;
    predicts from the text alone.  Texts that are NULL or have no letter get
    ``und``.
    """
    rows = cut_lineage(docs.select("doc_id", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                                   profile(docs["text"]).alias("profile")))
    found = learn(rows.where("not held_out")).predict(F.col("profile"))
    return rows.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
