"""Counts that describe one text, for quality rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
COUNTS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes], window: int) -> int:
    """How many words lie in a run of ``window`` words that the text holds twice or more.

    Ranks runs of 1, 2, 4, ... words by joining the ranks of their halves,
    so equal ranks mean equal runs.  Stops once all runs differ.
    """
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    rank = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    distinct, width = len(number), 1
    while width < window:
        if distinct == len(rank):
            return 0
        step = min(width, window - width)
        pairs = rank[:len(rank) - step] * distinct + rank[step:]
        runs, rank = np.unique(pairs, return_inverse=True)
        distinct, width = len(runs), width + step
    starts = np.flatnonzero(np.bincount(rank)[rank] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def count_text(text: str | None, window: int) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; NULL counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(data.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words, window))


def text_counts(text: Column, window: int = 8) -> Column:
    """Struct of ``COUNTS`` for a text column."""
    names = [c.split()[0] for c in COUNTS.split(", ")]

    @F.pandas_udf(COUNTS)
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t, window) for t in texts], columns=names, dtype="int64")
    return of_texts(text)
