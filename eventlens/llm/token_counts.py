"""Token counts of texts under a public tokenizer.

Arrow functions encode batches and return lengths only.  The tokenizer
must end tokens at white space and give it none of its own; then white
space is a safe place to split texts of any length, and each distinct word
of a batch is encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

ENCODE_BYTES = 1 << 20
REMEMBERED_WORDS = 1_000_000


def balanced(words: list[bytes], most_bytes: int) -> Iterator[list[bytes]]:
    """``words`` in groups of about ``most_bytes`` bytes; a longer word is alone."""
    group, size = [], 0
    for word in words:
        if group and size + len(word) > most_bytes:
            yield group
            group, size = [], 0
        group.append(word)
        size += len(word)
    if group:
        yield group


class WordLengths:
    """Tokens per word, remembered between batches up to a bounded number of words."""

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = remembered
        self.known: dict[bytes, int] = {}

    def of_texts(self, texts: list[bytes | None]) -> list[int]:
        """Tokens of each UTF-8 text."""
        split = [(t or b"").split() for t in texts]
        if len(self.known) > self.remembered:
            self.known = {}
        known = self.known
        new = list({w for words in split for w in words if w not in known})
        for group in balanced(new, ENCODE_BYTES):
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in group], add_special_tokens=False)
            known.update(zip(group, map(len, encoded)))
        return [sum(map(known.__getitem__, words)) for words in split]


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Number of tokens in a text column as a long; NULL counts as empty.

    ``tokenizer_file`` is a tokenizer definition in JSON.  The driver reads it
    and sends it to the executors.  No special tokens are added; those written
    in a text count as the tokenizer treats them.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf(T.LongType())
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = WordLengths(definition.value)
        for batch in batches:
            yield pa.array(lengths.of_texts(batch.cast(pa.binary()).to_pylist()), pa.int64())
    return of_batches(text)
