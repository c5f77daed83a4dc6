"""Word tokenization and hashing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratiform.llm.arrays import (
    get_bytes_and_offsets,
    splitmix64,
    lengths_to_offsets,
    ranges,
    read_little_endian,
    offsets_to_row_indices,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def clean_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, the cleaned ``text`` and ``extra_columns``, to prune the scan and avoid name collisions."""
    return docs.select(
        F.col("doc_id").cast("long"), clean_text().alias("text"), *extra_columns
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. All strings must be non-empty."""
    data, offsets = get_bytes_and_offsets(strings)
    chunk_counts = (np.diff(offsets) + 7) // 8
    chunk_starts = np.repeat(offsets[:-1], chunk_counts) + 8 * ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    remaining = np.repeat(offsets[1:], chunk_counts) - chunk_starts
    chunk_hashes = splitmix64(
        splitmix64(read_little_endian(data, chunk_starts, np.minimum(remaining, 8)))
        + remaining.view(np.uint64)
    )
    return np.diff(
        chunk_hashes.cumsum()[chunk_counts.cumsum() - 1], prepend=np.uint64(0)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts stored as a flat array of words, with ``offsets`` marking where each text starts."""

    strings: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts``, which must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        strings = token_lists.flatten()
        is_word = pc.binary_length(strings).to_numpy() > 0
        offsets = token_lists.offsets.to_numpy().astype(np.int64)
        return (
            cls(strings, offsets)
            if is_word.all()
            else cls(strings.filter(is_word), lengths_to_offsets(is_word)[offsets])
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return (
            np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], self.counts)
        ).astype(np.int32)

    @cached_property
    def coded(self) -> pa.DictionaryArray:
        """The words as a dictionary-encoded array."""
        return self.strings.dictionary_encode()

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return hash_strings(self.strings)

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the ``n``-gram ending at each word. N-grams are shorter at the start of a text."""
        ngram_hashes = self.hashes
        for _ in range(n - 1):
            prefix_hashes = np.roll(splitmix64(ngram_hashes), 1)
            prefix_hashes[self.offsets[:-1][self.counts > 0]] = 0
            ngram_hashes = prefix_hashes + self.hashes
        return ngram_hashes
