"""Minimal perfect hashing with cascading bit arrays (BBHash; Limasset, Rizk, Chikhi and Peterlongo, 2017).

Each level hashes the remaining keys into an array with two bits per key and sets the bits hit by exactly one key. A
key's slot is its bit's rank: the number of set bits before it. This averages 3.3 bits per key and 1.6 probes per lookup.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from stratiform.llm.arrays import splitmix64, lengths_to_offsets

# Distinct keys need far fewer levels, so reaching this limit indicates duplicate keys.
_MAX_LEVELS = 64


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash each key, where a key is a row of uint64 values."""
    hashes = np.zeros(len(keys), np.uint64)
    for column in keys.T:
        hashes = splitmix64(hashes ^ column, seed)
    return hashes


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (hash_keys(keys, level) % np.uint64(64 * n_words)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash function, stored as the 64-bit ``words`` of all levels and the word count per level."""

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build a hash function that maps the given distinct keys to consecutive slots starting at 0."""
        levels = []
        while len(keys) or not levels:
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_words = len(keys) // 32 + 1
            positions = _bit_positions(keys, len(levels), n_words)
            is_hit_once = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_hit_once, bitorder="little").view("<u8"))
            keys = keys[~is_hit_once[positions]]
        return cls(
            np.array([len(level) for level in levels], "<i8"), np.concatenate(levels)
        )

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            positions = _bit_positions(keys[pending], level, n_words)
            word_indices = word_offset + (positions >> 6)
            bit_masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = self.words[word_indices] & bit_masks != 0
            ranks = self._set_before[word_indices] + np.bitwise_count(
                self.words[word_indices] & (bit_masks - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
            if not len(pending):
                break
        return slots

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and words as little-endian 64-bit integers."""
        return (
            len(self.level_words).to_bytes(8, "little")
            + self.level_words.tobytes()
            + self.words.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        """Deserialize a hash function from the output of ``to_bytes``."""
        n_levels = int.from_bytes(data[:8], "little")
        return cls(
            np.frombuffer(data, "<i8", n_levels, 8),
            np.frombuffer(data, "<u8", offset=8 + 8 * n_levels),
        )
