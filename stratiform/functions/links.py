"""Surrogate join keys (link IDs) that connect a nested array to its parent row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_BITS = 8

# Inclusive lower bound of bit-packed IDs.
_MIN_PACKED_ID = -(2**62)


class LinkCollisionError(RuntimeError):
    """Raised when two arrays share a link ID, so a join on it would match unrelated rows."""


def link_id(parent_id: Column, position: Column) -> Column:
    """Compute the link ID for arrays nested in element ``position`` of the array identified by ``parent_id``.

    The ID is deterministic, so parent and child tables derive the same key without a shuffle, across runs and
    task retries. The inputs are bit-packed into one integer, which cannot collide, whereas a plain 64-bit hash would
    across billions of arrays. The library assigns dense document IDs so that they fit. Only a caller-supplied ID
    beyond 2^54 or a position above 255 is hashed, into a range disjoint from packed IDs. Hashed IDs are checked for
    collisions when linked tables are written and during full curation runs.
    """
    is_packable = parent_id.between(
        _MIN_PACKED_ID >> POSITION_BITS, 2 ** (63 - POSITION_BITS) - 1
    )
    packed = F.shiftleft(parent_id.cast("bigint"), POSITION_BITS).bitwiseOR(position)
    hashed = F.shiftrightunsigned(F.xxhash64(parent_id, position), 2).bitwiseOR(
        -(2**63)
    )
    return F.when(is_packable & (position < 2**POSITION_BITS), packed).otherwise(hashed)


def is_hashed(link: Column) -> Column:
    """Check whether a link ID was hashed rather than bit-packed, and could therefore collide."""
    return link < _MIN_PACKED_ID
