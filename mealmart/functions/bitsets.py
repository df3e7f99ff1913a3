"""Bitmaps for exact distinct counts, storing up to 64 ids per row.

Add :func:`bitmap_word_index` to the grouping keys, aggregate with :func:`bitmap_word_agg`, merge
groups with ``bit_or``, then count with :func:`count_bits`. Spark's built-in bitmap functions are
similar but use 4 kB per row, which would inflate the data when ids are sparse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_word_index(column: str) -> Column:
    """Return the index of the 64-bit bitmap word that holds the id."""
    return F.shiftright(column, 6)


def bitmap_word_agg(column: str) -> Column:
    """Aggregate ids with the same word index into a 64-bit mask, ignoring nulls."""
    return F.expr(f"bit_or(shiftleft(1L, int(`{column}` & 63)))")


def count_bits(column: str) -> Column:
    """Count the ids in a group by summing the set bits of its bitmap words."""
    return F.zeroifnull(F.sum(F.bit_count(column)))
