"""Helpers for building structs and binding intermediate values within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_struct(**fields: Column) -> Column:
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def explode_structs(*structs: Column) -> Column:
    """Explode each input row into one row per struct, with the struct fields as columns.

    A single struct is flattened and evaluated only once. With a plain projection, the optimizer
    would inline the struct's expression into every filter on one of its fields.
    """
    return F.inline_outer(F.array(*structs))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once per row."""
    return F.transform(F.array(value), body)[0]
