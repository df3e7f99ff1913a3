"""Strict parsers for numeric strings. Unlike a plain cast, they do not trim or coerce input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_INTEGER = r"\A[+-]?[0-9]+\z"
# Capture groups: integer part, fractional part, exponent.
_NUMBER = r"\A[+-]?(?=\.?[0-9])([0-9]*+)(?:\.([0-9]*+))?(?:[eE]([+-]?[0-9]++))?\z"
_SHORT_NUMBER = r"\A-?[0-9]{1,18}+(?:\.[0-9]{1,18}+)?\z"
# Exceeds the maximum decimal precision, so any further digits cannot affect rounding.
_MAX_DIGITS = 80
_MAX_INT32 = 2**31 - 1


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null if it is invalid."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero. Invalid input or overflow yields null."""
    significand, magnitude = _to_scientific_parts(text)
    truncated = F.concat(
        F.when(text.startswith("-"), "-0.").otherwise("0."),
        F.substring(significand, 1, _MAX_DIGITS),
        F.lit("0e"),
        F.greatest(F.least(magnitude, F.lit(_MAX_DIGITS)), F.lit(-_MAX_DIGITS)),
    )
    normalized = F.when(text.rlike(_SHORT_NUMBER), text).when(
        text.rlike(_NUMBER), truncated
    )
    return normalized.try_cast(data_type)


def count_integer_digits(text: Column, scale: Column) -> Column:
    """Count the integer digits of ``text`` after rounding to ``scale`` decimal places.

    Operates on the string, so the number may exceed the precision of any decimal type. The count
    is null for non-numeric text, 0 for absolute values below one, and capped at the int32 maximum.
    """
    significand, magnitude = _to_scientific_parts(text)
    num_retained = F.least(magnitude + scale, F.length(significand)).cast("int")
    carry = (
        significand >= F.concat(F.repeat(F.lit("9"), num_retained), F.lit("5"))
    ).cast("int")
    count = F.least(F.greatest(magnitude + carry, F.lit(0)), F.lit(_MAX_INT32))
    return F.when(text.rlike(_NUMBER), count.cast("int"))


def _to_scientific_parts(text: Column) -> tuple[Column, Column]:
    """Decompose a number's absolute value into ``0.<significand> * 10**magnitude``."""
    integer, fraction, exponent = (
        F.regexp_extract(text, _NUMBER, group) for group in (1, 2, 3)
    )
    significand = F.ltrim(F.concat(integer, fraction), F.lit("0"))
    shift = F.coalesce(exponent.try_cast("double"), F.lit(0))
    magnitude = F.length(significand) - F.length(fraction) + shift
    clamped = F.greatest(F.least(magnitude, F.lit(_MAX_INT32)), F.lit(-_MAX_INT32))
    return significand, F.when(significand == "", 0).otherwise(clamped.cast("bigint"))
