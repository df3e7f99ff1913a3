"""Strict JSON parsing that preserves each value's raw text, plus typed parsers for raw values.

Spark's built-in parser converts numbers through doubles and fails on long numbers and deep nesting,
even in unselected fields. Regular expressions have no such limits. Malformed input yields null.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, TimestampNTZType

from mealmart.functions import times
from mealmart.functions.numbers import parse_decimal, parse_integer
from mealmart.functions.structs import let, named_struct

_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_LITERAL = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
_SCALAR_MEMBER = rf"{_WHITESPACE}({_STRING}){_WHITESPACE}:{_WHITESPACE}({_STRING}|{_LITERAL}){_WHITESPACE}"
_FLAT_OBJECT = rf"\A{_WHITESPACE}\{{(?:{_SCALAR_MEMBER}(?:,{_SCALAR_MEMBER})*+|{_WHITESPACE})\}}{_WHITESPACE}\z"
_ANY_MEMBER = rf"(?s)({_STRING}){_WHITESPACE}:{_WHITESPACE}(.*[^ \t\r\n])"
_UP_TO_DELIMITER = rf'\G(?:[^"\[\]{{}},]++|{_STRING})*+[\[\]{{}},]'
# Matches an innermost array or object in a JSON skeleton, where " is a string and 0 any other value.
_INNERMOST_CONTAINER = r'\[(?:["0](?:,["0])*+)?\]|\{(?:":["0](?:,":["0])*+)?\}'

_ISO_MINUTE_PREFIX = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
_LOCAL_TIME = rf"{_ISO_MINUTE_PREFIX}(?::[0-9]{{2}}(?:\.[0-9]++)?)?"
_UTC_OFFSET = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_MIN_EPOCH_SECONDS = (datetime.min - times.EPOCH) // times.SECOND
_MAX_EPOCH_SECONDS = (datetime.max - times.EPOCH) // times.SECOND


def parse_object(payload: Column) -> Column:
    """Return the ``names`` and raw ``values`` of the top-level members, in reverse order.

    The result is null unless the payload is a single, complete JSON object in valid UTF-8.
    """
    text = payload.cast("string")
    flat_members = named_struct(
        names=F.regexp_extract_all(text, F.lit(_SCALAR_MEMBER), 1),
        values=F.regexp_extract_all(text, F.lit(_SCALAR_MEMBER), 2),
    )
    members = F.when(text.rlike(_FLAT_OBJECT), flat_members).otherwise(
        _split_nested_members(text)
    )

    def reverse_members(parsed: Column) -> Column:
        names = F.transform(parsed["names"], text_of)
        values = parsed["values"]
        return F.when(
            parsed.isNotNull(),
            named_struct(names=F.reverse(names), values=F.reverse(values)),
        )

    return let(F.when(F.is_valid_utf8(text), members), reverse_members)


def member(parsed: Column, name: str | Column) -> Column:
    """Return the raw value of the last member called ``name``, or null if missing or JSON null."""
    index = F.array_position(parsed["names"], name).cast("int") - 1
    return let(
        F.get(parsed["values"], index), lambda value: F.when(value != "null", value)
    )


def get_member_types(payload: Column) -> Column:
    """Return the ``name`` and JSON type (``kind``) of each top-level member.

    Duplicate names resolve to their last occurrence.
    """

    def describe_members(parsed: Column) -> Column:
        return F.transform(
            F.array_distinct(parsed["names"]),
            lambda name: named_struct(
                name=name, kind=let(member(parsed, name), _infer_json_type)
            ),
        )

    return let(parse_object(payload), describe_members)


def text_of(value: Column) -> Column:
    """Unquote and unescape a raw JSON string. Other values are returned unchanged."""
    unquoted = value.substr(F.lit(2), F.length(value) - 2)
    unescaped = F.get_json_object(F.concat(F.lit("["), value, F.lit("]")), "$[0]")
    return (
        F.when(~value.startswith('"'), value)
        .when(value.contains("\\"), F.coalesce(unescaped, unquoted))
        .otherwise(unquoted)
    )


def parse_value(value: Column, data_type: DataType) -> Column:
    """Parse a raw JSON value as a decimal, ``TIMESTAMP_NTZ`` or integer.

    Integer parsing is strict: ``"3"`` and ``10.0`` both yield null.
    """
    if isinstance(data_type, DecimalType):
        return let(text_of(value), lambda text: parse_decimal(text, data_type))
    if isinstance(data_type, TimestampNTZType):
        return let(
            text_of(value), lambda text: _parse_timestamp(text, parse_integer(value))
        )
    return parse_integer(value).try_cast(data_type)


def _split_nested_members(text: Column) -> Column:
    """Split a JSON object with nested arrays or objects into members at its top-level commas."""

    def scan_segment(state: Column, segment: Column) -> Column:
        is_opening = segment.endswith("{") | segment.endswith("[")
        depth = state["depth"] + F.when(segment.endswith(","), 0).when(
            is_opening, 1
        ).otherwise(-1)
        position = state["position"] + F.length(segment)
        offsets = state["cuts"]
        is_top_level = F.greatest(depth, state["depth"]) == 1
        return named_struct(
            depth=depth,
            deepest=F.greatest(state["deepest"], depth),
            position=position,
            cuts=F.when(is_top_level, F.concat(offsets, F.array(position))).otherwise(
                offsets
            ),
        )

    def extract_members(state: Column) -> Column:
        offsets = state["cuts"]
        raw_members = F.transform(
            F.slice(offsets, 2, F.size(offsets)),
            lambda end, index: text.substr(
                offsets[index] + 1, end - offsets[index] - 1
            ),
        )
        members = named_struct(
            names=F.transform(
                raw_members, lambda x: F.regexp_extract(x, _ANY_MEMBER, 1)
            ),
            values=F.transform(
                raw_members, lambda x: F.regexp_extract(x, _ANY_MEMBER, 2)
            ),
        )
        return F.when(
            (state["depth"] == 0) & _is_well_formed(text, state["deepest"]), members
        )

    zero = F.lit(0)
    initial_state = named_struct(
        depth=zero, deepest=zero, position=zero, cuts=F.array().cast("array<int>")
    )
    segments = F.regexp_extract_all(text, F.lit(_UP_TO_DELIMITER), 0)
    return F.when(
        text.rlike(rf"\A{_WHITESPACE}\{{"),
        F.aggregate(segments, initial_state, scan_segment, extract_members),
    )


def _is_well_formed(text: Column, max_depth: Column) -> Column:
    """Validate JSON syntax by checking that collapsing innermost containers leaves one value."""
    skeleton = F.regexp_replace(F.regexp_replace(text, _STRING, '"'), _LITERAL, "0")
    collapsed = F.aggregate(
        F.sequence(F.lit(1), max_depth),
        F.regexp_replace(skeleton, r"[ \t\r\n]++", ""),
        lambda acc, _: F.regexp_replace(acc, _INNERMOST_CONTAINER, "0"),
    )
    return text.rlike(rf'\A(?:[^"]++|{_STRING})*+\z') & (collapsed == "0")


def _infer_json_type(value: Column) -> Column:
    first_char = F.substring(value, 1, 1)
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _parse_timestamp(text: Column, epoch_seconds: Column) -> Column:
    """Parse ISO-8601 text with an optional offset, or integer epoch seconds in years 1 to 9999."""
    has_offset = text.rlike(rf"{_LOCAL_TIME}{_UTC_OFFSET}\z")
    with_seconds = F.regexp_replace(text, f"{_ISO_MINUTE_PREFIX}(?!:)", "$0:00")
    in_range = epoch_seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return (
        F.when(text.rlike(rf"{_LOCAL_TIME}\z"), text.try_cast("timestamp_ntz"))
        .when(has_offset, times.to_utc_ntz(with_seconds.try_cast("timestamp_ltz")))
        .when(in_range, times.period_start(epoch_seconds, times.SECOND))
    )
