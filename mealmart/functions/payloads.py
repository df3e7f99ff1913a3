"""Encode and decode order payloads, each a JSON object with ten fields.

Decoding dominates ingestion time, so it has two paths. Nearly all payloads use the producers'
canonical layout and take a fast path of one regex match and a split. The rest fall back to a full
JSON parse that validates each field by its JSON type. Both paths produce the same order record.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, NumericType, TimestampNTZType

from mealmart.functions import json_values
from mealmart.functions.structs import let, named_struct
from mealmart.schemas import ID, MONEY, ORDERS, TEXT

# Payload fields, in the order producers serialize them.
PAYLOAD_FIELDS = (
    "OrderID",
    "CustomerID",
    "RiderID",
    "RestaurantID",
    "OrderDate",
    "DeliveryTime",
    "OrderValue",
    "DeliveryFee",
    "TipAmount",
    "OrderStatus",
)

# Rejection reasons for invalid payloads; the first that applies is reported.
EMPTY = "empty"
NOT_OBJECT = "not_object"
UNREADABLE_FIELD = "unreadable_field"
NO_ORDER_ID = "no_order_id"
STATUS_TOO_LONG = "status_too_long"

_FIELDS_BY_JSON_NAME = {field.json_name: field for field in ORDERS.fields}
_STATUS = ORDERS.field("order_status")
_TYPED_FIELDS = [field for field in ORDERS.fields if field != _STATUS]

_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Match values that contain no commas or escapes and fit their column type without rounding.
_CANONICAL_VALUE_PATTERNS = {
    ID: r"[1-9][0-9]{0,17}+|null",
    IntegerType(): r"[1-9][0-9]{0,8}+",
    MONEY: r"(?:[1-9][0-9]{0,5}+|0)(?:\.[0-9]{1,2}+)?",
    TimestampNTZType(): r'"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"',
    TEXT: rf'"[A-Za-z ]{{0,{_STATUS.width}}}+"',
}
_CANONICAL_MEMBERS_PATTERN = ", ?".join(
    f'"{name}": ?(?:{_CANONICAL_VALUE_PATTERNS[_FIELDS_BY_JSON_NAME[name].data_type]})'
    for name in PAYLOAD_FIELDS
)
_CANONICAL_LAYOUT_PATTERN = rf"\A\{{{_CANONICAL_MEMBERS_PATTERN}\}}\z"


def encode_order() -> Column:
    """Serialize the current row's order as a binary JSON payload that round-trips losslessly."""
    members = {name: F.col(_FIELDS_BY_JSON_NAME[name].name) for name in PAYLOAD_FIELDS}
    return F.to_json(named_struct(**members), _JSON_WRITE_OPTIONS).cast("binary")


def has_canonical_layout(payload: Column) -> Column:
    """Check whether the payload has exactly the ten fields, in order, with canonical values."""
    return payload.cast("string").rlike(_CANONICAL_LAYOUT_PATTERN)


def split_canonical_members(payload: Column) -> Column:
    """Split a canonical payload on commas, returning null for any other layout."""
    return F.when(has_canonical_layout(payload), F.split(payload.cast("string"), ","))


def parse_canonical_layout(members: Column) -> Column:
    """Parse the members of a canonical payload into an order struct.

    The result matches :func:`parse_any_layout`, provided the order has an id and a date.
    """
    values = {}
    for field in ORDERS.fields:
        position = PAYLOAD_FIELDS.index(field.json_name)
        member = F.get(members, position)
        if isinstance(field.data_type, NumericType):
            key_prefix = (
                f'"{field.json_name}":' if position else f'{{"{field.json_name}":'
            )
            digits = F.substr(F.ltrim(member), F.lit(len(key_prefix) + 1))
            value = F.when(~member.endswith("null"), digits)
        else:
            value = F.get(F.split(member, '"'), 3)
        values[field.name] = value.try_cast(field.data_type)
    return named_struct(**values, reason=F.lit(None).cast(TEXT))


def parse_any_layout(payload: Column) -> Column:
    """Parse a payload into a struct of the ten order columns plus ``reason`` (null if valid)."""

    def parse_fields(raw_fields: Column) -> Column:
        values = {
            field.name: json_values.parse_value(
                raw_fields[field.json_name], field.data_type
            )
            for field in _TYPED_FIELDS
        }
        return let(
            named_struct(
                **values,
                order_status=json_values.text_of(raw_fields[_STATUS.json_name]),
            ),
            lambda order: order.withField(
                "reason", _get_rejection_reason(payload, raw_fields, order)
            ),
        )

    return let(extract_raw_fields(payload), parse_fields)


def extract_raw_fields(payload: Column) -> Column:
    """Return the ten raw field values by JSON name, or null if the payload is not an object."""

    def select_fields(parsed: Column) -> Column:
        fields = {name: json_values.member(parsed, name) for name in PAYLOAD_FIELDS}
        return F.when(parsed.isNotNull(), named_struct(**fields))

    return let(json_values.parse_object(payload), select_fields)


def infer_payload_shape(payload: Column) -> Column:
    """Return the ``name`` and JSON type (``kind``) of each member.

    Canonical payloads without nulls skip parsing.
    """
    canonical_shape = [
        named_struct(
            name=F.lit(field.json_name),
            kind=F.lit(
                "number" if isinstance(field.data_type, NumericType) else "string"
            ),
        )
        for field in ORDERS.fields
    ]
    use_fast_path = has_canonical_layout(payload) & ~payload.cast("string").contains(
        "null"
    )
    return F.when(use_fast_path, F.array(*canonical_shape)).otherwise(
        json_values.get_member_types(payload)
    )


def is_status_too_long(status: Column) -> Column:
    """Check whether a status exceeds the fact table's column width."""
    return F.length(status) > _STATUS.width


def _get_rejection_reason(payload: Column, raw_fields: Column, order: Column) -> Column:
    parse_failures = (
        order[field.name].isNull() & raw_fields[field.json_name].isNotNull()
        for field in _TYPED_FIELDS
    )
    return (
        F.when(payload.isNull() | (F.length(payload) == 0), EMPTY)
        .when(raw_fields.isNull(), NOT_OBJECT)
        .when(reduce(or_, parse_failures), UNREADABLE_FIELD)
        .when(order["order_id"].isNull(), NO_ORDER_ID)
        .when(is_status_too_long(order["order_status"]), STATUS_TOO_LONG)
    )
