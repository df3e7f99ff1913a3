"""Tests for order payload decoding and encoding. The corrupted payloads are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mealmart.functions import payloads
from mealmart.functions.numbers import count_integer_digits
from mealmart.operators import codec
from mealmart.plans.log.diagnostics import detect_schema_drift
from mealmart.plans.quality.values import find_oversized_payload_values
from mealmart.schemas import ORDERS, RECORD_SCHEMA
from mealmart.sources.inputs import Inputs
from tests.awkward_data import DST_GAP_TIMESTAMP
from tests.builders import (
    time_at,
    to_json_document,
    create_dataframe,
    order,
    record,
    write_inputs,
)
from tests.comparison import assert_same_rows, to_tuples, run_specification_sql

UNREADABLE = object()

# (field name, raw JSON value, expected decoded value)
FIELD_CASES = [
    ("CustomerID", "9223372036854775807", 2**63 - 1),
    ("CustomerID", "-9223372036854775808", -(2**63)),
    ("CustomerID", "9223372036854775808", UNREADABLE),
    ("CustomerID", '"3"', UNREADABLE),
    ("CustomerID", "10.0", UNREADABLE),
    ("CustomerID", "1e2", UNREADABLE),
    ("CustomerID", "true", UNREADABLE),
    ("CustomerID", "[1]", UNREADABLE),
    ("CustomerID", "null", None),
    ("CustomerID", '"x", "CustomerID": 8', 8),
    ("CustomerID", '8, "CustomerID": null', None),
    ("DeliveryTime", "2147483647", 2**31 - 1),
    ("DeliveryTime", "3000000000", UNREADABLE),
    ("OrderValue", "10.005", Decimal("10.01")),
    ("OrderValue", "-10.005", Decimal("-10.01")),
    ("OrderValue", "10.00499999999999999999", Decimal("10.00")),
    ("OrderValue", '"12.5"', Decimal("12.50")),
    ("OrderValue", "1.5e3", Decimal("1500.00")),
    ("OrderValue", "999999.994", Decimal("999999.99")),
    ("OrderValue", "999999.995", UNREADABLE),
    ("OrderValue", "1e400", UNREADABLE),
    ("OrderValue", "10.004" + "9" * 40, Decimal("10.00")),
    ("OrderValue", '"1e00001"', Decimal("10.00")),
    ("OrderValue", "-25" + "0" * 1200 + "e-1203", Decimal("-0.03")),
    ("OrderValue", "7e-" + "9" * 30, Decimal("0.00")),
    ("OrderValue", "0e" + "9" * 30, Decimal("0.00")),
    ("OrderValue", "9" * 1200, UNREADABLE),
    ("TipAmount", '{"a":1,"a":2}', UNREADABLE),
    ("OrderValue", '"1,000"', UNREADABLE),
    ("OrderValue", '""', UNREADABLE),
    ("OrderValue", '"NaN"', UNREADABLE),
    ("OrderValue", "false", UNREADABLE),
    ("OrderDate", '"2024-03-10T02:30:00"', DST_GAP_TIMESTAMP),
    ("OrderDate", '"2024-03-10T02:30:00Z"', DST_GAP_TIMESTAMP),
    ("OrderDate", '"2024-03-10T08:00:00+05:30"', DST_GAP_TIMESTAMP),
    ("OrderDate", '"2024-03-09T22:30:00-0400"', DST_GAP_TIMESTAMP),
    (
        "OrderDate",
        '"2024-03-10T02:30:00.1234567"',
        DST_GAP_TIMESTAMP.replace(microsecond=123456),
    ),
    ("OrderDate", '"2024-03-10T02:30"', DST_GAP_TIMESTAMP),
    ("OrderDate", '"2024-03-10T03:30+01:00"', DST_GAP_TIMESTAMP),
    ("OrderDate", "1710037800", DST_GAP_TIMESTAMP),
    ("OrderDate", "-1", datetime(1969, 12, 31, 23, 59, 59)),
    ("OrderDate", "9223372036854775807", UNREADABLE),
    ("OrderDate", '"1710037800"', UNREADABLE),
    ("OrderDate", '"2024-03-10"', UNREADABLE),
    ("OrderDate", '"2023-02-29T10:00:00"', UNREADABLE),
    ("OrderDate", '"yesterday"', UNREADABLE),
    ("OrderStatus", '" Livr\\u00e9e "', " Livrée "),
    ("OrderStatus", '""', ""),
    ("OrderStatus", '"null"', "null"),
    ("OrderStatus", "12", "12"),
    ("OrderStatus", "1.50", "1.50"),
    ("OrderStatus", "1e2", "1e2"),
    ("OrderStatus", "12345678901234567890.123", "12345678901234567890.123"),
    ("OrderStatus", '[ "é,]", {} ]', '[ "é,]", {} ]'),
    ("OrderStatus", '{"code":[1,true]}', '{"code":[1,true]}'),
]

REASON_CASES = {
    b"": "empty",
    b" ": "not_object",
    b"null": "not_object",
    b"OrderID=1": "not_object",
    b'{"OrderID": 1, "CustomerID": 2': "not_object",
    b'[{"OrderID": 1}]': "not_object",
    b'{"OrderID": 1} trailing': "not_object",
    b'{"OrderID": 1},{"OrderID": 2}': "not_object",
    b'{"OrderID": 1}]}': "not_object",
    b"{'OrderID': 1}": "not_object",
    b'{"OrderID": 1, "TipAmount": NaN}': "not_object",
    b'{"OrderID": 1, "Note": "\xff"}': "not_object",
    b'{"OrderID": 1, "OrderStatus": "a\t,"Note": 1}': "not_object",
    b'{"OrderID": 1, "Extra": [1 2]}': "not_object",
    b'{"OrderID": 1, "Extra": [{"a": 1]}}': "not_object",
    b'{"OrderID": 1, "Extra": [1,]}': "not_object",
    b'{"OrderID": 1, "Extra": ["]}': "not_object",
    b'{"OrderID": 1, "Extra": ' + b"9" * 1200 + b"}": None,
    b'{"Extra": ' + b'[{"a":' * 1100 + b"1" + b"}]" * 1100 + b', "OrderID": 1}': None,
    b'{"Extra": [' + b'"a\\n", ' * 9000 + b'1], "OrderID": 1}': None,
    b'{"OrderID": "1"}': "unreadable_field",
    b"{}": "no_order_id",
    b'{"orderid": 1, "Device": {"OrderID": 1}}': "no_order_id",
    json.dumps({"OrderID": 1, "OrderStatus": "x" * 51}).encode(): "status_too_long",
    json.dumps({"OrderID": 1, "OrderStatus": "🛵" * 50}).encode(): None,
    b' \n{"Order\\u0049D": 1, "Device": {"a": 1, "a": 2}}\r\n': None,
}


def short_id(value: object) -> str:
    return "unreadable" if value is UNREADABLE else ascii(value)[:40]


def build_field_payload(name: str, text: str) -> bytes:
    return f'{{"OrderID": 1, "{name}": {text}, "RiderID": 3}}'.encode()


@pytest.fixture(scope="module")
def decoded(spark) -> dict:
    raw_payloads = [
        *REASON_CASES,
        *(build_field_payload(name, text) for name, text, _ in FIELD_CASES),
    ]
    records = create_dataframe(spark, map(record, raw_payloads), RECORD_SCHEMA)
    return {bytes(row.payload): row for row in codec.decode(records).collect()}


@pytest.mark.parametrize(("name", "text", "expected"), FIELD_CASES, ids=short_id)
def test_field_is_parsed_strictly_without_affecting_other_fields(
    decoded, name, text, expected
):
    row = decoded[build_field_payload(name, text)]
    column = next(field.name for field in ORDERS.fields if field.json_name == name)
    expected_result = (
        (None, "unreadable_field") if expected is UNREADABLE else (expected, None)
    )
    assert (row[column], row.reason) == expected_result
    assert (row.order_id, row.rider_id) == (1, 3)


@pytest.mark.parametrize(("payload", "reason"), REASON_CASES.items(), ids=short_id)
def test_invalid_payload_has_expected_rejection_reason(decoded, payload, reason):
    row = decoded[payload]
    assert row.reason == reason
    if reason in ("empty", "not_object"):
        assert all(row[column] is None for column in ORDERS.columns)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_canonical_and_non_canonical_payloads_decode_identically(spark, request, data):
    records = Inputs(spark, request.getfixturevalue(data)).records
    canonical_df = records.where(payloads.has_canonical_layout(F.col("payload")))
    padded_df = canonical_df.withColumn("payload", F.concat(F.lit(b" "), "payload"))
    assert canonical_df.count() > 50
    assert padded_df.where(payloads.has_canonical_layout(F.col("payload"))).isEmpty()
    assert_same_rows(
        codec.decode(canonical_df).drop("payload"),
        codec.decode(padded_df).drop("payload"),
    )


def test_corrupted_payload_decoding_matches_sql_specification(spark, tmp_path):
    rng = random.Random(4)
    fields = to_json_document(order(4021, order_date=time_at(seconds=0.25)))
    valid_payload = json.dumps(
        {name: fields[name] for name in payloads.PAYLOAD_FIELDS}
    ).encode()
    fragments = [bytes([byte]) for byte in b'019-.:,"{}[] \\\n\x00\xffZ'] + [
        b"",
        b"null",
        b"00",
    ]

    def corrupt_payload() -> bytes:
        start = rng.randrange(len(valid_payload) - 1)
        return (
            valid_payload[:start]
            + rng.choice(fragments)
            + valid_payload[start + rng.randrange(3) :]
        )

    data_dir = write_inputs(
        tmp_path, order_records=[record(corrupt_payload()) for _ in range(20_000)]
    )
    decoded_df = codec.decode(Inputs(spark, data_dir).records)
    columns = ["payload", *ORDERS.columns, "reason"]
    expected = run_specification_sql("decoded_records", data_dir).select(columns)
    assert_same_rows(decoded_df.select(columns), expected)


def test_corrupted_nested_json_validation_matches_strict_parser(spark):
    rng = random.Random(5)
    valid_json = json.dumps(
        {"Extra": [1, {"a": [[], "b,]"], "c": {}}, [None, 2.5]], "OrderID": 4021}
    )

    def corrupt_json(text: str) -> str:
        start = rng.randrange(len(text))
        fragment = rng.choice([*'01-.:,"{}[] \\', ""])
        return text[:start] + fragment + text[start + rng.randrange(3) :]

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    texts = {
        corrupt_json(rng.choice([valid_json, corrupt_json(valid_json)]))
        for _ in range(10_000)
    }
    decoded_df = codec.decode(
        create_dataframe(
            spark, (record(text.encode()) for text in texts), RECORD_SCHEMA
        )
    )
    assert_same_rows(
        decoded_df.selectExpr("string(payload)", "NOT reason <=> 'not_object'"),
        [(text, is_json_object(text)) for text in texts],
    )


IDS = st.none() | st.integers(-(2**63), 2**63 - 1)
MONEY = st.none() | st.decimals("-999999.99", "999999.99", places=2)
ORDER_STRATEGY = st.tuples(
    *[IDS] * 4,
    st.none() | st.datetimes(),
    st.none() | st.integers(-(2**31), 2**31 - 1),
    *[MONEY] * 3,
    st.none() | st.sampled_from(["Delivered", "null", ""]) | st.text(max_size=60),
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(ORDER_STRATEGY, min_size=40, max_size=40))
def test_encode_decode_round_trip(spark, orders):
    decoded_orders = codec.decode(codec.encode(create_dataframe(spark, orders)))
    assert_same_rows(decoded_orders.select(ORDERS.columns), orders)


def test_payload_is_parsed_once_regardless_of_filters(spark, awkward_dir, capsys):
    orders = codec.select_valid_orders(Inputs(spark, awkward_dir).records)
    orders.where("order_status = 'Delivered' AND shard_id = 'shard-1'").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count(".isValid") == 1
    assert "EqualTo(shard_id,shard-1)" in plan


def test_schema_drift_uses_last_value_of_duplicate_top_level_key(spark):
    raw_payloads = [
        b'{"a": 1, "b" : "2", "a": [1], "c": {"d": 1, "d": 2}, "e": "{", "f": -1e400, "g": false}',
        b'{"cut": "off',
        b'{"raw": "\t"}',
    ]
    drift_df = detect_schema_drift(
        create_dataframe(spark, map(record, raw_payloads), RECORD_SCHEMA)
    )
    expected_types = {
        "a": "array",
        "b": "string",
        "c": "object",
        "e": "string",
        "f": "number",
    }
    assert_same_rows(
        drift_df.select("field_name", "value_kind"),
        [*expected_types.items(), ("g", "boolean")],
    )


def test_integer_digits_are_counted_after_rounding_at_any_magnitude(spark):
    expected = {
        "99.94": 2,
        "99.95": 3,
        "-0099.949999": 2,
        "9.995e1": 3,
        "1e60": 61,
        "1e10000": 10_001,
        "1e" + "9" * 30: 2**31 - 1,
        "9" * 50 + ".96": 51,
        ".96": 1,
        "0.0996": 0,
        "0e9": 0,
        "4/5": None,
    }
    df = create_dataframe(spark, [(text,) for text in expected], "text string")
    assert (
        dict(
            to_tuples(df.select("text", count_integer_digits(F.col("text"), F.lit(1))))
        )
        == expected
    )


def test_oversized_amounts_report_exact_width(spark):
    raw_payloads = [
        build_field_payload("OrderValue", text)
        for text in ("1e400", "9" * 40, '"1e10000"')
    ]
    oversized_df = find_oversized_payload_values(
        create_dataframe(spark, map(record, raw_payloads), RECORD_SCHEMA)
    )
    assert_same_rows(oversized_df.select("found_width"), [(401,), (40,), (10_001,)])
