"""Validate values against column widths and the business rules for orders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from mealmart.functions import json_values, payloads
from mealmart.functions.numbers import count_integer_digits
from mealmart.functions.orders import order_day
from mealmart.functions.structs import explode_structs, named_struct
from mealmart.operators import exports
from mealmart.operators.frames import union_all
from mealmart.schemas import (
    DIMENSIONS,
    FINAL_STATUSES,
    OPEN_STATUSES,
    ORDERS,
    Field,
    Table,
)
from mealmart.sources.inputs import RECORD_LOG, Inputs

# Expected range of each order measure, with inclusive bounds.
NORMAL_RANGES = {
    "delivery_time": (20, 80),
    "order_value": (100, 10000),
    "delivery_fee": (10, 100),
    "tip_amount": (0, 100),
}


def find_oversized_export_values(lines: DataFrame, dimension: Table) -> DataFrame:
    """Find strings and ratings in well-formed export lines that exceed their column widths."""
    rows = exports.split_lines(lines, dimension).withColumnsRenamed(
        {"file_name": "source_name", "line_no": "source_position"}
    )
    return _find_oversized_values(
        rows, dimension.export, exports.field_texts(dimension)
    )


def find_oversized_payload_values(records: DataFrame) -> DataFrame:
    """Find statuses and amounts in JSON payloads that exceed the fact table's column widths."""
    payload = F.col("payload")
    rows = records.where(~payloads.has_canonical_layout(payload)).select(
        F.col("shard_id").alias("source_name"),
        F.col("sequence_number").alias("source_position"),
        explode_structs(payloads.extract_raw_fields(payload)),
    )
    raw_values = [
        (field, json_values.text_of(F.col(field.json_name))) for field in ORDERS.fields
    ]
    return _find_oversized_values(rows, RECORD_LOG, raw_values)


def count_rule_violations(orders: DataFrame) -> DataFrame:
    """Count orders, nulls and rule violations per day and validated column."""
    rules = {
        name: F.col(name).between(low, high)
        for name, (low, high) in NORMAL_RANGES.items()
    }
    rules["order_status"] = F.col("order_status").isin(*OPEN_STATUSES, *FINAL_STATUSES)
    metrics = [
        named_struct(
            column_name=F.lit(name),
            order_count=F.count("*"),
            null_count=F.count_if(F.isnull(name)),
            violation_count=F.count_if(~is_valid),
        )
        for name, is_valid in rules.items()
    ]
    daily = orders.groupBy(order_day().alias("order_day")).agg(
        F.array(*metrics).alias("findings")
    )
    return daily.select("order_day", F.inline("findings"))


def run_column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a pre-load check for raw strings and numbers that will not fit their mart columns."""
    inputs = Inputs(spark, data_dir)
    export_violations = [
        find_oversized_export_values(inputs.export(table), table)
        for table in DIMENSIONS
    ]
    return union_all(
        [*export_violations, find_oversized_payload_values(inputs.records_to_decode)]
    )


def run_order_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's missing values, out-of-range measures and unknown statuses."""
    return count_rule_violations(Inputs(spark, data_dir).orders)


def _find_oversized_values(
    rows: DataFrame, source_table: str, raw_values: Iterable[tuple[Field, Column]]
) -> DataFrame:
    """Return one row for each value that exceeds its column width.

    Strings are measured in characters, and decimals in integer digits after rounding.
    """
    field_structs = []
    for field, raw_value in raw_values:
        if isinstance(field.data_type, DecimalType):
            scale = field.data_type.scale
            allowed_width = field.data_type.precision - scale
        elif field.width:
            scale, allowed_width = None, field.width
        else:
            continue
        field_structs.append(
            named_struct(
                column_name=F.lit(field.name),
                text=raw_value,
                scale=F.lit(scale).cast("int"),
                allowed_width=F.lit(allowed_width),
            )
        )
    width = F.nvl2(
        "scale", count_integer_digits(F.col("text"), F.col("scale")), F.length("text")
    )
    return (
        rows.select("source_name", "source_position", explode_structs(*field_structs))
        .select(
            F.lit(source_table).alias("source_table"),
            "source_name",
            "source_position",
            "column_name",
            width.alias("found_width"),
            "allowed_width",
        )
        .where("found_width > allowed_width")
    )
