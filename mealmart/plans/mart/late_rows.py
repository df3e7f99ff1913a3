"""Handle late-arriving dimensions by inserting a row for each unmatched foreign key in orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.operators import exports
from mealmart.operators.frames import union_all, filter_not_null
from mealmart.schemas import DIMENSIONS, Table
from mealmart.session import run_concurrently
from mealmart.sources.batch_table import BatchTable
from mealmart.sources.inputs import Inputs
from mealmart.sources.workspace import materialize, new_output_path


class MissingReferenceError(RuntimeError):
    """Raised when an order references an id that is still missing from its dimension."""


def insert_late_rows(
    target_table: BatchTable,
    dimension: Table,
    orders: DataFrame,
    export_lines: DataFrame,
) -> DataFrame:
    """Insert a row for each id in ``orders`` missing from ``target_table``; return the new rows.

    Each row comes from the id's latest valid export line, falling back to a null placeholder. It is
    stored with an ``is_placeholder`` flag and the count of ``fact_rows`` that reference it. The
    insert is atomic and idempotent, so a rerun, even after a failure, creates no duplicates.
    """
    key = dimension.key
    referenced_ids = (
        filter_not_null(orders, key).groupBy(key).agg(F.count("*").alias("fact_rows"))
    )
    referenced_ids = materialize(referenced_ids, "references")
    exported = exports.latest_rows(
        exports.parse_lines(export_lines, dimension), dimension
    )
    rows = referenced_ids.join(
        exported.withColumn("is_exported", F.lit(True)), key, "left"
    ).select(
        *dimension.columns, F.isnull("is_exported").alias("is_placeholder"), "fact_rows"
    )
    batch_key = target_table.insert_missing(rows, key)
    if orphan := referenced_ids.join(
        target_table.read(dimension.schema), key, "anti"
    ).first():
        raise MissingReferenceError(f"{dimension.name} still lacks {key} {orphan[key]}")
    return target_table.read(rows.schema, batch_key)


def run_late_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing ids from orders into copies of the dimensions and return the new rows."""
    inputs = Inputs(spark, data_dir)
    root = new_output_path(spark, "completed-dimensions")

    def backfill(dimension: Table) -> DataFrame:
        target = BatchTable(spark, f"{root}/{dimension.name}")
        target.append(inputs.table(dimension), "initial")
        return insert_late_rows(
            target, dimension, inputs.orders, inputs.export(dimension)
        ).select(
            F.lit(dimension.name).alias("table_name"),
            F.col(dimension.key).alias("member_id"),
            "is_placeholder",
            "fact_rows",
            *dimension.attributes,
        )

    return union_all(
        run_concurrently(spark, [partial(backfill, table) for table in DIMENSIONS])
    )
