"""Apply a new export to a dimension as an upsert or SCD Type 2, without rebuilding the mart."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.structs import explode_structs, named_struct
from mealmart.operators import exports
from mealmart.operators.frames import cached, union_all
from mealmart.operators.star import deduplicate_dimension
from mealmart.schemas import CUSTOMERS, DIMENSIONS, RESTAURANTS, Table
from mealmart.sources.inputs import Inputs
from mealmart.sources.versioned_table import VersionedTable
from mealmart.sources.workspace import new_output_path

# Default effective dates of the stored dimensions and their exports.
DIMENSIONS_LOADED_ON = date(2024, 8, 26)
EXPORTS_TAKEN_ON = date(2024, 9, 28)


def count_column_changes(
    existing: DataFrame, lines: DataFrame, dimension: Table
) -> DataFrame:
    """Count, per column, the existing values that the export would change, populate or set to null."""
    incoming = exports.latest_rows(exports.parse_lines(lines, dimension), dimension)
    change_flags = [
        named_struct(
            column_name=F.lit(name),
            changed=F.expr(f"old.{name} != new.{name}"),
            filled=F.expr(f"old.{name} IS NULL AND new.{name} IS NOT NULL"),
            emptied=F.expr(f"old.{name} IS NOT NULL AND new.{name} IS NULL"),
        )
        for name in dimension.attributes
    ]
    return (
        _join_old_and_new(deduplicate_dimension(existing), incoming, dimension)
        .where("old IS NOT NULL AND new IS NOT NULL")
        .select(
            F.lit(dimension.name).alias("table_name"), explode_structs(*change_flags)
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.count("*").alias("compared_rows"),
            *(
                F.count_if(flag).alias(flag)
                for flag in ("changed", "filled", "emptied")
            ),
        )
    )


def merge_rows(existing: DataFrame, incoming: DataFrame, dimension: Table) -> DataFrame:
    """Upsert incoming rows, returning one row per id with the outcome in ``merge_action``.

    An incoming row overwrites the entire existing row. Ids missing from the export are retained,
    because orders may still reference them.
    """
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "absent")
        .when(F.equal_null("old", "new"), "unchanged")
        .otherwise("updated")
    )
    return (
        _join_old_and_new(
            deduplicate_dimension(existing.select(dimension.columns)),
            incoming,
            dimension,
        )
        .select(
            dimension.key,
            F.coalesce("new", "old").alias("row"),
            action.alias("merge_action"),
        )
        .select(dimension.key, "row.*", "merge_action")
    )


def upsert_export(
    target: VersionedTable, dimension: Table, lines: DataFrame, rejected: VersionedTable
) -> None:
    """Upsert an export into the dimension table, writing invalid lines to ``rejected``."""
    with _validate_export(lines, dimension, rejected) as incoming:
        target.replace(merge_rows(target.read(), incoming, dimension))


def initialize_history(snapshot: DataFrame, valid_from: date) -> DataFrame:
    """Create an SCD Type 2 history with one current version per id."""
    validity_cols = {
        "valid_from": F.lit(valid_from),
        "valid_to": F.lit(None).cast("date"),
    }
    return deduplicate_dimension(snapshot).withColumns(validity_cols)


def apply_scd2_changes(
    history: DataFrame, incoming: DataFrame, dimension: Table, as_of: date
) -> DataFrame:
    """Close the versions of changed or missing rows, and open versions for new or changed rows.

    ``valid_to`` is exclusive, and null for the current version. A second export on the same day
    overwrites the first instead of leaving a version with an empty validity interval.
    """
    current = history.where("valid_to IS NULL")
    change_date = F.when(~F.equal_null("old", "new"), F.lit(as_of))
    versions = explode_structs(
        named_struct(
            row=F.col("old"), valid_from=F.col("valid_from"), valid_to=change_date
        ),
        named_struct(
            row=F.col("new"), valid_from=change_date, valid_to=F.lit(None).cast("date")
        ),
    )
    return (
        _join_old_and_new(current, incoming, dimension)
        .select(dimension.key, versions)
        .where(
            "row IS NOT NULL AND valid_from IS NOT NULL AND NOT valid_from <=> valid_to"
        )
        .select(dimension.key, "row.*", "valid_from", "valid_to")
        .unionByName(history.where("valid_to IS NOT NULL"))
    )


def merge_export_into_history(
    history: VersionedTable,
    dimension: Table,
    lines: DataFrame,
    as_of: date,
    rejected: VersionedTable,
) -> None:
    """Merge the export dated ``as_of`` into ``history``, writing invalid lines to ``rejected``."""
    versions = history.read()
    latest_change = versions.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest_change is not None and as_of < latest_change:
        raise ValueError(
            f"the history already holds changes of {latest_change}, after {as_of}"
        )
    with _validate_export(lines, dimension, rejected) as incoming:
        history.replace(apply_scd2_changes(versions, incoming, dimension, as_of))


def run_export_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes to each dimension column, to catch a faulty export early."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        count_column_changes(
            inputs.table(dimension), inputs.export(dimension), dimension
        )
        for dimension in DIMENSIONS
    )


def run_customer_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer export into a copy of the customer dimension."""
    inputs = Inputs(spark, data_dir)
    root = new_output_path(spark, "customer-upsert")
    customers = VersionedTable(spark, f"{root}/customers").replace(inputs.customers)
    rejected = VersionedTable(spark, f"{root}/rejected_lines")
    upsert_export(customers, CUSTOMERS, inputs.export(CUSTOMERS), rejected)
    return customers.read()


def run_restaurant_dim_history(
    spark: SparkSession,
    data_dir: str,
    load_date: date = DIMENSIONS_LOADED_ON,
    export_date: date = EXPORTS_TAKEN_ON,
) -> DataFrame:
    """Track restaurants as SCD Type 2, so past orders keep their point-in-time cuisine and rating."""
    inputs = Inputs(spark, data_dir)
    root = new_output_path(spark, "restaurant-history")
    history = VersionedTable(spark, f"{root}/history")
    history.replace(initialize_history(inputs.restaurants, load_date))
    rejected = VersionedTable(spark, f"{root}/rejected_lines")
    merge_export_into_history(
        history, RESTAURANTS, inputs.export(RESTAURANTS), export_date, rejected
    )
    return history.read()


@contextmanager
def _validate_export(
    lines: DataFrame, dimension: Table, rejected: VersionedTable
) -> Iterator[DataFrame]:
    """Quarantine the export's invalid lines, and yield its latest row for each id."""
    with cached(exports.parse_lines(lines, dimension)) as parsed:
        rejected.replace(exports.bad_lines(parsed, dimension))
        yield exports.latest_rows(parsed, dimension)


def _join_old_and_new(
    existing: DataFrame, incoming: DataFrame, dimension: Table
) -> DataFrame:
    """Full outer join on the dimension key, with attributes in the structs ``old`` and ``new``."""
    attributes = F.struct(*dimension.attributes)
    old = existing.withColumn("old", attributes).drop(*dimension.attributes)
    return old.join(
        incoming.select(dimension.key, attributes.alias("new")), dimension.key, "full"
    )
