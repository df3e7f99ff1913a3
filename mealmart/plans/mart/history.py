"""Build a dimension's SCD Type 2 history from dated exports, for point-in-time joins to orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealmart.functions.orders import order_day
from mealmart.operators import exports
from mealmart.operators.frames import cached
from mealmart.operators.joins import join_lookup
from mealmart.schemas import RESTAURANTS, Table
from mealmart.sources.inputs import Inputs
from mealmart.sources.versioned_table import publish
from mealmart.sources.workspace import new_output_path


def write_history(lines: DataFrame, dimension: Table, target: str) -> DataFrame:
    """Publish ``<target>/history`` and ``<target>/rejected_lines``, and return the history.

    Each ``export_date`` is a full snapshot. A version is valid from the first snapshot with its
    values until the next one (exclusive) that changes them or omits its id. All snapshots are
    processed in a single pass, with at most one row per id and snapshot.
    """
    export_dates = lines.select(F.sort_array(F.collect_set("export_date"))).first()[0]
    export_dates = F.lit(export_dates).cast("array<date>")
    export_no = F.col("number")
    window = Window.partitionBy(dimension.key).orderBy("number")
    is_same_version = F.equal_null(
        F.lag("number").over(window), export_no - 1
    ) & F.equal_null(F.lag("row").over(window), F.col("row"))
    line_struct = F.struct(
        "file_name", "line_no", F.struct(*dimension.attributes).alias("row")
    )
    with cached(exports.parse_lines(lines, dimension)) as parsed:
        rejected = parsed.where("reason IS NOT NULL").select(*lines.columns, "reason")
        publish(rejected, f"{target}/rejected_lines")
        versions = (
            exports.good_lines(parsed)
            .groupBy(dimension.key, "export_date")
            .agg(F.max(line_struct)["row"].alias("row"))
            .withColumn(
                "number",
                F.array_position(export_dates, F.col("export_date")).cast("int"),
            )
            .withColumn("opens", ~is_same_version)
            .withColumn("version", F.count_if("opens").over(window))
            .groupBy(dimension.key, "version", "row")
            .agg(
                F.min("export_date").alias("valid_from"),
                F.get(export_dates, F.max(export_no)).alias("valid_to"),
            )
            .select(dimension.key, "row.*", "valid_from", "valid_to")
        )
        return publish(versions, f"{target}/history")


def join_as_of_order_date(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Join each order to the dimension version valid on its order date, or nulls if none was.

    Versions are collected into one array per id to avoid join fan-out, yielding one row per order.
    """
    join_key, *version_cols = history.columns

    def is_valid_on_order_date(version: Column) -> Column:
        is_expired = F.coalesce(version["valid_to"] <= order_day(), F.lit(False))
        return (version["valid_from"] <= order_day()) & ~is_expired

    versions = history.groupBy(join_key).agg(
        F.collect_list(F.struct(*version_cols)).alias("versions")
    )
    valid_version = F.inline_outer(F.filter("versions", is_valid_on_order_date))
    return join_lookup(orders, versions, join_key).select(
        *orders.columns, valid_version
    )


def run_orders_with_restaurant_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Enrich each order with its restaurant's exported attributes as of the order date."""
    inputs = Inputs(spark, data_dir)
    target = target or new_output_path(spark, "restaurant-versions")
    history = write_history(inputs.restaurant_exports, RESTAURANTS, target)
    return join_as_of_order_date(inputs.orders, history)
