"""Join dimension attributes to orders.

Dimension keys are declared but not enforced, so each dimension is first deduplicated by id.
Joins therefore never duplicate or drop an order; a null or unmatched id yields null attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.operators.dedup import deduplicate_by_key
from mealmart.operators.frames import filter_not_null
from mealmart.operators.joins import join_lookup


def deduplicate_dimension(dimension: DataFrame) -> DataFrame:
    """Keep the first row per id (the first column), ordered by the other columns, nulls last."""
    return deduplicate_by_key(dimension, dimension.columns[0])


def get_min_attributes(dimension: DataFrame, **attributes: str) -> DataFrame:
    """Return the minimum non-null value of each attribute per id, aliased to its keyword name."""
    key = dimension.columns[0]
    min_exprs = (F.min(column).alias(name) for name, column in attributes.items())
    return filter_not_null(dimension, key).groupBy(key).agg(*min_exprs)


def join_dimensions(df: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Left join each dimension on its first column, which must be a unique key."""
    for dimension in dimensions:
        df = join_lookup(df, dimension, dimension.columns[0])
    return df


def with_cuisine(df: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add a ``cuisine`` column with the minimum ``cuisine_type`` for each row's restaurant."""
    return join_dimensions(df, get_min_attributes(restaurants, cuisine="cuisine_type"))


def with_vehicle(df: DataFrame, riders: DataFrame) -> DataFrame:
    """Add a ``vehicle`` column with the minimum ``rider_vehicle_type`` for each row's rider."""
    return join_dimensions(df, get_min_attributes(riders, vehicle="rider_vehicle_type"))
