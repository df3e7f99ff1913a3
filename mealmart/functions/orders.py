"""Order column expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mealmart.functions import times
from mealmart.schemas import CANCELLED, DELIVERED, MONEY_TOTAL

# Maps each total's alias in reports to the monetary order column it sums.
MONEY_TOTALS = {
    "total_value": "order_value",
    "total_fees": "delivery_fee",
    "total_tips": "tip_amount",
}


def is_delivered() -> Column:
    return F.col("order_status") == DELIVERED


def is_cancelled() -> Column:
    return F.col("order_status") == CANCELLED


def if_delivered(column: str) -> Column:
    """Return the column for delivered orders and null otherwise, so aggregates skip the rest."""
    return F.when(is_delivered(), F.col(column))


def order_hour() -> Column:
    return times.floor_to(F.col("order_date"), times.HOUR)


def order_day() -> Column:
    return F.col("order_date").cast("date")


def order_week() -> Column:
    """Truncate the order date to the Monday of its week."""
    return F.trunc(order_day(), "week")


def order_month() -> Column:
    """Truncate the order date to the first day of its month."""
    return F.trunc(order_day(), "month")


def finish_time() -> Column:
    """Return the delivery timestamp: ``order_date`` plus ``delivery_time`` minutes."""
    return F.col("order_date") + times.interval(times.MINUTE) * F.col("delivery_time")


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or null if it has no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_totals() -> list[Column]:
    """Return aggregate expressions for total order value, fees and tips."""
    return [money_sum(column).alias(alias) for alias, column in MONEY_TOTALS.items()]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide the operands as doubles, returning null on division by zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
