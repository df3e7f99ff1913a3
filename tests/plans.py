"""Read what a query's plan does with which columns."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_operator_input_columns(step: str, rows: DataFrame) -> list[set[str]]:
    """For each ``step`` in the plan, such as ``Sort``, the names of the columns that enter it."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    inputs = re.findall(rf"\) {step}\b.*\nInput (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def get_scan_source_columns(rows: DataFrame) -> list[set[str]]:
    """For each read of a table or of cached rows in the plan, the columns that the source has."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        set(leaves.apply(index).schema().fieldNames()) for index in range(leaves.size())
    ]
