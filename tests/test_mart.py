"""Test mart loads, rebuilds and updates. All personal data and malformed lines are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from mealmart.plans.maintenance.compaction import RowCountError
from mealmart.plans.mart.dimension_updates import (
    initialize_history,
    merge_export_into_history,
    upsert_export,
)
from mealmart.plans.mart.end_to_end import run_mart_end_to_end
from mealmart.plans.mart.late_rows import insert_late_rows
from mealmart.schemas import CUSTOMERS, LINE_SCHEMA, RESTAURANTS
from mealmart.session import overridden_setting
from mealmart.sources.batch_table import BatchTable
from mealmart.sources.csv_files import read_lines
from mealmart.sources.inputs import Inputs
from mealmart.sources.versioned_table import VersionedTable
from tests.builders import time_at, create_dataframe, lines, order
from tests.comparison import assert_same_rows


def export(spark, *csv_lines: str):
    return create_dataframe(spark, lines(*csv_lines), LINE_SCHEMA)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    csv_lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 400)]
    (tmp_path / "big.csv").write_text("\r\n".join(csv_lines) + "\r\n")
    (tmp_path / "small.csv").write_text("only")
    with overridden_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        lines_df = read_lines(spark, str(tmp_path))
    expected = [
        ("big.csv", line_no, text) for line_no, text in enumerate(csv_lines, start=1)
    ]
    assert_same_rows(lines_df, [*expected, ("small.csv", 1, "only")])


def test_export_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    customers = VersionedTable(spark, str(tmp_path / "customers")).replace(
        inputs.customers
    )
    rejected = VersionedTable(spark, str(tmp_path / "rejected"))
    upsert_export(customers, CUSTOMERS, inputs.export(CUSTOMERS), rejected)
    first_run_df = customers.read()
    upsert_export(customers, CUSTOMERS, inputs.export(CUSTOMERS), rejected)
    assert_same_rows(
        customers.read().drop("merge_action"), first_run_df.drop("merge_action")
    )
    assert customers.read().where("merge_action IN ('inserted', 'updated')").isEmpty()
    assert not rejected.read().isEmpty()


def test_scd2_history_adds_versions_only_for_changed_rows(spark, tmp_path):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    initial_df = create_dataframe(
        spark, [(1, "Same"), (2, "Before"), (3, "Gone")], RESTAURANTS.schema
    )
    history = VersionedTable(spark, str(tmp_path / "history"))
    history.replace(initialize_history(initial_df, january))
    rejected = VersionedTable(spark, str(tmp_path / "rejected"))

    def merge_export(as_of: date, *csv_lines: str) -> None:
        merge_export_into_history(
            history, RESTAURANTS, export(spark, *csv_lines), as_of, rejected
        )

    merge_export(february, "1,Same,,,", "2,Typo,,,")
    merge_export(february, "1,Same,,,", "2,After,,,")
    merge_export(march, "1,Same,,,", "2,After,,,", "3,Gone,,,")
    with pytest.raises(ValueError, match="already holds"):
        merge_export(february, "1,Stale,,,")
    assert_same_rows(
        history.read().select(
            "restaurant_id", "restaurant_name", "valid_from", "valid_to"
        ),
        [
            (1, "Same", january, None),
            (2, "Before", january, february),
            (2, "After", february, None),
            (3, "Gone", january, february),
            (3, "Gone", march, None),
        ],
    )


def test_late_arriving_dimension_insert_is_idempotent_and_preserves_existing_rows(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path))
    existing_rows = [(1, "Old"), (1, "Old"), (None, "No id")]
    table.append(create_dataframe(spark, existing_rows, RESTAURANTS.schema), "initial")
    orders = create_dataframe(
        spark, [order(1, restaurant_id=key) for key in (1, 2, 2, 3, None)]
    )
    latest_export = export(
        spark, "1,New,,,", "2,Draft,,,", "2,Final,,,", "3,broken", "4,Unused,,,"
    )
    inserted = insert_late_rows(table, RESTAURANTS, orders, latest_export)
    assert_same_rows(
        inserted.select("is_placeholder", "fact_rows"), [(False, 2), (True, 1)]
    )
    assert insert_late_rows(table, RESTAURANTS, orders, latest_export).isEmpty()
    names = table.read("restaurant_id bigint, restaurant_name string")
    assert_same_rows(names, [*existing_rows, (2, "Final"), (3, None)])
