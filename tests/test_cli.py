"""Test job listing, job execution and argument validation in the CLI."""

from __future__ import annotations

import json

import pytest

from mealmart.cli import main
from tests.builders import order
from tests.comparison import assert_meets_specification, assert_same_rows


def run(command: str) -> None:
    main(command.split())


def test_list_shows_job_descriptions(capsys):
    run("list")
    assert "popular_restaurants           Name the ten most" in capsys.readouterr().out


def test_job_writes_output(spark, awkward_dir, tmp_path):
    run(f"run order_trends --data {awkward_dir} --output {tmp_path}/trends")
    written_df = spark.read.parquet(f"{tmp_path}/trends")
    assert_meets_specification(written_df, "order_trends", awkward_dir)


def test_job_validates_and_applies_parameters(spark, awkward_dir, tmp_path):
    command = (
        f"run replay_from_timestamp --data {awkward_dir} --output {tmp_path}/records"
    )
    with pytest.raises(SystemExit, match="takes .*shard.*start"):
        run(f"{command} --set begin=2024-09-20")
    run(f"{command} --set start=2024-09-20 --set shard=shard-1")
    replayed_df = spark.read.parquet(f"{tmp_path}/records")
    shard_days_df = replayed_df.selectExpr("shard_id", "day(arrival_ts)").distinct()
    assert_same_rows(shard_days_df, [("shard-1", 20)])


def test_ingest_requires_destination(spark, tmp_path):
    with pytest.raises(SystemExit, match="--namespace"):
        run(f"ingest --source-path {tmp_path}")
