"""Tests for running a corpus job from the command line."""

from __future__ import annotations

from mealmart.llm.__main__ import main
from tests.llm.corpora import collect_by_doc_id, documents


def test_cli_writes_job_output(spark, tmp_path):
    documents(spark, [(1, "one"), (2, "three")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["balanced_shards", "--data", str(tmp_path), "--output", f"{tmp_path}/shards"])
    assert collect_by_doc_id(spark.read.parquet(f"{tmp_path}/shards"), "size") == {
        1: 4,
        2: 6,
    }
