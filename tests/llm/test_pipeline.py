"""Test that each corpus pipeline stage passes its output to the next stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.builders import create_dataframe
from tests.llm.corpora import (
    LABEL_SCHEMA,
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
)

FOOTER = "All rights reserved by nobody in particular"


def run_stages(spark, data_dir, rows) -> dict:
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    create_dataframe(spark, [], LABEL_SCHEMA).write.parquet(
        str(data_dir / "labels.parquet")
    )
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return {
        name: spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


def test_edge_case_rows_end_to_end(spark, tmp_path):
    bodies = {doc_id: generate_text(doc_id, 300) for doc_id in range(5)}
    rows = [(doc_id, f"{body}\n{FOOTER}", "small") for doc_id, body in bodies.items()]
    rows += [
        (5, replace_words(bodies[0], 100), "small"),
        (6, generate_text(6, 100_000), "large"),
        rows[1],
    ]
    rows += [
        (7, None),
        (8, ""),
        (9, "too short"),
        (10, generate_text(10, 30)),
        (None, generate_text(11, 30)),
    ]
    outputs = run_stages(spark, tmp_path, rows)

    def count_doc_ids(stage: str) -> Counter:
        return Counter(row.doc_id for row in outputs[stage].select("doc_id").collect())

    assert all(
        df.columns == documents(spark, []).columns for df in list(outputs.values())[:-1]
    )
    assert (
        count_doc_ids("quality_rules")
        == count_doc_ids("line_dedup")
        == Counter([*range(7), 1, 10, None])
    )
    assert collect_by_doc_id(outputs["line_dedup"], "text", "n_chars")[0] == (
        bodies[0],
        len(bodies[0]),
    )
    assert count_doc_ids("near_dedup") == Counter([0, 1, 2, 3, 4, 6, 10])
    assert count_doc_ids("source_mix") == Counter([0, 1, 2, 3, 4, 10] * 3 + [6])
    assert len(
        collect_by_doc_id(outputs["source_mix"], "text")[6].split()
    ) == 100_000 - 2 * (1507 + 30)
    first_pieces = outputs["sequence_packing"].where("piece = 0").collect()
    assert Counter(row.doc_id for row in first_pieces) == count_doc_ids("source_mix")


def test_empty_input(spark, tmp_path):
    assert all(df.isEmpty() for df in run_stages(spark, tmp_path, []).values())
