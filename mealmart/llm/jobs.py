"""Registry of corpus jobs. Each job takes ``(spark, data_dir)`` and returns its report."""

from __future__ import annotations

from mealmart.llm.line_dedup import run_line_dedup
from mealmart.llm.mixing import run_source_mix
from mealmart.llm.near_dedup import run_near_dedup
from mealmart.llm.packing import run_sequence_packing
from mealmart.llm.quality import run_quality_rules
from mealmart.llm.search import run_bm25_search
from mealmart.llm.sharding import run_balanced_shards
from mealmart.llm.substring_dedup import run_substring_dedup
from mealmart.llm.toxicity import run_toxicity_scores
from mealmart.llm.warc import run_warc_round_trip

JOBS = {
    "balanced_shards": run_balanced_shards,
    "bm25_search": run_bm25_search,
    "line_dedup": run_line_dedup,
    "near_dedup": run_near_dedup,
    "quality_rules": run_quality_rules,
    "sequence_packing": run_sequence_packing,
    "source_mix": run_source_mix,
    "substring_dedup": run_substring_dedup,
    "toxicity_scores": run_toxicity_scores,
    "warc_round_trip": run_warc_round_trip,
}
