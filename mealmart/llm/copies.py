"""Remove exact duplicates so that expensive operations run once per distinct text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.llm.corpus import ensure_unique_ids, join_by_id
from mealmart.llm.tasks import store
from mealmart.operators.joins import join_lookup


def deduplicate_exact(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts and a mapping from each id to its canonical id, ``original``.

    Texts are compared by SHA-256, and the smallest ``doc_id`` is canonical. Rows with a null id
    are dropped. If several rows share an id, only the one whose text sorts first is used.
    """
    texts = ensure_unique_ids(texts)
    digests = store(
        texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")), "digests"
    )
    canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
    id_mapping = store(
        join_lookup(digests, canonical_ids, "digest").drop("digest"), "originals"
    )
    duplicates = id_mapping.where("doc_id != original")
    return join_by_id(texts, duplicates, "left_anti"), id_mapping
