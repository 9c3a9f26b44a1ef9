"""Columns that bear the names of an operator's own ones come back with their values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salescope.llm import mixing, near_vectors, quality, repeats, simhash, toxicity

NAMES = [
    "data", "text_hash", "cut", "spans", "key", "_hash", "_id", "_first", "rows", "fingerprint", "component", "number",
    "_key", "_before", "_source", "weight", "level", "statistics", "_features", "_raw", "_margin", "vector", "node",
    "root", "links", "copies", "least",
]
OPERATORS = {
    "repeats": lambda docs: repeats.without_repeats(docs, 60),
    "near copies": simhash.without_near_duplicates,
    "mix": lambda docs: mixing.as_documents(mixing.mixed(docs)),
    "quality": lambda docs: quality.with_quality(docs, quality.RuleEnsemble(0.0, {})),
    "toxicity": lambda docs: toxicity.with_toxicity(docs, None),
    "near vectors": near_vectors.with_links,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_given_columns_keep_their_values(spark, name):
    # made-up texts and vectors; all extra columns hold the row's number
    rows = spark.range(12).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("word " * 20), F.repeat(F.col("id").cast("string"), 9)).alias("text"),
        F.lit("a").alias("source"), F.col("id").alias("vec_id"),
        F.array(F.lit(1.0), F.col("id").cast("double")).alias("embedding"), *(F.col("id").alias(c) for c in NAMES),
    )
    found = OPERATORS[name](rows).collect()
    assert found
    assert all(r[c] == r.doc_id == r.vec_id for r in found for c in NAMES)
