"""Preparation of a text corpus for language-model training, stage by stage.

Toxic documents go, of near copies one stays, passages that repeat are kept once, sources are
mixed to target weights, and what remains is encoded to token ids. Each stage works on all
that the one before kept, and its result is stored before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import bpe, mixing, repeats, simhash, toxicity
from salescope.llm.shared import written

#: Bytes from which on a repeated passage is removed: about fifty words.
PASSAGE = 250
#: Documents that a Python worker gets at once: a few megabytes of text.
BATCH = 1000


def small_batches(spark: SparkSession) -> None:
    """Spark counts rows, not bytes, when it hands texts to Python: keep batches small."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH:
        spark.conf.set(setting, BATCH)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    small_batches(spark)
    model = toxicity.label_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.with_toxicity(docs, model).where(F.col("toxicity") < toxicity.LIMIT).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    small_batches(spark)
    return simhash.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one, or an earlier place, has."""
    small_batches(spark)
    cut = repeats.without_repeats(docs, PASSAGE, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.decode("kept", "UTF-8")).otherwise(F.col("text"))
    return with_length(cut.withColumn("text", text)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return with_length(mixing.as_documents(mixing.mixed(docs))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    small_batches(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS)
    intact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return bpe.decoded(bpe.encoded(docs, ranks), ranks).select(
        "doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", intact.alias("intact")
    )


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
