"""Toxicity of texts by gradient-boosted trees over dense features.

The features are densities of words from a lexicon, how close they stand to words that
address the reader, and rates of capitals, punctuation and disguised spellings. The lexicon
is learned from labelled texts, as are the trees; an isotonic regression on further texts
turns the trees' margin into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.labels import labelled_sample, remainder
from salescope.llm.shared import keeps_columns, unit_interval, written
from salescope.llm.statistics import statistics

#: Texts with at least this score count as toxic.
LIMIT = 0.3
#: Toxic texts that a lexicon entry occurs in at least, their least share, and most entries.
LEAST_TEXTS, LEAST_SHARE, MOST_ENTRIES = 4, 0.9, 5000
#: Parts into which the labelled texts fall.
PARTS = 4
#: Letters of the word beginnings that the lexicon may hold besides whole words.
BEGINNINGS = range(4, 9)
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted vosotros".split()
)
#: Letters that digits and signs stand for in disguised spellings.
DISGUISE = str.maketrans("013457@$", "oieastas")

_WORD = re.compile(r"[^\W\d_]+")
_MIXED = re.compile(r"(?<!\w)(?=\w*[^\W\d_])[\w@$]*[013457@$][\w@$]*")


def learned_lexicons(texts: DataFrame) -> list[frozenset[str]]:
    """Words, and beginnings of words, found almost only in toxic texts.

    Beginnings catch inflected and compound forms. The first lexicons leave out the texts of
    one ``part`` each, in order; the last one is learned from all.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    beginnings = (F.transform(words, lambda w, n=n: F.substring(w, 1, n)) for n in BEGINNINGS)
    entries = F.filter(F.array_distinct(F.concat(words, *beginnings)), lambda e: F.length(e) >= BEGINNINGS[0])
    left_out = [*range(PARTS), -1]
    toxic = [F.sum(F.when(F.col("part") != k, F.col("label"))) for k in left_out]
    every = [F.count(F.when(F.col("part") != k, 1)) for k in left_out]
    listed = [(t >= LEAST_TEXTS) & (t >= LEAST_SHARE * n) for t, n in zip(toxic, every)]
    found = (
        texts.select("part", "label", F.explode(entries).alias("entry"))
        .groupBy("entry")
        .agg(toxic[-1].alias("toxic"), F.array(*listed).alias("listed"))
        .where(F.exists("listed", lambda x: x))
        .orderBy(F.desc("toxic"), "entry")
        .limit(MOST_ENTRIES)
        .collect()
    )
    return [frozenset(row["entry"] for row in found if row["listed"][i]) for i in range(len(left_out))]


def toxicity_features(texts: list[str | None], lexicon: frozenset[str]) -> np.ndarray:
    """One row of features for each text; null counts as empty."""
    heads = {entry[: BEGINNINGS[0]] for entry in lexicon}

    def listed(word: str) -> bool:
        return word[: BEGINNINGS[0]] in heads and (word in lexicon or any(word[:n] in lexicon for n in BEGINNINGS))

    own = np.zeros((len(texts), 6))
    for row, text in zip(own, texts):
        words = _WORD.findall((text or "").lower())
        hits = [i for i, word in enumerate(words) if listed(word)]
        disguised = [w.translate(DISGUISE) for w in _MIXED.findall((text or "").lower())]
        addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 4) : i + 5]) for i in hits)
        hidden = sum(map(listed, disguised))
        row[:] = (
            (len(hits) + hidden) / (len(words) + 1),
            np.log1p(len(hits) + hidden),
            np.log1p(len({words[i] for i in hits})),
            addressed / (len(words) + 1),
            hidden / (len(words) + 1),
            len(disguised) / (len(words) + 1),
        )
    return np.concatenate([own, statistics(texts)], axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: frozenset[str]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def _features(text: Column, lexicon: frozenset[str]) -> Column:
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(toxicity_features(texts.tolist(), lexicon)))

    return array_to_vector(features(text))


def _margin(docs: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    scored = trees.setFeaturesCol("_features").setRawPredictionCol("_raw").setProbabilityCol("").setPredictionCol("").transform(docs)
    return scored.withColumn("_margin", vector_to_array("_raw")[1]).drop("_raw", "_features")


def fitted(texts: DataFrame) -> ToxicityModel | None:
    """A model learned from (doc_id, text, label); nothing if a class has too few texts.

    Features of a text that the trees learn from come from a lexicon of the other parts'
    texts, since its own words would seem to tell more than they do. The last part is left
    to the calibration.
    """
    # each class is dealt evenly over the parts, so that few texts of a class suffice
    order = Window.partitionBy("label").orderBy(unit_interval(F.lit("part"), "doc_id"), "doc_id")
    part = F.row_number().over(order) % PARTS
    texts = written(texts.withColumn("part", part).repartition("doc_id"))  # not one task per class
    classes = texts.groupBy("part").agg(F.min("label").alias("low"), F.max("label").alias("high")).collect()
    if sum(row["low"] < row["high"] for row in classes) < PARTS:
        return None
    rows, lexicons = None, learned_lexicons(texts)
    for k, others in enumerate(lexicons[:-1]):
        own = texts.where(F.col("part") == k).select("part", "label", _features(F.col("text"), others).alias("_features"))
        rows = own if rows is None else rows.union(own)
    rows = written(rows).coalesce(4)
    last = F.col("part") == PARTS - 1
    trees = GBTClassifier(featuresCol="_features", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(rows.where(~last))
    calibration = IsotonicRegression(featuresCol="_margin").fit(_margin(rows.where(last), trees))
    return ToxicityModel(lexicons[-1], trees, calibration)


@keeps_columns("text")
def with_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """Adds ``toxicity``, from 0 to 1, for each row's whole text; without a model all get 0."""
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    rows = _margin(docs.withColumn("_features", _features(F.col(text), model.lexicon)), model.trees)
    rows = model.calibration.setFeaturesCol("_margin").setPredictionCol("_share").transform(rows)
    # the margin orders the texts that share a step of the isotonic regression
    score = 0.98 * F.col("_share") + 0.02 / (1 + F.exp(-2 * F.col("_margin")))
    return rows.withColumn("toxicity", score).drop("_margin", "_share")


def label_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model learned from a sample of ``labels``, without the quarter set aside for tests."""
    return fitted(labelled_sample(docs, labels.where(remainder(4) != 2), "toxic"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = label_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return with_toxicity(docs, model).select(
        "doc_id",
        (remainder(4) == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= LIMIT).cast("int").alias("predicted"),
    )
