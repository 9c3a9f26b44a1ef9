"""Quality of texts by a sparse ensemble of rules.

Boosted trees over text statistics are taken apart: each path from a root becomes a rule, a
conjunction of comparisons. A logistic regression with a lasso penalty gives weights to the
few rules that matter, and these are compiled into one column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.labels import labelled_sample, remainder
from salescope.llm.shared import keeps_columns, written
from salescope.llm.statistics import NAMES, statistics

#: Texts with at least this score count as good.
LIMIT = 0.3
TREES, DEPTH = 25, 3
#: Weight of the lasso penalty.
PENALTY = 0.0005

#: A comparison (statistic, whether it lies above the threshold, threshold).
Comparison = tuple[str, bool, float]
Rule = tuple[Comparison, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the log-odds are the sum of the weights of those that hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, values: Column) -> Column:
        """The probability of a good text, from a struct of its statistics."""
        odds = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            odds = odds + F.when(holds(rule, values), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def holds(rule: Rule, values: Column) -> Column:
    condition = F.lit(True)
    for name, above, threshold in rule:
        condition = condition & ((values[name] > threshold) if above else (values[name] <= threshold))
    return condition


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the struct ``statistics`` of each row's whole text."""

    @F.pandas_udf(", ".join(f"{name} double" for name in NAMES))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(statistics(texts.tolist()), columns=list(NAMES))

    return docs.withColumn("statistics", of(F.col(text)))


def _paths(node, path: Rule = ()) -> list[Rule]:
    """The rules of all paths from the root of a fitted tree to its other nodes."""
    if node.subtreeDepth() == 0:
        return []
    split = node.split()
    found = []
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        rule = (*path, (NAMES[split.featureIndex()], above, split.threshold()))
        found += [rule, *_paths(child, rule)]
    return found


def fitted(texts: DataFrame) -> RuleEnsemble | None:
    """Rules learned from (text, label); nothing if the texts are not of both classes."""
    rows = written(with_statistics(texts).select("label", "statistics")).coalesce(4)
    if rows.select("label").distinct().count() < 2:
        return None
    vector = array_to_vector(F.array(*(F.col("statistics")[name] for name in NAMES)))
    trees = GBTClassifier(featuresCol="x", maxIter=TREES, maxDepth=DEPTH, subsamplingRate=0.7, seed=1).fit(
        rows.withColumn("x", vector)
    )
    rules = list(dict.fromkeys(rule for tree in trees.trees for rule in _paths(tree._call_java("rootNode"))))
    if not rules:
        return None
    truth = F.array(*(holds(rule, F.col("statistics")).cast("double") for rule in rules))
    lasso = LogisticRegression(featuresCol="x", elasticNetParam=1.0, regParam=PENALTY, standardization=False).fit(
        written(rows.select("label", truth.alias("x"))).coalesce(4).withColumn("x", array_to_vector("x"))
    )
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


@keeps_columns("text")
def with_quality(docs: DataFrame, model: RuleEnsemble | None, text: str = "text") -> DataFrame:
    """Adds ``quality``, from 0 to 1, for each row's whole text; without a model all get 1.

    Null and empty texts are scored as texts without any bytes.
    """
    if model is None:
        return docs.withColumn("quality", F.lit(1.0))
    return with_statistics(docs, text).withColumn("quality", model.score(F.col("statistics"))).drop("statistics")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document under ``root``; a fifth of the labels is set aside for tests."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(remainder(5) != 0)
    return with_quality(docs, fitted(labelled_sample(docs, labels, "quality"))).select(
        "doc_id",
        (remainder(5) == 0).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= LIMIT).cast("int").alias("predicted"),
    )
