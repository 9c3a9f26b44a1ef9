"""Mixing of sources to target weights.

Each source gets a budget of words. A source whose budget exceeds its size is first taken
whole as often as that fits; the rest is drawn without replacement by Efraimidis-Spirakis
sampling: every document gets an exponential key divided by its quality weight, and
documents are taken in key order until their running total of words meets the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.shared import WORD, keeps_columns, unit_interval, with_running_total, written

#: Weights of the sources in code-point order, repeated over them.
WEIGHTS = (5, 2, 1)
#: Words of the whole mix as a share of all words, and the most that a source may be repeated.
SHARE = 1.5
MOST_EPOCHS = 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """1 for plain prose, down to 0.1 for text that is mostly symbols, digits or empty."""
    symbols = F.regexp_count(text, F.lit(r"[^\p{L}\s.,;:'-]")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), 1 - 4 * F.coalesce(symbols, F.lit(1.0)))


def source_targets(
    sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, epochs: int = MOST_EPOCHS
) -> DataFrame:
    """Adds ``target`` and ``number`` to one row per ``source`` with its ``source_size``.

    The mix is shared out by weight. No target passes ``epochs`` times its source's size:
    what is left over goes to the other sources by weight. That is a water level: sources
    are filled in order of the level at which they are full, and the highest level reached
    on the way gives every source that is not full its words per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    weighted = sources.withColumn("number", number).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    )
    full = F.col("source_size") * epochs
    filled = Window.orderBy(full / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(filled), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    return (
        weighted.withColumn("level", left / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", "number", F.least(full, F.col("level") * F.col("weight")).cast("double").alias("target"))
    )


def measured(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Adds to ``docs`` all that the mix needs to know of the texts: words, key and a hash."""
    key = -F.log(unit_interval(F.lit(seed), "doc_id", "text")) / quality_weight(F.col("text"))
    return docs.select(
        "*", word_count(F.col("text")).alias("size"), key.alias("_key"), F.xxhash64("text").alias("_text_hash")
    )


@keeps_columns("doc_id", "source", "text")
def mixed(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    epochs: int = MOST_EPOCHS,
    seed: int = 7,
) -> DataFrame:
    """Adds to ``docs`` the words in each text (``size``), in its source (``source_size``),
    its source's ``target``, and the words of it that the mix takes (``taken``).

    ``taken`` counts repeats; the last document that a source's budget reaches is taken in
    part, so that each source meets its target to the word. Null texts have no words, a null
    source is a source of its own, and the draw depends on ids, texts and the seed only.
    """
    return drawn(measured(docs, seed), weights, share, epochs)


def drawn(
    sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, epochs: int = MOST_EPOCHS
) -> DataFrame:
    """The same mix from ``measured`` rows, which need not hold the texts any more."""
    sources = written(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, epochs))
    placed = sized.join(
        sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    )
    order = [F.col("_key"), F.col("doc_id"), F.col("_text_hash")]
    rows = with_running_total(placed, "_before", "number", 1 - F.exp(-F.col("_key")), order, F.col("size"))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size") - F.col("_before")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return rows.withColumn("taken", taken.cast("long")).drop("_key", "_text_hash", "_source", "_before", "number")


@keeps_columns("text", "size", "source_size", "target", "taken")
def as_documents(mix: DataFrame) -> DataFrame:
    """The rows of a mix as often as it takes them, with whole texts but for the last part.

    Rows of which nothing is taken go. A partial copy keeps its first words and the white
    space between them.
    """
    words = F.col("size") * F.col("_copy")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("taken") - words))
    # cut before each word, so that joining the pieces gives back the text
    pieces = F.split("text", r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    some = F.array_join(F.slice(pieces, F.lit(1), (part + lead).cast("int")), "")
    copies = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    return (
        mix.where("taken > 0")
        .withColumn("_copy", F.explode(copies))
        .withColumn("text", F.when(part < F.col("size"), some).otherwise(F.col("text")))
        .drop("_copy", "size", "source_size", "target", "taken")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document under ``root`` the mix takes."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    # the texts are read once; sums and draws work on the stored measures
    return drawn(written(measured(docs).drop("text"))).select("doc_id", "size", "source_size", "target", "taken")
