"""Spelling variants: frequent words that differ by one letter, and the usual form of each.

Words are compared through a trie. States (text, position, node, edits) start at its root
and move down one level at a time by a join with the level's edges: a state without edits
follows its own word and may change one letter where the trie branches off; a state with an
edit goes on only while its letters agree. One that reaches the end of another word with its
own text used up has found a neighbour.

Near the root every branch would let an edit through. So each word also goes in backwards,
and each direction edits only the half of the word that is far from the root. Edges hold all
letters up to the next branch, so that long words take no more levels than short ones.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import written

#: Runs of the letters of Western European languages.
RUN = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Marks of the two directions; both sort before any letter.
FORWARDS, BACKWARDS = ">", "<"
#: Levels whose edges are few at any size, as each node has at most one child per letter.
SMALL_LEVELS = 3


def words(docs: DataFrame, text: str = "text", *keep: str) -> DataFrame:
    """One row for each run of letters in the whole texts, A to Z lower-cased, as ``word``.

    The columns ``keep`` stay. Null texts and texts without letters give no rows.
    """
    plain = F.octet_length(text) == F.length(text)  # then lower() changes A to Z only
    lower = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return docs.select(*keep, F.explode(F.regexp_extract_all(lower, F.lit(RUN), F.lit(0))).alias("word"))


def _letters(text: Column, start: Column, count: Column) -> Column:
    """``count`` letters of ``text`` from ``start`` on, counted from 0."""
    return F.substring(text, start + 1, count)


def _common(first: pd.Series, last: pd.Series) -> pd.Series:
    """The letters with which both words of each pair begin."""
    return pd.Series([os.path.commonprefix(pair) for pair in zip(first, last)], dtype=object)


def _edges(level: DataFrame) -> DataFrame:
    """The ways on from each node that words without edits have reached, by first letter."""
    letter = _letters(F.col("text"), F.col("at"), F.lit(1))
    return (
        level.where("edits = 0")
        .groupBy("node", letter.alias("letter"))
        .agg(F.min("text").alias("first"), F.max("text").alias("last"))
        # what the first and the last word share, all words between them share
        .withColumn("stem", F.pandas_udf(_common, "string")("first", "last"))
        .select(
            "node", "letter", "stem",
            F.substring("stem", F.length("node") + 1, F.length("stem")).alias("label"),
            (F.col("stem") == F.col("first")).alias("ends"),
            (F.col("first") < F.col("last")).alias("inner"),
        )
    )


def _moved(level: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one level further down."""
    text, at, label = F.col("text"), F.col("at"), F.col("label")
    own = level.withColumn("own", _letters(text, at, F.lit(1)))

    def arrived(start: Column, rest: Column, edits: Column) -> list[Column]:
        return ["text", "least", (start + F.length(rest)).alias("at"), F.col("stem").alias("node"),
                edits.alias("edits"), "ends", "inner"]

    def agrees(start: Column, rest: Column) -> Column:
        return _letters(text, start, F.length(rest)) == rest

    along = own.withColumnRenamed("own", "letter").join(edges, ["node", "letter"])
    along = along.where(agrees(at, label)).select(*arrived(at, label, F.col("edits")))
    # of two words, the one with the smaller letter or with one more letter finds the other
    beside = own.where((F.col("edits") == 0) & (at >= F.col("least"))).join(edges, "node")
    rest = F.substring(label, F.lit(2), F.length(label))
    changed = beside.where((F.col("letter") > F.col("own")) & agrees(at + 1, rest)).select(*arrived(at + 1, rest, F.lit(1)))
    added = own.where((F.col("edits") == 0) & (at >= F.col("least"))).withColumn("letter", _letters(text, at + 1, F.lit(1)))
    added = added.where("letter <> own").join(edges, ["node", "letter"])
    added = added.where(agrees(at + 1, label)).select(*arrived(at + 1, label, F.lit(1)))
    return along.union(changed).union(added)


def near_pairs(vocabulary: DataFrame, word: str = "word") -> DataFrame:
    """Pairs (a, b) of distinct words that differ by one letter inserted, deleted or replaced.

    Both orders of each pair are returned. Letters are code points. Nulls are left out.
    """
    given = vocabulary.select(F.col(word).alias("w")).where("w is not null").distinct()
    half = F.floor(F.length("w") / 2).cast("int")
    ways = F.array(
        F.struct(F.concat(F.lit(FORWARDS), "w").alias("text"), (half + 1).alias("least")),
        F.struct(F.concat(F.lit(BACKWARDS), F.reverse("w")).alias("text"), (F.length("w") - half + 1).alias("least")),
    )
    start = {"at": F.lit(0), "node": F.lit(""), "edits": F.lit(0)}
    level = written(given.select(F.inline(ways)).select("text", "least", *(c.alias(n) for n, c in start.items())))
    found, depth = [], 0
    while not level.isEmpty():
        edges = written(_edges(level))
        moved = written(_moved(level, F.broadcast(edges) if depth < SMALL_LEVELS else edges))
        used_up = (F.col("edits") == 1) & (F.col("at") == F.length("text"))
        # the text's last letter is one more than the word that ends here has
        one_more = (F.col("edits") == 0) & (F.col("at") == F.length("text") - 1) & (F.col("at") >= F.col("least"))
        found.append(moved.where(F.col("ends") & (used_up | one_more)).select("text", "node"))
        level = moved.where(F.col("inner") & (F.col("at") < F.length("text"))).drop("ends", "inner")
        depth += 1
    pairs = vocabulary.sparkSession.createDataFrame([], "text string, node string")
    for part in found:
        pairs = pairs.union(part)

    def plain(text: str) -> Column:
        rest = F.substring(F.col(text), F.lit(2), F.length(text))
        return F.when(F.col(text).startswith(BACKWARDS), F.reverse(rest)).otherwise(rest)

    both = pairs.select(plain("text").alias("a"), plain("node").alias("b"))
    return both.union(both.select("b", "a")).distinct()


def variants(
    occurrences: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5, word: str = "word"
) -> DataFrame:
    """The words that occur often enough, with the usual spelling of each.

    ``occurrences`` has a row for each time that a word occurs. Words of at least ``shortest``
    letters that occur ``least`` times are compared. Returns ``word``, its count ``n``, the
    number ``n_near`` of words that differ by one letter, and ``form``: the most frequent of
    these (of equals the first in code-point order), if it is at least ``ratio`` times as
    frequent, with its count ``form_n``. ``root`` is where following forms ends.
    """
    counted = written(
        occurrences.where(F.length(word) >= shortest)
        .groupBy(F.col(word).alias("word"))
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least)
    )
    other = counted.select(F.col("word").alias("b"), F.col("n").alias("b_n"))
    near = (
        near_pairs(counted)
        .join(other, "b")
        .groupBy(F.col("a").alias("word"))
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("top"))
    )
    usual = -F.col("top.less") >= ratio * F.col("n")
    known = written(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("top.b")).alias("form"), F.when(usual, -F.col("top.less")).alias("form_n"),
        )
    )
    # counts grow along the way, so it ends; each step doubles how far roots reach
    roots = written(known.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if reached.where("moved").isEmpty():
            break
        roots = reached.drop("moved")
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
