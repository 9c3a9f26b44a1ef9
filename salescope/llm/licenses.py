"""Licence notices in texts.

A logistic regression over word n-grams tells which family of licences a passage belongs to,
or none. Its lasso penalty leaves few n-grams, so the whole model is a column expression.
A family counts only if the passage also resembles one of the family's known notices.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.shared import unit_interval, written

UNKNOWN = "unknown"
#: Usual wordings of licence notices, without holders and years, which differ from text to text.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Distributed under the Apache License 2.0",
        "SPDX-License-Identifier: Apache",
    ),
    "mit": (
        "Released under the MIT License",
        "Licensed under the MIT license",
        "This project is licensed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "SPDX-License-Identifier: MIT",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "either version 2 of the License, or (at your option) any later version",
        "You should have received a copy of the GNU General Public License along with this program",
        "Licensed under the GPL version 3",
        "SPDX-License-Identifier: GPL",
    ),
    "creative_commons": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 3.0",
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Released under a Creative Commons licence",
        "SPDX-License-Identifier: CC-BY",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice",
        "Licensed under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD",
    ),
    "mozilla": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL",
    ),
    "reserved": (
        "All rights reserved",
        "Copyright, all rights reserved",
        "No part of this publication may be reproduced without the prior written permission of the publisher",
    ),
}
#: Licences whose notices are those of the GPL but for the name: how lower-cased passages name them.
VARIANTS = {"lgpl": r"\blesser\W+general\W+public|\blgpl", "agpl": r"\baffero\W+general\W+public|\bagpl"}
#: Passages that speak of licences and the like without being notices.
OTHERS = (
    "He lost his driving licence after the accident",
    "The pub has a licence to sell alcohol until midnight",
    "Please ask for permission before you take a picture",
    "The car had no license plate and no insurance",
    "A software license can cost more than the computer",
    "The warranty covers repairs for two years",
    "Copyright law differs from country to country",
    "The club renewed its fishing license last year",
    "The lawyers argued about copyright and patents for hours",
    "They compared open source licenses in the first chapter",
    "Redistribution of income was the topic of the debate",
    "She teaches at the Massachusetts Institute of Technology, MIT",
    "The apache helicopter landed at the public airport",
    "The general public was not admitted",
)
#: Names in the notices above. With another name in its place, a notice is of no listed family.
NAMES = (
    r"(?i)\b(?:apache|mit|gnu (?:lesser |affero )?general|[la]?gpl|free software foundation|cc[ -]by(?:-\w+)*|creative commons"
    r"|bsd(?:[ -]3-clause|-style)?|mozilla|mpl)\b"
)
#: Names of other licences: those that the model learns from, and those that its limit is set by.
OTHER_NAMES = ("Eclipse", "Artistic", "Boost Software", "Common Development and Distribution", "Academic Free")
UNSEEN_NAMES = ("European Union", "Zope", "Sleepycat", "Microsoft", "ISC", "Open Software")
#: Every notice above holds one of these, so passages without them need no look.
CUE = r"(?:[Ll][Ii][Cc][Ee][Nn][CcSs][Ee]|[Cc]opyright|COPYRIGHT|[Pp]ermission|PERMISSION|[Rr]edistribution|REDISTRIBUTION|GPL|(?i:rights\W+reserved))"
#: Passages end at blank lines, after sentences, and at line ends other than those of wrapped lines. A line
#: is wrapped if the next one goes on in lower case, or if it has 40 characters or more and ends in a word or a comma.
BORDER = r"\n[^\S\n]*\n\s*|(?<=[.!?])\s+(?=\p{Lu})|(?<![^\n]{39}[\p{L}\p{N},;])\n(?!\W{0,4}\p{Ll})"
#: Weight of a passage that shows what is no notice, and of all of them at most; and the share of such passages that may pass.
PASSAGE, PASSAGES, MISTAKES = 0.1, 200.0, 0.001
#: Share of a known notice's word pairs that a passage must have.
ALIKE = 0.6


def _words(passage: Column) -> Column:
    """Lower-cased words, in which variants of the GPL bear its name."""
    plain = F.regexp_replace(F.lower(passage), r"\b(?:(?:lesser|affero)\W+(?=general\W+public)|[la](?=gpl\b))", "")
    return F.regexp_extract_all(plain, F.lit(r"(\w+)"))


def _variant(family: Column, passage: Column) -> Column:
    """The family, or the variant of the GPL that the passage names."""
    named = F.lower(passage)
    lesser, affero = (F.when((family == "gpl") & named.rlike(name), F.lit(v)) for v, name in VARIANTS.items())
    return F.coalesce(lesser, affero, family)


def _pairs(words: Column) -> Column:
    following = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    both = F.zip_with(words, following, lambda a, b: F.concat_ws(" ", a, b))
    return F.slice(both, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))


def _grams(words: Column) -> Column:
    return F.array_distinct(F.concat(words, _pairs(words)))


def _table(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    """(family, passage) rows as a plan that holds them as literals."""
    cells = F.array(*(F.struct(F.lit(a).alias("family"), F.lit(b).alias("passage")) for a, b in rows))
    return spark.range(1, numPartitions=1).select(F.explode(cells).alias("row")).select("row.*")


@dataclass(frozen=True)
class LicenceModel:
    """Weights of n-grams for each family, and the least probability of a notice."""

    intercepts: dict[str, float]
    weights: dict[str, dict[str, float]]
    limit: float

    def classified(self, grams: Column) -> Column:
        """(probability, family) of the most probable class for a passage's n-grams."""
        known = sorted({g for weights in self.weights.values() for g in weights})
        hits = F.array_intersect(grams, F.array(*map(F.lit, known)) if known else F.array().cast("array<string>"))

        def odds(family: str, found: Column) -> Column:
            weights = [F.lit(x) for pair in self.weights[family].items() for x in pair]
            if not weights:
                return F.lit(self.intercepts[family])
            worth = F.create_map(*weights)
            return F.aggregate(found, F.lit(self.intercepts[family]), lambda a, g: a + F.coalesce(worth[g], F.lit(0.0)))

        def scores(found: Column) -> Column:
            return F.array(*(F.struct(odds(f, found).alias("p"), F.lit(f).alias("family")) for f in self.intercepts))

        def best(all_odds: Column) -> Column:
            top = F.array_max(all_odds)
            total = F.aggregate(all_odds, F.lit(0.0), lambda a, s: a + F.exp(s["p"] - top["p"]))
            return F.struct((1 / total).alias("p"), top["family"].alias("family"))

        # each step is a lambda of its own, so that its result is computed once
        return F.transform(F.transform(F.array(hits), scores), best)[0]


def _renamed(names: tuple[str, ...]) -> list[tuple[str, str]]:
    """The known notices that name their licence, with each of ``names`` instead."""
    named = [passage for passages in NOTICES.values() for passage in passages if re.search(NAMES, passage)]
    return [(UNKNOWN, re.sub(NAMES, name, passage)) for passage in named for name in names]


def _alike(grams: Column, notices: Column) -> Column:
    """The share of the most similar notice's word pairs that are among ``grams``."""
    shares = F.transform(notices, lambda n: F.size(F.array_intersect(grams, n)) / F.size(n))
    return F.coalesce(F.array_max(shares), F.lit(0.0))


def _notice_pairs(family: str) -> Column:
    words = [re.findall(r"\w+", passage.lower()) for passage in NOTICES[family]]
    return F.array(*(F.array(*map(F.lit, sorted({f"{a} {b}" for a, b in zip(w, w[1:])}))) for w in words))


def fitted(docs: DataFrame) -> LicenceModel:
    """A model of the known notices against passages that hold a cue but are none of them.

    Those are notices of other licences, and passages from anywhere in all of ``docs``.
    The limit is set by such passages that the model has not learned from.
    """
    spark = docs.sparkSession
    notices = [(family, passage) for family, passages in NOTICES.items() for passage in passages]
    known = (
        _table(spark, notices + [(UNKNOWN, passage) for passage in OTHERS])
        .withColumn("weight", F.lit(5.0))
        .union(_table(spark, _renamed(OTHER_NAMES)).withColumn("weight", F.lit(5.0 / len(OTHER_NAMES))))
        .withColumn("words", _words(F.col("passage")))
    )
    size = F.size("words")
    half = F.when(size >= 8, F.slice("words", F.lit(1), (size / 2 + 1).cast("int")))
    rest = F.when(size >= 8, F.slice("words", (size / 2).cast("int"), size))
    known = known.select("family", F.explode(F.array_compact(F.array("words", half, rest))).alias("words"), "weight")
    every_notice = F.concat(*map(_notice_pairs, NOTICES))
    found = written(
        docs.where(F.col("text").rlike(CUE))
        .select(F.explode(F.filter(F.split("text", BORDER), lambda p: p.rlike(CUE))).alias("passage"))
        .distinct()
        .where(~F.col("passage").rlike(NAMES))
        .select("passage", _grams(_words(F.col("passage"))).alias("grams"))
        .where(_alike(F.col("grams"), every_notice) < ALIKE)
        .orderBy(unit_interval("passage"))
        .select("grams", (unit_interval(F.lit("held out"), "passage") < 0.5).alias("held_out"))
    )
    learned = found.where("not held_out")
    n_learned = learned.count()
    weight = F.lit(min(PASSAGE, PASSAGES / max(1, n_learned))).alias("weight")
    learned = learned.select(F.lit(UNKNOWN).alias("family"), weight, "grams")
    rows = written(known.select("family", "weight", _grams(F.col("words")).alias("grams")).union(learned))
    rows = rows.coalesce(2 + n_learned // 10_000)
    families = [*NOTICES, UNKNOWN]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    counter = CountVectorizer(inputCol="grams", outputCol="x", binary=True).fit(rows.where("weight >= 1"))
    lasso = LogisticRegression(
        featuresCol="x", weightCol="weight", family="multinomial", elasticNetParam=1.0, regParam=0.001, standardization=False
    ).fit(counter.transform(rows.withColumn("label", number.cast("double"))))
    table = lasso.coefficientMatrix.toArray()
    weights = {f: {g: float(w) for g, w in zip(counter.vocabulary, row) if w} for f, row in zip(families, table)}
    model = LicenceModel(dict(zip(families, map(float, lasso.interceptVector.toArray()))), weights, 0.0)
    # the limit lets unseen licences and nearly all other passages fail, but every known notice pass
    tried = (
        _table(spark, notices + _renamed(UNSEEN_NAMES))
        .select("family", _grams(_words(F.col("passage"))).alias("grams"), F.lit(False).alias("found"))
        .union(found.where("held_out").select(F.lit(UNKNOWN), "grams", F.lit(True)))
        .select("family", "found", model.classified(F.col("grams")).alias("c"))
    )
    right = F.when((F.col("family") != UNKNOWN) & (F.col("c.family") == F.col("family")), F.col("c.p"))
    wrong = F.when(F.col("family") == UNKNOWN, F.when(F.col("c.family") != UNKNOWN, F.col("c.p")).otherwise(0.0))
    least, licences, others = tried.agg(
        F.min(right), F.max(F.when(~F.col("found"), wrong)), F.percentile_approx(F.when(F.col("found"), wrong), 1 - MISTAKES)
    ).first()
    return LicenceModel(model.intercepts, weights, min(least, max(0.5, licences, others or 0.0)))


def with_licences(docs: DataFrame, model: LicenceModel, text: str = "text") -> DataFrame:
    """Adds ``licences``: (family, probability, likeness, passage) of each notice, in text order.

    ``likeness`` is the share of the most similar known notice's word pairs that the passage
    has. Null and empty texts have no notices.
    """
    notices = F.create_map(*(x for family in NOTICES for x in (F.lit(family), _notice_pairs(family))))

    def classified(p: Column) -> Column:
        return F.struct(p["passage"].alias("passage"), p["grams"].alias("grams"), model.classified(p["grams"]).alias("best"))

    def compared(p: Column) -> Column:
        return F.struct(
            _variant(p["best"]["family"], p["passage"]).alias("family"),
            p["best"]["p"].alias("probability"),
            _alike(p["grams"], notices[p["best"]["family"]]).alias("likeness"),
            p["passage"].alias("passage"),
        )

    passages = F.filter(F.split(text, BORDER), lambda p: p.rlike(CUE))
    read = F.transform(passages, lambda p: F.struct(p.alias("passage"), _grams(_words(p)).alias("grams")))
    found = F.filter(
        F.transform(F.transform(read, classified), compared),
        lambda p: (p["family"] != UNKNOWN) & (p["probability"] >= model.limit) & (p["likeness"] >= ALIKE),
    )
    return docs.withColumn("licences", F.when(F.col(text).rlike(CUE), found).otherwise(F.array()))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence families named in every document under ``root``, and how sure the least sure is."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return with_licences(docs, fitted(docs)).select(
        "doc_id",
        F.array_sort(F.array_distinct("licences.family")).alias("families"),
        F.size("licences").alias("n_notices"),
        F.array_min("licences.probability").alias("probability"),
    )
