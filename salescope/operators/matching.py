"""Matching free-text province names to the map's province features.

The rule, in order: the first feature (by file position) whose lower-cased
name contains the lower-cased text or is contained in it; else the feature
with the highest similarity ratio if it reaches the threshold; else a fixed
alias; else the text itself.

Matching runs on the *distinct* texts only, then joins back to the facts, so
its cost depends on the number of spellings, not on the number of rows.
Containment is computed with equi-joins: every substring of a name (up to the
longest name on the other side) is generated with ``sequence`` and ``explode``
and joined to the other side's names, so no theta or cross join is needed.
The similarity ratio is Ratcliff/Obershelp (``difflib``), evaluated in a
Pandas UDF against features grouped into bounded chunks.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Free-text spelling resolved by hand when neither rule finds its feature.
PROVINCE_ALIASES = {"Guipuzcoa": "Gipuzkoa"}
FUZZY_THRESHOLD = 0.6
# Features per chunk handed to one similarity call; bounds task memory.
FEATURE_CHUNK = 2000


def feature_names(features: DataFrame) -> DataFrame:
    """feature_pos, name (as written) and lname (lower-cased) of each feature."""
    return features.select(
        F.col("feature_pos").cast("int").alias("feature_pos"),
        F.col("properties.name").alias("name"),
        F.lower(F.col("properties.name")).alias("lname"),
    )


def province_texts(shop_days: DataFrame) -> DataFrame:
    """The distinct province texts of the shop-day rows, NULL included."""
    return shop_days.select("province").distinct()


def _substrings(df: DataFrame, key: str, max_len: Column | None = None) -> DataFrame:
    """Every substring of ``key`` (length 0 up to ``max_len``, or its own length), as ``sub``."""
    n = F.length(F.col(key))
    starts = df.withColumn("_i", F.explode(F.sequence(F.lit(0), n)))
    span = n - F.col("_i")
    if max_len is not None:
        span = F.least(max_len, span)
    subs = starts.withColumn(
        "_n", F.explode(F.sequence(F.lit(0), F.greatest(span, F.lit(0))))
    )
    return subs.withColumn(
        "sub", F.substring(F.col(key), F.col("_i") + 1, F.col("_n"))
    ).drop("_i", "_n")


def containment_pairs(data: DataFrame, data_key: str, ref: DataFrame, ref_key: str) -> DataFrame:
    """All (data row, ref row) pairs where one key contains the other.

    Keys are compared as given (callers lower-case them).  Implemented as two
    equi-joins on generated substrings, no theta or cross join:

    - ref key inside data key: substrings of each data key, only up to the
      longest ref key (a scalar over the small lookup side), joined to the
      ref keys;
    - data key inside ref key: all substrings of each ref key (lookup
      names are short), joined to the data keys.

    A pair may be listed more than once; callers reduce pairs with a minimum
    per key, which is insensitive to repeats, so no de-duplication shuffle is
    spent here.
    """
    longest_ref = F.coalesce(ref.agg(F.max(F.length(ref_key))).scalar(), F.lit(0))
    data_subs = _substrings(data, data_key, longest_ref)
    inside_data = data_subs.join(ref, data_subs["sub"] == ref[ref_key]).drop("sub")
    ref_subs = _substrings(ref, ref_key)
    inside_ref = data.join(ref_subs, data[data_key] == ref_subs["sub"]).drop("sub")
    return inside_data.unionByName(inside_ref)


def match_contains(texts: DataFrame, features: DataFrame) -> DataFrame:
    """province, feature_name, feature_pos: the first containment hit per text."""
    t = texts.where(F.col("province").isNotNull()).select(
        "province", F.lower("province").alias("ltext")
    )
    f = feature_names(features)
    hits = containment_pairs(t, "ltext", f, "lname")
    first = hits.groupBy("province").agg(F.min("feature_pos").alias("feature_pos"))
    first = first.join(f.select("feature_pos", F.col("name").alias("feature_name")), "feature_pos")
    return t.select("province").join(first, "province", "left").select(
        "province", "feature_name", "feature_pos"
    )


def ratio(a: str, b: str) -> float:
    """Ratcliff/Obershelp similarity of a (the text) to b (the feature name)."""
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


_UDF_CACHE: dict[str, object] = {}


def _best_in_chunk_udf():
    """Pandas UDF scoring each text against one chunk of feature names.

    Built inside a function so that it is shipped to executors by value and
    does not require the package to be importable there; built once, so
    that plans using it twice can share their common parts.
    """
    if "best" in _UDF_CACHE:
        return _UDF_CACHE["best"]

    def best_in_chunk(texts: pd.Series, names: pd.Series, positions: pd.Series) -> pd.DataFrame:
        import difflib as _difflib

        best_r: list = []
        best_p: list = []
        for a, ns, ps in zip(texts, names, positions):
            br, bp = None, None
            for b, p in zip(ns, ps):
                r = _difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()
                if br is None or r > br or (r == br and p < bp):
                    br, bp = r, int(p)
            best_r.append(br)
            best_p.append(bp)
        return pd.DataFrame({"best_ratio": best_r, "best_pos": best_p})

    udf = F.pandas_udf(best_in_chunk, "struct<best_ratio: double, best_pos: int>")
    _UDF_CACHE["best"] = udf
    return udf


def feature_chunks(features: DataFrame, chunk: int = FEATURE_CHUNK) -> DataFrame:
    """Named features grouped into rows of at most ``chunk`` (positions are unique)."""
    f = feature_names(features).where(F.col("lname").isNotNull())
    grouped = f.groupBy(F.floor(F.col("feature_pos") / chunk).alias("chunk")).agg(
        F.collect_list(F.struct("lname", "feature_pos")).alias("f")
    )
    return grouped.select("chunk", F.col("f.lname").alias("names"), F.col("f.feature_pos").alias("positions"))


def best_similarity(texts: DataFrame, features: DataFrame,
                    chunk: int = FEATURE_CHUNK) -> DataFrame:
    """province, best_ratio, best_pos over all features (ties to the lowest position).

    Each text meets each feature chunk once (an equi-join on the chunk id),
    and one UDF call scores the text against the whole chunk.
    """
    chunks = feature_chunks(features, chunk)
    ids = chunks.agg(F.collect_list("chunk")).scalar()
    t = texts.select("province", F.lower("province").alias("ltext")).withColumn(
        "chunk", F.explode(ids)
    )
    scored = t.join(chunks, "chunk").select(
        "province", _best_in_chunk_udf()("ltext", "names", "positions").alias("b")
    )
    best = scored.groupBy("province").agg(
        F.min(F.struct((-F.col("b.best_ratio")).alias("neg"), F.col("b.best_pos").alias("pos"))).alias("m")
    )
    return best.select(
        "province",
        (-F.col("m.neg")).alias("best_ratio"),
        F.col("m.pos").alias("best_pos"),
    )


def match_fuzzy(texts: DataFrame, features: DataFrame,
                threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """province, feature_name, best_ratio for texts without a containment hit."""
    missed = match_contains(texts, features).where(F.col("feature_pos").isNull()).select("province")
    best = best_similarity(missed, features)
    f = feature_names(features).select(F.col("feature_pos").alias("best_pos"), "name")
    out = best.join(f, "best_pos", "left")
    return out.select(
        "province",
        F.when(F.col("best_ratio") >= threshold, F.col("name")).alias("feature_name"),
        "best_ratio",
    )


def _alias_expr(text: Column, aliases: dict[str, str]) -> Column:
    out = F.lit(None).cast("string")
    for raw, name in aliases.items():
        out = F.when(text == F.lit(raw), F.lit(name)).otherwise(out)
    return out


def resolve_province(texts: DataFrame, features: DataFrame,
                     aliases: dict[str, str] | None = None,
                     threshold: float = FUZZY_THRESHOLD,
                     prefer_exact: bool = False) -> DataFrame:
    """province, resolved, method for every distinct text (NULL gives 'none').

    ``prefer_exact=True`` first resolves a text whose lower-cased form equals
    a lower-cased feature name to the first such feature (method 'exact').
    """
    aliases = PROVINCE_ALIASES if aliases is None else aliases
    texts = texts.select("province").distinct()
    contains = match_contains(texts, features).select(
        "province", F.col("feature_name").alias("by_contains")
    )
    missed = contains.where(F.col("by_contains").isNull()).select("province")
    fuzzy = best_similarity(missed, features)
    fnames = feature_names(features)
    fuzzy = fuzzy.join(fnames.select(F.col("feature_pos").alias("best_pos"), "name"), "best_pos", "left").select(
        "province",
        F.when(F.col("best_ratio") >= threshold, F.col("name")).alias("by_fuzzy"),
    )
    out = texts.join(contains, "province", "left").join(fuzzy, "province", "left")
    exact_cols: list[Column] = []
    if prefer_exact:
        exact = (
            texts.where(F.col("province").isNotNull())
            .join(fnames, F.lower(texts["province"]) == fnames["lname"])
            .groupBy("province")
            .agg(F.min(F.struct("feature_pos", "name")).alias("e"))
            .select("province", F.col("e.name").alias("by_exact"))
        )
        out = out.join(exact, "province", "left")
        exact_cols = [F.col("by_exact")]
    p = F.col("province")
    alias = _alias_expr(p, aliases)
    resolved = F.coalesce(*exact_cols, F.col("by_contains"), F.col("by_fuzzy"), alias, p)
    method = F.when(p.isNull(), F.lit("none"))
    if prefer_exact:
        method = method.when(F.col("by_exact").isNotNull(), F.lit("exact"))
    method = (
        method.when(F.col("by_contains").isNotNull(), F.lit("contains"))
        .when(F.col("by_fuzzy").isNotNull(), F.lit("fuzzy"))
        .when(alias.isNotNull(), F.lit("alias"))
        .otherwise(F.lit("raw"))
    )
    return out.select("province", resolved.alias("resolved"), method.alias("method"))


def with_resolved_province(rows: DataFrame, resolution: DataFrame) -> DataFrame:
    """Attach ``resolved`` to fact rows by their province text (NULL stays NULL).

    The resolution has one row per distinct spelling; it is joined on the
    text with null-safe equality so that NULL provinces keep their rows.
    """
    r = resolution.select(F.col("province").alias("_ptext"), "resolved")
    return rows.join(r, rows["province"].eqNullSafe(r["_ptext"]), "left").drop("_ptext")


def unmatched_provinces(resolution: DataFrame, features: DataFrame) -> DataFrame:
    """resolved names that are no feature's name, with the texts leading to them."""
    names = feature_names(features).select(F.col("name").alias("resolved"))
    r = resolution.where(F.col("resolved").isNotNull())
    missing = r.join(names, "resolved", "left_anti")
    return missing.groupBy("resolved").agg(
        F.array_sort(F.collect_set("province")).alias("texts")
    )
