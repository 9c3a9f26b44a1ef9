"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has 64 bits; near copies differ in few of them. Two fingerprints that
differ in at most ``max_bits`` bits, fewer than eight, agree in at least ``8 - max_bits``
of their eight bytes. An inverted index over byte positions finds such pairs: a posting
list holds the fingerprints that share the bytes at some positions. Pairs inside a list
are tallied by the bytes they share, and those with enough of them are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.shared import connected, keeps_columns, written

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Posting lists up to this length are compared pair by pair; longer ones are cut further.
SHORT_LIST = 4096


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 without words."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(found) - words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """Adds ``fingerprint``, a signed long, for each row's whole text.

    ASCII letters count as lower case, words end at ASCII white space, and shingles count
    as often as they occur. Null, empty and blank texts get fingerprint zero.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or b"", words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of(F.encode(F.col(text), "UTF-8")))


def _spanning(codes: np.ndarray, free: tuple[int, ...], max_bits: int) -> list[np.ndarray]:
    """Links that connect what the close pairs of distinct ``codes`` connect.

    ``free``: the byte positions in which the codes may differ. A long list is cut by each
    free position in turn: a close pair shares one of those bytes as long as more than
    ``max_bits`` of them are left, and a list of codes that differ in few bytes is short.
    """
    if len(codes) < 2:
        return []
    if len(codes) > SHORT_LIST and len(free) > max_bits:
        links = []
        for i, place in enumerate(free):
            value = (codes >> np.uint64(8 * place)) & np.uint64(255)
            order = np.argsort(value, kind="stable")
            rest = free[:i] + free[i + 1 :]
            for part in np.split(codes[order], np.flatnonzero(np.diff(value[order])) + 1):
                links += _spanning(part, rest, max_bits)
        return links
    links, left = [], codes
    while len(left) > 1:
        # a search from one code at a time; what it reaches is never compared again
        front, left = [left[0]], left[1:]
        while front and len(left):
            code = front.pop()
            near = _close(left, code, max_bits)
            if near.any():
                links.append(np.stack([np.full(near.sum(), code), left[near]], axis=1))
                front.extend(left[near])
                left = left[~near]
    return links


def _close(a: np.ndarray, b: np.ndarray | np.uint64, max_bits: int) -> np.ndarray:
    """Which pairs share enough positional bytes and differ in at most ``max_bits`` bits."""
    differ = np.bitwise_xor(a, b)
    near = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= 8 - max_bits
    near[near] = np.bitwise_count(differ[near]) <= max_bits
    return near


def _links_of(lists: np.ndarray, codes: np.ndarray, subsets: list, max_bits: int) -> pd.DataFrame:
    """Links within whole posting lists; ``lists`` names the list of each code, in order."""
    links = [np.zeros((0, 2), np.uint64)]
    first = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]]) if len(lists) else np.zeros(0, int)
    length = np.diff(np.r_[first, len(lists)])
    few = np.repeat(length <= 8, length)
    for step in range(1, 8):
        i = np.flatnonzero(few[step:] & (lists[step:] == lists[:-step]))
        i = i[_close(codes[i], codes[i + step], max_bits)]
        links.append(np.stack([codes[i], codes[i + step]], axis=1))
    for i in np.flatnonzero(length > 8):
        free = tuple(sorted(set(range(8)) - set(subsets[lists[first[i]] >> 56])))
        links += _spanning(codes[first[i] : first[i] + length[i]], free, max_bits)
    return pd.DataFrame(np.concatenate(links).view(np.int64), columns=["a", "b"])


def _positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that every close pair shares all bytes of at least one."""
    shared = 8 - max_bits
    left = set(combinations(range(8), shared))
    choices = list(combinations(range(8), max(1, shared - 1)))
    chosen = []
    while left:
        best = max(choices, key=lambda c: sum(set(c) <= set(x) for x in left))
        chosen.append(best)
        left = {x for x in left if not set(best) <= set(x)}
    return chosen


def fingerprint_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) among distinct fingerprints, given in the column ``fingerprint``.

    Joined up, they give the same components as all pairs that differ in at most
    ``max_bits`` bits would; within a crowd of close fingerprints only a few are returned.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be from 0 to 7")
    subsets = _positions(max_bits)

    def posting(number: int, places: tuple[int, ...]):
        value = F.lit(number << 56)
        for i, place in enumerate(places):
            byte = F.shiftrightunsigned("fingerprint", 8 * place).bitwiseAND(F.lit(255))
            value = value.bitwiseOR(F.shiftleft(byte, 8 * i))
        return value

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lists, own = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            lists = np.r_[lists, batch["posting"].to_numpy()]
            own = np.r_[own, batch["fingerprint"].to_numpy().view(np.uint64)]
            whole = np.searchsorted(lists, lists[-1]) if len(lists) else 0  # the last may go on
            yield _links_of(lists[:whole], own[:whole], subsets, max_bits)
            lists, own = lists[whole:], own[whole:]
        yield _links_of(lists, own, subsets, max_bits)

    postings = F.explode(F.array(*(posting(i, places) for i, places in enumerate(subsets))))
    return (
        codes.select("fingerprint", postings.alias("posting"))
        .repartition("posting")
        .sortWithinPartitions("posting")
        .mapInPandas(links, "a long, b long")
    )


def with_component(docs: DataFrame, max_bits: int = MAX_BITS, doc_id: str = "doc_id") -> DataFrame:
    """Adds ``component_id``, the smallest id reachable over links between fingerprints, and
    ``component``, the fingerprint that stands for the same group.

    ``docs`` holds ``fingerprint`` and should be a stored table, since it is read twice.
    Null ids never name a component; one in which all ids are null has a null component.
    """
    codes = written(docs.groupBy("fingerprint").agg(F.min(doc_id).alias("_least")))
    groups = connected(fingerprint_links(codes, max_bits))
    rooted = codes.join(groups, codes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "_least", F.coalesce("root", "fingerprint").alias("component")
    )
    least = rooted.groupBy("component").agg(F.min("_least").alias("component_id"))
    return docs.join(rooted.join(least, "component").drop("_least"), "fingerprint")


@keeps_columns("doc_id", "text")
def without_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The rows of ``docs`` without near copies: one row of each component stays.

    It is the row with the smallest ``doc_id``; among repeated rows, any one of them. Rows
    without words all have fingerprint zero and count as copies of each other.
    """
    keyed = docs.withColumn("_hash", F.xxhash64("text"))
    marked = with_component(written(with_fingerprint(keyed, words).select("doc_id", "_hash", "fingerprint")), max_bits)
    order = F.struct(F.isnull("doc_id"), "doc_id", "_hash", "rows")
    first = written(
        marked.groupBy("component", "doc_id", "_hash")
        .agg(F.count("*").alias("rows"))
        .groupBy("component")
        .agg(F.min(order).alias("first"))
        .select(F.col("first.doc_id").alias("_id"), F.col("first._hash").alias("_first"), "first.rows")
    )
    kept = keyed.join(first, keyed["doc_id"].eqNullSafe(first["_id"]) & (keyed["_hash"] == first["_first"]))
    if first.where("rows > 1").isEmpty():
        return kept.select(docs.columns)
    number = F.row_number().over(Window.partitionBy("_id", "_first").orderBy("_id"))
    repeated = kept.where("rows > 1").withColumn("_number", number).where("_number = 1")
    return kept.where("rows = 1").select(docs.columns).union(repeated.select(docs.columns))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    prints = written(with_fingerprint(docs).select("doc_id", "fingerprint"))
    return with_component(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
