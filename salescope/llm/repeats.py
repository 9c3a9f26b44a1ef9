"""Removal of long passages that occur more than once in a corpus.

A passage repeats if some string of ``length`` bytes in it starts at two places. Texts are
compared through a suffix array and its longest-previous-factor (LPF) array, which tells
for each position the longest string that also starts earlier. No task could sort a whole
corpus, so only text that may repeat is sorted, in parts that hold all copies of it:

1. every window of ``length`` bytes picks an anchor by its content (``anchors``), so equal
   windows pick equal anchors, and those of an anchor that occurs once go no further;
2. places whose anchor and whole surroundings are equal are counted, and go on as one;
3. one copy of each differing surrounding is sorted together with those of its anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.anchors import anchors, window_hashes
from salescope.llm.shared import keeps_columns, written

LENGTH = 400
#: Bytes that one suffix array covers, unless one anchor has more surroundings.
ARRAY_BYTES = 1 << 19
#: Surroundings of one anchor from which on each of their windows is counted by itself.
CROWD = 1024
#: Surroundings whose windows are listed at once.
PIECES = 500

#: A key that holds over one in so many rows is common; there are fewer such keys than this.
COMMON = 1000

_PLACE = ["doc_id", "text_hash"]


def suffix_ranks(data: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """Ranks of all suffixes by their first 8, 16, 32, ... and at last ``length`` bytes.

    Equal strings rank equal. Each round doubles the compared depth.
    """
    value = data.astype(np.uint64)
    for have in (1, 2, 4):
        value = (value << np.uint64(8 * have)) | np.r_[value[have:], np.zeros(min(have, len(value)), np.uint64)]
    depth, ranks = 8, _dense(value)
    found = {depth: ranks.astype(np.int32)}
    while depth < length:
        step = min(depth, length - depth)
        after = np.r_[ranks[step:] + 1, np.zeros(min(step, len(ranks)), np.int64)]
        ranks = _dense(ranks * np.int64(len(ranks) + 1) + after)
        depth += step
        found[depth] = ranks.astype(np.int32)
    return found


def _dense(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ranks = np.empty(len(values), np.int64)
    ordered = values[order]
    ranks[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
    return ranks


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest place before it that holds a smaller value; -1: none.

    Steps back over runs of 2**k larger values, from long runs to short ones.
    """
    least = [values]
    while 2 ** len(least) <= len(values):
        half = 2 ** (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    end = np.arange(len(values))
    for k in range(len(least) - 1, -1, -1):
        begin = end - 2**k
        larger = (begin >= 0) & (least[k][np.maximum(begin, 0)] > values)
        end = np.where(larger, begin, end)
    return end - 1


def _common(data: np.ndarray, ranks: dict[int, np.ndarray], length: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, ``length`` at most; 0 where b is -1."""
    shared = np.zeros(len(a), np.int64)
    for depth in (*sorted(ranks, reverse=True), 4, 2, 1):
        if depth > length:
            continue
        within = (b >= 0) & (np.maximum(a, b) + shared + depth <= len(data)) & (shared + depth <= length)
        at, other = (a + shared)[within], (b + shared)[within]
        if depth in ranks:
            same = ranks[depth][at] == ranks[depth][other]
        else:
            same = np.ones(len(at), bool)
            for i in range(depth):
                same &= data[at + i] == data[other + i]
        shared[np.flatnonzero(within)[same]] += depth
    return shared


def previous_factors(data: np.ndarray, starts: np.ndarray, length: int, later: bool = False) -> np.ndarray:
    """Longest-previous-factor array of ``starts``, which ascend; ``length`` at most.

    It holds the length of the longest string at each start that also begins at an earlier
    one. Of all earlier starts, the two next to it in suffix order share most with it: the
    previous and the next smaller position there. With ``later``, those after a start count
    as well as those before.
    """
    ranks = suffix_ranks(data, length)
    order = np.argsort(ranks[max(ranks)][starts], kind="stable")
    ordered = starts[order]
    longest = np.zeros(len(starts), np.int64)
    places = ordered.astype(np.int32)
    for places in (places, -places) if later else (places,):
        before = nearest_smaller(places)
        after = len(places) - 1 - nearest_smaller(places[::-1])[::-1]
        for near in (before, np.where(after < len(places), after, -1)):
            other = np.where(near >= 0, ordered[near], -1)
            longest[order] = np.maximum(longest[order], _common(data, ranks, length, ordered, other))
    return longest


def _compared(rows: pd.DataFrame, length: int, keep_first: bool) -> pd.DataFrame:
    """Repeated spans in the surroundings ``rows``, which hold all of some anchors."""
    rows = rows.drop_duplicates([*_PLACE, "key", "first"]).sort_values([*_PLACE, "first"], kind="stable")
    data = np.frombuffer(b"".join(rows["piece"]), np.uint8)
    size = rows["piece"].str.len().to_numpy(np.int64)
    count = size - length + 1
    owner = np.repeat(np.arange(len(rows)), count)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    starts = np.repeat(np.cumsum(size) - size, count) + within
    found = np.flatnonzero(previous_factors(data, starts, length, later=not keep_first) >= length)
    new = np.r_[True, (np.diff(found) != 1) | (np.diff(owner[found]) != 0)][: len(found)]
    begin = found[new]
    end = found[np.r_[new[1:], True][: len(found)]]
    hit = rows.iloc[owner[begin]]
    start = hit["first"].to_numpy()
    return pd.DataFrame(
        {
            **{c: hit[c].to_numpy() for c in _PLACE},
            "start": start + within[begin],
            "end": start + within[end] + length,
        }
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Byte spans of ``docs`` to remove: (doc_id, text_hash, start, end), overlaps included.

    ``docs`` has doc_id, text_hash and the text as bytes in ``data``. With ``keep_first``
    the earliest copy stays, by doc_id and place; else every copy goes.
    """

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchors(x, length) for x in batch["data"]]
            own = np.repeat(np.arange(len(batch)), [len(x[0]) for x in found])
            key, context, _, first, last = (np.concatenate(x) for x in zip(*found)) if found else [[]] * 5
            yield pd.DataFrame(
                {
                    **{c: batch[c].to_numpy()[own] for c in _PLACE},
                    "key": np.asarray(key, np.uint64).view(np.int64),
                    "context": np.asarray(context, np.uint64).view(np.int64),
                    "first": np.asarray(first, np.int32),
                    "last": np.asarray(last, np.int32),
                }
            )

    long_enough = docs.select(*_PLACE, "data").where(F.octet_length("data") >= length)
    all_places = written(
        long_enough.mapInPandas(
            places, "doc_id long, text_hash long, key long, context long, first int, last int"
        )
    )
    # most anchors occur once: their windows repeat nowhere, and only their keys are shuffled and counted
    repeated = written(all_places.groupBy("key").agg(F.count("*").alias("times")).where("times > 1"))
    all_places = written(_joined(all_places, repeated, ["key"], "times").drop("times"))
    place = F.struct(*_PLACE, "first", "last")
    groups = written(all_places.groupBy("key", "context").agg(F.count("*").alias("n"), F.min(place).alias("origin")))

    copies = _joined(all_places, groups.where("n > 1"), ["key", "context"], "n")
    if keep_first:
        copies = copies.where(~place.eqNullSafe(F.col("origin")))
    whole = copies.select(*_PLACE, F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    differing = written(groups.groupBy("key").count().where("count > 1"))
    wanted = (
        _joined(groups, differing, ["key"], "count")
        .select("origin.*", "key", (F.col("count") > CROWD).alias("crowded"))
        .groupBy(*_PLACE)
        .agg(F.collect_list(F.struct("key", "crowded", "first", "last")).alias("wanted"))
    )
    same = [docs[c].eqNullSafe(wanted[c]) for c in _PLACE]
    pieces = (
        docs.join(wanted, same[0] & same[1])
        .select(*(docs[c] for c in _PLACE), "data", F.explode("wanted").alias("w"))
        .select(*_PLACE, "w.*", F.expr(f"substring(data, w.first + 1, w.last - w.first + {length})").alias("piece"))
    )
    if differing.where(F.col("count") > CROWD).isEmpty():
        return whole.union(_sorted_together(pieces, length, keep_first))
    pieces = written(pieces)
    return whole.union(_sorted_together(pieces.where("not crowded"), length, keep_first)).union(
        _counted_apart(pieces.where("crowded"), length, keep_first)
    )


def _joined(rows: DataFrame, counted: DataFrame, keys: list[str], n: str) -> DataFrame:
    """``rows`` with the columns of ``counted``, which says in ``n`` how many rows each key has.

    Rows of common keys stay where they are, so that no task gets all rows of one.
    """
    common = F.col(n) > rows.count() / COMMON
    few = F.broadcast(counted.where(common))
    return rows.join(few, keys).unionByName(
        rows.join(few.select(*keys), keys, "left_anti").join(counted.where(~common), keys)
    )


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in their order, those of ``ARRAY_BYTES`` at a time.

    Spark counts the rows of a batch and not their bytes, and a suffix array takes about a
    hundred times the memory of its text.
    """
    for batch in batches:
        covered = batch["piece"].str.len().cumsum() // ARRAY_BYTES
        yield from (rows for _, rows in batch.groupby(covered))


def _compared_by_anchor(batches: Iterator[pd.DataFrame], length: int, keep_first: bool) -> Iterator[pd.DataFrame]:
    """Repeated spans in ``batches`` of surroundings, which come in the order of their anchors."""
    waiting, size = [], 0
    for batch in _slices(batches):
        waiting.append(batch)
        size += batch["piece"].str.len().sum()
        if size < ARRAY_BYTES:
            continue
        rows = pd.concat(waiting, ignore_index=True)
        going_on = rows["key"] == rows["key"].iloc[-1]  # more of this anchor may follow
        if not going_on.all():
            yield _compared(rows[~going_on], length, keep_first)
            rows = rows[going_on]
        waiting, size = [rows], rows["piece"].str.len().sum()
    if waiting:
        yield _compared(pd.concat(waiting, ignore_index=True), length, keep_first)


def _sorted_together(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated spans of pieces whose anchors fit into one suffix array each."""
    return (
        pieces.select(*_PLACE, "key", "first", "piece")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(
            lambda batches: _compared_by_anchor(batches, length, keep_first),
            "doc_id long, text_hash long, start int, end int",
        )
    )


def _counted_apart(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for anchors with very many surroundings: a row and a count for each window."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b[i : i + PIECES] for b in batches for i in range(0, len(b), PIECES)):
            hashes = [window_hashes(x, length) for x in batch["piece"]]
            count = [len(x) for x in hashes]
            rows = batch[[*_PLACE, "key", "first"]].loc[batch.index.repeat(count)]
            rows["first"] += np.concatenate([np.arange(n) for n in count] or [[]]).astype(np.int32)
            rows["hash"] = np.concatenate([*hashes, np.zeros(0, np.uint64)]).view(np.int64)
            yield rows

    each = written(
        pieces.select(*_PLACE, "key", "first", "piece")
        .mapInPandas(windows, "doc_id long, text_hash long, key long, first int, hash long")
        .distinct()
    )
    place = F.struct(*_PLACE, "first")
    found = written(each.groupBy("key", "hash").agg(F.count("*").alias("n"), F.min(place).alias("origin")).where("n > 1"))
    found = _joined(each, found, ["key", "hash"], "n")
    if keep_first:
        found = found.where(~place.eqNullSafe(F.col("origin")))
    return found.select(*_PLACE, F.col("first").alias("start"), (F.col("first") + length).alias("end"))


def _cut(data: pd.Series, starts: pd.Series, ends: pd.Series, whole_characters: bool) -> pd.DataFrame:
    """Each text without its spans, the bytes removed and the number of runs removed."""

    def inside(text: bytes, at: int) -> bool:
        return at < len(text) and text[at] & 0xC0 == 0x80

    rows = []
    for text, start, end in zip(data, starts, ends):
        if start is None or not len(start):
            rows.append((text, 0, 0))
            continue
        order = np.argsort(start, kind="stable")
        start, end = np.asarray(start)[order], np.maximum.accumulate(np.asarray(end)[order])
        new = np.r_[True, start[1:] > end[:-1]]
        start, end = start[new], end[np.r_[new[1:], True]]
        if whole_characters:  # a shared passage may begin or end within a character
            start = np.array([next(i for i in range(a, a + 4) if not inside(text, i)) for a in start])
            end = np.array([next(i for i in range(b, b - 4, -1) if not inside(text, i)) for b in end])
        borders = zip([0, *end], [*start, len(text)])
        rows.append((b"".join(text[a:b] for a, b in borders), int((end - start).sum()), len(start)))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


@keeps_columns("doc_id", "text")
def without_repeats(
    docs: DataFrame,
    length: int = LENGTH,
    keep_first: bool = True,
    whole_characters: bool = False,
    text: str = "text",
) -> DataFrame:
    """Adds to ``docs`` what is left of each whole text without repeated passages.

    New columns: ``kept`` (UTF-8 bytes), ``n_bytes`` (before), ``n_removed`` and ``n_spans``
    (runs removed). Repeats are judged on the texts as given, within one text as well as
    between texts. With ``keep_first`` the copy with the smallest doc_id, and in it the first
    place, stays; rows that repeat both id and text then count as one document. Without it
    every copy goes, repeated rows included. A null text counts as empty.
    """

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(data: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return _cut(data, starts, ends, whole_characters)

    data = F.coalesce(F.encode(F.col(text), "UTF-8"), F.lit(b""))
    keyed = docs.select("*", data.alias("data"), F.xxhash64(data).alias("text_hash"))
    spans = (
        repeated_spans(keyed.select(*_PLACE, "data"), length, keep_first)
        .groupBy(*_PLACE)
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "spans")
    )
    return (
        keyed.join(spans, keyed["doc_id"].eqNullSafe(spans["_id"]) & (keyed["text_hash"] == spans["_hash"]), "left")
        .withColumn("cut", cut("data", "spans.start", "spans.end"))
        .select(*(keyed[c] for c in docs.columns), F.octet_length("data").cast("long").alias("n_bytes"), "cut.*")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document under ``root`` when each copy of a repeated passage goes."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs, keep_first=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
