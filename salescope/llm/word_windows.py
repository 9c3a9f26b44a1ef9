"""Removal of word sequences that an earlier document has too.

Every window of ``width`` words has a Rabin-Karp hash, and Spark finds for each hash the first
document with it. Windows covered by such an earlier copy merge into maximal spans.

A row for each window of a corpus would be many times the corpus. So neighbouring windows go
together: each window picks, by hashes alone, one of the half windows in it, and those that
follow each other and pick the same half form a stretch. Equal windows pick equal halves.

1. Stretches that are equal as a whole are counted as one; all but the first document's go.
2. Where a half occurs in unequal stretches, one of each kind is taken apart, and a row for
   each of its windows tells whether an earlier document has that window elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.shared import with_new, written

WIDTH = 50
#: Words handled at once, and words whose hashes a task remembers.
BLOCK, REMEMBERED = 1 << 19, 1 << 20

_BASE, _MIX = np.uint64(0x5851F42D4C957F2D), np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The Rabin-Karp hash of each run of ``width`` word hashes, modulo 2**64.

    Runs are put together from runs of half their length.
    """
    if width == 1:
        return words
    half = width // 2
    power = np.uint64(pow(int(_BASE), half, 1 << 64))
    part = rolling_hashes(words, half)
    n = max(0, len(words) - width + 1)
    found = part[:n] * power + part[half : half + n]
    return found * _BASE + words[width - 1 : width - 1 + n] if width % 2 else found


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each run of ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


def stretches(words: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(key, content, first, last) of the stretches: windows ``first`` to ``last`` picked the
    half with hash ``key``; stretches of equal ``key`` and ``content`` have equal words."""
    half = width // 2
    low = np.uint64((1 << 20) - 1)
    for start in range(0, len(words) - width + 1, BLOCK):
        block = words[start : start + BLOCK + width - 1]
        halves, windows = _mixed(rolling_hashes(block, half)), rolling_hashes(block, width)
        # the upper bits order the halves, the lower ones hold the place: ties go left
        places = (halves & ~low) | np.arange(len(halves), dtype=np.uint64)
        picked = (_smallest(places, width - half + 1) & low).astype(np.int64)
        first = np.flatnonzero(np.r_[True, picked[1:] != picked[:-1]])
        last = np.r_[first[1:], len(picked)] - 1
        # first and last window overlap, so they and their distance tell all words between
        content = _mixed(windows[first]) * _BASE + _mixed(windows[last]) + (last - first).astype(np.uint64)
        yield halves[picked[first]], _mixed(content), first + start, last + start


def _word_hashes(text: bytes | None, known: _Hashes) -> np.ndarray:
    words = (text or b"").split()  # at the six ASCII characters of white space
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


_PLACE = ["doc_id", "text_hash"]


def _stretches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    known = _Hashes()
    for batch in batches:
        for i, text in enumerate(batch["data"]):
            for key, content, first, last in stretches(_word_hashes(text.as_py(), known), width):
                same = [pa.array(np.full(len(key), batch[c][i].as_py(), np.int64)) for c in _PLACE]
                own = [pa.array(x.view(np.int64)) for x in (key, content)] + [pa.array(x.astype(np.int32)) for x in (first, last)]
                yield pa.RecordBatch.from_arrays([*same, *own], [*_PLACE, "key", "content", "first", "last"])


def _windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A row for each window of the wanted stretches, with its place in the stretch."""
    known = _Hashes()
    for batch in batches:
        for text, wanted in zip(batch["data"], batch["wanted"]):
            words = _word_hashes(text.as_py(), known)
            rows = wanted.values
            first, last = (rows.field(c).to_numpy().astype(np.int64) for c in ("first", "last"))
            count = last - first + 1
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            hashes = rolling_hashes(words, width)[np.repeat(first, count) + offset]
            same = [pa.array(np.repeat(rows.field(c).to_numpy(), count)) for c in ("key", "content", "own")]
            yield pa.RecordBatch.from_arrays(
                [*same, pa.array(offset.astype(np.int32)), pa.array(hashes.view(np.int64))],
                ["key", "content", "own", "offset", "hash"],
            )


def repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Spans of words that an earlier document has: (doc_id, text_hash, start, end).

    ``docs`` has doc_id, text_hash and the text as bytes in ``data``. Spans may overlap.
    """
    # a window has at least width letters and width - 1 spaces
    long_enough = docs.where((F.octet_length("data") >= 2 * width - 1) & F.col("doc_id").isNotNull())
    places = written(
        long_enough.select(*_PLACE, "data").mapInArrow(
            lambda x: _stretches(x, width),
            "doc_id long, text_hash long, key long, content long, first int, last int",
        )
    )
    kinds = written(
        places.groupBy("key", "content").agg(
            F.min(F.struct(*_PLACE, "first", "last")).alias("origin"), F.max("doc_id").alias("latest")
        )
    )
    several = kinds.groupBy("key").count().where("count > 1").select("key")
    wanted = (
        kinds.join(several, "key")
        .select("origin.*", "key", "content")
        .groupBy(*_PLACE)
        .agg(F.collect_list(F.struct("key", "content", F.col("doc_id").alias("own"), "first", "last")).alias("wanted"))
    )
    windows = written(
        long_enough.join(wanted, _PLACE)
        .select("data", "wanted")
        .mapInArrow(lambda x: _windows(x, width), "key long, content long, own long, offset int, hash long")
    )
    earliest = written(
        windows.groupBy("key", "hash")
        .agg(F.min("own").alias("earliest"), F.max("own").alias("latest"))
        .where("earliest < latest")
    )
    # a stretch has few windows, so their places fit into a list
    elsewhere = (
        windows.join(earliest, ["key", "hash"])
        .where("earliest < own")
        .groupBy("key", "content")
        .agg(F.collect_list("offset").alias("offsets"))
    )
    gone = written(
        kinds.join(elsewhere, ["key", "content"], "left")
        .where("origin.doc_id < latest or offsets is not null")
        .select("key", "content", F.col("origin.doc_id").alias("own"), "offsets")
    )
    found = places.join(gone, ["key", "content"])
    whole = found.where("doc_id > own").select(*_PLACE, F.col("first").alias("start"), (F.col("last") + width).alias("end"))
    single = (
        found.where("doc_id = own")
        .select(*_PLACE, "first", F.explode("offsets").alias("offset"))
        .select(*_PLACE, F.expr("first + offset").alias("start"), F.expr(f"first + offset + {width}").alias("end"))
    )
    return whole.union(single)


def without_repeated_windows(docs: DataFrame, width: int = WIDTH, text: str = "text") -> DataFrame:
    """Adds to ``docs`` what is left of each whole text without words that came earlier.

    A word goes if it lies in a run of ``width`` words, two at least, that also starts in a document with a
    smaller doc_id. Runs are judged on the texts as given. New columns: ``kept``, the
    remaining words with one space between them, ``n_words`` before and ``n_removed``. They
    replace columns of the same names; all others stay. Words are whatever ASCII white space
    separates. Null texts count as empty. Rows without doc_id lose nothing and are no earlier
    copy of anything; rows with the same doc_id are not earlier than each other.
    """

    @F.arrow_udf("kept string, n_words long, n_removed long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for data, own in zip(texts, spans):
            words = (data.as_py() or b"").split()
            keep = np.ones(len(words), bool)
            if own.is_valid:
                start, end = (own.values.field(c).to_numpy() for c in ("start", "end"))
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, end, -1)
                keep = np.cumsum(depth)[:-1] == 0
                words, n = [w for w, k in zip(words, keep) if k], len(words)
            rows.append((b" ".join(words).decode(), len(keep), len(keep) - int(keep.sum())))
        kept, n_words, n_removed = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            ["kept", "n_words", "n_removed"],
        )

    data = F.encode(F.col("row").getField(text), "UTF-8")
    keyed = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("row").getField(text)).alias("text_hash")
    )
    spans = (
        repeated_spans(keyed.select(*_PLACE, data.alias("data")), width)
        .groupBy(*_PLACE)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    found = keyed.join(spans, _PLACE, "left").select("row", cut(data, "spans").alias("found"))
    return with_new(found, docs.columns, *(F.col(f"found.{c}").alias(c) for c in ("kept", "n_words", "n_removed")))


def later_copies(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document under ``root`` when words that came earlier go."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeated_windows(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
