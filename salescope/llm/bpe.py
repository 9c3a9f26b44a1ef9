"""Byte-level BPE encoding and decoding with a public vocabulary of ranks.

Texts are split into pieces by a pattern, and each piece is encoded by itself: starting
from single bytes, the leftmost pair of neighbours with the lowest rank is merged until no
pair has one. New pieces of a batch are encoded together as padded matrices, one for each
range of lengths: every row merges one pair per round, pairs are looked up in a hash table,
rows close up after each merge, and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern of the rank files, with Unicode's White_Space for white space.
PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Longer pieces are merged one by one with a heap: a matrix would take quadratic time.
WIDEST = 256
#: Pieces remembered by a Python worker, and characters split before new ones are encoded.
REMEMBERED = 250_000
CHARACTERS = 1 << 20

_NONE = np.int32(np.iinfo(np.int32).max)


class Vocabulary:
    """Ranks of tokens and of the pairs of tokens that merge into them."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (left << 32 | right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        keys, values = np.array(pairs, np.int64).reshape(-1, 2).T
        self._bits = max(4, int(len(keys) * 4).bit_length())
        self._keys = np.full((1 << self._bits) + 64, -1, np.int64)
        self._values = np.full(len(self._keys), _NONE, np.int32)
        slots = self._slot(keys)
        self._probes = 0
        while len(keys):  # each pair takes the first free slot from its own on
            free = self._keys[slots] == -1
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], slots[~placed] + 1
            self._probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self._bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; a large number where none exists."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        found = np.where(self._keys[slots] == keys, self._values[slots], _NONE)
        open_ = np.flatnonzero((found == _NONE) & (self._keys[slots] != -1))
        for step in range(1, self._probes):
            if not len(open_):
                break
            at = slots[open_] + step
            hit = self._keys[at] == keys[open_]
            found[open_[hit]] = self._values[at[hit]]
            open_ = open_[~hit & (self._keys[at] != -1)]
        return found

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after the other, and how many each piece has."""
        whole: dict[int, int] = {}
        widths: dict[int, list[int]] = {}
        found = []  # (pieces, ids of each, ids)
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                whole[i] = rank
            elif len(piece) > WIDEST:
                ids = self._encode_long(piece)
                found.append((np.array([i]), np.array([len(ids)]), ids))
            else:
                widths.setdefault((len(piece) + 3) // 4 * 4, []).append(i)
        found.append((np.array([*whole], np.int64), np.ones(len(whole), np.int64), np.array([*whole.values()], np.int32)))
        for width, members in widths.items():
            for at in range(0, len(members), 1 << 16):
                part = members[at : at + (1 << 16)]
                for rows, count, ids in self._encode_matrix([pieces[i] for i in part], width):
                    found.append((np.array(part)[rows], count, ids))
        place, count, ids = map(np.concatenate, zip(*found))
        order = np.argsort(place)
        return _gathered(ids, (np.cumsum(count) - count)[order], count[order]), count[order]

    def _encode_matrix(self, pieces: list[bytes], width: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        length = np.array([len(p) for p in pieces])
        # one column more than any piece needs: the rows keep an empty place at their end
        data = np.frombuffer(b"".join(p.ljust(width + 1, b"\0") for p in pieces), np.uint8)
        ids = self.bytes[data].reshape(-1, width + 1)
        ids[np.arange(width + 1) >= length[:, None]] = -1
        pairs = np.full(ids.shape, _NONE, np.int32)
        real = ids[:, 1:] >= 0
        pairs[:, :-1][real] = self.merged(ids[:, :-1][real], ids[:, 1:][real])
        out, rows = [], np.arange(len(pieces))
        while len(rows):
            at = pairs.argmin(axis=1)
            best = pairs[np.arange(len(rows)), at]
            done = best == _NONE
            if done.any():
                real = ids[done] >= 0
                out.append((rows[done], real.sum(axis=1), ids[done][real]))
            rows, at, best, ids, pairs = (x[~done] for x in (rows, at, best, ids, pairs))
            line = np.arange(len(rows))
            ids[line, at] = best
            keep = np.ones(ids.shape, bool)
            keep[line, at + 1] = False  # close the gap that the pair's right half leaves
            ids, pairs = (x[keep].reshape(len(rows), keep.shape[1] - 1) for x in (ids, pairs))
            pairs[line, at] = self._merged_at(ids, line, at)
            pairs[line[at > 0], at[at > 0] - 1] = self._merged_at(ids, line[at > 0], at[at > 0] - 1)
        return out

    def _merged_at(self, ids: np.ndarray, line: np.ndarray, at: np.ndarray) -> np.ndarray:
        right = ids[line, at + 1]
        return np.where(right >= 0, self.merged(ids[line, at], np.maximum(right, 0)), _NONE)

    def _encode_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece; a heap holds the pairs by rank and place."""
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        after = list(range(1, len(piece) + 1))
        before = list(range(-1, len(piece) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                both = parts[i] + parts[after[i]]
                if (rank := self.ranks.get(both)) is not None:
                    heapq.heappush(heap, (rank, i, both))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, both = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or len(parts[i]) + len(parts[j]) != len(both):
                continue  # one of its halves has merged since
            parts[i], parts[j], after[i] = both, None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return np.array([self.ranks[p] for p in parts if p is not None], np.int32)


def _gathered(ids: np.ndarray, begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The runs of ``ids`` that start at ``begin``, one after the other."""
    shift = np.repeat(begin - (np.cumsum(count) - count), count)
    return ids[np.arange(len(shift)) + shift]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes texts and remembers the pieces it has met."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.vocabulary = Vocabulary(ranks)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _learn(self, pieces: Iterable[str]) -> None:
        new = [p for p in pieces if p not in self.known]
        if not new:
            return
        ids, count = self.vocabulary.encode([p.encode() for p in new])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.r_[self.ids, ids]
        self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum(count)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        out: list[np.ndarray] = []
        waiting: list[list[str]] = []
        size = 0
        for i, text in enumerate(texts):
            waiting.append(PATTERN.findall(text))
            size += len(text)
            if size < CHARACTERS and i < len(texts) - 1:
                continue
            if len(self.known) > REMEMBERED:
                self._forget()
            self._learn(set().union(*waiting))
            for pieces in waiting:
                at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
                out.append(_gathered(self.ids, self.ends[at], self.ends[at + 1] - self.ends[at]))
            waiting, size = [], 0
        return out


_own: dict[str, object] = {}


def _encoder(ranks: Broadcast) -> Encoder:
    """This Python worker's encoder for the given ranks."""
    if _own.get("ranks") is not ranks.value:
        _own.update(ranks=ranks.value, encoder=Encoder(ranks.value))
    return _own["encoder"]


def encoded(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """Adds ``ids``, the token ids of each whole text, without special tokens.

    Null and empty texts have no ids. The ranks are read here and sent to the executors.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def ids(texts: pa.Array) -> pa.Array:
        found = _encoder(ranks).encode([t or "" for t in texts.to_pylist()])
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.int32), *found])
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    # a deterministic function would run again for each further column that reads the ids
    return docs.withColumn("ids", F.arrow_udf(ids, "array<int>").asNondeterministic()(F.col(text)))


def decoded(docs: DataFrame, ranks_file: str, ids: str = "ids") -> DataFrame:
    """Adds ``decoded``, the bytes that the token ids stand for; empty without ids."""
    tokens = {rank: token for token, rank in read_ranks(ranks_file).items()}
    known = docs.sparkSession.sparkContext.broadcast(list(map(tokens.get, range(max(tokens) + 1))))

    def data(rows: pa.Array) -> pa.Array:
        found = pa.array(known.value, pa.binary()).take(rows.flatten())
        if found.null_count:
            raise ValueError("a token id has no entry in the ranks")
        # the tokens lie one after the other, so a text ends where its last token does
        _, ends, joined = found.buffers()
        last = np.cumsum([0, *rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)])
        ends = np.frombuffer(ends, np.int32)[last] if len(found) else last.astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), joined])

    return docs.withColumn("decoded", F.arrow_udf(data, "binary")(F.col(ids)))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document under ``root``, with digests of ids and decoded bytes."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return digests(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encodes ``docs``, decodes the ids again and returns the digests of both."""
    return decoded(encoded(docs, ranks_file), ranks_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
