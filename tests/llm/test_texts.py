"""Operators on texts against plain versions of themselves, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from salescope.llm import bpe, licenses, mixing, quality, repeats, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, source string, _hash string"


def _docs(spark, seed=1, n=60, words=40):
    """Texts over few words, with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé你", k=rng.randint(1, 7))) for _ in range(30)]
    text = lambda k: " ".join(rng.choices(vocabulary, k=k))
    passage = text(30)
    texts = [text(rng.randint(1, words)) for _ in range(n)]
    texts += [t + " " + text(1) for t in texts[:10]] + texts[:5] + [text(3) + passage + text(4) for _ in range(6)]
    rows = [(i, t, rng.choice(["a", "b", "c", None]), "x") for i, t in enumerate(texts)]
    rows += [(900, None, "a", None), (901, "", "b", None), (902, " \n\t ", None, None), (None, texts[0], "a", None)]
    rows += [rows[3], rows[3], (903, text(4000), "c", None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return _docs(spark)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), seed=42) for i in range(max(1, len(words) - 3))
    ]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_a_search_of_all_pairs(docs):
    rows = docs.collect()
    prints = [_fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None) for g in set(group)}
    expected = Counter((r.doc_id, p, least[g]) for r, p, g in zip(rows, prints, group))
    found = simhash.with_component(simhash.with_fingerprint(docs)).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == expected
    kept = simhash.without_near_duplicates(docs.drop("_hash")).collect()
    assert sorted(r.doc_id for r in kept) == sorted(least.values())


def test_crowded_postings_lose_no_component():
    import numpy as np

    rng = np.random.default_rng(5)
    codes = np.unique(rng.integers(0, 1 << 12, 6000, dtype=np.uint64) << np.uint64(20))
    links = simhash._spanning(codes, tuple(range(8)), 1)
    parent = {int(c): int(c) for c in codes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in np.concatenate(links):
        parent[root(int(a))] = root(int(b))
    neighbours = [(int(c), int(c) ^ (1 << bit)) for c in codes for bit in range(64)]
    assert all(root(a) == root(b) for a, b in neighbours if b in parent)


def _repeated(rows, length, keep_first):
    """Bytes to remove of each text, by looking up every window."""
    data = [(r.text or "").encode() for r in rows]
    order = sorted(range(len(rows)), key=lambda i: (rows[i].doc_id is not None, rows[i].doc_id or 0, xxhash.xxh64_intdigest(data[i], seed=42)))
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out, met = [set() for _ in rows], set()
    for k in order:
        for i in range(len(data[k]) - length + 1):
            window = data[k][i : i + length]
            if window in met if keep_first else seen[window] > 1:
                out[k].update(range(i, i + length))
            met.add(window)
    return data, out


@pytest.mark.parametrize("crowd", [8192, 1])
@pytest.mark.parametrize("keep_first", [False, True])
def test_repeats_equal_a_lookup_of_every_window(docs, monkeypatch, crowd, keep_first):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    few = docs.where("doc_id is not null")
    few = few.dropDuplicates(["doc_id"]) if keep_first else few
    rows = few.collect()
    data, gone = _repeated(rows, 60, keep_first)
    found = repeats.without_repeats(few, 60, keep_first).collect()
    expected = Counter((r.doc_id, bytes(b for i, b in enumerate(d) if i not in g)) for r, d, g in zip(rows, data, gone))
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == expected
    assert sum(r.n_removed for r in found) == sum(map(len, gone)) > 0


def test_anchors_that_occur_once_are_not_stored_again(docs, monkeypatch):
    stored = []

    def written(df):
        stored.append(df.persist())
        return stored[-1]

    monkeypatch.setattr(repeats, "written", written)
    text = F.expr("array_join(transform(sequence(1, 400), i -> sha2(string(i), 256)), '')")
    alone = docs.limit(1).select("doc_id", text.alias("text"))
    assert repeats.without_repeats(alone, 60).first()["n_removed"] == 0
    first, *later = [df.count() for df in stored]
    assert first > 100
    assert sum(later) == 0


@pytest.mark.parametrize("later", [False, True])
def test_longest_factors_equal_a_comparison_of_all_starts(later):
    rng = np.random.default_rng(5)
    for letters, size, length in ((1, 70, 30), (2, 300, 50), (3, 200, 13), (2, 40, 8), (200, 90, 20), (1, 1, 9)):
        data = rng.integers(0, letters, size).astype(np.uint8)
        data[size // 2 :] = data[: size - size // 2]
        starts = np.flatnonzero(rng.random(size) < 0.7)

        def common(a, b):
            return next((i for i in range(length) if max(a, b) + i >= size or data[a + i] != data[b + i]), length)

        expected = [max([common(a, b) for b in starts if b < a or later and b > a], default=0) for a in starts]
        assert repeats.previous_factors(data, starts, length, later).tolist() == expected


def test_cut_texts_keep_whole_characters(docs):
    for row in repeats.without_repeats(docs, 61, whole_characters=True).collect():
        bytes(row.kept).decode()


def test_suffix_arrays_stay_small_in_large_batches(monkeypatch):
    n = 5000
    keys = np.arange(n) // 3
    batch = pd.DataFrame({"doc_id": np.arange(n), "text_hash": 0, "key": keys, "first": 0, "piece": [b"x" * 500] * n})
    compared = []
    monkeypatch.setattr(repeats, "_compared", lambda rows, *_: compared.append(rows))
    list(repeats._compared_by_anchor(iter([batch]), 400, True))
    assert max(rows["piece"].str.len().sum() for rows in compared) <= 2 * repeats.ARRAY_BYTES
    assert pd.concat(compared)["doc_id"].tolist() == list(range(n))
    assert sum(rows["key"].nunique() for rows in compared) == len(set(keys))  # no anchor is split


def test_mix_meets_targets_and_repeats_itself(docs):
    rows = mixing.mixed(docs).collect()
    assert len(rows) == docs.count()
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.target <= 2 * r.source_size
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    key = lambda r: str((r.doc_id, r.text, r.taken))
    assert sorted(map(key, rows)) == sorted(map(key, mixing.mixed(docs.repartition(5)).collect()))
    words = sum(len((r.text or "").split()) for r in mixing.as_documents(mixing.mixed(docs)).collect())
    assert words == sum(taken.values())


def test_token_ids_equal_the_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    odd = ["a" * 3000, " " * 700, "it's 12\n\n  x", "<|endoftext|>", "🙂" * 99, "xyz" * 80]
    rows = docs.select("text").union(spark.createDataFrame([(t,) for t in odd], "text string"))
    for row in bpe.decoded(bpe.encoded(rows, path), path).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


@pytest.mark.parametrize("load", [None, "size"])
def test_shards_are_even_and_most_rows_stay(spark, load):
    rows = spark.range(5000).selectExpr("id as doc_id", "id % 97 + 1 as size")
    shard, slots, sums = {}, {}, {}
    for shards in (8, 9):
        found = sharding.sharded(rows, ["doc_id"], shards, load).collect()
        shard[shards] = {r.doc_id: r.shard for r in found}
        total = Counter()
        for r in found:
            total[r.shard] += r["size"] if load else 1
            slots.setdefault((shards, r.shard), []).append(r.slot)
        sums[shards] = total.values()
        share = sum(sums[shards]) / shards
        assert len(found) == 5000 and max(sums[shards]) < share + (97 if load else 1)
        assert min(sums[shards]) > share - (97 * shards if load else 1)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(shard[8][i] != shard[9][i] for i in range(5000)) < 0.3 * 5000


def test_licence_notices(spark, docs):
    texts = [
        ("apache", "Some prose.\nLicensed under the Apache License, Version 2.0.\nMore prose."),
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
        ("creative_commons", "A picture. Licensed under CC BY-SA 4.0."),
        (None, "My driving licence expired, so I asked for permission."),
        (None, "Licensed under the Foo Bar Commercial License"),
        (None, ""),
        (None, None),
    ]
    rows = spark.createDataFrame(texts, "expected string, text string")
    for row in licenses.with_licences(rows, licenses.fitted(docs)).collect():
        assert [x.family for x in row.licences] == ([row.expected] if row.expected else [])


def test_licence_model_sees_passages_of_all_texts(spark, monkeypatch):
    stored = []

    def written(df):
        stored.append(df.localCheckpoint())
        return stored[-1]

    monkeypatch.setattr(licenses, "written", written)
    # made-up texts, each with a passage of its own
    licenses.fitted(spark.range(9000).selectExpr("id as doc_id", "concat('Permission slip number ', id) as text"))
    assert stored[0].count() == 9000


def test_reserved_rights_with_any_holder(spark, docs):
    texts = [  # the holders are made up
        ("reserved", "Some prose.\nAll rights reserved.\nMore prose."),
        ("reserved", "Copyright 2019 Acme Ltd. All rights reserved."),
        ("reserved", "Copyright (c) 1998-2004 by Jane Roe and others, all rights reserved"),
        ("reserved", "COPYRIGHT 2011 FOO BAR INC. - ALL RIGHTS RESERVED"),
        ("reserved", "© 2023 Museum of Examples. All Rights Reserved"),
        (None, "Some rights reserved."),
        (None, "The front seats are reserved, and all have the same rights."),
    ]
    rows = spark.createDataFrame(texts, "expected string, text string")
    for row in licenses.with_licences(rows, licenses.fitted(docs)).collect():
        assert [x.family for x in row.licences] == ([row.expected] if row.expected else []), row.text


def test_wrapped_and_related_licences(spark, docs):
    lesser = (
        "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser General Public\n"
        "# License as published by the Free Software Foundation; either\n# version 2.1 of the License, or (at your option) any later version.\n"
    )
    texts = [
        ("creative_commons", "This picture of a bridge is licensed under a Creative\nCommons Attribution 4.0 International License."),
        ("mit", "Permission is hereby granted, free of charge,\nto any person obtaining a copy of this software"),
        ("lgpl", lesser),
        ("agpl", lesser.replace("Lesser", "Affero")),
        ("gpl", lesser.replace("Lesser ", "")),
        ("apache", "// SPDX-License-Identifier: Apache-2.0\n\nimport os"),
        ("lgpl", "/* SPDX-License-Identifier: LGPL-2.1-only */"),
        ("gpl", "# SPDX-License-Identifier: GPL-3.0-only"),
        (None, "# SPDX-License-Identifier: Zlib"),
    ]
    rows = spark.createDataFrame(texts, "expected string, text string")
    found = licenses.with_licences(rows, licenses.fitted(docs)).collect()
    assert [[x.family for x in row.licences] for row in found] == [[family] if family else [] for family, _ in texts]


def test_unlisted_licences_are_of_no_family(spark, docs):
    texts = [(family, passage) for family, passages in licenses.NOTICES.items() for passage in passages]
    texts += [
        (None, "This Source Code Form is subject to the terms of the Eclipse Public License, v. 2.0"),
        (None, "Licensed under the Eclipse Public License, Version 2.0"),
        # these licences are made up
        (None, "This project is licensed under the terms of the Foobar license"),
        (None, "This work is licensed under the Foobar Public License, version 3"),
        (None, "Licensed under the Foobar License, Version 2.0"),
    ]
    rows = spark.createDataFrame(texts, "expected string, text string")
    for row in licenses.with_licences(rows, licenses.fitted(docs)).collect():
        assert [x.family for x in row.licences] == ([row.expected] if row.expected else []), row.text


def _auc(scores, labels):
    order = sorted(zip(scores, labels))
    ranks = sum(i for i, (_, y) in enumerate(order, 1) if y)
    good = sum(labels)
    return (ranks - good * (good + 1) / 2) / (good * (len(labels) - good))


@pytest.mark.parametrize("job, label", [(toxicity.toxic_documents, "toxic"), (quality.document_quality, "quality")])
def test_held_out_accuracy(spark, job, label):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in job(spark, root).collect() if r.held_out and labels.get(r.doc_id) in (0, 1)]
    assert _auc([r.score for r in rows], [labels[r.doc_id] for r in rows]) > 0.95
    assert sum(r.predicted == labels[r.doc_id] for r in rows) > 0.95 * len(rows)


def test_empty_tables_give_empty_results(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    plain = empty.drop("_hash")
    results = [
        simhash.without_near_duplicates(plain),
        repeats.without_repeats(plain),
        mixing.as_documents(mixing.mixed(plain)),
        bpe.digests(plain, path),
        sharding.sharded(plain.select("doc_id"), ["doc_id"]),
        licenses.with_licences(plain, licenses.fitted(plain)),
        toxicity.with_toxicity(plain, toxicity.label_model(plain, labels)),
        quality.with_quality(plain, None),
    ]
    assert [r.count() for r in results] == [0] * len(results)
