"""Removal of earlier word sequences against a lookup of every window, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from salescope.llm import word_windows


def _plain(rows, width):
    """(id, kept text, words, removed) of each row."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    first = {}
    for (i, *_), words in zip(rows, split):
        for k in range(len(words) - width + 1) if i is not None else ():
            window = tuple(words[k : k + width])
            first[window] = min(i, first.get(window, i))
    out = []
    for (i, *_), words in zip(rows, split):
        gone = set()
        for k in range(len(words) - width + 1) if i is not None else ():
            if first[tuple(words[k : k + width])] < i:
                gone.update(range(k, k + width))
        out.append((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return out


@pytest.mark.parametrize("width, block", [(5, 1 << 19), (12, 16), (2, 64)])
def test_removal_equals_a_lookup_of_every_window(spark, monkeypatch, width, block):
    monkeypatch.setattr(word_windows, "BLOCK", block)
    rng = random.Random(width)
    text = lambda k, letters="abcé🙂\x1c\x85": " ".join(rng.choices(letters, k=k))
    passages = [text(width + k) for k in range(6)]
    texts = [text(rng.randint(0, 3 * width), "abcdefghijklmnop") for _ in range(60)]
    texts += [f"{text(rng.randint(0, 9))} \n\t{rng.choice(passages)}\r {text(rng.randint(0, 9))}" for _ in range(60)]
    texts += texts[:10] + texts[60:80] + ["a " * 90, "a " * 70, "a b " * 60 + texts[70], None, "", " \n ", text(3000), text(2999)]
    rng.shuffle(texts)
    rows = [(i, t, "k", "w", "d", 1) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, texts[7], "k", "w", "d", 1), (9, texts[11], "k", "w", "d", 1)]
    # columns that bear the names of the operator's own ones
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, row string, data string, N_Words long")
    found = word_windows.without_repeated_windows(docs, width).collect()
    expected = _plain(rows, width)
    order = lambda r: tuple(map(repr, r))
    assert sorted(((r.doc_id, r.kept, r.n_words, r.n_removed) for r in found), key=order) == sorted(expected, key=order)
    assert sum(r[3] for r in expected) > 100
    assert all((r.key, r.row, r.data) == ("k", "w", "d") for r in found)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert word_windows.without_repeated_windows(docs).count() == 0
