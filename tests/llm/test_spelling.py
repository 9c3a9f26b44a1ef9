"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from salescope.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("letters, lengths", [("ab", (1, 9)), ("abcé", (1, 6)), ("aé🙂", (5, 8))])
def test_pairs_equal_a_comparison_of_all(spark, letters, lengths):
    rng = random.Random(len(letters) + lengths[1])
    words = {"".join(rng.choices(letters, k=rng.randint(*lengths))) for _ in range(250)}
    words |= {"a" * 3000, "a" * 2999, "a" * 1500 + "b" + "a" * 1499}
    table = spark.createDataFrame([(w,) for w in [*words, None, "ab", "ab"]], "word string")
    words.add("ab")
    found = [tuple(r) for r in spelling.near_pairs(table).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if _near(a, b)}


def test_variants_of_words_in_texts(spark):
    rng = random.Random(3)
    base = ["".join(rng.choices("abcdÉé", k=rng.randint(5, 8))) for _ in range(25)]
    base += [w[:k] + rng.choice("abcé") + w[k:] for w in base for k in (0, 3)] + [w[1:] for w in base] + ["Colour", "color"]
    weights = [rng.choice([1, 6, 40, 300]) for _ in base]
    texts = [" ".join(rng.choices(base, weights, k=200)) + rng.choice([" ÀB12c", "!", ""]) for _ in range(60)]
    texts += ["planet " * 200 + "planett " * 30 + "pplanett " * 5]
    docs = spark.createDataFrame([(t, "x") for t in [*texts, texts[0], None, "", "12 34"]], "text string, word string")
    low = lambda w: "".join(c.lower() if c < "\x80" else c for c in w)
    counts = Counter()
    for text in [*texts, texts[0]]:
        for junk in "!12":
            text = text.replace(junk, " ")
        counts.update(map(low, text.split()))
    n = {w: k for w, k in counts.items() if len(w) >= 6 and k >= 5}
    near = {w: sorted((v for v in n if _near(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 5 * n[w] else None for w in n}

    def root(w):
        return w if form[w] is None else root(form[w])

    expected = {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert root("pplanett") == "planet"
    assert {tuple(r) for r in spelling.variants(spelling.words(docs)).collect()} == expected


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([(None,), ("",), ("short words",)], "text string")
    assert spelling.variants(spelling.words(docs)).count() == 0
    assert spelling.variants(spelling.words(docs.limit(0))).count() == 0
