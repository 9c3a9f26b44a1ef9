"""Every stage of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
INSULTS = ["zorgface", "blattbrain", "grubhead", "mucklout"]  # invented words


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder with documents and labels: ordinary, toxic, near copies, a shared passage, odd rows."""
    rng = random.Random(8)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(400)]
    text = lambda k: " ".join(rng.choices(words, k=k))
    texts = [text(60) for _ in range(160)]
    toxic = [f"{text(4)} you {rng.choice(INSULTS)} {text(4)} you {rng.choice(INSULTS)}" for _ in range(60)]
    passage = text(90)
    shared = [f"{text(40)} {passage} {text(40)}" for _ in range(5)]
    copies = [texts[0]] * 4
    rows = [(i, t, "xx", rng.choice("ab"), len(t)) for i, t in enumerate([*texts, *toxic, *shared, *copies])]
    rows += [(900, None, None, None, None), (901, "", "xx", "a", 0), (902, " \n", "xx", None, 2), (903, text(5000), "xx", "c", 1)]
    labels = [(i, 1, int(160 <= i < 220)) for i in range(220)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_one_after_the_other(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    left = {}
    for name, stage in pipeline.STAGES:
        docs = pipeline.written(stage(spark, docs, corpus))
        left[name] = docs.collect()
        if name != "token ids":
            assert docs.columns == COLUMNS
    ids = {name: {r.doc_id for r in rows} for name, rows in left.items()}
    assert len(ids["toxicity"] & set(range(160, 220))) <= 3 and len(ids["toxicity"] & set(range(160))) >= 155
    assert 0 in ids["near copies"] and not ids["near copies"] & set(range(225, 229))
    assert len(ids["near copies"] & {900, 901, 902}) == 1  # all without words
    passages = [r for r in left["repeated passages"] if 220 <= r.doc_id < 225]
    assert len(passages) == 5 and sum(len(r.text.split()) > 150 for r in passages) == 1
    assert all(r.intact for r in left["token ids"]) and len(left["token ids"]) == len(left["source mix"])


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
