"""Labelled samples for the classifiers of this subpackage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import unit_interval

#: Labelled rows, about, that a classifier learns from.
SAMPLE = 20_000


def remainder(divisor: int, doc_id: str = "doc_id") -> Column:
    """The rest of a document id's CRC-32, which sets aside rows for measuring accuracy."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % divisor, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE) -> DataFrame:
    """(doc_id, text, label) of about ``rows`` labelled documents, drawn by their ids.

    Labels other than 0 and 1 are left out; of several labels of one id, the largest counts.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    share = rows / max(1, known.count())
    return docs.select("doc_id", "text").join(known.where(unit_interval("doc_id") < share), "doc_id")
