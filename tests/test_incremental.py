"""Incremental jobs: restarts, late files and re-applied files; idempotent writes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import oracle
from salescope.operators.periods import prior_year
from salescope.sources import ingest as I
from salescope.sources.schemas import TABLES
from salescope.sources.tables import Tables


def _write_files(df, file_col, out):
    (df.withColumn("_arrival", F.col(file_col)).repartition("_arrival")
     .write.mode("overwrite").partitionBy("_arrival").parquet(out))


def _rows(df):
    return oracle.normalized_rows([tuple(r) for r in df.collect()])


def test_ingest_rerun_leaves_table_unchanged(spark, scratch_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    sd = Tables(spark, root).shop_days
    table, quarantine = f"{scratch_dir}/t", f"{scratch_dir}/q"
    I.write_shop_days(sd, table, quarantine)
    before = _rows(spark.read.parquet(table))
    I.write_shop_days(sd, table, quarantine)
    assert _rows(spark.read.parquet(table)) == before
    assert len(before) == sd.dropDuplicates(["src_file", "src_row"]).count()
    q = spark.read.parquet(quarantine)
    assert q.where(~F.col("quarantined")).count() == 0

    ol = Tables(spark, root).order_lines
    typed = I.write_order_lines(ol, f"{scratch_dir}/ol", f"{scratch_dir}/olq")
    stored = spark.read.parquet(f"{scratch_dir}/ol")
    assert stored.count() == typed.count()
    assert spark.read.parquet(f"{scratch_dir}/olq").where(F.col("shop_code").isNotNull()).count() == 0
