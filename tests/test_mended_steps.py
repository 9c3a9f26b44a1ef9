"""Jobs fed in parts, features without names, the February after a leap year."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salescope.operators import matching as M
from salescope.sources import ingest as I
from salescope.sources.tables import Tables


def _rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_unnamed_feature_does_not_shift_names(spark):
    features = spark.createDataFrame(
        [(0, (None, "00", "x"), "{}"), (1, ("Palencia", "34", "x"), "{}"), (2, ("Girona", "17", "x"), "{}")],
        "feature_pos int, properties struct<name:string,cod_prov:string,community:string>, geometry string",
    )
    found = M.match_fuzzy(spark.createDataFrame([("Palensia",)], "province string"), features).collect()
    assert [r.feature_name for r in found] == ["Palencia"]


@pytest.mark.parametrize("table", ["shop_days", "order_lines"])
def test_loading_file_by_file_equals_one_load(spark, scratch_dir, table):
    rows = getattr(Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")), table)
    write, file = (
        (I.write_shop_days, "src_file") if table == "shop_days" else (I.write_order_lines, "extract_file")
    )
    whole, parts = f"{scratch_dir}/whole", f"{scratch_dir}/parts"
    write(rows, whole, f"{scratch_dir}/q1")
    for part in (F.pmod(F.hash(file), F.lit(3)) == k for k in range(3)):
        write(rows.where(part), parts, f"{scratch_dir}/q2")
    assert _rows(spark.read.parquet(parts)) == _rows(spark.read.parquet(whole))
