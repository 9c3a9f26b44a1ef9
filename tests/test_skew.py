"""A hot key holding a third of the rows: same answers, reduced before the shuffle."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pandas as pd
from salescope.operators import yoy as Y


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_first_row_per_hot_shop_week(spark):
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        shop = "HOT" if hot else f"S{i % 97:03d}"
        week = 36 if hot else 36 + i % 4
        rows.append(("CY", shop, week, dt.date(2024, 9, 1) + dt.timedelta(days=(i * 7) % 30),
                     f"f{i % 5}", i, Decimal(i % 50), i % 7, i % 3))
    df = spark.createDataFrame(
        rows, "year string, shop_code string, iso_week int, date date, src_file string, src_row long, "
              "sales_value decimal(18,2), sales_units long, trials_activated long").repartition(8)
    got = Y.first_per_key(df, None, None, ["sales_value", "sales_units", "trials_activated"])
    assert "WindowGroupLimit" in _plan(got) and "Partial" in _plan(got)
    pdf = pd.DataFrame(rows, columns=df.columns)
    brute = (pdf.sort_values(["date", "src_file", "src_row"])
             .groupby(["year", "shop_code", "iso_week"], as_index=False).first())
    want = sorted((r.shop_code, r.iso_week, r.src_row) for r in brute.itertuples())
    assert sorted((r.shop_code, r.iso_week, r.src_row) for r in got.collect()) == want
