"""Year-on-year comparison by shop and ISO week.

Each year's month-to-date rows are reduced to one row per (shop, ISO week) --
the first by date, then source position -- and the two years are paired on
shop and week.  The reduction is a ``row_number() == 1`` filter, which Spark
plans with a per-key limit on the map side of the shuffle, so a shop-week
holding a large share of the rows is cut down before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.ratios import change_pct
from salescope.operators.common import sum0, top_row_per_key

# Measures carried into a shop-week pair.
PAIR_MEASURES = [
    "sales_value",
    "sales_units",
    "appointments_completed",
    "appointments_cancelled",
    "trials_activated",
    "trials_closed",
    "trial_sales",
    "agenda_appointments",
    "opportunity_tests",
]
# Measures whose year-on-year change is reported.
CHANGE_MEASURES = PAIR_MEASURES[:7]
# The funnel metrics a weekly trend can show.
FUNNEL_METRICS = [
    "agenda_appointments",
    "opportunity_tests",
    "trials_activated",
    "trials_closed",
    "trial_sales",
]
WEEK_ORDER = ["date", "src_file", "src_row"]


def first_per_key(rows: DataFrame, keys: list[str] | None = None,
                  order: list[str] | None = None,
                  payload: list[str] | None = None) -> DataFrame:
    """The first row of each key group by ``order`` (NULL keys form their own group)."""
    keys = keys or ["year", "shop_code", "iso_week"]
    order = order or WEEK_ORDER
    if payload is None:
        payload = [c for c in rows.columns if c not in keys and c not in order]
    first = top_row_per_key(rows, keys, [F.col(c).asc() for c in order])
    return first.select(*keys, *order, *payload)


def flag_duplicates(rows: DataFrame, keys: list[str] | None = None,
                    order: list[str] | None = None) -> DataFrame:
    """Add is_duplicate: false for the first row of each key group, true after.

    The first row's position per group is found with an aggregate and joined
    back with null-safe key equality; adaptive execution splits a skewed key
    of the large side.
    """
    keys = keys or ["shop_code", "iso_week"]
    order = order or WEEK_ORDER
    firsts = rows.groupBy(*keys).agg(
        F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    )
    firsts = firsts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_first")
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(firsts[f"_k_{k}"])
        cond = c if cond is None else cond & c
    j = rows.join(firsts, cond, "left")
    is_first = F.struct(*[F.col(c) for c in order]) == F.col("_first")
    return j.withColumn("is_duplicate", ~is_first).drop("_first", *[f"_k_{k}" for k in keys])


def _year_firsts(mtd: DataFrame, year: str, texts: tuple[str, ...] = ()) -> DataFrame:
    y = mtd.where(F.col("year") == year)
    return first_per_key(y, ["shop_code", "iso_week"], WEEK_ORDER, [*PAIR_MEASURES, *texts])


def pair_shop_weeks(mtd: DataFrame, reduce: str = "first", texts: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of CY and PY shop-weeks with both years' measures (NULL as 0).

    ``reduce='first'`` keeps the first row of each shop-week; ``reduce='sum'``
    sums the week's rows instead.  NULL weeks never pair.  ``texts`` names
    columns of the first current-year row to keep.
    """
    if texts and reduce != "first":
        raise ValueError("texts can be kept of first rows only")
    if reduce == "first":
        cy = _year_firsts(mtd, "CY", texts)
        py = _year_firsts(mtd, "PY")
    elif reduce == "sum":
        def summed(year: str) -> DataFrame:
            y = mtd.where((F.col("year") == year) & F.col("iso_week").isNotNull())
            return y.groupBy("shop_code", "iso_week").agg(*[sum0(m).alias(m) for m in PAIR_MEASURES])
        cy, py = summed("CY"), summed("PY")
    else:
        raise ValueError("reduce must be 'first' or 'sum'")

    def side(df: DataFrame, suffix: str) -> DataFrame:
        return df.select(
            "shop_code", "iso_week",
            *[F.coalesce(F.col(m), F.lit(0)).cast(df.schema[m].dataType).alias(f"{m}_{suffix}")
              for m in PAIR_MEASURES],
            *[c for c in texts if suffix == "cy"],
        )

    pairs = side(cy, "cy").join(side(py, "py"), ["shop_code", "iso_week"], "inner")
    cols = ["shop_code", "iso_week"]
    for m in PAIR_MEASURES:
        cols += [f"{m}_cy", f"{m}_py"]
    return pairs.select(*cols, *texts)


def pair_changes(pairs: DataFrame) -> DataFrame:
    """shop_code, iso_week and the change_pct of the seven change measures."""
    return pairs.select(
        "shop_code", "iso_week",
        *[change_pct(f"{m}_cy", f"{m}_py").alias(f"{m}_change") for m in CHANGE_MEASURES],
    )


def attach_changes(cy_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every CY row with its shop-week's changes (NULL when the week has no pair)."""
    ch = pair_changes(pairs).withColumnsRenamed({"shop_code": "_c_shop", "iso_week": "_c_week"})
    cond = (cy_rows["shop_code"] == ch["_c_shop"]) & (cy_rows["iso_week"] == ch["_c_week"])
    return cy_rows.join(ch, cond, "left").drop("_c_shop", "_c_week")


def weekly_sums(pairs: DataFrame, metric: str) -> DataFrame:
    """iso_week, cy, py: sums of one metric over each week's pairs."""
    if metric not in FUNNEL_METRICS:
        raise ValueError(f"metric must be one of {FUNNEL_METRICS}")
    return pairs.groupBy("iso_week").agg(
        sum0(f"{metric}_cy").cast("bigint").alias("cy"),
        sum0(f"{metric}_py").cast("bigint").alias("py"),
    )


def fill_week_gaps(weekly: DataFrame, value_cols: list[str] | None = None) -> DataFrame:
    """Every week from the lowest to the highest present; missing weeks are 0."""
    value_cols = value_cols or ["cy", "py"]
    spine = weekly.agg(F.min("iso_week").alias("lo"), F.max("iso_week").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("iso_week")
    )
    out = spine.join(weekly, "iso_week", "left")
    return out.select(
        F.col("iso_week").cast("int").alias("iso_week"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in value_cols],
    )


def weekly_trend_all(pairs: DataFrame) -> DataFrame:
    """metric, iso_week, cy, py for all five funnel metrics over one week spine."""
    sums = pairs.groupBy("iso_week").agg(
        *[sum0(f"{m}_{y}").cast("bigint").alias(f"{m}_{y}") for m in FUNNEL_METRICS for y in ("cy", "py")]
    )
    cols = [f"{m}_{y}" for m in FUNNEL_METRICS for y in ("cy", "py")]
    filled = fill_week_gaps(sums, cols)
    return filled.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.col("iso_week").alias("iso_week"),
                        F.col(f"{m}_cy").alias("cy"),
                        F.col(f"{m}_py").alias("py"),
                    )
                    for m in FUNNEL_METRICS
                ]
            )
        )
    )


def weekly_trend_by(pairs: DataFrame, group: str) -> DataFrame:
    """``group``, metric, iso_week, cy, py for all funnel metrics, without missing weeks.

    Each group has weeks of its own: from its lowest to its highest with pairs.
    """
    figures = [f"{m}_{y}" for m in FUNNEL_METRICS for y in ("cy", "py")]
    sums = pairs.groupBy(group, "iso_week").agg(*[sum0(c).cast("bigint").alias(c) for c in figures])
    weeks = sums.groupBy(group).agg(F.sequence(F.min("iso_week"), F.max("iso_week")).alias("weeks"))
    filled = weeks.select(group, F.explode("weeks").alias("iso_week")).join(sums, [group, "iso_week"], "left")
    return filled.select(group, F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col("iso_week").cast("int").alias("iso_week"),
                 *[F.coalesce(F.col(f"{m}_{y}"), F.lit(0)).cast("bigint").alias(y) for y in ("cy", "py")])
        for m in FUNNEL_METRICS
    ])))


def reconcile_join(cy_firsts: DataFrame, pairs: DataFrame) -> DataFrame:
    """before, after, difference of CY sales around the year pairing (one pass)."""
    money = "decimal(28,2)"
    a = cy_firsts.select(
        F.coalesce("sales_value", F.lit(0)).cast(money).alias("b"),
        F.lit(0).cast(money).alias("a"),
    )
    b = pairs.select(
        F.lit(0).cast(money).alias("b"),
        F.col("sales_value_cy").cast(money).alias("a"),
    )
    s = a.unionByName(b).agg(sum0("b").alias("before"), sum0("a").alias("after"))
    return s.select(
        F.col("before").cast(money).alias("before"),
        F.col("after").cast(money).alias("after"),
        (F.col("before") - F.col("after")).cast(money).alias("difference"),
    )
