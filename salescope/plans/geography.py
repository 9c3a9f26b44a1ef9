"""Province resolution, the province map and shop markers.

Province texts are resolved once per distinct spelling (matching never looks
at rows, only at spellings) and joined to month-to-date sums per spelling and
shop. Only jobs that return single rows join the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import geo as G
from salescope.operators import matching as M
from salescope.operators import periods as P
from salescope.operators.regions import attach_region
from salescope.plans import defaults
from salescope.sources.schemas import ZERO_FILLED_MEASURES
from salescope.sources.tables import Tables, tables


def resolution(t: Tables, prefer_exact: bool = False) -> DataFrame:
    return M.resolve_province(M.province_texts(t.shop_days), t.province_features,
                              prefer_exact=prefer_exact)


def _month_resolution(t: Tables, as_of) -> DataFrame:
    """The spellings of the report month, resolved.

    A text resolves the same way whatever other texts exist, so the date filter reaches
    the Parquet reader and the rest of the history is not read.
    """
    month = F.col("date").between(F.lit(P.month_start(as_of)), F.lit(P.month_end(as_of)))
    texts = t.shop_days.where(month).select("province").distinct()
    return M.resolve_province(texts, t.province_features)


def cy_rows_resolved(t: Tables, as_of=defaults.AS_OF) -> DataFrame:
    """Current-year month-to-date rows (identical rows once) with ``resolved``."""
    cy = P.mtd_year(P.month_to_date(t.shop_days, as_of), "CY")
    return M.with_resolved_province(cy, _month_resolution(t, as_of))


def cy_sums_resolved(t: Tables, as_of=defaults.AS_OF, by: tuple[str, ...] = ("shop_code",)) -> DataFrame:
    """Current-year month-to-date sums per province text and ``by``, with ``resolved``.

    ``days`` counts the summed rows. Rows are summed before their texts are resolved, so
    the join on hand-typed text, where one province may hold most rows, sees only sums.
    """
    cy = P.mtd_year(P.month_to_date(t.shop_days, as_of), "CY")
    return M.with_resolved_province(shop_sums(cy, "province", *by), _month_resolution(t, as_of))


def shop_sums(rows: DataFrame, *by: str) -> DataFrame:
    """The measures of shop days summed per ``by``, and the number of rows as ``days``."""
    measures = (*ZERO_FILLED_MEASURES, "agenda_appointments", "opportunity_tests")
    sums = (F.sum(m).alias(m) for m in measures)
    return rows.groupBy(*by).agg(*sums, F.count(F.lit(1)).alias("days"))


def match_contains(spark: SparkSession, root: str) -> DataFrame:
    """First map feature containing, or contained in, each province text."""
    t = tables(spark, root)
    return M.match_contains(M.province_texts(t.shop_days), t.province_features)


def match_fuzzy(spark: SparkSession, root: str) -> DataFrame:
    """Most similar feature for texts without a containment hit (ratio >= 0.6)."""
    t = tables(spark, root)
    return M.match_fuzzy(M.province_texts(t.shop_days), t.province_features)


def resolve_province(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct province text resolved to a map name, with the method used."""
    return resolution(tables(spark, root))


def resolve_province_prefer_exact(spark: SparkSession, root: str) -> DataFrame:
    """Resolution that prefers a case-insensitive exact feature name."""
    return resolution(tables(spark, root), prefer_exact=True)


def unmatched_provinces(spark: SparkSession, root: str) -> DataFrame:
    """Resolved names that are not a feature's name, with their source texts."""
    t = tables(spark, root)
    return M.unmatched_provinces(resolution(t), t.province_features)


def scope_to_province(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                      province: str | None = defaults.PROVINCE) -> DataFrame:
    """Current-year month-to-date rows of one resolved province (all when absent)."""
    rows = cy_rows_resolved(tables(spark, root), as_of)
    return G.scope_to_province(rows, province).select(
        "shop_code", "date", "src_file", "src_row", "province", "resolved"
    )


def _summary(t: Tables, as_of) -> DataFrame:
    return G.province_summary(cy_sums_resolved(t, as_of))


def province_summary(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Month-to-date sales, distinct shops and sales per shop by resolved province."""
    return _summary(tables(spark, root), as_of)


def quartile_breaks(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Min, interpolated quartiles and max of the province totals."""
    return G.quartile_breaks(_summary(tables(spark, root), as_of))


def quartile_band(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Each province's quartile band and position inside it."""
    s = _summary(tables(spark, root), as_of)
    return G.quartile_band(s, G.quartile_breaks(s))


def enrich_features(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Every feature with the totals of the first province matching it by containment."""
    t = tables(spark, root)
    return G.enrich_features(t.province_features, _summary(t, as_of))


def province_map(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                 match: str = "contains") -> DataFrame:
    """Per feature: sales, shops, average, quartile band and geometry."""
    t = tables(spark, root)
    s = _summary(t, as_of)
    return G.province_map(t.province_features, s, G.quartile_breaks(s), match)


def province_map_exact_match(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Province map where a feature only takes the province resolved to its exact name."""
    return province_map(spark, root, as_of, match="exact")


def shop_markers(spark: SparkSession, root: str, as_of=defaults.AS_OF,
                 province: str | None = defaults.PROVINCE) -> DataFrame:
    """One marker per scoped row with coordinates, value, band and label."""
    t = tables(spark, root)
    rows = G.scope_to_province(cy_rows_resolved(t, as_of), province)
    return G.shop_markers(rows, t.shop_geocodes, G.quartile_breaks(_summary(t, as_of)))


def attach_coordinates(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Current-year month-to-date rows with the shop's parsed coordinates."""
    t = tables(spark, root)
    cy = P.mtd_year(P.month_to_date(t.shop_days, as_of), "CY")
    return G.attach_coordinates(cy, t.shop_geocodes).select(
        "shop_code", "date", "src_file", "src_row", "latitude", "longitude"
    )


def missing_geocodes(spark: SparkSession, root: str, as_of=defaults.AS_OF) -> DataFrame:
    """Current-year month-to-date rows lacking a usable latitude or longitude."""
    t = tables(spark, root)
    cy = P.mtd_year(P.month_to_date(t.shop_days, as_of), "CY")
    return G.missing_geocodes(cy, t.shop_geocodes)


def attach_region_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct shop-day row with its raw region label (left join, fan-out kept)."""
    t = tables(spark, root)
    rows = t.shop_days.dropDuplicates(["src_file", "src_row"])
    return attach_region(rows, t.shop_regions).select(
        "shop_code", "date", "src_file", "src_row", "region"
    )
