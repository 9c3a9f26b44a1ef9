"""Jobs on shops: restated months, causes of sales changes, open trials, next month's targets,
where shops really lie, and one clean record for each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.parsing import parse_date_text
from salescope.operators import matching as M
from salescope.operators.areas import containing_features
from salescope.operators.common import last_by, latest_shop_days, sum0
from salescope.operators.geo import typed_geocodes
from salescope.operators.orders import VERSION_ORDER
from salescope.operators.periods import working_day_calendar
from salescope.operators.regions import clean_region_labels
from salescope.plans import defaults
from salescope.sources.storage import new_folder
from salescope.sources.tables import tables

MONEY = "decimal(28,2)"
#: Statuses that end a trial, and the day that stands for "not yet".
SETTLED = ("Sold", "Returned", "Cancelled")
NEVER = dt.date(9999, 12, 31)
#: Months of history that a forecast averages.
HISTORY_MONTHS = 12


def month_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How the sums of each month changed with every day on which rows of it were loaded.

    A row adds what it changes against the row it replaces. These changes add up to the
    state at the end of any load day, so no state has to be built for each of them.
    """
    loads = Window.partitionBy("shop_code", "date").orderBy("loaded_at", "src_file", "src_row")
    measures = {"trials": "trials_activated", "units": "sales_units", "value": "sales_value"}

    def change(measure: str) -> Column:
        value = F.coalesce(F.col(measure), F.lit(0))
        return value - F.coalesce(F.lag(value).over(loads), F.lit(0))

    day = F.to_date("loaded_at")
    changes = tables(spark, root).shop_days.select(
        F.trunc("date", "MM").alias("month"), day.alias("load_day"),
        (F.row_number().over(loads) == 1).alias("first"), (F.lag(day).over(loads) < day).alias("again"),
        *(change(m).alias(name) for name, m in measures.items()),
    )
    days = changes.groupBy("month", "load_day").agg(
        F.count_if("first").alias("new_days"), F.count_if("again").alias("restated_days"),
        *(F.sum(name).alias(name) for name in measures),
    )
    upto = Window.partitionBy("month").orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
    types = {"trials": "bigint", "units": "bigint", "value": MONEY}
    return days.select(
        "month", "load_day", "new_days", "restated_days",
        *(F.sum(name).over(upto).cast(t).alias(name) for name, t in types.items()),
    )


def sales_change_drivers(spark: SparkSession, root: str, year: int = defaults.REPORT_YEAR) -> DataFrame:
    """Each region's sales change on the year before, per month, split by its causes.

    Shops with rows in one year only were ``opened`` or ``closed``. For others ``volume`` is the
    change in units at last year's value per unit, and ``price`` the rest. The causes add up
    from ``prior`` to ``actual``. Months without rows in one of the years are left out.
    """
    t = tables(spark, root)
    both = t.shop_days.where(F.col("date").between(F.lit(dt.date(year - 1, 1, 1)), F.lit(dt.date(year, 12, 31))))
    later = F.year("date") == year
    month = F.make_date(F.lit(year), F.month("date"), F.lit(1))
    shops = latest_shop_days(both).groupBy("shop_code", month.alias("month")).agg(
        F.count_if(later).alias("days"), F.count_if(~later).alias("prior_days"),
        *(
            sum0(F.when(when, F.col(measure))).cast("double").alias(name)
            for name, when, measure in (
                ("actual", later, "sales_value"), ("prior", ~later, "sales_value"),
                ("units", later, "sales_units"), ("prior_units", ~later, "sales_units"),
            )
        ),
    )
    opened, closed = F.col("prior_days") == 0, F.col("days") == 0
    change = F.col("actual") - F.col("prior")
    by_units = (F.col("units") - F.col("prior_units")) * F.col("prior") / F.nullif(F.col("prior_units"), F.lit(0.0))
    volume = F.when(opened | closed, 0.0).when(F.col("prior_units") > 0, by_units).otherwise(change)
    causes = shops.select(
        "*", F.when(opened, F.col("actual")).otherwise(0.0).alias("opened"),
        F.when(closed, -F.col("prior")).otherwise(0.0).alias("closed"), volume.alias("volume"),
    ).withColumn("price", F.when(opened | closed, 0.0).otherwise(change - F.col("volume")))
    figures = ("prior", "opened", "closed", "volume", "price", "actual")
    labels = clean_region_labels(t.shop_regions).select(F.col("code").alias("shop_code"), "region")
    # shops without a region stay until it is known which months have rows in both years
    regions = causes.join(labels, "shop_code", "left").groupBy("month", "region").agg(
        *(F.sum(c).alias(c) for c in figures), F.sum("days").alias("days"), F.sum("prior_days").alias("prior_days")
    )
    of_month = Window.partitionBy("month")
    complete = (F.sum("days").over(of_month) > 0) & (F.sum("prior_days").over(of_month) > 0)
    kept = regions.withColumn("complete", complete).where("complete and region is not null")
    total = F.grouping("region") == 1
    return kept.groupingSets([["month", "region"], ["month"]], "month", "region").agg(
        total.alias("is_total"), *(F.sum(c).alias(c) for c in figures)
    ).select("month", F.when(F.col("is_total"), "Total").otherwise(F.col("region")).alias("region"), "is_total", *figures)


def trial_backlog(spark: SparkSession, root: str, start: dt.date = defaults.CALENDAR_START,
                  end: dt.date = defaults.CALENDAR_END) -> DataFrame:
    """Pieces on trial at each shop at the end of every day, and since when the oldest is.

    A trial opens when it takes effect. It settles when a version of its line is first saved as
    sold, returned or cancelled. Lines are summed per shop, opening and settling day before
    anything is ordered by shop, so a large shop has no more rows to order than such days.
    """
    lines = tables(spark, root).order_lines.groupBy("line_id").agg(
        last_by(VERSION_ORDER, ["shop_code", "order_type", "effective_date", "quantity"]).alias("now"),
        F.to_date(F.min(F.when(F.col("status").isin(*SETTLED), F.col("modified_at")))).alias("ended"),
    )
    opens = parse_date_text(F.col("now.effective_date"))
    trials = (
        lines.where("now.order_type = 'Trial' and now.shop_code is not null")
        .select("now.shop_code", opens.alias("opens"), "now.quantity", "ended")
        .where(F.col("opens") <= F.lit(end))
        .withColumn("settles", F.when(F.col("ended").isNull(), F.lit(NEVER)).otherwise(F.greatest("opens", "ended")))
        .groupBy("shop_code", "opens", "settles").agg(sum0("quantity").alias("pieces"))
    )
    # trials of one day are the oldest from the day on which all earlier ones are settled
    by_day = Window.partitionBy("shop_code").orderBy(F.unix_date("opens"))
    earlier = F.max("settles").over(by_day.rangeBetween(Window.unboundedPreceding, -1))
    spans = trials.select(
        "*", F.greatest("opens", earlier).alias("leads"), F.max("settles").over(by_day.rangeBetween(0, 0)).alias("until"),
        (F.row_number().over(by_day) == 1).alias("first"),
    )

    def event(day: Column, **what: Column) -> Column:
        fields = {"opened": "bigint", "settled": "bigint", "oldest": "struct<opens:date,until:date>"}
        return F.struct(day.alias("day"), *(what.get(f, F.lit(None)).cast(kind).alias(f) for f, kind in fields.items()))

    oldest = F.when(F.col("leads") < F.col("until"), F.struct("opens", "until"))
    # quiet days have a row too; the first trials of a shop bring its calendar
    calendar = F.when(F.col("first"), F.sequence(F.lit(start), F.lit(end))).otherwise(F.array().cast("array<date>"))
    events = F.concat(
        F.array(event(F.col("opens"), opened=F.col("pieces")), event(F.col("settles"), settled=F.col("pieces")),
                event(F.col("leads"), oldest=oldest)),
        F.transform(calendar, lambda day: event(day)),
    )
    days = spans.select("shop_code", F.inline(events)).where(F.col("day") <= F.lit(end)).groupBy("shop_code", "day").agg(
        sum0("opened").alias("opened"), sum0("settled").alias("settled"), F.max("oldest").alias("oldest")
    )
    upto = Window.partitionBy("shop_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    leading = F.last("oldest", ignorenulls=True).over(upto)
    return days.select(
        "day", "shop_code", "opened", "settled", F.sum(F.col("opened") - F.col("settled")).over(upto).alias("open"),
        leading.alias("leading"),
    ).where(F.col("day") >= F.lit(start)).select(
        "day", "shop_code", "opened", "settled", "open",
        F.when(F.col("day") < F.col("leading.until"), F.col("leading.opens")).alias("oldest"),
    )


def shop_directory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One record per shop code from all sources, stored with a table of their conflicts.

    Texts are the latest known ones. A region comes from the region map if that has one label
    for the shop, otherwise from its latest target sheet. Shops with several labels or places go
    to ``conflicts`` beside ``shops``, both under ``out`` (a new shared folder by default).
    """
    t = tables(spark, root)
    out = out or new_folder(spark, "shop-directory")
    code = F.col("code").alias("shop_code")
    texts = ("shop_descr", "area_code", "area_manager", "shop_address", "province")
    days = latest_shop_days(t.shop_days).groupBy("shop_code").agg(
        *(F.max(F.when(F.col(c).isNotNull(), F.struct("date", c)))[c].alias(c) for c in texts),
        F.min("date").alias("first_day"), F.max("date").alias("last_day"),
    )
    # codes without a usable label or place stay, since they are shops too
    labels = t.shop_regions.select(code).distinct().join(
        clean_region_labels(t.shop_regions).groupBy(code).agg(F.array_sort(F.collect_set("region")).alias("labels")),
        "shop_code", "left",
    )
    usable = clean_region_labels(t.sales_targets).groupBy(code, "month").agg(F.collect_set("region").alias("targets"))
    sheets = t.sales_targets.select(code).distinct().join(
        usable.groupBy("shop_code").agg(F.max_by("targets", "month").alias("targets")), "shop_code", "left"
    )
    place = F.when(F.col("valid"), F.struct("latitude", "longitude"))
    places = typed_geocodes(t.shop_geocodes).groupBy("shop_code").agg(F.array_sort(F.collect_set(place)).alias("places"))
    shops = days
    for source in (labels, sheets, places):
        shops = shops.join(source, "shop_code", "full")
    mapped, planned = F.size("labels") == 1, F.size("targets") == 1
    record = shops.where("shop_code is not null").select(
        "shop_code", *texts, "first_day", "last_day",
        F.when(mapped, F.col("labels")[0]).when(planned, F.col("targets")[0]).alias("region"),
        F.when(mapped, "map").when(planned, "targets").alias("region_source"),
        F.get("places", F.lit(0))["latitude"].alias("latitude"), F.get("places", F.lit(0))["longitude"].alias("longitude"),
    )
    record.write.mode("overwrite").parquet(f"{out}/shops")
    conflicts = labels.join(places, "shop_code", "full").where("shop_code is not null and (size(labels) > 1 or size(places) > 1)")
    conflicts.write.mode("overwrite").parquet(f"{out}/conflicts")
    return spark.read.schema(record.schema).parquet(f"{out}/shops")


def target_forecast(spark: SparkSession, root: str, first: dt.date = defaults.FORECAST_START,
                    last: dt.date = defaults.FORECAST_END) -> DataFrame:
    """A draft of the target sheet: what each shop may reach in every month from first to last.

    A shop keeps its average per working day of up to twelve months before, times the working days
    of the month. Only shops with rows in the month before get a forecast, and only days before the
    month count. Net returns never give a negative target.
    """
    t = tables(spark, root)
    columns = {"tr_pieces": "trials_activated", "do_pieces": "direct_orders", "sales_u": "sales_units", "sales_eur": "sales_value"}
    number = 12 * F.year("date") + F.month("date")
    since = dt.date(first.year - 2, first.month, 1)
    until = dt.date(last.year + last.month // 12, last.month % 12 + 1, 1)
    workdays = working_day_calendar(t.public_holidays, since, until - dt.timedelta(days=1)).groupBy(number.alias("number")).agg(
        F.max("working_day").alias("workdays")
    )
    known = t.shop_days.where((F.col("date") >= F.lit(since)) & (F.col("date") < F.lit(last)))
    months = latest_shop_days(known).groupBy("shop_code", number.alias("number")).agg(
        F.trunc(F.min("date"), "MM").alias("before"), *(sum0(m).cast("double").alias(c) for c, m in columns.items())
    )
    coming = workdays.select((F.col("number") - 1).alias("number"), F.col("workdays").alias("coming"))
    history = Window.partitionBy("shop_code").orderBy("number").rangeBetween(1 - HISTORY_MONTHS, 0)

    def forecast(column: str) -> Column:
        rate = F.sum(column).over(history) / F.nullif(F.sum("workdays").over(history), F.lit(0))
        return F.greatest(F.lit(0.0), F.coalesce(rate * F.col("coming"), F.lit(0.0)))

    return months.join(workdays, "number").join(coming, "number").select(
        F.add_months("before", 1).alias("month"), F.col("shop_code").alias("code"), *(forecast(c).alias(c) for c in columns)
    ).where(F.col("month").between(F.lit(first), F.lit(last)))


def locate_shops(spark: SparkSession, root: str) -> DataFrame:
    """The province that holds each shop's coordinates, and the one that its typed text means.

    A shop with several valid places has a row for each. ``agrees`` is NULL unless both
    provinces are known.
    """
    t = tables(spark, root)
    places = typed_geocodes(t.shop_geocodes).where("valid").select("shop_code", "latitude", "longitude").distinct()
    names = M.feature_names(t.province_features).select("feature_pos", "name")
    located = containing_features(places, t.province_features).join(names, "feature_pos").groupBy("latitude", "longitude").agg(
        F.min_by("name", "feature_pos").alias("located")
    )
    # a shop's latest date decides, also where its text is NULL
    texts = latest_shop_days(t.shop_days).groupBy("shop_code").agg(F.max_by("province", "date").alias("province"))
    typed = M.with_resolved_province(texts, M.resolve_province(texts, t.province_features))
    return (
        places.join(located, ["latitude", "longitude"], "left")
        .join(typed.select("shop_code", F.col("resolved").alias("typed")), "shop_code", "left")
        .select("shop_code", "latitude", "longitude", "located", "typed", (F.col("located") == F.col("typed")).alias("agrees"))
    )
