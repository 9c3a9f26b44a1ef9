"""Readers for the extracts stored as parquet tables under one root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import orders as O
from salescope.sources import ingest as I
from salescope.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract with its declared schema (no inference pass)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the extracts under one root folder.

    Each attribute is a fresh scan, so Catalyst prunes columns and pushes
    filters into every use separately.
    """

    spark: SparkSession
    root: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def shop_days(self) -> DataFrame:
        return self._read("shop_days")

    @property
    def order_lines(self) -> DataFrame:
        return self._read("order_lines")

    @property
    def shop_regions(self) -> DataFrame:
        return self._read("shop_regions")

    @property
    def shop_geocodes(self) -> DataFrame:
        return self._read("shop_geocodes")

    @property
    def sales_targets(self) -> DataFrame:
        return self._read("sales_targets")

    @property
    def pacing_rates(self) -> DataFrame:
        return self._read("pacing_rates")

    @property
    def province_features(self) -> DataFrame:
        return self._read("province_features")

    @property
    def public_holidays(self) -> DataFrame:
        return self._read("public_holidays")


def tables(spark: SparkSession, root: str | Tables) -> Tables:
    """The tables a job reads: extracts under a folder, or tables that are given as such."""
    return root if isinstance(root, Tables) else Tables(spark, root)


@dataclass(frozen=True)
class StoredTables(Tables):
    """The typed tables that an ingest has stored under ``stored``, for the reports.

    Shop days, order lines, targets, geocodes and province features come from there. Lines
    set aside for lacking a shop are included: such a version still replaces older ones of
    its line. The region map and the pacing rates are read from the extracts.
    """

    stored: str

    def _typed(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.stored}/{name}")

    @property
    def shop_days(self) -> DataFrame:
        return self._typed("shop_days", I.ingest_shop_days(super().shop_days).schema)

    @property
    def order_lines(self) -> DataFrame:
        typed, aside = I.ingest_order_lines(super().order_lines)
        kept = self._typed("order_lines", typed.schema).select(O.ORDER_COLUMNS)
        return kept.union(self._typed("order_lines_without_shop", aside.schema).select(O.typed_columns()))

    @property
    def sales_targets(self) -> DataFrame:
        return self._typed("sales_targets", I.ingest_sales_targets(super().sales_targets).schema)

    @property
    def shop_geocodes(self) -> DataFrame:
        return self._typed("shop_geocodes", I.ingest_geocodes(super().shop_geocodes).schema)

    @property
    def province_features(self) -> DataFrame:
        typed = self._typed("province_features", I.ingest_province_features(super().province_features).schema)
        return typed.withColumn("properties", F.struct("name", "cod_prov"))


def store_typed_tables(extracts: Tables, out: str) -> StoredTables:
    """Type all extracts and store them under ``out``, rows set aside in tables beside them."""
    I.write_shop_days(extracts.shop_days, f"{out}/shop_days", f"{out}/shop_days_without_calendar")
    I.write_order_lines(extracts.order_lines, f"{out}/order_lines", f"{out}/order_lines_without_shop")
    I.write_sales_targets(extracts.sales_targets, f"{out}/sales_targets")
    I.write_geocodes(extracts.shop_geocodes, f"{out}/shop_geocodes")
    I.write_province_features(extracts.province_features, f"{out}/province_features")
    return StoredTables(extracts.spark, extracts.root, out)
