"""Schemas and readers for the input tables in a data folder."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.filesystem import Folder
from sellerbooks.schema import MONEY_TYPE, SETTLEMENT_COLUMNS
from sellerbooks.sinks.table import Table
from sellerbooks.sources.downloads import read_downloads
from sellerbooks.sources.folders import list_downloads
from sellerbooks.sources.report_files import (
    FILE_IDENTITY,
    filter_by_families,
    summarize_files,
)

_ARCHIVE_KEYS = "row_id bigint, period string, file_name string, loaded_at timestamp"

SCHEMAS = {
    "report_files": "file_id bigint, period string, file_name string, modified_at timestamp, content binary",
    "settlement_rows": f"{_ARCHIVE_KEYS}, country string, account string, "
    + ", ".join(f"{name} string" for name in SETTLEMENT_COLUMNS),
    "ad_rows": f"""{_ARCHIVE_KEYS}, family string, country string, account string, report_date date,
        campaign_name string, advertised_sku string, asin string, impressions bigint, clicks bigint,
        spend {MONEY_TYPE}, sales {MONEY_TYPE}, orders bigint, units bigint, sku_sales {MONEY_TYPE}, sku_units bigint,
        other_sku_sales {MONEY_TYPE}, other_sku_units bigint""",
    "product_codes": "product_id bigint, sku string, asin string, model_no string",
    "product_changes": """change_id bigint, product_id bigint, op string, sku string, asin string,
        model_no string, changed_at timestamp""",
    "type_rules": "rule_id bigint, country string, type string, description string, transaction_type string",
    "column_map": "map_id bigint, org_column_name string, new_column_name string",
}

# Manually maintained dimension tables used to enrich reports.
DIMENSIONS = ("product_codes", "type_rules", "column_map")


class DataFolder:
    """A folder that stores each input either as ``<name>.parquet`` or as a published table ``<name>``.

    ``report_files`` may also be a folder of raw downloads: ``report_files/<period>/<file>``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._folder = Folder(spark, self.path)

    def read(self, table_name: str) -> DataFrame:
        """Read an input table by name."""
        return (
            self.report_files()
            if table_name == "report_files"
            else self._stored(table_name)
        )

    def report_files(
        self,
        periods: Sequence[str] | None = None,
        families: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the reports for the given periods and families (all by default). Other folders are not scanned."""
        files = self._chosen_files(periods, families)
        return files if "content" in files.columns else read_downloads(files)

    def file_names(self, periods: Sequence[str] | None = None) -> DataFrame:
        """Return the ``file_id``, ``period`` and ``file_name`` of each report without opening any of them."""
        files = self._chosen_files(periods, None)
        return (summarize_files(files) if "content" in files.columns else files).select(
            *FILE_IDENTITY
        )

    def _chosen_files(
        self, periods: Sequence[str] | None, families: Sequence[str] | None
    ) -> DataFrame:
        """Return the matching stored reports, or a listing of the downloads if there is no stored table."""
        downloads_path = f"{self.path}/report_files"
        if (
            not self._folder.has("report_files.parquet")
            and not Table(self.spark, downloads_path).exists()
        ):
            return list_downloads(self.spark, downloads_path, periods, families)
        files = self._stored("report_files")
        files = (
            files
            if periods is None
            else files.filter(F.col("period").isin(list(periods)))
        )
        return files if families is None else filter_by_families(files, families)

    def _stored(self, table_name: str) -> DataFrame:
        if self._folder.has(f"{table_name}.parquet"):
            return self.spark.read.schema(SCHEMAS[table_name]).parquet(
                f"{self.path}/{table_name}.parquet"
            )
        return Table(self.spark, f"{self.path}/{table_name}").read()

    @cached_property
    def files(self) -> DataFrame:
        """Downloaded reports, one row per file."""
        return self.read("report_files")

    @cached_property
    def settlements(self) -> DataFrame:
        """Archived settlement rows, with values as unparsed strings."""
        return self.read("settlement_rows")

    @cached_property
    def ads(self) -> DataFrame:
        """Archived ad report rows."""
        return self.read("ad_rows")

    @cached_property
    def products(self) -> DataFrame:
        """The product catalogue."""
        return self.read("product_codes")

    @cached_property
    def product_changes(self) -> DataFrame:
        """Product changes not yet applied to the catalogue."""
        return self.read("product_changes")

    @cached_property
    def rules(self) -> DataFrame:
        """Rules that classify settlement rows by transaction type."""
        return self.read("type_rules")

    @cached_property
    def column_map(self) -> DataFrame:
        """Mappings from report headers to canonical column names."""
        return self.read("column_map")
