"""Tables maintained incrementally through batch upserts.

Each merge compares a batch with the target table and writes only newer records. Merges are therefore
idempotent, independent of batch order, and safe to retry after a failure.
"""

from pyspark.sql import DataFrame, SparkSession

from sellerbooks.operators.catalog import (
    products_to_changes,
    get_active_products,
    filter_newer_changes,
)
from sellerbooks.operators.deliveries import find_new_deliveries
from sellerbooks.operators.joins import Lookup
from sellerbooks.operators.ledger import build_ledger
from sellerbooks.operators.normalize import normalize_settlements
from sellerbooks.operators.partitioning import split_into_batches, ensure_parallelism
from sellerbooks.operators.periods import build_period_filter
from sellerbooks.operators.statement import (
    build_statement,
    merge_sums,
    compute_statement_sums,
)
from sellerbooks.schema import (
    ACCOUNT_PERIOD_KEY,
    AD_METRICS,
    DELIVERY_KEY,
    FILE_KEY,
    PRODUCT_AD_METRICS,
)
from sellerbooks.session import checkpoint, resolve_work_dir
from sellerbooks.sinks.table import Table
from sellerbooks.sources.tables import DataFolder


class StoredCatalog:
    """The product catalogue table. Deletes leave tombstones so that late-arriving older changes cannot undo them."""

    def __init__(self, spark: SparkSession, path: str):
        self.entries = Table(spark, path, keys=["product_id"])

    def start_from(self, products: DataFrame) -> None:
        """Write the initial catalogue snapshot if the table does not exist."""
        if not self.entries.exists():
            self.entries.publish(products_to_changes(products))

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of inserts, updates and deletes."""
        existing = self.entries.read_keys(changes.select("product_id").distinct())
        newer_changes = checkpoint(filter_newer_changes(changes, existing))
        if not newer_changes.isEmpty():
            self.entries.upsert(newer_changes)

    def read(self) -> DataFrame:
        """Return the active products, each with the ``change_id`` of its latest change."""
        return get_active_products(self.entries.read())


class StoredAdRows:
    """A table of the ad rows from each file's latest delivery."""

    def __init__(self, spark: SparkSession, path: str):
        self.rows = Table(spark, path, keys=FILE_KEY, partition_by=["period"])

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of complete deliveries, replacing all affected files in a single commit."""
        history = (
            self.rows.history(build_period_filter(batch))
            if self.rows.exists()
            else None
        )
        new_deliveries = checkpoint(find_new_deliveries(batch, history))
        if history is None or not new_deliveries.isEmpty():
            self.rows.upsert(
                Lookup(new_deliveries, DELIVERY_KEY).join(batch, "left_semi")
            )

    def read(self) -> DataFrame:
        """Return the current ad rows."""
        return self.rows.read()


class StoredStatement:
    """A statement table built from each settlement file's latest delivery.

    Per-file sums are stored alongside it. When a file is replaced, the affected accounts are recomputed from
    those sums, without rescanning the lines of other files.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: DataFrame, products: DataFrame
    ):
        self.rules = rules
        self.products = products
        self.file_sums = Table(
            spark, f"{path}/file_sums", keys=FILE_KEY, partition_by=["period"]
        )
        self.statement = Table(
            spark, f"{path}/statement", keys=ACCOUNT_PERIOD_KEY, partition_by=["period"]
        )

    def merge(self, batch: DataFrame) -> None:
        """Update the statement from a batch of complete deliveries of raw settlement rows."""
        period_filter = build_period_filter(batch)
        history = (
            self.file_sums.history(period_filter) if self.file_sums.exists() else None
        )
        new_deliveries = Lookup(
            checkpoint(find_new_deliveries(batch, history)), DELIVERY_KEY
        )
        if history is not None and new_deliveries.table.isEmpty():
            return
        new_sums = self._sums_by_file(
            new_deliveries.join(ensure_parallelism(batch, "row_id"), "left_semi")
        )

        current_sums, affected_keys = new_sums, None
        if history is not None:
            changed_files = Lookup(
                new_deliveries.table.select(*FILE_KEY),
                FILE_KEY,
                sized_by=new_deliveries,
            )
            changed_sums = new_sums.unionByName(
                changed_files.join(history, "left_semi")
            )
            affected_keys = checkpoint(
                changed_sums.select(*ACCOUNT_PERIOD_KEY).distinct()
            )
            existing = Lookup(affected_keys, ACCOUNT_PERIOD_KEY).join(
                self.file_sums.read(period_filter), "left_semi"
            )
            current_sums = new_sums.unionByName(
                changed_files.join(existing, "left_anti")
            )
        # Commit the sums last: the deliveries count as new until then, so retrying the batch recovers from a
        # failure between the two commits.
        self.statement.upsert(
            build_statement(checkpoint(merge_sums(current_sums))), cleared=affected_keys
        )
        self.file_sums.upsert(new_sums)

    def read(self) -> DataFrame:
        """Return the current statement."""
        return self.statement.read()

    def _sums_by_file(self, rows: DataFrame) -> DataFrame:
        # Keep unmatched lines so that a delivery is recorded even if none of its lines match a rule.
        ledger = build_ledger(
            normalize_settlements(rows), self.rules, keep_unmatched=True
        )
        return checkpoint(
            compute_statement_sums(
                ledger, self.products, also_by=["file_name", "loaded_at"]
            )
        )


def catalog_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Initialize the catalogue table and merge all pending changes into it in batches."""
    data = DataFolder(spark, data_dir)
    catalog = StoredCatalog(spark, f"{resolve_work_dir(spark, output_dir)}/catalog")
    catalog.start_from(data.products)
    for batch in split_into_batches(data.product_changes, "change_id", n_batches):
        catalog.merge(batch)
    return catalog.read()


def ad_redelivery_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert the ad archive in batches, replacing the earlier rows of each redelivered file."""
    target = StoredAdRows(
        spark, f"{resolve_work_dir(spark, output_dir)}/current_ad_rows"
    )
    for batch in split_into_batches(
        DataFolder(spark, data_dir).ads, "loaded_at", n_batches
    ):
        target.merge(batch)
    return target.read().drop(*set(PRODUCT_AD_METRICS) - set(AD_METRICS))


def statement_redelivery_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Merge the settlement archive into the statement table, recomputing only the accounts each batch affects."""
    data = DataFolder(spark, data_dir)
    target = StoredStatement(
        spark,
        f"{resolve_work_dir(spark, output_dir)}/current_statement",
        data.rules,
        data.products,
    )
    for batch in split_into_batches(data.settlements, "loaded_at", n_batches):
        target.merge(batch)
    return target.read()
