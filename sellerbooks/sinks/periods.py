"""Partition overwrites by period that preserve the periods outside the current run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.operators.export import list_labelled_pools, align_pool_columns
from sellerbooks.operators.partitioning import sort_for_write
from sellerbooks.operators.statement import STATEMENT_KEY
from sellerbooks.schema import ACCOUNT_PERIOD_KEY
from sellerbooks.sinks.table import Table

# The selected periods, or None for all periods.
Periods = Sequence[str] | None


def replace_periods(table: Table, df: DataFrame, periods: Periods) -> DataFrame:
    """Overwrite ``periods`` of a period-partitioned table with ``df`` and return the rows as stored."""
    if periods is None:
        return table.replace(df)
    table.publish_sections(df, periods)
    return table.read(F.col("period").isin([*periods]))


class LabelledSummary:
    """The accounting department's copy of the statement, sorted and partitioned by period, country and account.

    It has a column for every pool seen in any period since the last full overwrite, so that all periods share one
    schema. Pools that do not occur in a period are filled with zeros.
    """

    def __init__(self, spark: SparkSession, path: str, periods: Periods):
        self._table = Table(spark, path, partition_by=ACCOUNT_PERIOD_KEY)
        self._periods = periods
        is_incremental = periods is not None and self._table.exists()
        self._other_periods = (
            self._table.read(~F.col("period").isin([*periods]))
            if is_incremental
            else None
        )

    def stored_pools(self) -> list[str]:
        """Return the pools in the stored schema. New periods need a column for each, even if they have no such pool."""
        return (
            []
            if self._other_periods is None
            else list_labelled_pools(self._other_periods)
        )

    def publish(self, summary_df: DataFrame) -> None:
        """Overwrite the selected periods. Other periods are rewritten only if a new pool adds a column."""
        if self._other_periods is None:
            self._table.publish(sort_for_write(summary_df, STATEMENT_KEY))
        elif list_labelled_pools(summary_df) == self.stored_pools():
            self._table.publish_sections(
                sort_for_write(summary_df, STATEMENT_KEY), self._periods
            )
        else:
            aligned_df = align_pool_columns(summary_df, self._other_periods)
            self._table.publish(
                sort_for_write(summary_df.union(aligned_df), STATEMENT_KEY)
            )
