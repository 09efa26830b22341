"""Persisted results of file ingestion."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.functions.totals import count_sum
from sellerbooks.sinks.periods import Periods, replace_periods
from sellerbooks.sinks.table import Table
from sellerbooks.sources.report_files import FILE_IDENTITY, LOADED

logger = logging.getLogger(__name__)


class FileLoad:
    """The persisted output of a file reader: the loaded rows, and the rejected files that produced no rows.

    Both are stored in a single write, with each rejected file recorded as a row with its ``status``. Files are thus
    decoded only once, and data is always published together with its rejects. Replacing individual periods requires
    ``by_period`` partitioning; disable it for one-off loads to write fewer files.
    """

    def __init__(self, spark: SparkSession, path: str, by_period: bool = True):
        self.table = Table(spark, path, partition_by=["period"] if by_period else [])

    def replace(self, df: DataFrame, periods: Periods = None) -> DataFrame:
        """Overwrite ``periods`` with a reader's output, log rejects and parse failures, and return the loaded rows."""
        stored_df = replace_periods(self.table, df, periods)
        bad_amounts_expr = (
            "n_bad_amounts" if "n_bad_amounts" in stored_df.columns else "0"
        )
        errors_df = stored_df.filter(f"status != '{LOADED}' OR {bad_amounts_expr} > 0")
        for status, n_rows, n_bad in (
            errors_df.groupBy("status")
            .agg(F.count("*"), count_sum(bad_amounts_expr))
            .collect()
        ):
            if status != LOADED:
                logger.warning(
                    "%d file(s) gave no rows (%s); they are listed in %s",
                    n_rows,
                    status,
                    self.table.path,
                )
            if n_bad:
                logger.warning(
                    "%d amount(s) could not be parsed; see n_bad_amounts in %s",
                    n_bad,
                    self.table.path,
                )
        return stored_df.filter(F.col("status") == LOADED)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a reader's output tagged with ``batch_id``, skipping micro-batches that are already committed."""
        if not self.table.has_batch(batch_id):
            self.table.append(
                df.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
            )

    def rows(self) -> DataFrame:
        """Return the loaded data rows."""
        return self.table.read().filter(F.col("status") == LOADED)

    def rejects(self) -> DataFrame:
        """Return the files that produced no rows, with the reason in ``status``."""
        return (
            self.table.read()
            .filter(F.col("status") != LOADED)
            .select(*FILE_IDENTITY, "status")
        )

    def audit(self, extra_aggs: Sequence[Column] = ()) -> DataFrame:
        """Summarize each file with its ``status``, ``n_rows`` and any aggregates in ``extra_aggs``."""
        n_rows = F.count_if(F.col("status") == LOADED).alias("n_rows")
        return (
            self.table.read().groupBy(*FILE_IDENTITY, "status").agg(n_rows, *extra_aggs)
        )
