"""Helpers for partitioning DataFrames and splitting them into batches."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerbooks.session import get_shuffle_partitions

_NUM_TASK_GROUPS = 256


def tasks_per_core(df: DataFrame) -> float:
    """Return the number of scan partitions per cluster core."""
    return df.rdd.getNumPartitions() / df.sparkSession.sparkContext.defaultParallelism


def repartition_by_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition ``df`` into one partition per core."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if at least half the cores would be idle."""
    return repartition_by_cores(df, *keys) if tasks_per_core(df) <= 0.5 else df


def sort_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort rows for writing. Range partitioning keeps a small group in one file and splits large ones across tasks."""
    return df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)


def task_group_id() -> Column:
    """Return a column that assigns each scan task to one of ``_NUM_TASK_GROUPS`` groups.

    Every task emits a full sketch per key. Merging by this column first prevents the sketches of a
    very large scan from all being shuffled to the single task that handles a hot key.
    """
    return F.pmod(F.spark_partition_id(), _NUM_TASK_GROUPS).alias("task_group")


def split_into_batches(df: DataFrame, column: str, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of a non-null timestamp or integer column.

    Every row is in exactly one batch, and rows with equal values stay together.
    """
    return [
        df.filter(condition) for condition in build_batch_filters(df, column, n_batches)
    ]


def build_batch_filters(df: DataFrame, column: str, n_batches: int) -> list[Column]:
    """Return the filter condition for each batch of ``split_into_batches``."""
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    numeric_col = F.unix_micros(column) if is_timestamp else F.col(column)
    min_value, max_value = df.select(F.min(numeric_col), F.max(numeric_col)).first()
    if min_value is None:
        return [F.lit(True)]
    upper_bounds = [
        F.lit(min_value + (max_value - min_value) * i // n_batches)
        for i in range(1, n_batches + 1)
    ]
    within_bounds = [
        F.col(column) <= (F.timestamp_micros(bound) if is_timestamp else bound)
        for bound in upper_bounds
    ]
    return [
        within_bounds[0],
        *(~previous & current for previous, current in pairwise(within_bounds)),
    ]
