"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerbooks.functions.totals import subtotals
from sellerbooks.session import checkpoint


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<value>`` (cumulative sum including the current row) and ``whole_<value>`` (group total).

    A plain window would sort each group in a single task. Instead, the data is range-partitioned evenly, and
    each partition's cumulative sum is offset by the totals of the preceding partitions. The group and value
    columns must not contain nulls.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(*subtotals(*value_cols))
        .select(
            *group_cols,
            "_range",
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"running_{name}"
                )
                for name in value_cols
            ],
            *[
                F.sum(name).over(full_window).alias(f"whole_{name}")
                for name in value_cols
            ],
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, [*group_cols, "_range"])
        .withColumns(
            {
                f"running_{name}": F.col(f"running_{name}")
                + F.sum(name).over(running_window)
                for name in value_cols
            }
        )
        .drop("_range")
    )
