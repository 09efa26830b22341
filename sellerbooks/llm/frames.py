"""DataFrame helpers shared by the corpus operators: truncating lineage and adding columns to arbitrary schemas."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerbooks.operators.joins import fits_broadcast
from sellerbooks.session import checkpoint, settings, get_shuffle_partitions

Derive = Callable[[Column], Mapping[str, Column]]

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # This rule can finish a query while its stages are still running, leaving them waiting on deleted shuffle files.
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation",
}


def temp_column_name() -> str:
    """Generate a random column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().int % 10**18}"


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and have Spark clean up the upstream shuffle files, which are no longer needed."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return checkpoint(rows.select("*"))


def materialize_in_small_batches(rows: DataFrame) -> DataFrame:
    """Run ``settle`` with small Arrow batches, for steps that send full texts to Python.

    Both the JVM and the Python worker retain the memory allocated for their largest batch.
    """
    with settings(
        rows.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "14m"}
    ):
        return settle(rows)


def reduce_partitions(rows: DataFrame, factor: int = 16) -> DataFrame:
    """Coalesce data that is at least ``factor`` times smaller than the texts the shuffle partitions are sized for."""
    spark = rows.sparkSession
    return rows.coalesce(
        max(
            get_shuffle_partitions(spark) // factor,
            spark.sparkContext.defaultParallelism,
        )
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. ``explode`` prevents downstream filters from recomputing it."""
    struct_col = temp_column_name()
    rows = rows.withColumn(struct_col, F.explode(F.array(struct_expr)))
    return rows.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in rows.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    derive: Derive | None = None,
    grows: bool = False,
) -> DataFrame:
    """Left join ``rows`` to a lookup table using null-safe key equality.

    The lookup table is broadcast if its measured size is small enough. Otherwise a sort-merge join is used, with no
    operators between the shuffle and the join, so that adaptive query execution can split skewed keys across tasks.

    Args:
        rows: The DataFrame to enrich. No rows are dropped or duplicated.
        lookup_df: The lookup table. Must be checkpointed and have one row per key.
        on: Maps each join key column of ``lookup_df`` to the matching expression on ``rows``.
        derive: Builds the new columns from a struct of the lookup table's non-key columns, which is null for
            unmatched rows. By default those columns are added unchanged.
        grows: Whether the lookup table scales with the corpus. If so, the broadcast size check is skipped.
    """
    match_col = temp_column_name()
    key_aliases = {name: (temp_column_name(), temp_column_name()) for name in on}
    value_cols = [name for name in lookup_df.columns if name not in on]
    left_df = rows.withColumns(
        {key_aliases[name][0]: key_expr for name, key_expr in on.items()}
    )
    right_df = lookup_df.select(
        *[F.col(name).alias(key_aliases[name][1]) for name in on],
        F.struct(*value_cols).alias(match_col),
    )
    joined_df = left_df.join(
        right_df.hint(
            "broadcast" if not grows and fits_broadcast(lookup_df) else "merge"
        ),
        [
            F.col(left_key).eqNullSafe(F.col(right_key))
            for left_key, right_key in key_aliases.values()
        ],
        "left",
    )
    new_columns = (
        derive(F.col(match_col))
        if derive
        else {name: F.col(match_col)[name] for name in value_cols}
    )
    return joined_df.withColumns(dict(new_columns)).drop(
        match_col, *[name for pair in key_aliases.values() for name in pair]
    )
