"""Deduplicate lines that were archived more than once because of repeated or overlapping downloads.

A file is identified by period and file name; a delivery is the set of a file's rows that share a ``loaded_at``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerbooks.operators.joins import Lookup
from sellerbooks.operators.key_filter import split_by_bloom_filter
from sellerbooks.schema import ACCOUNT_KEY, DELIVERY_KEY, FILE_KEY, SETTLEMENT_COLUMNS
from sellerbooks.session import checkpoint

LINE_CONTENT_COLUMNS = (*ACCOUNT_KEY, *SETTLEMENT_COLUMNS)


def find_new_deliveries(
    batch: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the key of each file's latest delivery in ``batch``, unless ``existing`` has it or a later one."""
    deliveries = batch.select(
        *DELIVERY_KEY, F.lit(None).cast("timestamp").alias("held_at")
    )
    if existing is not None:
        deliveries = deliveries.unionByName(
            existing.selectExpr(*FILE_KEY, "loaded_at AS held_at"),
            allowMissingColumns=True,
        )
    latest = deliveries.groupBy(*FILE_KEY).agg(
        F.max("loaded_at").alias("loaded_at"), F.max("held_at").alias("held_at")
    )
    return latest.filter("held_at IS NULL OR held_at < loaded_at").drop("held_at")


def line_fingerprint() -> Column:
    """Return the SHA-256 of a settlement line's content, so that 32 bytes are shuffled instead of the full line."""
    return F.unhex(
        F.sha2(F.to_json(F.expr(f"array({', '.join(LINE_CONTENT_COLUMNS)})")), 256)
    )


def deduplicate_across_deliveries(df: DataFrame) -> DataFrame:
    """Deduplicate settlement lines, keeping those of the earliest delivery. ``n_dropped`` counts the removed copies.

    Identical lines within one file can be legitimate, so all of them are kept. Duplicate groups are only
    aggregated, never collected into one task, so they can be of any size. For lines with a unique hash,
    only the hash is shuffled.
    """
    content_hash = F.xxhash64(*LINE_CONTENT_COLUMNS)
    duplicate_hashes = (
        df.groupBy(content_hash).count().filter("count > 1").drop("count")
    )
    candidates, unique_rows = split_by_bloom_filter(df, content_hash, duplicate_hashes)
    return _keep_earliest_deliveries(candidates).unionByName(
        unique_rows.withColumn("n_dropped", F.lit(0).cast("bigint"))
    )


def _keep_earliest_deliveries(df: DataFrame) -> DataFrame:
    fingerprints = checkpoint(
        df.select(
            "row_id",
            line_fingerprint().alias("line"),
            F.struct("loaded_at", *FILE_KEY).alias("delivery"),
        )
    )
    duplicates = checkpoint(
        fingerprints.groupBy("line", "delivery")
        .count()
        .groupBy("line")
        .agg(
            F.min(F.struct("delivery", "count")).alias("first"),
            F.sum("count").alias("n_rows"),
        )
        .selectExpr(
            "line",
            "first.delivery AS first_delivery",
            "n_rows - first.count AS n_dropped",
        )
        .filter("n_dropped > 0")
    )
    drop_flags = (
        Lookup(duplicates, ["line"])
        .join(fingerprints, "inner")
        .selectExpr("row_id", "delivery != first_delivery AS dropped", "n_dropped")
    )
    deduplicated = (
        Lookup(drop_flags, ["row_id"])
        .join(df, keys_like=fingerprints)
        .filter("dropped IS NOT TRUE")
    )
    return deduplicated.drop("dropped").fillna({"n_dropped": 0})
