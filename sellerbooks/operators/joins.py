"""Skew-resistant joins that use broadcasting or key salting depending on table size."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.functions.totals import subtotals
from sellerbooks.session import checkpoint, get_shuffle_partitions

_BYTES_PER_FIELD = 16
# All of a job's broadcasts are collected, hashed and serialised on the driver heap, so each is capped at this fraction.
_MAX_HEAP_FRACTION = 0.01
# Keep splits well below the average partition size, because several may hash to the same partition.
_SPLITS_PER_PARTITION = 8
_MAX_SPLITS = 1 << 14
# With this many buckets per split, salting grows the lookup table by at most 25%.
_BUCKETS_PER_SPLIT = 4
# Streaming keys cannot be counted in advance, so every key uses this fixed salt factor.
_STREAM_SALT_FACTOR = 16
_SALT = "_salt"

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def _parse_bytes(setting: str, default_unit: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([bkmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or default_unit)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    threshold = _parse_bytes(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), "b"
    )
    return min(
        threshold,
        int(
            _parse_bytes(spark.conf.get("spark.driver.memory", "1g"), "m")
            * _MAX_HEAP_FRACTION
        ),
    )


def _get_size_in_bytes(df: DataFrame) -> int:
    if df not in _size_cache:
        size_exprs = [f"{_BYTES_PER_FIELD * len(df.columns)}L"] + [
            f"coalesce(octet_length(CAST(`{name}` AS string)), 0)"
            for name, dtype in df.dtypes
            if dtype.startswith(("string", "binary", "array", "map", "struct"))
        ]
        _size_cache[df] = df.selectExpr(
            f"coalesce(sum({' + '.join(size_exprs)}), 0)"
        ).first()[0]
    return _size_cache[df]


def fits_broadcast(df: DataFrame) -> bool:
    """Check the uncompressed size against the broadcast threshold and driver heap limit. The size is cached."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    return threshold > 0 and _get_size_in_bytes(df) <= threshold


def _as_subquery(spark: SparkSession, values: Sequence[int]) -> Column:
    """Wrap a constant array in a scalar subquery. The driver would print a literal in every plan description."""
    return spark.sql(
        "VALUES (CAST(split(?, ',') AS array<int>))", [",".join(map(str, values))]
    ).scalar()


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table with few rows per key, for joining to a fact table that may be heavily skewed.

    The table is broadcast if its measured size is small enough. Otherwise both sides are shuffled, and
    each hot key is salted in proportion to its share of the fact rows.

    Attributes:
        table: The lookup rows.
        on: The join keys, which must have the same names and types in the fact table.
        null_safe: The join keys compared with null-safe equality.
        sized_by: A size proxy that avoids computing the table just to measure it. Either another lookup with at least
            as many rows of similar width, whose decision is reused, or the table's larger source, used only if small.
        key_counts: Precomputed fact row counts (``n_facts``) per key, which save a pass over the facts when salting.
    """

    table: DataFrame
    on: Sequence[str]
    null_safe: Sequence[str] = ()
    sized_by: "DataFrame | Lookup | None" = None
    key_counts: DataFrame | None = None

    @property
    def small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        if isinstance(self.sized_by, Lookup):
            return self.sized_by.small
        return (
            self.sized_by is not None and fits_broadcast(self.sized_by)
        ) or fits_broadcast(self.table)

    def join(
        self,
        facts: DataFrame,
        how: str = "left",
        summable: Sequence[str] = (),
        keys_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``facts`` to the lookup table with a ``left``, ``inner``, ``left_semi`` or ``left_anti`` join.

        Salting has to count the keys first; two arguments avoid computing expensive facts twice.
        ``summable`` lists fact columns that the caller will only sum, so the facts can be pre-aggregated by all
        other columns and checkpointed. ``keys_like`` is a cheap scan with roughly the same key
        distribution as the facts, and is counted instead.
        """
        if self.small:
            return self._join(facts, F.broadcast(self.table), self.on, how)
        group_cols = {
            name: dtype for name, dtype in facts.dtypes if name not in summable
        }
        if summable:
            facts = checkpoint(facts.groupBy(*group_cols).agg(*subtotals(*summable)))
        salt_factor = self._ways_to_split(facts if keys_like is None else keys_like)
        # A retried task must send each row to the same partition, so the salt has to be deterministic. Doubles
        # are excluded from the hash because their last digits depend on summation order.
        hash_cols = (
            ["row_id"]
            if "row_id" in group_cols
            else [name for name, dtype in group_cols.items() if dtype != "double"]
        )
        salted_facts = facts.withColumn(_SALT, F.pmod(F.hash(*hash_cols), salt_factor))
        salted_table = self.table.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), salt_factor - 1))
        )
        # Spark estimates from compressed file sizes and ignores generators, so unhinted it may broadcast a huge table.
        return self._join(
            salted_facts, salted_table.hint("merge"), [*self.on, _SALT], how
        ).drop(_SALT)

    def _ways_to_split(self, facts: DataFrame) -> Column:
        """Return the salt factor for each key, based on a fixed-size histogram of key hashes."""
        if facts.isStreaming:
            return F.lit(_STREAM_SALT_FACTOR)
        counts = (
            facts.select(*self.on, F.lit(1).alias("n_facts"))
            if self.key_counts is None
            else self.key_counts
        )
        n_splits = min(
            get_shuffle_partitions(facts.sparkSession) * _SPLITS_PER_PARTITION,
            _MAX_SPLITS,
        )
        n_buckets = n_splits * _BUCKETS_PER_SPLIT
        bucket = F.pmod(F.xxhash64(*self.on), F.lit(n_buckets)).cast("int")
        histogram = dict(counts.groupBy(bucket).sum("n_facts").collect())
        rows_per_split = max(sum(histogram.values()) / n_splits, 1)
        salt_factors = [
            math.ceil(histogram.get(bucket_id, 1) / rows_per_split)
            for bucket_id in range(n_buckets)
        ]
        return F.get(_as_subquery(facts.sparkSession, salt_factors), bucket)

    def _join(
        self, facts: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
    ) -> DataFrame:
        aliases = {key: f"_lookup_{key}" for key in join_keys}
        conditions = [
            f"{key} {'<=>' if key in self.null_safe else '='} {alias}"
            for key, alias in aliases.items()
        ]
        joined = facts.join(
            table.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
        )
        return joined.drop(*aliases.values())
