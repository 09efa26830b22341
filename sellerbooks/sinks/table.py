"""Parquet tables with atomic commits, used to publish results.

Every write goes to a new ``part=...`` directory and becomes visible only once a numbered file under ``_commits``
lists it, so a job can safely be interrupted and rerun. Files are never deleted; ``superseded`` lists the
directories that a retention job may remove. Concurrent writers are not supported.

A commit groups parts by *section*: a top-level partition, usually a period. Each section can therefore be
overwritten or compacted independently.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellerbooks.filesystem import Folder
from sellerbooks.operators.joins import Lookup

# Optional column in ``upsert`` input that marks a row as a tombstone, which only deletes the stored rows for its key.
TOMBSTONE_COLUMN = "_cleared"
# Partition column that identifies each write. Its values sort in write order.
PART_COLUMN = "part"
# Spark's placeholder for an empty partition value in directory names.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maps each section to its parts, oldest first. An unpartitioned table has the single section "".
_Parts = dict[str, list[str]]


@dataclass(frozen=True)
class _Commit:
    number: int
    parts: _Parts
    schema: dict
    keys: list[str]
    partition_by: list[str]
    batch_id: int | None


class Table:
    """A Parquet table backed by a commit log. Readers need only its path.

    Args:
        keys: Key columns that ``upsert`` uses to match new rows to stored rows. They must include the first
            partition column.
        partition_by: Partition columns, which must be non-null strings.
        compact_after: Maximum number of parts a section may have before the next write compacts them into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.compact_after = compact_after
        self._commits = Folder(spark, f"{path}/_commits")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commits.has(_commit_file_name(0))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch is already committed and must not be written again."""
        latest = self._latest()
        return (
            latest is not None
            and latest.batch_id is not None
            and batch_id <= latest.batch_id
        )

    def publish(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, kept={})

    def replace(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Like ``publish``, but return the rows as stored.

        ``check`` validates the written rows before the commit; if it raises, readers still see the previous version.
        """
        return self._current(self._write(df, kept={}, check=check))

    def publish_sections(
        self, df: DataFrame, partition_values: Collection[str]
    ) -> None:
        """Overwrite the top-level partitions listed in ``partition_values`` with ``df``."""
        self._write(
            df,
            {
                name: parts
                for name, parts in self._parts().items()
                if _parse_partition_value(name) not in partition_values
            },
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` to a table without keys."""
        self._compact()
        self._write(df, self._parts(), batch_id=batch_id)

    def upsert(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df``, replacing all stored rows with a matching key. Only the new rows are written.

        ``cleared`` holds keys whose stored rows are deleted even if ``df`` has no replacement for them.
        """
        if cleared is not None:
            tombstones_df = cleared.select(
                *self.keys, F.lit(True).alias(TOMBSTONE_COLUMN)
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self.append(df, batch_id)

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the current rows. ``where`` is a predicate on the key columns that is pushed down to the scan."""
        return self._current(self._published(), where)

    def read_keys(self, keys: DataFrame, where: Column | None = None) -> DataFrame:
        """Return the current rows for ``keys``, resolving versions only for those keys. Assumes few rows per key."""
        commit = self._published()
        key_lookup = Lookup(
            keys.select(*commit.keys), commit.keys, null_safe=commit.keys
        )
        versions_df = key_lookup.join(self._all_versions(commit, where), "left_semi")
        return _drop_tombstones(
            _get_latest_versions(
                versions_df.withColumn(
                    "_newest", F.max(PART_COLUMN).over(Window.partitionBy(*commit.keys))
                )
            )
        )

    def history(self, where: Column | None = None) -> DataFrame:
        """Return the current rows and any superseded versions that are still stored, using a plain scan."""
        return _drop_tombstones(self._all_versions(self._published(), where))

    def superseded(self) -> list[str]:
        """List the directories of superseded and aborted writes, which no new reader will use."""
        latest, stale_paths = self._published(), []
        part_names = [
            name.removeprefix(f"{PART_COLUMN}=")
            for name in Folder(self.spark, self.path).names()
            if "=" in name
        ]
        for part in (
            name for name in part_names if name < _zero_pad(latest.number + 1)
        ):
            active_sections = {
                section for section, parts in latest.parts.items() if part in parts
            }
            sections = (
                self._sections_in(part, latest.partition_by)
                if active_sections
                else [""]
            )
            stale_paths += [
                self._folder_of(part, section)
                for section in sections
                if section not in active_sections
            ]
        return stale_paths

    def _folder_of(self, part: str, section: str = "") -> str:
        return f"{self.path}/{PART_COLUMN}={part}/{section}".removesuffix("/")

    def _sections_in(self, part: str, partition_by: Sequence[str]) -> list[str]:
        if not partition_by:
            return [""]
        return [
            name
            for name in Folder(self.spark, self._folder_of(part)).names()
            if "=" in name
        ]

    def _latest(self) -> _Commit | None:
        """Find the latest commit by exponential search, which relies on commit numbers being contiguous."""

        def is_missing(commit_number: int) -> bool:
            return not self._commits.has(_commit_file_name(commit_number))

        low, high = 0, 1
        while not is_missing(high - 1):
            low, high = high, 2 * high
        n_commits = bisect_left(range(high), True, low, high - 1, key=is_missing)
        return (
            _Commit(
                **json.loads(self._commits.read_text(_commit_file_name(n_commits - 1)))
            )
            if n_commits
            else None
        )

    def _published(self) -> _Commit:
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return latest

    def _parts(self) -> _Parts:
        latest = self._latest()
        return latest.parts if latest else {}

    def _write(
        self,
        df: DataFrame,
        kept: _Parts,
        batch_id: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> _Commit:
        latest = self._latest()
        commit_number = latest.number + 1 if latest else 0
        part = f"{_zero_pad(commit_number)}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*self.partition_by).parquet(self._folder_of(part))
        commit = _Commit(
            number=commit_number,
            parts=kept
            | {
                name: [*kept.get(name, []), part]
                for name in self._sections_in(part, self.partition_by)
            },
            schema=df.schema.jsonValue(),
            keys=self.keys,
            partition_by=self.partition_by,
            batch_id=latest.batch_id if latest and batch_id is None else batch_id,
        )
        if check:
            check(self._current(commit))
        self._commits.create_text(
            _commit_file_name(commit_number), json.dumps(asdict(commit))
        )
        return commit

    def _compact(self) -> None:
        current_parts = self._parts()
        if to_compact := {
            section: parts
            for section, parts in current_parts.items()
            if len(parts) > self.compact_after
        }:
            retained_parts = {
                section: parts
                for section, parts in current_parts.items()
                if section not in to_compact
            }
            self._write(
                self._current(replace(self._published(), parts=to_compact)),
                retained_parts,
            )

    def _all_versions(self, commit: _Commit, where: Column | None) -> DataFrame:
        fields = [
            field
            for field in StructType.fromJson(commit.schema)
            if field.name != TOMBSTONE_COLUMN
        ]
        schema = (
            StructType(fields)
            .add(TOMBSTONE_COLUMN, "boolean")
            .add(PART_COLUMN, "string")
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = [
            self._folder_of(part, section)
            for section, parts in commit.parts.items()
            for part in parts
        ]
        # Spark moves partition columns to the end and reads an empty partition value as null.
        quoted = {name: "`" + name.replace("`", "``") + "`" for name in schema.names}
        df = reader.parquet(*paths).selectExpr(
            *[
                f"coalesce({sql}, '') AS {sql}" if name in commit.partition_by else sql
                for name, sql in quoted.items()
            ]
        )
        return df if where is None else df.filter(where)

    def _newest_versions(
        self, commit: _Commit, where: Column | None = None
    ) -> DataFrame:
        def scan(parts: _Parts) -> DataFrame:
            return self._all_versions(replace(commit, parts=parts), where)

        to_merge = {
            section: parts
            for section, parts in commit.parts.items()
            if commit.keys and len(parts) > 1
        }
        scan_only = {
            section: parts
            for section, parts in commit.parts.items()
            if section not in to_merge
        }
        if not to_merge:
            return scan(scan_only)
        # The base part usually holds most of a section and needs no shuffle as long as the later deltas are small.
        deltas_df = scan({section: parts[1:] for section, parts in to_merge.items()})
        deltas_df = deltas_df.groupBy(*commit.keys).agg(
            F.max(PART_COLUMN).alias("_newest")
        )
        latest_df = _get_latest_versions(
            Lookup(deltas_df, commit.keys, null_safe=commit.keys).join(scan(to_merge))
        )
        return latest_df.unionByName(scan(scan_only)) if scan_only else latest_df

    def _current(self, commit: _Commit, where: Column | None = None) -> DataFrame:
        versions_df = self._newest_versions(commit, where)
        return (
            _drop_tombstones(versions_df)
            if commit.keys
            else versions_df.drop(PART_COLUMN, TOMBSTONE_COLUMN)
        )


def _zero_pad(number: int) -> str:
    return f"{number:010d}"


def _commit_file_name(commit_number: int) -> str:
    return f"{_zero_pad(commit_number)}.json"


def _parse_partition_value(section: str) -> str:
    return unquote(section.partition("=")[2]).replace(_HIVE_DEFAULT_PARTITION, "")


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter(f"_newest IS NULL OR _newest = {PART_COLUMN}").drop(
        "_newest"
    )


def _drop_tombstones(versions_df: DataFrame) -> DataFrame:
    return versions_df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(
        PART_COLUMN, TOMBSTONE_COLUMN
    )
