"""Helpers for running streaming queries over a landing directory, an archive or a growing table."""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sellerbooks.filesystem import Folder
from sellerbooks.operators.joins import Lookup
from sellerbooks.operators.partitioning import build_batch_filters
from sellerbooks.operators.periods import build_period_filter
from sellerbooks.session import checkpoint, settings, get_shuffle_partitions
from sellerbooks.sinks.table import Table
from sellerbooks.sources.tables import SCHEMAS, DataFolder

# A late-arriving file may keep its original modification time, and streams must still process it.
_MAX_FILE_AGE = "36500d"
# Late data is always accepted, so state is never evicted and must be stored on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint, trigger and state settings for a streaming query.

    Attributes:
        checkpoint_dir: Checkpoint location on shared storage. A query restarted with it resumes where it stopped.
        every: Processing-time trigger interval, such as ``"5 minutes"``. By default, the query processes all
            available data and stops.
        state_partitions: Number of state store partitions, which cannot change after the first run. Defaults to
            ``spark.sql.shuffle.partitions``.
    """

    checkpoint_dir: str
    every: str | None = None
    state_partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a stream with these settings."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with settings(spark, _STATE_SETTINGS | partition_conf):
            return (
                writer.option("checkpointLocation", self.checkpoint_dir)
                .trigger(**trigger)
                .start()
            )

    def each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a stream that passes the new or updated rows of each micro-batch to ``process_batch``."""
        return self.start(
            stream.sparkSession,
            stream.writeStream.outputMode("update").foreachBatch(process_batch),
        )

    def upsert_into(self, totals: DataFrame, table: Table) -> StreamingQuery:
        """Start a stream that upserts a running aggregate into a table. Replaying a batch is idempotent."""
        return self.each_batch(
            totals, lambda updates, batch_id: table.upsert(updates, batch_id=batch_id)
        )

    def add_into(
        self,
        stream: DataFrame,
        table: Table,
        aggregate_batch: Callable[[DataFrame], DataFrame],
        merge_totals: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Start a stream that merges each micro-batch into a table of per-period totals, exactly once.

        Use this for aggregations that a streaming plan cannot express. ``aggregate_batch`` reduces a batch to one row
        per table key, and ``merge_totals`` combines these partial aggregates. Only keys in the batch are written.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                return
            totals = aggregate_batch(batch)
            if table.exists():
                totals = checkpoint(totals)
                existing_totals = table.read_keys(
                    totals, where=build_period_filter(totals)
                )
                totals = merge_totals(totals.unionByName(existing_totals))
            table.upsert(totals, batch_id=batch_id)

        return self.each_batch(stream, process_batch)


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    bytes_per_batch: int = 64 << 30,
    schema: StructType | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory. The schema defaults to that of the input table ``name``."""
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    reader = reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(landing_dir, recursiveFileLookup=True)


class _LandingZone:
    """A landing directory that receives each archive row exactly once, even if a run is interrupted.

    Waves (batches of rows) are written under ``staging`` and moved to the landing directory only after the whole
    write completes. The IDs in the landing directory determine which rows have already landed.
    """

    _COMPLETE = "_complete"

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, f"{root}/landing/{name}")
        self._staging = Folder(spark, f"{root}/staging/{name}")

    def land_waves(self, archive: DataFrame, n_waves: int) -> Iterator[None]:
        """Land any waves staged by an interrupted run, then all missing rows, yielding after each wave."""
        yield from self._land_staged()
        missing_rows = self._missing(archive)
        if missing_rows is not None:
            self._stage(missing_rows, n_waves)
            yield from self._land_staged()

    def land(self, archive: DataFrame) -> None:
        """Land all missing rows in a single wave."""
        list(self.land_waves(archive, n_waves=1))

    def _missing(self, archive: DataFrame) -> DataFrame | None:
        if not self.folder.names():
            return archive
        key = "file_id" if self.name == "report_files" else "row_id"
        landed_keys = self.spark.read.schema(f"{key} bigint").parquet(
            self.folder.path, recursiveFileLookup=True
        )
        new_keys = checkpoint(archive.select(key).join(landed_keys, key, "left_anti"))
        return (
            None
            if new_keys.isEmpty()
            else Lookup(new_keys, [key]).join(archive, "left_semi")
        )

    def _stage(self, df: DataFrame, n_waves: int) -> None:
        staging_dir = Folder(self.spark, f"{self._staging.path}/{uuid.uuid4().hex}")
        wave_filters = build_batch_filters(
            df, "loaded_at" if "loaded_at" in df.columns else "modified_at", n_waves
        )
        if len(wave_filters) == 1:
            # An unpartitioned write creates a file even for empty input, so the stream still publishes an empty table.
            df.write.parquet(f"{staging_dir.path}/wave=1")
        else:
            wave_id = F.format_string(
                "%06d", F.array_position(F.array(*wave_filters), True)
            )
            df.withColumn("wave", wave_id).write.partitionBy("wave").parquet(
                staging_dir.path
            )
        staging_dir.create_text(self._COMPLETE, "")

    def _land_staged(self) -> Iterator[None]:
        for write_id in self._staging.names():
            staging_dir = Folder(self.spark, f"{self._staging.path}/{write_id}")
            for wave_dir in (
                staging_dir.folder_names() if staging_dir.has(self._COMPLETE) else []
            ):
                staging_dir.hand_over(
                    wave_dir,
                    self.folder,
                    f"{write_id}-{wave_dir.removeprefix('wave=')}",
                )
                yield


def backfill(
    data: DataFolder,
    name: str,
    start_query: Callable[..., StreamingQuery],
    root: str,
    stream_name: str,
    n_waves: int = 3,
    state_partitions: int | None = None,
) -> str:
    """Replay an input table through a stream in arrival order and return the stream's output path.

    Rows land in ``<root>/landing/<name>`` in batches called waves. After each wave, the stream runs until it has
    caught up, as it would under a scheduler. A rerun lands only missing rows, whether the previous run was
    interrupted or the archive has grown. The stream can then resume from its checkpoint with live data.

    Args:
        data: Data folder containing the archive.
        name: Input table to replay.
        start_query: Function that starts the stream, called as ``start_query(stream, path=..., run=...)``.
        root: Working directory. Streams backfilled sequentially in the same root share their landing directory.
        stream_name: Subdirectory of ``root`` for this stream's ``checkpoint`` and ``output``.
        n_waves: Number of waves to split the missing rows into.
        state_partitions: Number of state store partitions, which cannot change after the first run. The default
            is based on the archive's task count, so set this if the stream will outgrow the current archive.
    """
    spark = data.spark
    archive = data.read(name)
    path = f"{root}/{stream_name}/output"
    n_tasks = max(archive.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    state_partitions = state_partitions or min(n_tasks, get_shuffle_partitions(spark))
    config = StreamConfig(
        f"{root}/{stream_name}/checkpoint", state_partitions=state_partitions
    )
    landing = _LandingZone(spark, root, name)
    caught_up = False

    def process_available() -> None:
        stream = read_landing(spark, landing.folder.path, name, schema=archive.schema)
        start_query(stream, path=path, run=config).awaitTermination()

    for _ in landing.land_waves(archive, n_waves):
        process_available()
        caught_up = True
    if not caught_up:
        process_available()
    return path


def tail_table(
    read_snapshot: Callable[[], DataFrame],
    name: str,
    start_query: Callable[..., StreamingQuery],
    root: str,
    every: str | None,
) -> None:
    """Stream each row of a growing table exactly once, even across restarts.

    Args:
        read_snapshot: Function that returns the current table snapshot. New rows are identified by ``row_id``.
        name: Subdirectory of ``<root>/landing`` that stores the rows.
        start_query: Function that starts the stream, called as ``start_query(stream, path=root, run=...)``.
        root: Working directory.
        every: Polling interval, such as ``"5 minutes"``, used until the stream is stopped. By default, the stream
            processes all available data and stops.
    """
    snapshot = read_snapshot()
    spark = snapshot.sparkSession
    landing = _LandingZone(snapshot.sparkSession, root, name)
    landing.land(snapshot)
    stream = read_landing(spark, landing.folder.path, name, schema=snapshot.schema)
    query = start_query(
        stream, path=root, run=StreamConfig(f"{root}/checkpoint", every)
    )
    try:
        if every is None:
            query.awaitTermination()
            return
        [poll_seconds] = spark.sql(
            "SELECT unix_seconds(timestamp_seconds(0) + CAST(? AS interval))", [every]
        ).first()
        while not query.awaitTermination(max(poll_seconds, 1)):
            landing.land(read_snapshot())
    finally:
        query.stop()
