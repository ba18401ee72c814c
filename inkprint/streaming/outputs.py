"""Streaming sinks with exactly-once semantics across failures and restarts."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkprint.session import by_default
from inkprint.sources import files
from inkprint.sources.tables import read_folders, create_small_dataframe
from inkprint.sources.workspace import Workspace
from inkprint.streaming.runner import (
    DEFAULT_SETTINGS,
    PROGRESS_SCHEMA,
    BatchProgress,
    BatchCallback,
    StreamSettings,
    run_stream,
)

DataFrameTransform = Callable[[DataFrame], DataFrame]

ROWS_PER_FILE = 20_000
BATCHES_PER_SNAPSHOT = 100
MAX_PLAN_CHARS = 20_000

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamOutput:
    """Base sink with the workspace paths ``streams/NAME/output`` and ``streams/NAME/checkpoint``."""

    def __init__(self, workspace: Workspace, name: str):
        self.spark = workspace.spark
        self.folder = files.join(workspace.path("streams", name), "output")
        self.checkpoint = files.join(workspace.path("streams", name), "checkpoint")


class ProgressLog:
    """Progress metrics for all runs of a stream, saved by batch ID as each micro-batch completes."""

    def __init__(self, workspace: Workspace, name: str):
        self._spark = workspace.spark
        self._folder = files.join(workspace.path("streams", name), "progress")
        self._earlier_seconds = self.read().agg(F.max("elapsed_s")).first()[0] or 0.0

    def record(self, progress: BatchProgress) -> None:
        """Save a micro-batch's progress, adding the elapsed time of previous runs."""
        entry = progress._replace(elapsed_s=self._earlier_seconds + progress.elapsed_s)
        path = files.join(self._folder, f"batch_{progress.batch_id:06d}.json")
        files.write_text_file(self._spark, path, json.dumps(entry._asdict()))

    def read(self) -> DataFrame:
        """Read all progress entries."""
        if not files.exists(self._spark, self._folder):
            return create_small_dataframe(self._spark, [], PROGRESS_SCHEMA)
        return self._spark.read.json(self._folder, PROGRESS_SCHEMA)


class ParquetAppendSink(StreamOutput):
    """Wrapper for Spark's Parquet sink, whose metadata log excludes files from failed batches."""

    def run(
        self,
        stream_df: DataFrame,
        settings: StreamSettings = DEFAULT_SETTINGS,
        on_batch: BatchCallback = lambda _: None,
    ) -> list[BatchProgress]:
        """Run the streaming query, appending ``stream_df`` to the output directory."""
        writer = stream_df.writeStream.format("parquet").option("path", self.folder)
        return run_stream(writer, self.checkpoint, settings, on_batch)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all committed rows."""
        return self.spark.read.schema(schema).parquet(self.folder)


def _write_batch(batch_df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch with ``output_timestamp`` and ``batch_id``, skipping empty batches.

    The batch is cached so that the input is read and counted in the progress metrics only once,
    and the timestamp is taken after the rows are materialized.
    """
    cached_df = batch_df.persist()
    try:
        if n_rows := cached_df.count():
            output_df = cached_df.coalesce(
                math.ceil(n_rows / ROWS_PER_FILE)
            ).withColumns(
                {
                    "output_timestamp": F.now(),
                    "batch_id": F.lit(batch_id).cast("bigint"),
                }
            )
            path = files.join(folder, f"batch_{batch_id:06d}")
            output_df.write.options(**files.MARK_SUCCESS).parquet(
                path, mode="overwrite"
            )
    finally:
        cached_df.unpersist()


class BatchFolders(StreamOutput):
    """Parquet sink with one ``batch_NNNNNN`` directory per micro-batch, overwritten on replay."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch with ``output_timestamp`` and ``batch_id``, skipping empty batches."""
        _write_batch(batch_df, self.folder, batch_id)

    def run(
        self,
        stream_df: DataFrame,
        settings: StreamSettings = DEFAULT_SETTINGS,
        transform: DataFrameTransform = lambda df: df,
        *,
        stateless: bool = False,
    ) -> list[BatchProgress]:
        """Apply ``transform`` to ``stream_df`` and write the result.

        A ``stateless`` transform is part of the streaming query and is planned once. Otherwise it
        is applied to each micro-batch as a batch DataFrame, so it may use any join or aggregation.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark retains recent plan strings, which here can embed an entire dictionary. The
            # batch uses the query's cloned session, so the caller's session is unaffected.
            batch_df.sparkSession.conf.set(
                "spark.sql.maxPlanStringLength", MAX_PLAN_CHARS
            )
            self.write(batch_df if stateless else transform(batch_df), batch_id)

        writer = (
            transform(stream_df) if stateless else stream_df
        ).writeStream.foreachBatch(process_batch)
        return run_stream(writer, self.checkpoint, settings)

    def paths(self) -> list[str]:
        """List the complete batch directories."""
        return files.list_complete_folders(self.spark, self.folder, "batch_*")

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all complete batches, returning an empty DataFrame if there are none."""
        return read_folders(self.spark, self.paths(), schema)


class RunningTotalsSink(StreamOutput):
    """Sink that persists a streaming aggregation as a changelog with periodic snapshots.

    Totals are held in Spark's checkpointed state, using RocksDB unless another store is configured.
    Each micro-batch writes only the updated keys, so its cost does not grow with the table, and the
    latest row per key is current. Changes are periodically compacted into a ``totals_NNNNNN``
    snapshot. Later batches go to a new directory, so older changes are never listed again.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        aggregate_df: DataFrame,
        key: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        super().__init__(workspace, name)
        self._aggregate = aggregate_df
        self._key = key
        self._batches_per_snapshot = batches_per_snapshot

    def run(self, settings: StreamSettings = DEFAULT_SETTINGS) -> DataFrame:
        """Run the streaming query and return the resulting totals."""
        snapshot_id = self._last_snapshot()

        def write_changes(changes_df: DataFrame, batch_id: int) -> None:
            nonlocal snapshot_id
            if batch_id == snapshot_id:
                # This replayed batch is already in the snapshot; run it only to update the state.
                changes_df.write.save(format="noop", mode="overwrite")
                return
            _write_batch(changes_df, self._changes_folder(snapshot_id), batch_id)
            if batch_id - snapshot_id >= self._batches_per_snapshot:
                writer = self._latest(snapshot_id).write.options(**files.MARK_SUCCESS)
                writer.parquet(self._snapshot_folder(batch_id), mode="overwrite")
                snapshot_id = batch_id

        with by_default(self.spark, STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER):
            stream_writer = self._aggregate.writeStream.outputMode("update")
            run_stream(
                stream_writer.foreachBatch(write_changes), self.checkpoint, settings
            )
        return self.read()

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self._latest(self._last_snapshot()).drop("batch_id")

    def _last_snapshot(self) -> int:
        """Return the batch ID of the latest snapshot, or -1 if there is none."""
        paths = files.list_complete_folders(self.spark, self.folder, "totals_*")
        return max((int(path.rpartition("_")[2]) for path in paths), default=-1)

    def _snapshot_folder(self, snapshot_id: int) -> str:
        return files.join(self.folder, f"totals_{snapshot_id:06d}")

    def _changes_folder(self, snapshot_id: int) -> str:
        return files.join(self.folder, f"changes_from_{snapshot_id + 1:06d}")

    def _latest(self, snapshot_id: int) -> DataFrame:
        paths = files.list_complete_folders(
            self.spark, self._changes_folder(snapshot_id), "batch_*"
        )
        if snapshot_id >= 0:
            paths.append(self._snapshot_folder(snapshot_id))
        schema = StructType(list(self._aggregate.schema)).add("batch_id", "long")
        latest_values = [
            F.max_by(c, "batch_id").alias(c) for c in schema.names if c not in self._key
        ]
        return (
            read_folders(self.spark, paths, schema)
            .groupBy(*self._key)
            .agg(*latest_values)
        )
