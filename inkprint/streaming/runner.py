"""Start a streaming query, track micro-batch progress and shut down gracefully."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Container, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = "elapsed_s double, batch_id bigint, input_rows bigint, input_rps double, proc_rps double"

# Spark retains the last 100 progress updates, far more than can occur between two polls.
_POLL_SECONDS = 1.0
_STOP_POLL_SECONDS = 0.02


@dataclass(frozen=True)
class StreamSettings:
    """Source, trigger and termination settings for a streaming query.

    By default the query processes all available files, ``files_per_batch`` at a time, and stops.
    With ``follow`` it polls for new files every ``trigger_seconds``. ``time_limit_s`` applies to
    both modes. ``source_options`` are passed through to Spark's file source; processed files stay
    in place unless its ``cleanSource`` option is set to archive or delete them.
    """

    trigger_seconds: float = 5.0
    files_per_batch: int = 10
    follow: bool = False
    time_limit_s: float = math.inf
    source_options: Mapping[str, str] = field(default_factory=dict)


DEFAULT_SETTINGS = StreamSettings()


class BatchProgress(NamedTuple):
    """Metrics for a completed micro-batch, with fields in ``PROGRESS_SCHEMA`` order."""

    elapsed_s: float
    batch_id: int
    input_rows: int
    input_rps: float
    proc_rps: float


BatchCallback = Callable[[BatchProgress], None]


def run_stream(
    writer: DataStreamWriter,
    checkpoint: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
    on_batch: BatchCallback = lambda _: None,
) -> list[BatchProgress]:
    """Run a query from its checkpoint until it terminates and return this run's batch progress.

    ``on_batch`` is called within a second of each batch completing, even if a later one fails.
    At the time limit, the in-flight batch is allowed to finish. Failures are logged and re-raised.
    """
    if settings.follow:
        interval = f"{round(settings.trigger_seconds * 1000)} milliseconds"
        writer = writer.trigger(processingTime=interval)
    else:
        writer = writer.trigger(availableNow=True)

    start_time = time.time()
    query = writer.option("checkpointLocation", checkpoint).start()
    completed_batches: dict[int, BatchProgress] = {}

    def poll_query(timeout_s: float) -> bool:
        try:
            return query.awaitTermination(max(timeout_s, _STOP_POLL_SECONDS))
        finally:
            for progress in _get_new_batches(query, completed_batches):
                completed_batches[progress.batchId] = _to_batch_progress(
                    progress, start_time
                )
                on_batch(completed_batches[progress.batchId])

    try:
        terminated = False
        while (
            not terminated
            and (remaining_s := start_time + settings.time_limit_s - time.time()) > 0
        ):
            terminated = poll_query(min(remaining_s, _POLL_SECONDS))
        n_batches_at_limit = len(completed_batches)
        while (
            not terminated
            and query.status["isTriggerActive"]
            and len(completed_batches) == n_batches_at_limit
        ):
            terminated = poll_query(_STOP_POLL_SECONDS)
        query.stop()
        poll_query(_STOP_POLL_SECONDS)
    except StreamingQueryException as error:
        log.error(
            "The stream failed after %d micro-batches: %s",
            len(completed_batches),
            error,
        )
        raise
    finally:
        query.stop()
    return list(completed_batches.values())


def _get_new_batches(
    query: StreamingQuery, seen_ids: Container[int]
) -> list[StreamingQueryProgress]:
    last_progress = query.lastProgress
    if last_progress is None or last_progress.batchId in seen_ids:
        return []
    # Fetching recentProgress is slow, so only do it when a batch may have been missed.
    history = (
        [last_progress]
        if last_progress.batchId - 1 in seen_ids
        else query.recentProgress
    )
    return [
        p for p in history if "addBatch" in p.durationMs and p.batchId not in seen_ids
    ]


def _to_batch_progress(
    progress: StreamingQueryProgress, query_start_time: float
) -> BatchProgress:
    batch_start_time = datetime.fromisoformat(progress.timestamp).timestamp()
    rates = (progress.inputRowsPerSecond, progress.processedRowsPerSecond)
    return BatchProgress(
        batch_start_time + progress.batchDuration / 1000 - query_start_time,
        progress.batchId,
        progress.numInputRows,
        *(rate if math.isfinite(rate) else 0.0 for rate in rates),
    )
