"""Check that job results are unchanged when an executor's shuffle output and cache are lost."""

from __future__ import annotations

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from inkprint.cli import JOBS


@contextmanager
def losing_the_executor(spark: SparkSession) -> Iterator[set[int]]:
    """Drop the only executor's shuffle output and cached blocks whenever a new stage starts."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    stage_ids = set()

    def inject_faults() -> None:
        while not stop_event.is_set():
            if new_stage_ids := set(tracker.getActiveStageIds()) - stage_ids:
                stage_ids.update(new_stage_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
                    spark_env.blockManager().master().removeRdd(rdd_id, False)
            time.sleep(0.001)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield stage_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "name",
    [
        "extract_features_tiered",
        "roc_auc",
        "stratified_split_exact",
        "top_ngrams_by_class",
    ],
)
def test_stage_retries_do_not_change_results(spark, small_dir, name):
    def collect_sorted_rows():
        return sorted(map(repr, JOBS[name](spark, small_dir).collect()))

    expected = collect_sorted_rows()
    tracker = spark.sparkContext.statusTracker()
    # A fault may be injected too late to have an effect, so repeat until a stage is retried.
    for _ in range(20):
        with losing_the_executor(spark) as stage_ids:
            assert collect_sorted_rows() == expected
        if any(
            tracker.getStageInfo(stage_id).currentAttemptId for stage_id in stage_ids
        ):
            return
    pytest.fail("No stage was ever retried")
