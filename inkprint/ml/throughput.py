"""Benchmark of batch scoring throughput at different levels of parallelism."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from inkprint.ml.classifiers import with_scores
from inkprint.sources.tables import create_small_dataframe

PARALLELISM_LEVELS = (1, 2, 4, 8)


def benchmark_scoring(
    model: PipelineModel,
    df: DataFrame,
    partition_counts: Sequence[int] = PARALLELISM_LEVELS,
) -> DataFrame:
    """Measure how long ``model`` takes to score the cached ``df`` at each partition count.

    Predictions are written to the ``noop`` sink. Counting them instead would let Catalyst prune
    the model from the plan, so no scoring would be timed.
    """

    def time_scoring(input_df: DataFrame) -> float:
        writer = with_scores(model, input_df).select("score", "prediction").write
        start_time = time.perf_counter()
        writer.save(format="noop", mode="overwrite")
        return time.perf_counter() - start_time

    # Warm up so the first measurement does not include code compilation.
    time_scoring(df)
    results = []
    for n_partitions in partition_counts:
        cached_df = df.repartition(n_partitions).persist()
        try:
            n_rows, elapsed = cached_df.count(), time_scoring(cached_df)
        finally:
            cached_df.unpersist()
        results.append((n_partitions, n_rows, elapsed, n_rows / elapsed))
    schema = "partitions int, rows bigint, elapsed_s double, rows_per_s double"
    return create_small_dataframe(df.sparkSession, results, schema)
