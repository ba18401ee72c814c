"""Latency, throughput and accuracy of a deployed detector, from its stored output and run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkprint.functions.numbers import ratio_or_zero, round_half_up, nan_to_null
from inkprint.schema import MACHINE


def _seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def _accuracy() -> Column:
    return F.avg((F.col("predicted_label") == F.col("true_label")).cast("int")).alias(
        "accuracy"
    )


def _aggregate_batches(outputs: DataFrame) -> DataFrame:
    return outputs.groupBy("batch_id").agg(
        F.count("*").alias("n_records"),
        F.min("ingest_timestamp").alias("started_at"),
        F.max("output_timestamp").alias("ended_at"),
    )


def batch_latency(outputs: DataFrame) -> DataFrame:
    """Return the size, start time, latency and throughput of each stored micro-batch."""
    latency = _seconds_between(F.col("started_at"), F.col("ended_at"))
    return _aggregate_batches(outputs).select(
        "batch_id",
        "n_records",
        "started_at",
        latency.alias("latency_s"),
        F.when(latency > 0, F.col("n_records") / latency).alias("throughput_rps"),
    )


def compute_run_metrics(outputs: DataFrame) -> DataFrame:
    """Return one row with a run's volume, wall time and throughput; zeros if it wrote nothing."""
    wall_time = _seconds_between(F.min("started_at"), F.max("ended_at"))
    totals = _aggregate_batches(outputs).agg(
        F.ifnull(F.sum("n_records"), F.lit(0)).alias("total_records"),
        F.count("*").alias("total_batches"),
        F.round(F.greatest(wall_time, F.lit(0.0)), 2).alias("total_time_s"),
    )

    def records_per(denominator_col: str) -> Column:
        return round_half_up(
            ratio_or_zero(F.col("total_records"), F.col(denominator_col)), 1
        )

    return totals.select(
        "total_records",
        "total_batches",
        records_per("total_batches").alias("avg_batch_size"),
        "total_time_s",
        records_per("total_time_s").alias("throughput_rps"),
    )


def compute_accuracy_by_class(outputs: DataFrame) -> DataFrame:
    """Compute accuracy over labelled rows: one 'overall' row and one 'class' row per true label."""
    agg_exprs = [F.count("*").alias("n_records"), _accuracy()]
    overall = outputs.agg(*agg_exprs).withColumn("scope", F.lit("overall"))
    per_class = (
        outputs.groupBy("true_label")
        .agg(*agg_exprs)
        .withColumn("scope", F.lit("class"))
    )
    combined = overall.unionByName(per_class, allowMissingColumns=True)
    return combined.select("scope", "true_label", "n_records", "accuracy")


def accuracy_by_hour(outputs: DataFrame) -> DataFrame:
    """Compute volume and accuracy per UTC hour and source model, for batch or streaming input.

    The watermark is intentionally omitted: late rows are always counted, and the state grows
    by only a few rows per hour.
    """
    hour_start = F.timestamp_seconds(
        F.floor(F.unix_seconds("ingest_timestamp") / 3600) * 3600
    )
    return outputs.groupBy(hour_start.alias("hour_start"), "source_model").agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("predicted_label") == MACHINE).alias("n_flagged"),
        F.count("true_label").alias("n_labelled"),
        _accuracy(),
    )


def compare_batch_and_stream(run_log: DataFrame, trigger_seconds: float) -> DataFrame:
    """Compare batch and streaming performance, with one row for each.

    The batch row has the best latency and throughput; the stream row has the trigger interval
    and mean throughput.
    """

    def get_run_metric(run_kind: str, column: str) -> Column:
        return F.when(F.col("run_kind") == run_kind, nan_to_null(F.col(column)))

    metrics = run_log.agg(
        F.min(get_run_metric("batch", "elapsed_s")).alias("batch_latency"),
        F.max(get_run_metric("batch", "proc_rps")).alias("batch_rate"),
        F.avg(get_run_metric("stream", "proc_rps")).alias("stream_rate"),
    )
    batch = [F.lit("batch"), "batch_latency", "batch_rate"]
    stream = [F.lit("stream"), F.lit(float(trigger_seconds)), "stream_rate"]
    stacked = F.stack(F.lit(2), *batch, *stream)
    return metrics.select(stacked.alias("run_kind", "latency_s", "rows_per_s"))
