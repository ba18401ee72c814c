"""Detector evaluation jobs over persisted predictions, stream output and run logs.

Stream output jobs read the ``stream_outputs`` table, or the micro-batch ``folders`` if given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.operators import metrics, monitoring, sketches
from inkprint.operators.splits import filter_by_split
from inkprint.schema import MACHINE
from inkprint.sources.tables import read_folders, read_table
from inkprint.sources.workspace import Workspace
from inkprint.streaming.detection import PREDICTION_SCHEMA
from inkprint.streaming.runner import DEFAULT_SETTINGS

MODEL_AND_SPLIT = ["model", "split_name"]
ORIGIN = ["source_model", "generation_method"]


def _read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _read_stream_outputs(
    spark: SparkSession, data_dir: str, folders: Sequence[str] | None
) -> DataFrame:
    if folders is None:
        return read_table(spark, data_dir, "stream_outputs")
    return read_folders(spark, folders, PREDICTION_SCHEMA)


def evaluate_models(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report accuracy and macro and weighted precision, recall and F1 per model and split."""
    workspace = Workspace(spark, work_dir)
    model_metrics = metrics.evaluate(
        _read_model_scores(spark, data_dir), MODEL_AND_SPLIT
    )
    saved_metrics = workspace.save_stage("model_metrics", model_metrics)
    workspace.report("test_metrics", filter_by_split(saved_metrics, "test"))
    return saved_metrics


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model and split."""
    return metrics.roc_auc(_read_model_scores(spark, data_dir), MODEL_AND_SPLIT)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC to within 0.001 without ranking the scores."""
    return sketches.roc_auc(_read_model_scores(spark, data_dir), MODEL_AND_SPLIT)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2x2 confusion matrix for each model and split."""
    counts = metrics.compute_confusion_counts(
        _read_model_scores(spark, data_dir), MODEL_AND_SPLIT
    )
    return metrics.confusion_matrix(counts, MODEL_AND_SPLIT)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the highest validation macro F1 and report its test macro F1."""
    return metrics.select_best_on_validation(
        metrics.evaluate(_read_model_scores(spark, data_dir), MODEL_AND_SPLIT)
    )


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's misclassified test examples for error analysis."""
    misclassified = metrics.get_misclassified(
        filter_by_split(_read_model_scores(spark, data_dir), "test")
    )
    return misclassified.select("example_id", "model", "error_type", *ORIGIN)


def error_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's test errors overall, by source model and by generation method."""
    return metrics.compute_error_breakdown(
        filter_by_split(_read_model_scores(spark, data_dir), "test"), ["model"], ORIGIN
    )


def missed_machine_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's test false negative rate by source model and generation method."""
    machine_scores = filter_by_split(
        _read_model_scores(spark, data_dir), "test"
    ).filter(F.col("label") == MACHINE)
    return metrics.compute_confusion_counts(machine_scores, ["model", *ORIGIN]).select(
        "model",
        *ORIGIN,
        F.col("n_records").alias("n_machine"),
        "false_negatives",
        (F.col("false_negatives") / F.col("n_records")).alias("miss_rate"),
    )


def stream_output_metrics(
    spark: SparkSession, data_dir: str, *, folders: Sequence[str] | None = None
) -> DataFrame:
    """Compute a streaming detector's record volume, wall time and throughput."""
    return monitoring.compute_run_metrics(
        _read_stream_outputs(spark, data_dir, folders)
    )


def stream_output_accuracy(
    spark: SparkSession, data_dir: str, *, folders: Sequence[str] | None = None
) -> DataFrame:
    """Compute a streaming detector's accuracy, overall and per true class."""
    return monitoring.compute_accuracy_by_class(
        _read_stream_outputs(spark, data_dir, folders)
    )


def stream_batch_latency(
    spark: SparkSession, data_dir: str, *, folders: Sequence[str] | None = None
) -> DataFrame:
    """Compute size, latency and throughput per micro-batch to help identify slow batches."""
    return monitoring.batch_latency(_read_stream_outputs(spark, data_dir, folders))


def batch_vs_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish a latency and throughput comparison of batch and stream scoring."""
    run_log = read_table(spark, data_dir, "run_log")
    comparison = monitoring.compare_batch_and_stream(
        run_log, DEFAULT_SETTINGS.trigger_seconds
    )
    return Workspace(spark, work_dir).publish("batch_vs_stream", comparison)
