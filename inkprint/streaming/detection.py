"""Streaming classification of incoming records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkprint.ml.detector import Detector
from inkprint.operators.relational import filter_computed
from inkprint.schema import FILE_KEY
from inkprint.streaming.inbox import parse_records
from inkprint.streaming.outputs import BatchFolders
from inkprint.streaming.runner import DEFAULT_SETTINGS, BatchProgress, StreamSettings

# Cleaned text with this many characters or fewer is too short to classify.
SHORT_TEXT_MAX_CHARS = 5

# PREDICTION_SCHEMA has the columns needed for monitoring; DETECTION_SCHEMA is the full output.
PREDICTION_SCHEMA = (
    "predicted_label int, true_label int, source_model string, generation_method string, "
    "ingest_timestamp timestamp, output_timestamp timestamp, batch_id bigint"
)
DETECTION_SCHEMA = (
    f"file_no bigint, text string, clean_text string, {PREDICTION_SCHEMA}"
)


def drop_short_texts(cleaned_df: DataFrame) -> DataFrame:
    """Drop rows whose ``clean_text`` is too short to classify."""
    return filter_computed(cleaned_df, F.length("clean_text") > SHORT_TEXT_MAX_CHARS)


def classify_records(detector: Detector, records: DataFrame) -> DataFrame:
    """Return predictions for parsed records, skipping those too short to classify."""
    featurizer = detector.featurizer
    filtered_df = drop_short_texts(featurizer.clean(records, FILE_KEY))
    return detector.classify(featurizer.describe(filtered_df, FILE_KEY)).select(
        *FILE_KEY,
        "text",
        "clean_text",
        "predicted_label",
        F.col("label").alias("true_label"),
        "source_model",
        "generation_method",
        "ingest_timestamp",
    )


def detect(
    inbox_df: DataFrame,
    detector: Detector,
    sink: BatchFolders,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> list[BatchProgress]:
    """Classify an inbox stream and write predictions to ``sink``, resuming from its checkpoint."""
    records = parse_records(inbox_df).drop("payload")
    classify = partial(classify_records, detector)
    return sink.run(
        records, settings, classify, stateless=detector.featurizer.is_projection
    )
