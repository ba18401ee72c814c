"""Structured Streaming jobs.

Each job streams from the ``stream_inbox`` table, or from single-record JSON files in ``json_dir``,
and returns the sink's contents once the query terminates. Rerunning with the same ``work_dir``
resumes from the checkpoint and processes only new records.
"""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.ml.detector import Detector, Featurizer
from inkprint.ml.settings import DEFAULT_TRAINING, Training
from inkprint.operators import monitoring, stylometry
from inkprint.operators.corpus import filter_labelled
from inkprint.operators.morphology import MorphologyLookup
from inkprint.operators.similarity import Encoders, encoder_names
from inkprint.plans.preprocessing import read_stemmer
from inkprint.schema import CORPUS_COLUMNS, FEATURE_TYPES, FILE_KEY, TEXT_KEY
from inkprint.sources import files
from inkprint.sources.tables import (
    read_folders,
    read_table,
    read_texts,
    repartition_for_parallelism,
    table_path,
)
from inkprint.sources.workspace import Workspace
from inkprint.streaming import detection, inbox
from inkprint.streaming.outputs import (
    BatchFolders,
    ParquetAppendSink,
    ProgressLog,
    RunningTotalsSink,
)
from inkprint.streaming.runner import DEFAULT_SETTINGS, StreamSettings

log = logging.getLogger(__name__)


def _read_inbox_stream(
    spark: SparkSession, data_dir: str, json_dir: str | None, settings: StreamSettings
) -> DataFrame:
    if json_dir is not None:
        return inbox.read_json_stream(spark, json_dir, settings)
    path = table_path(data_dir, "stream_inbox")
    return inbox.read_parquet_stream(spark, path, inbox.INBOX_SCHEMA, settings)


def _read_text_stream(
    spark: SparkSession, data_dir: str, json_dir: str | None, settings: StreamSettings
) -> DataFrame:
    """Read the inbox stream, repartitioning for parallelism when draining a small table."""
    stream_df = _read_inbox_stream(spark, data_dir, json_dir, settings)
    if json_dir is not None or settings.follow:
        return stream_df
    path = table_path(data_dir, "stream_inbox")
    return repartition_for_parallelism(
        stream_df, read_folders(spark, [path], inbox.INBOX_SCHEMA)
    )


def stream_ingest_json(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    json_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest all incoming records with a fixed schema, flagging malformed files.

    The streaming source skips zero-byte files, so they are scanned for before and after the run.
    """
    workspace = Workspace(spark, work_dir)
    output_columns = [*FILE_KEY, *CORPUS_COLUMNS, "malformed"]
    records = inbox.parse_records(
        _read_inbox_stream(spark, data_dir, json_dir, settings)
    ).select(output_columns)
    sink = ParquetAppendSink(workspace, "records")
    if json_dir is None:
        sink.run(records, settings)
        return sink.read(records.schema)

    empty_files_dir = files.join(workspace.path("streams", "records"), "empty_files")

    def read_known_empty_files() -> DataFrame:
        return read_folders(
            spark,
            [empty_files_dir] if files.exists(spark, empty_files_dir) else [],
            records.schema,
        )

    def record_empty_files() -> None:
        empty_files = inbox.empty_files(spark, json_dir, settings)
        new_files = empty_files.join(
            read_known_empty_files(), list(FILE_KEY), "left_anti"
        )
        if n_new := new_files.count():
            log.warning("%d new files in %s are empty", n_new, json_dir)
            inbox.parse_records(new_files).select(output_columns).write.parquet(
                empty_files_dir, mode="append"
            )

    record_empty_files()
    sink.run(records, settings)
    record_empty_files()
    ingested_df = sink.read(records.schema)
    return ingested_df.unionByName(
        read_known_empty_files().join(ingested_df, list(FILE_KEY), "left_anti")
    )


def stream_preprocess(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    json_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apply the batch cleaning logic to incoming texts and drop results too short to classify."""
    stemmer = read_stemmer(spark, data_dir)
    parsed_df = inbox.parse_records(
        _read_text_stream(spark, data_dir, json_dir, settings)
    )
    records = parsed_df.select(*FILE_KEY, "label", "text", "ingest_timestamp")

    def clean_batch(batch_df: DataFrame) -> DataFrame:
        return detection.drop_short_texts(stemmer.clean(batch_df, FILE_KEY)).drop(
            "text"
        )

    sink = BatchFolders(Workspace(spark, work_dir), "cleaned")
    sink.run(records, settings, clean_batch, stateless=stemmer.is_inline)
    return sink.read("file_no bigint, label int, clean_text string")


def stream_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    json_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute style features for incoming texts, using the same definitions as training."""
    morphology_lookup = MorphologyLookup(read_table(spark, data_dir, "morph_lexicon"))
    parsed_df = inbox.parse_records(
        _read_text_stream(spark, data_dir, json_dir, settings)
    )
    records = inbox.filter_string_text(parsed_df).select(*FILE_KEY, "text")

    def extract_features(batch_df: DataFrame) -> DataFrame:
        return stylometry.with_style_features(
            batch_df, FILE_KEY, morphology_lookup
        ).drop("text")

    sink = BatchFolders(Workspace(spark, work_dir), "features")
    sink.run(records, settings, extract_features, stateless=morphology_lookup.is_inline)
    feature_schema = ", ".join(
        f"{name} {FEATURE_TYPES[name]}" for name in stylometry.STYLE_FEATURES
    )
    return sink.read(f"file_no bigint, {feature_schema}")


def stream_word_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    json_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain running counts of cleaned words per class."""
    records = inbox.parse_records(
        _read_text_stream(spark, data_dir, json_dir, settings)
    )
    key = ["label", "word"]
    counts = (
        read_stemmer(spark, data_dir)
        .occurrences(records, ["label"])
        .groupBy(*key)
        .count()
    )
    return RunningTotalsSink(
        Workspace(spark, work_dir), "word_counts", counts, key
    ).run(settings)


def stream_accuracy_by_hour(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain running detector accuracy per hour and source from the ``stream_outputs`` table."""
    path = table_path(data_dir, "stream_outputs")
    predictions = inbox.read_parquet_stream(
        spark, path, detection.PREDICTION_SCHEMA, settings
    )
    hourly_accuracy = monitoring.accuracy_by_hour(predictions)
    key = ["hour_start", "source_model"]
    return RunningTotalsSink(
        Workspace(spark, work_dir), "accuracy_by_hour", hourly_accuracy, key
    ).run(settings)


def stream_progress_log(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    json_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Archive the inbox, log micro-batches across runs, and compare logged and stored row counts."""
    workspace = Workspace(spark, work_dir)
    stream_df = _read_inbox_stream(spark, data_dir, json_dir, settings)
    sink = ParquetAppendSink(workspace, "archive")
    progress_log = ProgressLog(workspace, "archive")
    try:
        sink.run(stream_df, settings, progress_log.record)
    finally:
        workspace.report("stream_progress_log", progress_log.read())
    return progress_log.read().agg(
        F.ifnull(F.sum("input_rows"), F.lit(0)).alias("logged_rows"),
        F.lit(sink.read(stream_df.schema).count()).cast("bigint").alias("stored_rows"),
        F.count_if(F.col("input_rows") > 0).alias("n_batches"),
    )


def corpus_detector(
    workspace: Workspace,
    data_dir: str,
    encoders: Encoders | None = None,
    training: Training = DEFAULT_TRAINING,
) -> str:
    """Return the ``corpus_detector`` model path, fitting it on the labelled corpus if needed."""
    spark = workspace.spark
    model_name = "corpus_detector"
    workspace = workspace.depending_on(
        encoders=encoder_names(encoders), **asdict(training)
    )
    if workspace.can_reuse_model(model_name):
        return workspace.path("models", model_name)
    texts = filter_labelled(read_texts(spark, data_dir))
    featurizer = Featurizer.read(spark, data_dir, encoders)
    detector = Detector.fit_on_texts(workspace, featurizer, texts, TEXT_KEY, training)
    return detector.save(workspace, model_name)


def stream_detect(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    detector_dir: str | None = None,
    encoders: Encoders | None = None,
    json_dir: str | None = None,
    settings: StreamSettings = DEFAULT_SETTINGS,
    **training: int,
) -> DataFrame:
    """Classify incoming texts with a saved detector, writing one directory per micro-batch.

    Without ``detector_dir``, a detector is fitted on the labelled corpus before the stream starts.
    """
    workspace = Workspace(spark, work_dir)
    model_dir = detector_dir or corpus_detector(
        workspace, data_dir, encoders, Training(**training)
    )
    detector = Detector.load(spark, model_dir, encoders, data_dir)
    sink = BatchFolders(workspace, "detections")
    detection.detect(
        _read_text_stream(spark, data_dir, json_dir, settings), detector, sink, settings
    )
    detections = sink.read(detection.DETECTION_SCHEMA)
    return detections.drop("ingest_timestamp", "output_timestamp", "batch_id")
