"""End-to-end detector tests, from raw input to batch and streaming predictions."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest

from inkprint.ml.classifiers import LOGISTIC_REGRESSION
from inkprint.ml.detector import Detector, Featurizer
from inkprint.ml.experiment import Experiment
from inkprint.operators.dictionary import MAX_INLINE_ENTRIES
from inkprint.operators.encoding import hashed_ngram_encoder
from inkprint.operators.similarity import SIMILARITIES
from inkprint.plans import datasets, detection, evaluation, streams, streams_sql
from inkprint.schema import FILE_KEY, PAPER_KEY, SPLITS
from inkprint.sources import feature_csv
from inkprint.sources.workspace import Workspace
from inkprint.streaming.outputs import BatchFolders
from inkprint.streaming.runner import StreamSettings
from tests import brute_force, odd_tables
from tests.helpers import (
    assert_matches_sql,
    mark_stage_incomplete,
    write_inbox_files,
    physical_plan,
    read_report_rows,
    get_modification_times,
    read_table_rows,
)


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("detection")


@pytest.fixture(scope="module")
def verdicts(spark, small_dir, work_dir):
    return sorted(detection.detect_end_to_end(spark, small_dir, work_dir).collect())


@pytest.fixture(scope="module")
def detector_dir(work_dir, verdicts):
    return str(work_dir / "models" / "detector")


def test_assigns_split_and_prediction_to_every_input_text(spark, work_dir, verdicts):
    texts = Workspace(spark, work_dir).load_stage("labelled_raw").collect()
    assert [row[:4] for row in verdicts] == sorted(row[:4] for row in texts)
    assert all(row.predicted_label == (row.score > 0.5) for row in verdicts)
    for label in (0, 1):
        splits = [row.split_name for row in verdicts if row.label == label]
        for split, fraction in {"train": 0.7, "val": 0.15, "test": 0.15}.items():
            assert abs(splits.count(split) - fraction * len(splits)) <= 2.5 * math.sqrt(
                len(splits)
            )


def test_reports_metrics_on_test_split(work_dir, verdicts):
    test_rows = [row for row in verdicts if row.split_name == "test"]
    (metrics,) = read_report_rows(work_dir, "test_metrics")
    assert float(metrics["roc_auc"]) == pytest.approx(
        brute_force.roc_auc(test_rows), abs=5e-5
    )
    assert float(metrics["roc_auc"]) >= 0.7
    counts = Counter((row.label, row.predicted_label) for row in test_rows)
    matrix = [
        list(map(int, row.values()))
        for row in read_report_rows(work_dir, "confusion_matrix")
    ]
    assert matrix == [
        [actual, counts[actual, 0], counts[actual, 1]] for actual in (0, 1)
    ]


def test_resumed_run_reuses_splits_and_detector(spark, small_dir, work_dir, verdicts):
    reused_dirs = [work_dir / "models", work_dir / "stages" / "labelled_train"]
    mtimes_before = [get_modification_times(path) for path in reused_dirs]
    mark_stage_incomplete(work_dir, "labelled_features")
    mark_stage_incomplete(work_dir, "labelled_predictions")
    assert (
        sorted(detection.detect_end_to_end(spark, small_dir, work_dir).collect())
        == verdicts
    )
    assert [get_modification_times(path) for path in reused_dirs] == mtimes_before


def test_loaded_detector_reproduces_scores_from_raw_text(
    spark, work_dir, detector_dir, verdicts
):
    texts_df = Workspace(spark, work_dir).load_stage("labelled_raw").drop("label")
    scored_df = Detector.load(spark, detector_dir).score(texts_df, PAPER_KEY)
    assert "Exchange" not in physical_plan(scored_df)
    assert {r[:3]: r.score for r in scored_df.collect()} == {
        r[:3]: r.score for r in verdicts
    }


def test_batch_scoring_and_journal_report(spark, small_dir, tmp_path):
    texts = {row["text_id"]: row for row in read_table_rows(small_dir, "abstracts")}
    scored = detection.batch_score_corpus(spark, small_dir, tmp_path).collect()
    assert sorted(row.text_id for row in scored) == sorted(texts)
    assert all(
        0 <= row.score <= 1 and row.label == texts[row.text_id]["label"]
        for row in scored
    )
    assert brute_force.roc_auc(scored) >= 0.7
    scored_texts = {(texts[row.text_id]["text"], row.score) for row in scored}
    assert len(scored_texts) == len({row["text"] for row in texts.values()})

    model_dir = str(tmp_path / "models" / "delivery_detector")
    journals = detection.machine_share_by_journal(
        spark, small_dir, detector_dir=model_dir
    ).collect()
    assert sum(journal.n_texts for journal in journals) == len(texts)
    for journal in journals:
        journal_rows = [
            r for r in scored if texts[r.text_id]["journal_id"] == journal.journal_id
        ]
        n_flagged = sum(row.predicted_label for row in journal_rows)
        assert journal[1:] == (
            len(journal_rows),
            sum(row.label in (0, 1) for row in journal_rows),
            sum(row.label == 1 for row in journal_rows),
            n_flagged,
            n_flagged / len(journal_rows),
            sum(row.label == row.predicted_label for row in journal_rows),
        )


def test_scores_edge_case_texts(spark, odd_dir, detector_dir):
    scored = detection.batch_score_corpus(
        spark, odd_dir, detector_dir=detector_dir
    ).collect()
    assert len(scored) == len(read_table_rows(odd_dir, "abstracts"))
    assert all(0 <= row.score <= 1 for row in scored)


def test_load_rejects_partially_written_detector(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="half-written"):
        Detector.load(spark, str(tmp_path))


def test_model_trained_on_exported_csv_scores_raw_text(spark, odd_dir, tmp_path):
    datasets.export_feature_csv(spark, odd_dir, tmp_path, fast=True)
    paths = {
        name: str(tmp_path / "exports/feature_csv" / f"split_name={name}")
        for name in SPLITS
    }
    experiment = Experiment(feature_csv.read_splits(spark, paths))
    pipeline = experiment.fit_untuned(LOGISTIC_REGRESSION)
    expected = dict(
        experiment.predictions(pipeline).select("row_id", "score").collect()
    )

    detector = Detector.from_measures(Featurizer.read(spark, odd_dir), pipeline)
    model_dir = detector.save(Workspace(spark, tmp_path), "served")
    scored = detection.batch_score_corpus(
        spark, odd_dir, detector_dir=model_dir
    ).collect()
    assert expected
    assert {
        r.text_id: r.score for r in scored if r.text_id in expected
    } == pytest.approx(expected)


def test_streaming_predictions_match_batch(spark, small_dir, tmp_path):
    output_df = streams.stream_detect(spark, small_dir, tmp_path)
    cleaned_df = output_df.selectExpr("file_no", "true_label AS label", "clean_text")
    assert_matches_sql(cleaned_df, small_dir, streams_sql.STREAM_PREPROCESS)

    detector = Detector.load(spark, str(tmp_path / "models" / "corpus_detector"))
    batch_rows = detector.score(output_df.select("file_no", "text"), FILE_KEY).collect()
    rows = output_df.collect()
    assert {r[0]: r.predicted_label for r in rows} == {
        r[0]: r.predicted_label for r in batch_rows
    }
    pairs = [
        (row.true_label, row.predicted_label)
        for row in rows
        if row.true_label is not None
    ]
    assert brute_force.macro_f1(pairs) >= 0.6


def test_lexicon_over_inline_limit_gives_same_predictions(spark, odd_dir, detector_dir):
    detector = Detector.load(spark, detector_dir)
    stop_words, lexicon = detector.featurizer.tables.values()
    padding_df = spark.range(MAX_INLINE_ENTRIES).selectExpr(
        "concat('unused', id) AS token", "1 AS analysis_rank", "'noun' AS pos"
    )
    featurizer = Featurizer(
        stop_words, lexicon.unionByName(padding_df, allowMissingColumns=True)
    )
    assert not featurizer.is_projection
    large_detector_dir = Detector(featurizer, detector.model).save(
        Workspace(spark), "large"
    )
    inline_rows, joined_rows = (
        sorted(streams.stream_detect(spark, odd_dir, detector_dir=model_dir).collect())
        for model_dir in (detector_dir, large_detector_dir)
    )
    assert inline_rows
    assert inline_rows == joined_rows


def test_detector_with_encoders_uses_all_17_features(spark, odd_dir, tmp_path):
    encoders = {s: hashed_ngram_encoder(s.dimensions) for s in SIMILARITIES}
    output_df = streams.stream_detect(spark, odd_dir, tmp_path, encoders=encoders)
    detector = Detector.load(
        spark, str(tmp_path / "models" / "corpus_detector"), encoders
    )
    assert detector.model.stages[-1].numFeatures == 20_017
    batch_df = detector.score(output_df.select("file_no", "text"), FILE_KEY)
    assert sorted(output_df.select("file_no", "predicted_label").collect()) == sorted(
        batch_df.select("file_no", "predicted_label").collect()
    )
    for mismatched_encoders in (
        None,
        dict.fromkeys(SIMILARITIES, hashed_ngram_encoder(48)),
    ):
        with pytest.raises(ValueError, match="was fitted with the encoders"):
            Detector.load(
                spark, str(tmp_path / "models" / "corpus_detector"), mismatched_encoders
            )


def test_best_model_predictions_match_in_batch_and_streaming(
    spark, small_dir, tmp_path
):
    summary_df = detection.build_best_detector(
        spark, small_dir, tmp_path, n_folds=2, n_buckets=200
    )
    best_model_name = summary_df.filter("is_best").first().model
    held_out = Workspace(spark, tmp_path).load_stage("held_out_predictions").collect()
    expected = {
        row.row_id: row.score for row in held_out if row.model == best_model_name
    }

    model_dir = str(tmp_path / "models" / "best_detector")
    scored = detection.batch_score_corpus(
        spark, small_dir, detector_dir=model_dir
    ).collect()
    assert {
        r.text_id: r.score for r in scored if r.text_id in expected
    } == pytest.approx(expected)
    output_df = streams.stream_detect(spark, small_dir, detector_dir=model_dir)
    batch_df = Detector.load(spark, model_dir).score(
        output_df.select("file_no", "text"), FILE_KEY
    )
    columns = ["file_no", "predicted_label"]
    stream_preds, batch_preds = (
        dict(df.select(columns).collect()) for df in (output_df, batch_df)
    )
    assert stream_preds == batch_preds
    assert set(stream_preds.values()) == {0, 1}


def test_stream_restart_replays_only_uncommitted_batch(spark, detector_dir, tmp_path):
    inbox_dir = tmp_path / "inbox"
    stream_dir = tmp_path / "streams" / "detections"
    settings = StreamSettings(files_per_batch=2)

    def run_stream():
        options = {
            "detector_dir": detector_dir,
            "json_dir": str(inbox_dir),
            "settings": settings,
        }
        return sorted(streams.stream_detect(spark, "", tmp_path, **options).collect())

    # Synthetic records. The second micro-batch has only a malformed record and a too-short text.
    valid_records = odd_tables.records(["كتاب قلم مدرسة"] * 4)
    write_inbox_files(
        inbox_dir,
        [*valid_records[:2], "{", json.dumps({"text": "قلم"}), valid_records[2]],
    )
    rows_before_crash = run_stream()
    assert [row.file_no for row in rows_before_crash] == [0, 1, 4]
    first_dir, last_dir = sorted((stream_dir / "output").iterdir())
    assert (first_dir.name, last_dir.name) == ("batch_000000", "batch_000002")

    first_mtimes = get_modification_times(first_dir)
    last_mtimes = get_modification_times(last_dir)
    for commit_file in (stream_dir / "checkpoint" / "commits").glob("*2*"):
        commit_file.unlink()
    write_inbox_files(inbox_dir, valid_records[3:], first_number=5)
    *recovered_rows, new_row = run_stream()
    assert (recovered_rows, new_row.file_no) == (rows_before_crash, 5)
    assert get_modification_times(first_dir) == first_mtimes
    assert get_modification_times(last_dir) != last_mtimes

    batch_dirs = BatchFolders(Workspace(spark, tmp_path), "detections").paths()
    metrics = evaluation.stream_output_metrics(spark, "", folders=batch_dirs).first()
    assert (metrics.total_records, metrics.total_batches) == (4, 3)
    assert metrics.total_time_s > 0


def test_stream_metrics_are_zero_without_output(spark):
    assert evaluation.stream_output_metrics(spark, "", folders=[]).collect() == [
        (0, 0, 0, 0, 0)
    ]
