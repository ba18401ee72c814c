"""Tests for workspace stages, reports and input files."""

from __future__ import annotations

import codecs

import pytest

from inkprint.operators import corpus
from inkprint.operators.similarity import DEEP_FEATURES
from inkprint.plans import (
    acquisition,
    datasets,
    evaluation,
    exploration,
    features,
    vocabulary,
)
from inkprint.plans.preprocessing import preprocess_corpus
from inkprint.schema import MEASURE_TO_FEATURE, SPLITS
from inkprint.session import ensure_checkpoint_dir
from inkprint.sources import files
from inkprint.sources.tables import create_small_dataframe
from inkprint.sources.workspace import Workspace
from tests.helpers import (
    mark_stage_incomplete,
    find_report_file,
    read_report_rows,
    get_modification_times,
)


def test_stage_is_reused_unless_incomplete_or_forced(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    assert workspace.stage("numbers", lambda: spark.range(1)).count() == 1
    assert workspace.stage("numbers", lambda: spark.range(2)).count() == 1

    mark_stage_incomplete(tmp_path, "numbers")
    with pytest.raises(FileNotFoundError, match="half-written"):
        workspace.load_stage("numbers")
    assert workspace.stage("numbers", lambda: spark.range(3)).count() == 3

    Workspace(spark, tmp_path, force=True).stage("numbers", lambda: spark.range(4))
    assert workspace.row_count("numbers") == 4


def test_rejected_overwrite_leaves_files_unchanged(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    workspace.save_stage("numbers", spark.range(3), overwrite=False)
    mtimes_before = get_modification_times(tmp_path)
    with pytest.raises(FileExistsError):
        workspace.save_stage("numbers", spark.range(5), overwrite=False)
    assert get_modification_times(tmp_path) == mtimes_before


def test_cannot_overwrite_stage_being_read(spark, tmp_path):
    workspace = Workspace(spark, tmp_path / "with space")
    numbers_df = workspace.save_stage("numbers", spark.range(3))
    with pytest.raises(ValueError, match="read from it"):
        workspace.save_stage("numbers", numbers_df.filter("id > 0"))
    assert workspace.row_count("numbers") == 3


def test_stage_group_rebuilds_only_incomplete_stages(spark, tmp_path):
    workspace = Workspace(spark, tmp_path)
    workspace.stage_group(["a", "b"], lambda: [spark.range(1)] * 2)
    mark_stage_incomplete(tmp_path, "b")
    stages = workspace.stage_group(["a", "b"], lambda: [spark.range(2)] * 2)
    assert [stage.count() for stage in stages] == [1, 2]


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "_hidden"])
def test_rejects_unsafe_stage_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="name"):
        Workspace(spark, tmp_path).save_stage(name, spark.range(1))


def test_default_workspace_root_is_unique_and_under_checkpoint_dir(spark):
    first_root = Workspace(spark).root
    second_root = Workspace(spark).root
    assert first_root != second_root
    assert first_root.startswith(ensure_checkpoint_dir(spark))


@pytest.mark.parametrize(
    ("job", "stage"),
    [
        (acquisition.build_labelled_corpus, "labelled_raw"),
        (preprocess_corpus, "preprocessed"),
        (features.extract_features_tiered, "features_morphology"),
    ],
)
def test_rerun_rebuilds_only_incomplete_stage(spark, odd_dir, tmp_path, job, stage):
    expected = sorted(map(repr, job(spark, odd_dir, tmp_path).collect()))
    mtimes_before = get_modification_times(tmp_path)
    job(spark, odd_dir, tmp_path)
    assert get_modification_times(tmp_path) == mtimes_before

    mark_stage_incomplete(tmp_path, stage)
    assert sorted(map(repr, job(spark, odd_dir, tmp_path).collect())) == expected
    rewritten = get_modification_times(tmp_path).items() - mtimes_before.items()
    assert {path.parent.name for path, _ in rewritten} == {stage}

    mtimes_before = get_modification_times(tmp_path)
    job(spark, odd_dir, tmp_path, force=True)
    assert not get_modification_times(tmp_path).items() & mtimes_before.items()


def test_fast_mode_skips_deep_features(spark, odd_dir, tmp_path):
    features_df = features.extract_features_tiered(spark, odd_dir, tmp_path, fast=True)
    assert set(features_df.select(*DEEP_FEATURES).collect()) == {(0.0, 0.0)}
    assert not Workspace(spark, tmp_path).has_stage("features_deep")


def test_ingestion_requires_all_files_and_human_text_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_by_polishing"):
        acquisition.build_labelled_corpus(spark, str(tmp_path))
    with pytest.raises(ValueError, match="original_abstract"):
        corpus.unpivot_texts(
            create_small_dataframe(
                spark, [], "paper_id long, jais_generated_abstract string"
            ),
            "m",
        )


def test_acquisition_report_counts_nulls(spark, odd_dir, tmp_path):
    acquisition.acquisition_report(spark, odd_dir, tmp_path)
    columns = ["paper_id", "generation_method", "source_model", "label", "text"]
    assert read_report_rows(tmp_path, "corpus_null_counts") == [
        dict.fromkeys(columns, "0")
    ]


def test_top_word_exports_have_utf8_bom_and_are_overwritten(
    spark, odd_dir, tiny_dir, tmp_path
):
    vocabulary.export_top_words(spark, odd_dir, tmp_path)
    top_words = sorted(vocabulary.export_top_words(spark, tiny_dir, tmp_path).collect())
    for name in ("human", "ai"):
        content = find_report_file(tmp_path, f"top_words_{name}").read_bytes()
        assert content.startswith(codecs.BOM_UTF8 + b"word,count\n")
        expected = [
            {"word": r.word, "count": str(r["count"])}
            for r in top_words
            if r.class_name == name
        ]
        assert len(expected) == 50
        assert read_report_rows(tmp_path, f"top_words_{name}") == expected


def test_exploration_report_matches_individual_jobs(spark, odd_dir, tmp_path):
    exploration.exploration_report(spark, odd_dir, tmp_path)
    jobs = {
        "avg_word_count_table": exploration.avg_words_pivot,
        "zipf_rank_frequency": vocabulary.zipf_rank_frequency,
        "wordcloud_weights": vocabulary.wordcloud_weights,
        "top_ngrams_by_class": vocabulary.top_ngrams_by_class,
        "ttr_by_class": exploration.ttr_by_class,
        "word_count_histogram": exploration.word_count_histogram,
    }
    for name, job in jobs.items():
        df = job(spark, odd_dir)
        expected_df = df.select([df[c].cast("string") for c in df.columns]).fillna("")
        report_rows = [tuple(row.values()) for row in read_report_rows(tmp_path, name)]
        assert sorted(report_rows) == sorted(map(tuple, expected_df.collect()))


def test_evaluation_reports(spark, tiny_dir, tmp_path):
    evaluation.evaluate_models(spark, tiny_dir, tmp_path)
    evaluation.batch_vs_stream(spark, tiny_dir, tmp_path)
    assert [
        row["split_name"] for row in read_report_rows(tmp_path, "test_metrics")
    ] == ["test"] * 3
    assert [r["run_kind"] for r in read_report_rows(tmp_path, "batch_vs_stream")] == [
        "batch",
        "stream",
    ]


def test_csv_loader_handles_multiline_fields_short_rows_and_missing_measures(
    spark, tmp_path, caplog
):
    # Synthetic CSV rows, some intentionally malformed.
    lines = [
        "row_id,label,text_clean,model_name,f004_ws_over_C",
        '1,1.0,"a ""b"",\nc",jais,0.5',
        "2,0",
        "3,ai,dropped,jais,1",
        "4,1,d,,NaN",
    ]
    (tmp_path / "train.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    loaded_df = datasets.load_feature_csv(
        spark, "", csv_paths={"train": str(tmp_path / "train.csv")}
    )
    assert sorted(map(tuple, loaded_df.collect())) == [
        (1, "train", 'a "b",\nc', 1.0, "jais", 0.5),
        (2, "train", "", 0.0, None, 0.0),
        (4, "train", "d", 1.0, None, 0.0),
    ]
    assert "f001_total_chars" in caplog.text


def test_csv_loader_generates_unique_ids_when_missing(spark, tmp_path):
    paths = {name: str(tmp_path / f"{name}.csv") for name in SPLITS}
    for name in SPLITS:
        (tmp_path / f"{name}.csv").write_text(
            "label,text_clean\n1,same\n1,same\n0,other\n"
        )
    rows = datasets.load_feature_csv(spark, "", csv_paths=paths).collect()
    assert len({row.row_id for row in rows}) == len(rows) == 9


def test_missing_csv_error_includes_split_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="'val'"):
        datasets.load_feature_csv(
            spark, "", csv_paths={"val": str(tmp_path / "nowhere")}
        )


def test_feature_csv_round_trip(spark, odd_dir, tmp_path):
    class_balance = datasets.export_feature_csv(spark, odd_dir, tmp_path).collect()
    paths = {
        name: str(tmp_path / "exports/feature_csv" / f"split_name={name}")
        for name in SPLITS
    }
    loaded_df = datasets.load_feature_csv(spark, odd_dir, csv_paths=paths)
    features_df = corpus.filter_labelled(
        features.extract_features_tiered(spark, odd_dir, tmp_path)
    )
    expected = sorted(
        features_df.select("text_id", "label", *MEASURE_TO_FEATURE.values()).collect()
    )
    assert (
        sorted(loaded_df.select("row_id", "label", *MEASURE_TO_FEATURE).collect())
        == expected
    )
    assert sum(row.n_rows for row in class_balance) == len(expected)
    assert sum(row.n_machine for row in class_balance) == sum(
        row.label for row in expected
    )


def test_read_bytes_reads_whole_file_and_enforces_size_limit(spark, tmp_path):
    path = tmp_path / "all bytes"
    path.write_bytes(bytes(range(256)))
    assert files.read_bytes(spark, str(path), max_bytes=256) == bytes(range(256))
    with pytest.raises(ValueError, match="256 bytes, more than the 255 allowed"):
        files.read_bytes(spark, str(path), max_bytes=255)
