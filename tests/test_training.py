"""Test classifiers on held-out metrics and against reference implementations where available."""

from __future__ import annotations

import math
from dataclasses import replace
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from inkprint.functions.draws import uniform
from inkprint.ml import tuning
from inkprint.ml.classifiers import LINEAR_SVM, LOGISTIC_REGRESSION, RANDOM_FOREST
from inkprint.ml.experiment import Experiment
from inkprint.ml.settings import Training
from inkprint.plans import detection, training
from inkprint.schema import MEASURES
from inkprint.sources import feature_csv
from inkprint.sources.tables import read_table
from inkprint.sources.workspace import Workspace
from tests import brute_force
from tests.helpers import read_report_rows, get_modification_times, read_table_rows


def read_labelled_rows(data_dir, *split_names):
    return [
        row
        for row in read_table_rows(data_dir, "feature_rows")
        if brute_force.number(row["label"]) in (0, 1)
        and row["split_name"] in split_names
    ]


@pytest.fixture(scope="module")
def work_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("training")


@pytest.fixture(scope="module")
def card(spark, small_dir, work_dir):
    rows = training.train_and_select_detector(spark, small_dir, work_dir).collect()
    return {(row.model, row.split_name): row for row in rows}


@pytest.fixture
def examples(spark):
    """Return synthetic examples whose label depends on two of three features plus noise."""
    x, y, z, noise = (F.floor(uniform(["id"], 1, name) * 12) for name in "xyzn")
    label = (x + y + noise > 14).cast("int").alias("label")
    vector = array_to_vector(F.array(x, y, z).cast("array<double>")).alias("features")
    return spark.range(400, numPartitions=1).select("id", label, vector)


def test_selects_best_validation_model_and_saves_full_pipeline(
    spark, small_dir, work_dir, card
):
    assert len(card) == 6
    _, best_model = min(
        (-row.f1_macro, row.model) for row in card.values() if row.split_name == "val"
    )
    assert {key for key, row in card.items() if row.is_best} == {
        (best_model, "val"),
        (best_model, "test"),
    }

    workspace = Workspace(spark, work_dir)
    experiment = Experiment(read_table(spark, small_dir, "feature_rows"))
    predictions_df = experiment.predictions(workspace.load_model("best_pipeline"))
    stored_df = workspace.load_stage("held_out_predictions").filter(
        F.col("model") == best_model
    )
    expected = dict(stored_df.select("row_id", "score").collect())
    assert dict(predictions_df.select("row_id", "score").collect()) == pytest.approx(
        expected
    )
    assert workspace.can_reuse_model("best_classifier")
    assert workspace.can_reuse_model("best_tfidf")
    assert [r["feature"] for r in read_report_rows(work_dir, "feature_order")] == [
        *MEASURES,
        "tfidf",
    ]
    reported_auc = {
        r["model"]: float(r["roc_auc"])
        for r in read_report_rows(work_dir, "test_metrics")
    }
    assert reported_auc == {
        model: r.roc_auc for (model, split), r in card.items() if split == "test"
    }


def test_training_from_csv_splits_gives_same_metrics(
    spark, small_dir, work_dir, card, tmp_path
):
    features_df = read_table(spark, small_dir, "feature_rows")
    paths = feature_csv.write_splits(features_df, str(tmp_path / "csv"))
    rows = training.train_and_select_detector(
        spark, "", work_dir, csv_paths=paths
    ).collect()
    assert sorted(rows) == sorted(card.values())


@pytest.mark.parametrize(
    ("job", "model", "threshold", "grid"),
    [
        (
            training.train_logistic_regression,
            "LogisticRegression",
            0.5,
            [(0.001, 0.01, 0.1)],
        ),
        (training.train_random_forest, "RandomForest", 0.5, [(100, 200), (8, 12)]),
        (training.train_linear_svm, "LinearSVM", 0.0, [(0.01, 0.1, 1.0)]),
    ],
)
def test_reuses_saved_model_and_classifies_held_out_texts(
    spark, small_dir, work_dir, card, job, model, threshold, grid
):
    mtimes_before = get_modification_times(work_dir)
    rows = job(spark, small_dir, work_dir).collect()
    assert get_modification_times(work_dir) == mtimes_before

    held_out_rows = read_labelled_rows(small_dir, "val", "test")
    assert sorted(row.row_id for row in rows) == sorted(
        row["row_id"] for row in held_out_rows
    )
    assert all(row.prediction == (row.score > threshold) for row in rows)
    (best_params,) = {row[5:] for row in rows}
    assert all(value in values for value, values in zip(best_params, grid, strict=True))

    test_rows = [row for row in rows if row.split_name == "test"]
    pairs = [(row.label, row.prediction) for row in test_rows]
    metrics = card[model, "test"]
    assert metrics.roc_auc == pytest.approx(brute_force.roc_auc(test_rows), abs=5e-5)
    assert metrics.roc_auc >= 0.7
    assert metrics.f1_macro == pytest.approx(brute_force.macro_f1(pairs), abs=5e-5)
    assert metrics.false_positives == pairs.count((0, 1))
    assert metrics.false_negatives == pairs.count((1, 0))


def test_writes_tuning_report(work_dir, card):
    (summary,) = read_report_rows(work_dir, "linear_svm_tuning")
    assert 0.5 < float(summary["mean_f1"]) <= 1
    assert float(summary["elapsed_s"]) > 0


def test_trains_on_stored_corpus_vectors(spark, small_dir, tmp_path):
    rows = training.train_on_model_inputs(spark, small_dir, tmp_path).collect()
    assert {row.split_name for row in rows} == {"val", "test"}
    for row in rows:
        assert row.n_records == Workspace(spark, tmp_path).row_count(
            f"assembled_{row.split_name}"
        )
        assert row.roc_auc >= 0.7


def test_held_out_rows_do_not_leak_into_training(spark, odd_dir):
    features_df = read_table(spark, odd_dir, "feature_rows")
    altered_label = F.when(F.col("split_name") == "train", F.col("label")).otherwise(
        "1"
    )
    altered_df = features_df.withColumn("label", altered_label).filter(
        "split_name <> 'val'"
    )
    experiment = Experiment(features_df)
    model, altered_model = (
        e.fit_untuned(LOGISTIC_REGRESSION) for e in (experiment, Experiment(altered_df))
    )
    assert (
        experiment.predictions(model).collect()
        == experiment.predictions(altered_model).collect()
    )


def test_fold_scores_match_mllib_evaluator(examples):
    family = replace(LOGISTIC_REGRESSION, grid={"regParam": (1.0, 0.01)})
    trials = tuning.cross_validate(examples, ["id"], family)
    is_held_out = F.floor(uniform(["id"], 42, "fold") * 3) == 2
    for trial in trials:
        model = family.fit(examples.filter(~is_held_out), **trial.setting)
        f1 = MulticlassClassificationEvaluator().evaluate(
            model.transform(examples.filter(is_held_out))
        )
        assert trial.fold_scores[2] == pytest.approx(f1)
    assert tuning.select_best_trial(trials).setting == {"regParam": 0.01}


def test_grid_search_reports_fold_metrics_and_best_params(spark, small_dir):
    rows = training.cross_validate_grid(spark, small_dir).collect()
    n_train = len(read_labelled_rows(small_dir, "train"))
    assert sorted(row[:2] for row in rows) == [
        (r, f) for r in (0.001, 0.01, 0.1) for f in range(3)
    ]
    best_reg_param = min((-row.mean_f1, row.reg_param) for row in rows)[1]
    for row in rows:
        fold_results = [other for other in rows if other.reg_param == row.reg_param]
        assert (
            row.n_train == sum(result.n_held_out for result in fold_results) == n_train
        )
        assert abs(row.n_held_out - n_train / 3) <= 2.5 * math.sqrt(n_train)
        assert row.mean_f1 == pytest.approx(
            fmean(result.f1_weighted for result in fold_results)
        )
        assert row.is_best == (row.reg_param == best_reg_param)


def test_random_forest_fold_scores_match_independent_fits(examples):
    family = replace(RANDOM_FOREST, grid={"numTrees": (3, 6), "maxDepth": (2, 4)})
    is_held_out = F.floor(uniform(["id"], 42, "fold") * 2) == 1
    trials = tuning.cross_validate(examples, ["id"], family, n_folds=2)
    assert len(trials) == 4
    for trial in trials:
        forest = RandomForestClassifier(
            featureSubsetStrategy="sqrt", seed=42, **trial.setting
        )
        predictions_df = forest.fit(examples.filter(~is_held_out)).transform(
            examples.filter(is_held_out)
        )
        f1 = MulticlassClassificationEvaluator().evaluate(predictions_df)
        assert trial.fold_scores[1] == pytest.approx(f1)


def test_caps_training_rows_per_class_and_scores_all_held_out_rows(spark, small_dir):
    features_df = read_table(spark, small_dir, "feature_rows")
    settings = Training(100, n_buckets=500)
    experiment = Experiment(features_df, settings)
    sample, repartitioned_sample = (
        sorted(e.examples(LOGISTIC_REGRESSION).select("row_id", "label").collect())
        for e in (experiment, Experiment(features_df.repartition(5), settings))
    )
    assert sample == repartitioned_sample
    assert 98 <= len(sample) <= 100
    positive_rate = experiment.class_sizes[1] / sum(experiment.class_sizes.values())
    assert fmean(row.label for row in sample) == pytest.approx(positive_rate, abs=0.02)

    model = experiment.fit_untuned(LOGISTIC_REGRESSION)
    assert model.stages[-1].numFeatures == 517
    assert experiment.predictions(model).count() == len(
        read_labelled_rows(small_dir, "val", "test")
    )
    grid_results = training.cross_validate_grid(
        spark, small_dir, max_train_rows=100, n_folds=2
    ).collect()
    assert {(row.fold, row.n_train) for row in grid_results} == {
        (0, len(sample)),
        (1, len(sample)),
    }


def test_model_families_with_same_layout_share_vectorised_rows(spark, odd_dir):
    experiment = Experiment(
        read_table(spark, odd_dir, "feature_rows"), Training(n_buckets=50)
    )
    shared_df = experiment.examples(LOGISTIC_REGRESSION)
    assert (
        experiment.examples(LINEAR_SVM)
        is experiment.examples(RANDOM_FOREST)
        is shared_df
    )
    assert shared_df.count() == len(read_labelled_rows(odd_dir, "train"))
    assert experiment.examples(replace(LINEAR_SVM, max_train_rows=4)).count() <= 4
    assert (
        RANDOM_FOREST.layout(560_000, 6)
        == LINEAR_SVM.layout(560_000, 6)
        == (560_000, 6)
    )


def test_batch_scoring_best_model_requires_similarity_features(
    spark, small_dir, work_dir, card
):
    with pytest.raises(ValueError, match="relies on feat_f88_semantic_sim"):
        model_dir = str(work_dir / "models" / "best_pipeline")
        detection.batch_score_corpus(spark, small_dir, detector_dir=model_dir)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stylometric_logistic_regression_matches_newtons_method(spark, request, folder):
    data_dir = request.getfixturevalue(folder)

    def build_feature_matrix(rows):
        return np.array(
            [[brute_force.number(row[m]) or 0.0 for m in MEASURES] for row in rows]
        )

    train_rows = read_labelled_rows(data_dir, "train")
    all_rows = read_labelled_rows(data_dir, "train", "val", "test")
    mean = build_feature_matrix(train_rows).mean(axis=0)
    std = build_feature_matrix(train_rows).std(axis=0, ddof=1)
    has_variance = std > 0

    def build_design_matrix(rows):
        scaled = (build_feature_matrix(rows) - mean)[:, has_variance] / std[
            has_variance
        ]
        return np.column_stack([np.ones(len(rows)), scaled])

    x = build_design_matrix(train_rows)
    y = np.array([float(row["label"]) for row in train_rows])
    penalty = np.diag([0.0] + [0.01] * has_variance.sum())
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty @ weights)

    probabilities = np.maximum(
        1 / (1 + np.exp(-build_design_matrix(all_rows) @ weights)), 1e-6
    )
    expected = {
        row["row_id"]: p for row, p in zip(all_rows, probabilities, strict=True)
    }
    predictions_df = training.fit_stylometric_logistic(spark, data_dir).select(
        "row_id", "probability"
    )
    assert dict(predictions_df.collect()) == pytest.approx(expected, rel=1e-3)


def test_empty_training_set_produces_no_model(spark, empty_dir):
    assert training.fit_stylometric_logistic(spark, empty_dir).collect() == []
    with pytest.raises(ValueError, match="no train rows"):
        training.train_logistic_regression(spark, empty_dir)


def test_feature_importances_are_ranked_and_aggregated_by_family(spark, small_dir):
    top_features = sorted(training.forest_top_importances(spark, small_dir).collect())
    assert [row.feature_rank for row in top_features] == list(range(1, 26))
    assert top_features == sorted(
        top_features, key=lambda row: (-row.importance, row.feature)
    )
    assert top_features[-1].importance > 0

    rows = {
        row.feature: row
        for row in training.importance_by_family(spark, small_dir).collect()
    }
    assert set(rows) == {*MEASURES, "tfidf"}
    assert sum(row.importance for row in rows.values()) == pytest.approx(1)
    assert all(
        rows[r.feature].importance == r.importance
        for r in top_features
        if r.feature in MEASURES
    )
    stylometric_rows = sorted(
        (rows[m] for m in MEASURES), key=lambda row: (-row.importance, row.feature)
    )
    assert [row.family_rank for row in stylometric_rows] == list(range(1, 18))
    assert stylometric_rows[0].family_total == pytest.approx(
        1 - rows["tfidf"].family_total
    )
    assert stylometric_rows[0].family_median == pytest.approx(
        median(row.importance for row in stylometric_rows)
    )


def test_throughput_benchmark_scores_full_test_set(spark, tiny_dir, tmp_path):
    trials = training.scoring_throughput(spark, tiny_dir, tmp_path).collect()
    n_test = len(read_labelled_rows(tiny_dir, "test"))
    assert [trial[:2] for trial in trials] == [
        (level, n_test) for level in (1, 2, 4, 8)
    ]
    assert all(
        trial.rows_per_s * trial.elapsed_s == pytest.approx(n_test) for trial in trials
    )
    assert len(read_report_rows(tmp_path, "scoring_throughput")) == 4
