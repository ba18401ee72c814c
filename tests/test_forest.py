"""Tests for the sparse random forest, checked against a brute-force split search on dense data."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.linalg import SparseVector, Vectors
from pyspark.sql import functions as F

from inkprint.functions.draws import uniform
from inkprint.ml import classifiers, forest, tuning
from inkprint.ml.classifiers import (
    RANDOM_FOREST,
    get_feature_weights,
    prepare_training_examples,
    with_scores,
)
from inkprint.ml.forest_model import SparseForestModel, build_threshold_matrix
from inkprint.sources.workspace import Workspace
from tests import brute_force

N_ROWS = 600
WIDTH = 27
N_TREES = 12
DEPTH = 4
SEED = 7


@pytest.fixture(scope="module")
def points():
    """Return (x, y) with dense, sparse, negative, constant and all-zero features.

    The first five rows are zero except for the constant feature.
    """
    rng = np.random.default_rng(0)
    x = rng.integers(-2, 4, (N_ROWS, WIDTH)) * (rng.random((N_ROWS, WIDTH)) < 0.2) * 1.0
    x[:, :3], x[:, 3] = rng.standard_normal((N_ROWS, 3)), 0
    x[:5] = 0
    x[:, 4] = 2.5
    return x, (
        x[:, 0] + x[:, 5] - x[:, 6] + rng.standard_normal(N_ROWS) / 2 > 0
    ).astype(int)


@pytest.fixture(scope="module")
def examples(spark, points):
    def to_vector(row_id, row):
        indices = np.flatnonzero(row)
        return (
            SparseVector(WIDTH, indices, row[indices])
            if row_id % 5
            else Vectors.dense(row)
        )

    rows = [
        (i, int(y), to_vector(i, row))
        for i, (row, y) in enumerate(zip(*points, strict=True))
    ]
    return spark.createDataFrame(rows, ["id", "label", "features"]).coalesce(2).cache()


@pytest.fixture(scope="module")
def binned(examples):
    return forest.BinnedExamples(examples, N_ROWS, WIDTH)


@pytest.fixture(scope="module")
def model(binned):
    return binned.grow(N_TREES, DEPTH, SEED)


def collect_scores(model, examples):
    return [
        row.score
        for row in sorted(with_scores(model, examples).drop("features").collect())
    ]


def test_splits_scores_and_importances_match_brute_force(points, examples, model):
    (x, y), nodes = points, model.tables["nodes"].to_pylist()
    thresholds = build_threshold_matrix(model.tables["thresholds"], WIDTH)
    hashed_rows = sorted(examples.select("id", F.xxhash64(*examples.columns)).collect())
    row_hashes = np.array([row_hash for _, row_hash in hashed_rows]).view(np.uint64)
    samples = forest.make_bootstrap_sampler(N_TREES, SEED)(
        np.arange(N_TREES), row_hashes
    ).astype(int)
    assert (samples.mean(), samples.var()) == pytest.approx((1, 1), abs=0.06)

    def impurity(weights):
        return 2 * (weights @ y) * (weights @ (1 - y)) / max(weights.sum(), 1)

    def gain(weights, is_left):
        return (
            impurity(weights)
            - impurity(weights * is_left)
            - impurity(weights * ~is_left)
        )

    level = [(tree, samples[tree], np.ones(N_ROWS, bool)) for tree in range(N_TREES)]
    votes = np.zeros(N_ROWS)
    gains = np.zeros((N_TREES, WIDTH))
    for depth in range(DEPTH + 1):
        (subsets, subset_ids), next_level = (
            forest.sample_feature_subsets(WIDTH, len(level), depth, SEED),
            [],
        )
        for (node_id, weights, in_node), subset in zip(
            level, subsets[subset_ids], strict=True
        ):
            node = nodes[node_id]
            assert len(set(subset)) == 6
            assert node["share"] == pytest.approx(weights @ y / weights.sum())
            split_gains = [
                gain(weights, x[:, j] <= t)
                for j in subset
                for t in thresholds[j]
                if depth < DEPTH
            ]
            assert node["gain"] == pytest.approx(max(split_gains, default=0), abs=1e-9)
            if node["left"] == node_id:
                votes += in_node * node["share"]
                continue
            is_left = (
                x[:, node["position"]] <= thresholds[node["position"], node["cut"]]
            )
            assert node["position"] in subset
            assert node["gain"] == pytest.approx(gain(weights, is_left))
            gains[node["tree"], node["position"]] += node["gain"]
            next_level.append((node["left"], weights * is_left, in_node & is_left))
            next_level.append(
                (node["left"] + 1, weights * ~is_left, in_node & ~is_left)
            )
        level = next_level
    assert collect_scores(model, examples) == pytest.approx(votes / N_TREES)
    assert get_feature_weights(model) == pytest.approx(
        (gains / gains.sum(1, keepdims=True)).mean(0)
    )


def test_thresholds_use_midpoints_or_quantiles_by_cardinality(points, binned):
    matrix = build_threshold_matrix(binned.thresholds, WIDTH)
    for column, padded in zip(points[0].T, matrix, strict=True):
        values = np.unique([0, *column])
        thresholds = padded[np.isfinite(padded)]
        if len(values) <= 32:
            assert thresholds == pytest.approx((values[1:] + values[:-1]) / 2)
        else:
            assert len(thresholds) <= 31
            assert (
                np.bincount(np.searchsorted(thresholds, column)).max()
                <= N_ROWS / 30 + 1
            )


def test_forest_is_independent_of_partitioning_and_block_size(
    examples, model, monkeypatch
):
    monkeypatch.setattr(forest, "_ROWS_PER_TASK", 100)
    monkeypatch.setattr(forest, "_MAX_WAITING_ENTRIES", 10)
    repartitioned = forest.BinnedExamples(examples.repartition(4), N_ROWS, WIDTH)
    assert repartitioned.grow(N_TREES, DEPTH, SEED).tables == model.tables


def test_held_out_auc_is_comparable_to_mllib_forest(examples):
    train_df = examples.filter("id < 400")
    test_df = examples.filter("id >= 400")
    mllib_model = RANDOM_FOREST.fit(train_df, maxDepth=DEPTH)
    assert isinstance(mllib_model, RandomForestClassificationModel)
    sparse_model = forest.BinnedExamples(train_df, 400, WIDTH).grow(100, DEPTH, SEED)
    mllib_auc, sparse_auc = (
        brute_force.roc_auc(with_scores(m, test_df).collect())
        for m in (mllib_model, sparse_model)
    )
    assert sparse_auc > max(mllib_auc - 0.02, 0.85)


def test_saved_forest_scores_match_in_batch_and_streaming(
    spark, examples, model, tmp_path
):
    workspace = Workspace(spark, tmp_path)
    for _ in range(2):
        workspace.save_model("forest", PipelineModel([model]))
    loaded = workspace.load_model("forest")
    assert loaded.stages[-1].getOrDefault("numTrees") == N_TREES
    assert collect_scores(loaded, examples) == collect_scores(model, examples)

    input_dir, output_dir, checkpoint = (
        str(tmp_path / name) for name in ("in", "out", "progress")
    )
    examples.write.parquet(input_dir)
    stream_df = with_scores(
        loaded, spark.readStream.schema(examples.schema).parquet(input_dir)
    )
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(output_dir, checkpointLocation=checkpoint).awaitTermination()
    stream_rows = sorted(spark.read.parquet(output_dir).select("id", "score").collect())
    assert [row.score for row in stream_rows] == collect_scores(model, examples)


def test_single_class_input_produces_leaf_only_trees(examples):
    model = forest.BinnedExamples(examples.filter("label = 1"), N_ROWS, WIDTH).grow(
        3, DEPTH, SEED
    )
    assert set(collect_scores(model, examples)) == {1.0}
    assert not any(get_feature_weights(model))


def test_large_high_dimensional_input_uses_sparse_forest(spark):
    class_rows = [(label, SparseVector(20_000, {label: 1.0})) for label in (0, 1)]
    wide_df = spark.range(1_500).crossJoin(
        spark.createDataFrame(class_rows, ["label", "features"])
    )
    model = RANDOM_FOREST.fit(wide_df.coalesce(1).cache(), numTrees=2, maxDepth=1)
    assert isinstance(model, SparseForestModel)
    assert model.numFeatures == 20_000


def test_forest_training_data_is_not_downsampled(spark, examples):
    df = spark.range(210_000).crossJoin(examples.filter("id = 1").drop("id"))
    assert (
        prepare_training_examples(df, ["id"], 210_000, RANDOM_FOREST).count() == 210_000
    )


def test_cross_validation_with_shared_bins_matches_separate_fits(examples, monkeypatch):
    monkeypatch.setattr(classifiers, "MAX_FILLED_ZEROS", 0)
    family = replace(RANDOM_FOREST, grid={"numTrees": (3, 6), "maxDepth": (2,)})
    cv_df = examples.withColumn("fold", F.floor(uniform(["id"], 42, "fold") * 2))
    for trial in tuning.cross_validate(examples, ["id"], family, n_folds=2):
        model = family.fit(cv_df.filter("fold = 0"), **trial.setting)
        f1 = MulticlassClassificationEvaluator().evaluate(
            model.transform(cv_df.filter("fold = 1"))
        )
        assert trial.fold_scores[1] == pytest.approx(f1)
