"""Check that samples and splits have the expected sizes and do not depend on partitioning."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from inkprint.operators import splits
from inkprint.operators.splits import Shares
from inkprint.plans import datasets, exploration
from tests.helpers import mark_stage_incomplete, get_modification_times, read_table_rows

SPLIT_FRACTIONS = {"train": 0.7, "val": 0.15, "test": 0.15}


def get_id_subsets(rows):
    """Yield all text IDs, their lower half, and the IDs for each label and source model."""
    ids = sorted(row["text_id"] for row in rows)
    yield from (ids, ids[: len(ids) // 2])
    for column in ("label", "source_model"):
        for value in {row[column] for row in rows}:
            yield [row["text_id"] for row in rows if row[column] == value]


def is_within_tolerance(count, fraction, total):
    return abs(count - fraction * total) <= 2.5 * math.sqrt(total)


def test_bernoulli_sample_selects_about_half_of_each_subset(spark, medium_dir):
    sampled_counts = Counter(
        row.text_id for row in exploration.bernoulli_sample(spark, medium_dir).collect()
    )
    assert set(sampled_counts.values()) == {1}
    for ids in get_id_subsets(read_table_rows(medium_dir, "abstracts")):
        assert is_within_tolerance(sum(sampled_counts[i] for i in ids), 0.5, len(ids))


def test_random_split_matches_fractions_in_each_subset(spark, medium_dir):
    labelled_rows = [
        row
        for row in read_table_rows(medium_dir, "abstracts")
        if row["label"] in (0, 1)
    ]
    assignments = datasets.stratified_split(spark, medium_dir).collect()
    assert sorted(r[:2] for r in assignments) == sorted(
        (r["text_id"], r["label"]) for r in labelled_rows
    )
    split_by_id = {row.text_id: row.split_name for row in assignments}
    for ids in get_id_subsets(labelled_rows):
        sizes = Counter(split_by_id[i] for i in ids)
        assert all(
            is_within_tolerance(sizes[name], fraction, len(ids))
            for name, fraction in SPLIT_FRACTIONS.items()
        )


def test_stored_splits_are_reused_only_if_all_are_complete(spark, odd_dir, tmp_path):
    expected = sorted(datasets.stratified_split(spark, odd_dir, tmp_path).collect())
    mtimes_before = get_modification_times(tmp_path / "stages" / "split_train")
    datasets.stratified_split(spark, odd_dir, tmp_path)
    assert get_modification_times(tmp_path / "stages" / "split_train") == mtimes_before
    mark_stage_incomplete(tmp_path, "split_test")
    assert (
        sorted(datasets.stratified_split(spark, odd_dir, tmp_path).collect())
        == expected
    )
    assert get_modification_times(tmp_path / "stages" / "split_train") != mtimes_before


@pytest.mark.parametrize(
    ("class_sizes", "train", "val"),
    [
        ((0, 1), 70, 15),
        ((3, 20), 70, 15),
        ((100, 200_001), 70, 15),
        ((5, 9), 100, 0),
        ((5, 9), 0, 0),
    ],
)
def test_exact_split_has_exact_sizes(spark, class_sizes, train, val):
    label = (F.col("id") >= class_sizes[0]).cast("int")
    df = spark.range(sum(class_sizes)).withColumn("label", label)
    split_df = splits.exact_split(df, ["id"], Shares(train / 100, val / 100))
    counts = split_df.groupBy("label", "class_size", "split_name").count().collect()
    expected = Counter()
    for label, n in enumerate(class_sizes):
        bounds = [0, train * n // 100, (train + val) * n // 100, n]
        expected += {
            (label, n, name): bounds[i + 1] - bounds[i]
            for i, name in enumerate(SPLIT_FRACTIONS)
        }
    assert {row[:3]: row[3] for row in counts} == expected


def test_exact_split_ignores_id_order_and_unknown_labels(spark, small_dir):
    assignments = datasets.stratified_split_exact(spark, small_dir).collect()
    assert len(assignments) == sum(
        r["label"] in (0, 1) for r in read_table_rows(small_dir, "abstracts")
    )
    for label in (0, 1):
        split_names = [
            row.split_name for row in sorted(assignments) if row.label == label
        ]
        lower_half = split_names[: len(split_names) // 2]
        assert is_within_tolerance(lower_half.count("train"), 0.7, len(lower_half))


@pytest.mark.parametrize(
    "draw",
    [
        splits.random_split,
        splits.exact_split,
        lambda *args, seed: splits.sample(*args, 0.5, seed),
    ],
)
def test_samples_and_splits_depend_on_seed_but_not_partitioning(spark, draw):
    df = spark.range(500).withColumn("label", F.col("id") % 2)
    baseline = sorted(draw(df.coalesce(1), ["id"], seed=42).collect())
    assert sorted(draw(df.repartition(7), ["id"], seed=42).collect()) == baseline
    assert sorted(draw(df, ["id"], seed=43).collect()) != baseline


def test_sampling_is_independent_of_split_assignment(spark):
    sampled_df = splits.sample(
        spark.range(4_000).withColumn("label", F.lit(1)), ["id"], 0.5
    )
    split_names = [
        row.split_name for row in splits.random_split(sampled_df, ["id"]).collect()
    ]
    assert is_within_tolerance(split_names.count("train"), 0.7, len(split_names))


@pytest.mark.parametrize(
    "shares", [(-0.1, 0.5), (0.5, -0.1), (0.9, 0.2), (math.nan, 0.1)]
)
def test_rejects_invalid_split_fractions(shares):
    with pytest.raises(ValueError, match="Shares"):
        Shares(*shares)
