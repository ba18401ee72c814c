"""Check physical plans for the properties that keep jobs efficient at scale."""

from __future__ import annotations

import pytest

from inkprint.cli import JOBS
from inkprint.operators.morphology import MorphologyLookup
from inkprint.operators.stylometry import MORPHOLOGY_FEATURES, with_morphology_features
from inkprint.plans.datasets import get_or_build_model_input_stages
from inkprint.plans.preprocessing import read_stemmer
from inkprint.schema import TEXT_KEY
from inkprint.sources.tables import (
    MAX_TASKS_PER_SPLIT,
    read_table,
    repartition_for_parallelism,
)
from inkprint.sources.workspace import Workspace
from inkprint.streaming.detection import drop_short_texts
from tests.helpers import physical_plan, settings


@pytest.fixture
def plan_of(spark, small_dir):
    """Yield a function that plans a job as if its input were large (more splits than cores)."""
    with settings(
        spark, {"files.maxPartitionBytes": 1_000, "maxMetadataStringLength": 1_000}
    ):
        yield lambda name: physical_plan(JOBS[name](spark, small_dir))


@pytest.mark.parametrize(
    "name",
    [
        "bernoulli_sample",
        "clean_text_features_fast",
        "morphology_features",
        "normalize_nfkc",
        "remove_stopwords",
        "vocabulary_features",
    ],
)
def test_per_text_jobs_avoid_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_unused_features_and_columns_are_pruned(plan_of):
    plan = plan_of("surface_features")
    assert "sort_array" not in plan
    assert "ReadSchema: struct<text_id:bigint,text:string>" in plan


def test_filters_are_pushed_down(plan_of):
    assert "EqualTo(split_name,test)" in plan_of("error_slices")
    assert "LessThanOrEqual(sentence_no,10)" in plan_of("sentence_similarity")


def test_top_words_apply_partial_limit_before_shuffle(plan_of):
    assert ", 10, Partial" in plan_of("top_words_by_journal")


def test_bigrams_and_trigrams_are_partially_aggregated_and_shuffled_as_word_ids(
    plan_of,
):
    plan = plan_of("ngram_frequency")
    operators = (" Exchange", "Exchange hashpartitioning(_ids", "partial_count")
    assert [plan.count(op) for op in operators] == [2, 2, 2]


@pytest.mark.parametrize(
    "name",
    ["clean_text_features_fast", "style_by_source", "ttr_by_class", "word_count"],
)
def test_texts_are_cleaned_once(plan_of, name):
    assert plan_of(name).count("translate(") == 1


def test_histogram_counts_words_once(plan_of):
    assert plan_of("word_count_histogram").count("split(") == 1


def test_filter_on_clean_text_does_not_repeat_cleaning(spark, small_dir):
    texts_df = read_table(spark, small_dir, "abstracts")
    filtered_df = drop_short_texts(
        read_stemmer(spark, small_dir).clean(texts_df, TEXT_KEY)
    )
    assert physical_plan(filtered_df).count("translate(") == 1


def test_large_lexicon_uses_one_scan_join_and_shuffle_without_shuffling_text(
    spark, small_dir
):
    lookup = MorphologyLookup(
        read_table(spark, small_dir, "morph_lexicon"), max_inline=1
    )
    texts_df = read_table(spark, small_dir, "abstracts")
    features_df = with_morphology_features(texts_df, TEXT_KEY, lookup)
    plan = physical_plan(features_df.select(*TEXT_KEY, *MORPHOLOGY_FEATURES))
    assert [plan.count(op) for op in ("FileScan", "Join", " Exchange")] == [1, 1, 1]
    assert "first(" not in plan


def test_stored_vectors_shuffle_once_and_encoded_vectors_do_not_shuffle(spark, plan_of):
    with settings(spark, {"autoBroadcastJoinThreshold": -1}):
        assert plan_of("long_sentence_similarity").count("Exchange") == 2
    assert "Exchange" not in plan_of("encoded_similarity")


def test_feature_tiers_are_joined_once_for_all_splits(spark, tiny_dir, monkeypatch):
    plans, save_stage = {}, Workspace.save_stage

    def save_stage_spy(workspace, name, df, **options):
        plans[name] = physical_plan(df)
        return save_stage(workspace, name, df, **options)

    monkeypatch.setattr(Workspace, "save_stage", save_stage_spy)
    get_or_build_model_input_stages(Workspace(spark), tiny_dir, fast=True)
    assert [name for name, plan in plans.items() if "Join" in plan] == ["assembled"]


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=cores)
    assert repartition_for_parallelism(df) is df
    assert repartition_for_parallelism(df.coalesce(1)).rdd.getNumPartitions() == min(
        cores, MAX_TASKS_PER_SPLIT
    )
