"""Check that code paths for large or skewed input return the same rows as the default paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from inkprint.operators import frequency, metrics
from inkprint.operators.relational import lookup_join, top_k
from inkprint.plans import vocabulary_sql
from inkprint.plans.preprocessing import read_stemmer
from inkprint.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_matches_sql, settings


@pytest.fixture
def occurrences(spark):
    """Return skewed word occurrences: one hot key in a third of the rows, plus a long tail."""
    row_id = F.col("id")
    tail_word = F.floor(3_000 / (1 + F.pmod(F.xxhash64(row_id), F.lit(3_000)))).cast(
        "string"
    )
    word = (
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 7 == 0, row_id.cast("string"))
        .otherwise(tail_word)
    )
    group = F.when(row_id < 2, "tiny").when(row_id % 2 == 0, "even")
    return spark.range(9_000).select(row_id, group.alias("group"), word.alias("word"))


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, occurrences):
    lookup_df = (
        occurrences.filter("word <> '2'")
        .groupBy("word")
        .agg(F.max("id").alias("value"))
    )
    expected = sorted(
        lookup_join(occurrences, lookup_df, "word", spread_by=["id"]).collect()
    )
    with settings(spark, {"autoBroadcastJoinThreshold": -1, "adaptive.enabled": False}):
        salted_df = lookup_join(
            occurrences,
            lookup_df,
            "word",
            spread_by=["id"],
            max_broadcast_bytes=0,
            rows_per_salt=50,
        )
        rows = salted_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:-1] for row in rows) == expected
    hot_key_partitions = [row.task for row in rows if row.word == "hot"]
    assert (
        max(map(hot_key_partitions.count, set(hot_key_partitions)))
        < len(hot_key_partitions) / 3
    )


def test_top_k_above_window_group_limit_threshold(spark, occurrences):
    expected = top_k(occurrences, ["group"], [F.desc("id")], 40, "rank").collect()
    with settings(spark, {"optimizer.windowGroupLimitThreshold": 10}):
        actual = top_k(occurrences, ["group"], [F.desc("id")], 40, "rank").collect()
    assert len(expected) == 82
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("n_buckets", "buckets_per_rank"), [(4_096, 16), (16, 1), (1, 1)]
)
def test_pruned_top_items_are_exact_despite_bucket_collisions(
    occurrences, n_buckets, buckets_per_rank
):
    expected_df = frequency.get_most_frequent(
        occurrences.groupBy("group", "word").count(), ["group"], 12
    )
    actual_df = frequency.get_most_frequent_pruned(
        occurrences, ["group"], 12, "word", n_buckets, buckets_per_rank
    )
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


@pytest.mark.parametrize("small", [0, 20])
def test_skew_aware_top_words_match_sql_for_large_and_small_journals(
    spark, odd_dir, small
):
    texts_df = read_table(spark, odd_dir, "abstracts")
    stemmer = read_stemmer(spark, odd_dir)
    top_words_df = frequency.get_top_words_skew_aware(
        texts_df, stemmer, "journal_id", 10, small
    )
    assert_matches_sql(top_words_df, odd_dir, vocabulary_sql.TOP_WORDS_BY_JOURNAL)


def test_auc_is_exact_across_range_partitions_with_skewed_scores(spark):
    row_id = F.col("id")
    score = F.when(row_id % 3 == 0, 0.5).otherwise(F.sin(row_id) + row_id % 2 / 4)
    scored_df = spark.range(1_500).select(
        (row_id % 5 == 0).alias("g"), (row_id % 2).alias("label"), score
    )
    scored_df = scored_df.toDF("g", "label", "score")
    with settings(spark, {"adaptive.coalescePartitions.enabled": False}):
        auc_by_group = {
            r.g: r.roc_auc for r in metrics.roc_auc(scored_df, ["g"]).collect()
        }
    rows = scored_df.collect()
    assert auc_by_group == pytest.approx(
        {g: brute_force.roc_auc(r for r in rows if r.g == g) for g in (False, True)},
        abs=1e-12,
    )
