"""Test exact deduplication and the Bloom filters it uses."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkprint.llm.bloom import (
    MAX_FILTER_BYTES,
    BloomFilter,
    might_contain,
    sparse_left_join,
)
from inkprint.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    split_duplicate_candidates,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

ROWS = [
    *edge_case_rows(),
    *((i, generate_text(8, i)) for i in range(300)),
    *(
        (i, generate_text(8, 0).upper() if i % 2 else generate_text(8, 1))
        for i in range(300, 500)
    ),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").encode().lower()).digest()].append(doc_id)
    return groups


def max_id(ids):
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.mark.parametrize("max_filter_bytes", [MAX_FILTER_BYTES, 128])
def test_report_matches_reference_grouping(spark, max_filter_bytes):
    docs = with_clashing_columns(documents(spark, ROWS))
    assert to_multiset(
        find_exact_duplicates(docs, max_filter_bytes=max_filter_bytes)
    ) == to_multiset(
        (doc_id, max_id(ids), len(ids), doc_id == max_id(ids), digest)
        for digest, ids in group_duplicates(ROWS).items()
        for doc_id in ids
    )


def test_keeps_one_unmodified_row_per_text(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs)
    rows = to_multiset(deduped_df)
    assert deduped_df.columns == docs.columns
    assert rows <= to_multiset(docs)
    assert to_multiset(row[:1] for row in rows.elements()) == to_multiset(
        [max_id(ids)] for ids in group_duplicates(ROWS).values()
    )


def test_duplicate_candidates_have_few_false_positives(spark):
    digests = spark.range(0, 51_000, 1, 5).select(
        (F.col("id") % 50_000).alias("digest")
    )
    candidates_df, unique_df = split_duplicate_candidates(digests, digests)
    assert unique_df.filter(F.col("digest") < 1_000).isEmpty()
    assert 2_000 <= candidates_df.count() < 2_500


def test_bloom_filter_respects_size_limit_without_false_negatives(spark):
    members = spark.range(20_000)
    hash_col = F.xxhash64("id")
    undersized_bloom = BloomFilter.of(members, hash_col, max_bytes=10_000)
    assert undersized_bloom.to_array().nbytes <= 10_000
    assert undersized_bloom.split(members, hash_col)[1].isEmpty()


def test_bloom_filter_dataframe_and_array_lookups_match(spark):
    df = spark.range(20_000).select("id", F.xxhash64("id").alias("hashed"))
    bloom = BloomFilter.of(df.filter("id < 3000"), F.col("hashed"))
    hashes = df.toArrow()["hashed"].to_numpy().view(np.uint64)
    matched_ids = np.flatnonzero(might_contain(bloom.to_array(), hashes)).tolist()
    assert matched_ids == sorted(
        row.id for row in bloom.split(df, F.col("hashed"))[0].collect()
    )
    assert 3_000 <= len(matched_ids) < 3_170


def test_sparse_left_join_matches_standard_left_join(spark):
    left_df = spark.range(2_000).select(F.nullif("id", F.lit(7)).alias("id"))
    right_df = spark.range(0, 4_000, 50).withColumn("twice", 2 * F.col("id"))
    assert to_multiset(sparse_left_join(left_df, right_df, "id")) == to_multiset(
        left_df.join(right_df, "id", "left")
    )
