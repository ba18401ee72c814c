"""Check that counting n-grams by word ID matches counting them by string."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from inkprint.functions import tokens
from inkprint.operators import frequency
from inkprint.sources.tables import create_small_dataframe

LONG_WORD = "x" * (frequency.MAX_ID_WORD_BYTES + 1)

# Synthetic rows with duplicate and null IDs, null groups, and null, blank or repetitive texts.
EDGE_CASE_TEXTS = [
    (1, "human", "a b c a b"),
    (1, "human", "a b c a b"),
    (2, None, " A  b\tC\r\nrare "),
    (None, None, f"a b {LONG_WORD} a b {LONG_WORD}"),
    (3, "machine", None),
    (4, "machine", ""),
    (5, "machine", " \t "),
    (6, "machine", "a"),
    (7, "machine", "b a"),
    (8, "machine", "a " * 50),
    (9, "human", 'درس بحث\N{NO-BREAK SPACE}علم "1", \\ درس'),
]


def assert_document_frequencies(df, words, sizes=frequency.NGRAM_SIZES, group_cols=()):
    expected_df = (
        frequency.explode_ngrams(df, words, sizes, group_cols)
        .groupBy(*group_cols, "n", "ngram")
        .count()
    )
    actual_df = frequency.count_ngrams(df, words, sizes, group_cols)
    assert actual_df.dtypes == expected_df.dtypes
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


@pytest.fixture
def texts(spark):
    return create_small_dataframe(
        spark, EDGE_CASE_TEXTS, "id int, source string, text string"
    )


@pytest.mark.parametrize("n_ids", [0, 2, frequency.MAX_WORD_IDS])
def test_counts_edge_case_texts_regardless_of_word_id_limit(texts, monkeypatch, n_ids):
    monkeypatch.setattr(frequency, "MAX_WORD_IDS", n_ids)
    assert_document_frequencies(texts, tokens.terms(F.col("text")))


def test_supports_grouping_custom_sizes_and_empty_terms(texts):
    assert_document_frequencies(
        texts, tokens.terms(F.col("text"), keep_empty=True), [4, 2], ["source"]
    )


@pytest.mark.parametrize("condition", ["false", "text IS NULL"])
def test_empty_or_null_input_returns_no_ngrams(texts, condition):
    assert frequency.count_ngrams(
        texts.filter(condition), tokens.terms(F.col("text"))
    ).isEmpty()


def test_merges_token_sequences_with_same_ngram_string(spark):
    df = create_small_dataframe(
        spark, [(["a b", "c"],), (["a", "b c"],), (None,)], "words array<string>"
    )
    assert_document_frequencies(df, F.col("words"))


def test_words_with_hash_collision_are_counted_separately(spark):
    words_df = spark.range(300_000).select(F.concat(F.lit("word"), "id").alias("word"))
    by_hash_df = words_df.groupBy(F.hash("word")).agg(
        F.collect_list("word").alias("words")
    )
    word_a, word_b = by_hash_df.filter(F.size("words") == 2).first().words
    df = create_small_dataframe(
        spark,
        [([word_a, word_a, word_b, word_a, word_b, word_b],)],
        "words array<string>",
    )
    assert_document_frequencies(df, F.col("words"))


def test_word_ids_are_limited_to_most_frequent_short_words(spark):
    n_words = 2 * frequency.MAX_WORD_IDS
    word = F.when(F.col("id") == 0, LONG_WORD).otherwise(F.hex("id"))
    counts_df = spark.range(n_words).select(
        word.alias("word"), (n_words - F.col("id")).alias("count")
    )
    word_ids = dict(
        frequency._assign_frequent_word_ids(counts_df).select("_word", "_id").collect()
    )
    assert max(word_ids.values()) == frequency.MAX_WORD_IDS
    assert all(word == f"{word_id:X}" for word, word_id in word_ids.items())
