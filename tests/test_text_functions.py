"""Tests for column functions using handwritten inputs."""

from __future__ import annotations

import sys

import pytest
import regex
from pyspark.ml.feature import NGram, Tokenizer
from pyspark.sql import functions as F

from inkprint.functions import arabic, arrays, numbers, style, tokens, vectors
from inkprint.operators import frequency
from inkprint.operators.stylometry import LIGHT_FEATURES, with_light_features
from inkprint.sources.tables import create_small_dataframe
from tests import brute_force
from tests.helpers import apply_column_function
from tests.odd_tables import (
    DAMMA,
    FATHA,
    NUMERIC_EDGE_CASES,
    KASRA,
    NBSP,
    QUESTION,
    TANWEEN,
    TATWEEL,
    TEXTS,
)


def test_whitespace_matches_unicode_property(spark):
    all_chars = "".join(
        chr(p) for p in range(sys.maxunicode) if not 0xD800 <= p <= 0xDFFF
    )
    assert "".join(regex.findall(r"\p{White_Space}", all_chars)) == tokens.WHITE_SPACE
    assert apply_column_function(spark, tokens.words, [all_chars]) == [
        brute_force.words(all_chars)
    ]


def test_ascii_tokenizers_do_not_split_on_non_ascii_whitespace(spark):
    texts = [None, "", " a  B ", f"a{NBSP}b"]
    assert apply_column_function(spark, tokens.terms, texts) == [
        [],
        [],
        ["a", "b"],
        [f"a{NBSP}b"],
    ]
    assert apply_column_function(spark, tokens.quick_word_count, texts) == [
        None,
        1,
        4,
        1,
    ]


def test_ngrams_with_empty_terms_match_mllib(spark):
    texts_df = create_small_dataframe(
        spark, [(" a  B\tc ",), ("",), ("d e",)], "text string"
    )
    tokenized_df = Tokenizer(inputCol="text", outputCol="terms").transform(texts_df)
    actual = frequency.explode_ngrams(
        texts_df, tokens.terms(F.col("text"), keep_empty=True)
    ).collect()
    for n in (1, 2, 3):
        expected = (
            NGram(n=n, inputCol="terms", outputCol="grams")
            .transform(tokenized_df)
            .collect()
        )
        assert [row.ngram for row in actual if row.n == n] == [
            g for row in expected for g in row.grams
        ]


def test_sentence_splitting_and_lengths(spark):
    texts = [None, "...", f"a b.{NBSP}c{QUESTION}! d\ne 3.5"]
    assert apply_column_function(spark, tokens.sentences, texts) == [
        [],
        [],
        ["a b", "c", "d\ne 3", "5"],
    ]
    lengths = apply_column_function(
        spark,
        lambda t: tokens.sentence_lengths(tokens.tokenize_with_sentence_breaks(t)),
        texts,
    )
    assert lengths == [[], [], [2, 1, 3, 1]]


def test_individual_spelling_normalization_rules(spark):
    texts = [f"أ{FATHA}س{TATWEEL}رة"]
    assert apply_column_function(spark, arabic.strip_diacritics, texts) == [
        f"أس{TATWEEL}رة"
    ]
    assert apply_column_function(spark, arabic.strip_tatweel, texts) == [f"أ{FATHA}سرة"]
    assert apply_column_function(spark, arabic.unify_letters, texts) == [
        f"ا{FATHA}س{TATWEEL}ره"
    ]
    assert apply_column_function(spark, arabic.fold_spelling, texts) == ["اسره"]


@pytest.mark.parametrize("step", [arabic.normalize, arabic.nfkc, arabic.keep_script])
def test_normalization_is_idempotent(spark, step):
    normalized = apply_column_function(spark, step, TEXTS)
    assert apply_column_function(spark, step, normalized) == normalized


def test_stemming_keeps_at_least_three_letters(spark):
    stems = {
        "الكت": "الكت",
        "الكتب": "كتب",
        "والكت": "والكت",
        "والكتب": "كتب",
        "كتات": "كتات",
        "كتبات": "كتب",
        "الكتات": "كتات",
        "بالكتبهم": "كتب",
        "الالكتبهمهم": "الكتبهم",
    }
    assert apply_column_function(
        spark, arabic.light_stems, [list(stems)], "array<string>"
    ) == [[*stems.values()]]


def test_script_and_affixes_are_configurable(spark):
    def stem(word):
        return arabic.strip_suffix(
            arabic.strip_prefix(word, ["un", "under"]), ["s", "ings"]
        )

    assert apply_column_function(spark, stem, ["undertakings", "undergo", "rings"]) == [
        "tak",
        "dergo",
        "ring",
    ]
    assert apply_column_function(
        spark, lambda text: arabic.keep_script(text, "a-z"), ["ab1c كتب"]
    ) == ["ab c"]


def test_light_features_match_hand_computed_values(spark):
    texts = [(None,), ("a a a",), (f"a b a c. 'd'{TANWEEN} www.e",)]
    features_df = with_light_features(
        create_small_dataframe(spark, texts, "text string")
    )
    assert [tuple(row) for row in features_df.select(*LIGHT_FEATURES).collect()] == [
        (0, 0.0, 0, 0, 0, 0.0, 0.0, 0, 0.0),
        (5, 0.4, 0, 0, 0, 0.0, 0.0, 1, 0.0),
        (21, 0.238095, 2, 3, 1, 0.666667, 2.251629, 3, 1.555556),
    ]


def test_long_texts_are_processed_in_linear_time(spark):
    n = 200_000
    distinct_words = " ".join(f"w{i}" for i in range(n))
    (row,) = with_light_features(
        create_small_dataframe(spark, [(distinct_words,)], "text string")
    ).collect()
    assert (row.feat_f13_hapax_ratio, row.feat_f22_word_entropy) == (1.0, 17.60964)
    repeated_prefix = f"ي{DAMMA}" * n
    assert apply_column_function(
        spark, style.looks_passive, [repeated_prefix, repeated_prefix + KASRA]
    ) == [False, True]
    assert apply_column_function(
        spark, lambda t: F.size(tokens.sentences(t)), [f"a{' ' * n}b"]
    ) == [1]


def test_run_lengths(spark):
    lengths = apply_column_function(
        spark, arrays.run_lengths, [[], ["a"], list("abbbcc")], "array<string>"
    )
    assert lengths == [[], [1], [1, 3, 2]]


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    assert apply_column_function(spark, numbers.parse_number, NUMERIC_EDGE_CASES) == [
        brute_force.number(value) for value in NUMERIC_EDGE_CASES
    ]


def test_round_half_up_tolerates_floating_point_error(spark):
    just_below_midpoint = 0.12345 - 1e-16
    values = [just_below_midpoint, 0.1234499]
    assert apply_column_function(
        spark, lambda v: numbers.round_half_up(v, 4), values, "double"
    ) == [0.1235, 0.1234]


def test_mean_pairwise_cosine(spark):
    x = [1.0, 0.0]
    y = [0.0, 1.0]
    minus_x = [-1.0, 0.0]
    groups = [[], [x], [x, x], [x, y], [x, minus_x], [x, x, y]]
    data_type = "array<array<double>>"
    cosines = apply_column_function(
        spark, vectors.mean_pairwise_cosine, groups, data_type
    )
    assert cosines == pytest.approx([0, 0, 1, 0, -1, 1 / 3])
