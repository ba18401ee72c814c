"""Tests for NFKC normalization, lemmatization, and inline and join-based word lookups."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from inkprint.operators.cleaning import Lemmatizer, Stemmer
from inkprint.operators.dictionary import MAX_INLINE_ENTRY_BYTES, Dictionary, WordSet
from inkprint.operators.morphology import MorphologyLookup
from inkprint.operators.stylometry import with_style_features
from inkprint.plans.preprocessing import normalize_nfkc, preprocess_corpus_lemmas
from inkprint.schema import TEXT_KEY
from inkprint.sources.tables import read_table, create_small_dataframe
from tests import brute_force
from tests.helpers import physical_plan, read_table_rows


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_nfkc_matches_python_reference(spark, data_dir):
    expected = {}
    for row in read_table_rows(data_dir, "abstracts"):
        normalized = unicodedata.normalize("NFKC", row["text"] or "")
        expected[row["text_id"]] = (normalized, normalized != (row["text"] or ""))
    assert {
        row[0]: row[1:] for row in normalize_nfkc(spark, data_dir).collect()
    } == expected


def test_lemmas_match_python_reference(spark, data_dir):
    lemmatize = brute_force.build_lemmatizer(data_dir)
    expected = {
        row["text_id"]: lemmatize(row["text"])
        for row in read_table_rows(data_dir, "abstracts")
    }
    cleaned_df = preprocess_corpus_lemmas(spark, data_dir).select(
        "text_id", "clean_text"
    )
    assert sorted(map(tuple, cleaned_df.collect())) == sorted(expected.items())


LOOKUP_TRANSFORMS = {
    "stems": lambda df, stop_words, lexicon, n: Stemmer(stop_words, n).clean(
        df, TEXT_KEY
    ),
    "stem occurrences": lambda df, stop_words, lexicon, n: Stemmer(
        stop_words, n
    ).occurrences(df, []),
    "stop words": lambda df, stop_words, _, n: Stemmer(stop_words, n).remove_stop_words(
        df, TEXT_KEY
    ),
    "lemmas": lambda df, stop_words, lexicon, n: Lemmatizer(
        stop_words, lexicon, n
    ).clean(df, TEXT_KEY),
    "traits": lambda df, _, lexicon, n: with_style_features(
        df, TEXT_KEY, MorphologyLookup(lexicon, max_inline=n)
    ),
}


@pytest.mark.parametrize("name", LOOKUP_TRANSFORMS)
def test_large_lookup_falls_back_to_join_with_same_result(spark, odd_dir, name):
    tables = [
        read_table(spark, odd_dir, t)
        for t in ("abstracts", "stop_words", "morph_lexicon")
    ]
    inline_df = LOOKUP_TRANSFORMS[name](*tables, 1_000)
    joined_df = LOOKUP_TRANSFORMS[name](*tables, 1)
    assert "Join" not in physical_plan(inline_df)
    assert "Join" in physical_plan(joined_df)
    assert sorted(map(repr, joined_df.collect())) == sorted(
        map(repr, inline_df.collect())
    )


@pytest.mark.parametrize(
    "members",
    [
        [],
        ["it's", "back\\", "${env:HOME}", '"', "%", "a b"],
        ["x" * (MAX_INLINE_ENTRY_BYTES + 1)],
    ],
    ids=["empty", "special characters", "oversized entry"],
)
def test_lookups_handle_edge_case_entries(spark, members):
    lookup_df = create_small_dataframe(
        spark, [(w, w[::-1]) for w in members], "word string, value string"
    )
    df = create_small_dataframe(
        spark, [(None, ["other", *members])], "id int, words array<string>"
    )
    word_set = WordSet(lookup_df)
    assert word_set.remove_from(df, ["id"], "words").first().words == ["other"]
    assert word_set.retain_in(df, ["id"], "words").first().words == members
    replaced_df = Dictionary(lookup_df).replace_words(
        df, ["id"], F.col("words"), "out", F.upper
    )
    assert replaced_df.first().out == ["OTHER", *(word[::-1] for word in members)]


def test_rejects_unknown_match_rule(spark, odd_dir):
    with pytest.raises(ValueError, match="first"):
        MorphologyLookup(read_table(spark, odd_dir, "morph_lexicon"), "all")
