"""Stylometric features: nine lightweight ones and six that require a morphology dictionary.

The features are projections, so unused ones are pruned, no shuffle is needed, and batch and
streaming jobs share one definition. Pass raw text: cleaning removes what several of them count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkprint.functions import style, tokens
from inkprint.functions.arrays import run_lengths
from inkprint.operators.morphology import MorphologyLookup

SURFACE_FEATURES = (
    "feat_f1_total_chars",
    "feat_f4_whitespace_ratio",
    "feat_f25_single_quotes",
    "feat_f106_tanween_freq",
    "feat_f109_link_freq",
)
VOCABULARY_FEATURES = ("feat_f13_hapax_ratio", "feat_f22_word_entropy")
SENTENCE_FEATURES = ("feat_f34_num_sentences", "feat_f85_sent_len_variance")
LIGHT_FEATURES = SURFACE_FEATURES + VOCABULARY_FEATURES + SENTENCE_FEATURES
MORPHOLOGY_FEATURES = (
    "feat_f43_num_nouns",
    "feat_f46_num_adverbs",
    "feat_f55_noun_verb_ratio",
    "feat_f64_num_nominatives",
    "feat_f67_num_singular",
    "feat_f76_passive_sents",
)
STYLE_FEATURES = LIGHT_FEATURES + MORPHOLOGY_FEATURES


def with_light_features(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``LIGHT_FEATURES`` columns."""
    return _add_light_features(_with_tokens(df, text)).select(
        *df.columns, *LIGHT_FEATURES
    )


def with_morphology_features(
    df: DataFrame, key: Sequence[str], lookup: MorphologyLookup, text: str = "text"
) -> DataFrame:
    """Add the ``MORPHOLOGY_FEATURES`` columns."""
    features_df = _add_morphology_features(_with_tokens(df, text), key, lookup)
    return features_df.select(*df.columns, *MORPHOLOGY_FEATURES)


def with_style_features(
    df: DataFrame, key: Sequence[str], lookup: MorphologyLookup, text: str = "text"
) -> DataFrame:
    """Add the lightweight and morphology features, tokenizing each text only once."""
    features_df = _add_morphology_features(
        _add_light_features(_with_tokens(df, text)), key, lookup
    )
    return features_df.select(*df.columns, *STYLE_FEATURES)


def with_passive_by_pattern(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_sentences`` and the passive sentence count, detected from diacritics alone."""
    return df.withColumn("_sentences", tokens.sentences(F.col(text))).select(
        *df.columns,
        F.size("_sentences").alias("n_sentences"),
        F.size(F.filter("_sentences", style.looks_passive)).alias(
            "feat_f76_passive_sents"
        ),
    )


def _with_tokens(df: DataFrame, text: str) -> DataFrame:
    return df.withColumns(
        {
            "_text": tokens.null_to_empty(F.col(text)),
            "_words": tokens.words(F.col(text)),
            "_words_and_breaks": tokens.tokenize_with_sentence_breaks(F.col(text)),
        }
    )


def _add_light_features(tokenized_df: DataFrame) -> DataFrame:
    counts_df = tokenized_df.withColumns(
        {
            "_counts": run_lengths(F.sort_array("_words")),
            "_lengths": tokens.sentence_lengths(F.col("_words_and_breaks")),
        }
    )
    text, words, word_counts, sentence_lengths = map(
        F.col, ("_text", "_words", "_counts", "_lengths")
    )
    return counts_df.withColumns(
        {
            "feat_f1_total_chars": F.length(text),
            "feat_f4_whitespace_ratio": style.whitespace_ratio(text, words),
            "feat_f25_single_quotes": style.count_single_quotes(text),
            "feat_f106_tanween_freq": style.count_tanween_marks(text),
            "feat_f109_link_freq": style.count_links(text),
            "feat_f13_hapax_ratio": style.hapax_ratio(word_counts, F.size(words)),
            "feat_f22_word_entropy": style.word_entropy(word_counts, F.size(words)),
            "feat_f34_num_sentences": F.size(sentence_lengths),
            "feat_f85_sent_len_variance": style.length_variance(sentence_lengths),
        }
    )


def _add_morphology_features(
    tokenized_df: DataFrame, key: Sequence[str], lookup: MorphologyLookup
) -> DataFrame:
    counts_df = lookup.count(
        tokenized_df, key, F.col("_words"), F.col("_words_and_breaks")
    )
    nouns_per_verb = F.col("n_nouns") / F.greatest("n_verbs", F.lit(1))
    return counts_df.withColumns(
        {
            "feat_f43_num_nouns": F.col("n_nouns"),
            "feat_f46_num_adverbs": F.col("n_adverbs"),
            "feat_f55_noun_verb_ratio": F.round(nouns_per_verb, style.DECIMALS),
            "feat_f64_num_nominatives": F.col("n_nominatives"),
            "feat_f67_num_singular": F.col("n_singulars"),
            "feat_f76_passive_sents": F.col("n_passive_sentences"),
        }
    )
