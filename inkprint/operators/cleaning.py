"""Arabic text cleaning: normalisation, tokenisation, stop word removal, stemming, lemmatisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkprint.functions import arabic, tokens
from inkprint.operators.dictionary import (
    MAX_INLINE_ENTRIES,
    MAX_INLINE_WORDS,
    Dictionary,
    WordSet,
)
from inkprint.operators.morphology import get_top_ranked_analyses

MIN_WORD_LENGTH = 2


def _extract_normalized_words(text: str) -> Column:
    return arabic.extract_script_runs(
        arabic.fold_spelling(F.col(text)), MIN_WORD_LENGTH
    )


class Stemmer:
    """Cleans text by light stemming. Requires only a stop word table with a ``word`` column.

    In all methods, ``key`` names columns that identify a row.
    """

    def __init__(self, stop_words: DataFrame, max_inline: int = MAX_INLINE_WORDS):
        normalized_word = tokens.trim(arabic.fold_spelling(F.col("word")))
        self._stop_words = WordSet(
            stop_words.select(normalized_word.alias("word")), max_inline
        )
        self.is_inline = self._stop_words.is_inline

    def with_words(
        self, df: DataFrame, key: Sequence[str], text: str = "text"
    ) -> DataFrame:
        """Add ``clean_words``: the stems in their original order, including duplicates."""
        words_df = df.withColumn("clean_words", _extract_normalized_words(text))
        filtered_df = self._stop_words.remove_from(words_df, key, "clean_words")
        return filtered_df.withColumn(
            "clean_words", arabic.light_stems(F.col("clean_words"))
        )

    def clean(self, df: DataFrame, key: Sequence[str], text: str = "text") -> DataFrame:
        """Add ``clean_text``: the stems joined by single spaces, never null."""
        stemmed_df = self.with_words(df, key, text)
        cleaned_df = stemmed_df.withColumn(
            "clean_text", F.array_join("clean_words", " ")
        )
        return cleaned_df.drop("clean_words")

    def occurrences(
        self, df: DataFrame, keep_cols: Sequence[str], text: str = "text"
    ) -> DataFrame:
        """Explode each text into one row per cleaned ``word``, with ``keep_cols``. Stateless."""
        words_df = df.select(
            *keep_cols, F.explode(_extract_normalized_words(text)).alias("word")
        )
        return (
            self._stop_words.exclude_rows(words_df)
            .withColumn("word", arabic.strip_prefix(F.col("word")))
            .withColumn("word", arabic.strip_suffix(F.col("word")))
        )

    def remove_stop_words(
        self, df: DataFrame, key: Sequence[str], text: str = "text"
    ) -> DataFrame:
        """Remove stop words and short words, adding ``kept_text`` and ``n_removed``.

        Applies to normalised words of any script, without stemming.
        """
        words_df = df.withColumn(
            "_words", tokens.words(arabic.fold_spelling(F.col(text)))
        )
        valid_words = F.filter("_words", lambda word: F.length(word) >= MIN_WORD_LENGTH)
        filtered_df = self._stop_words.remove_from(
            words_df.withColumn("_kept", valid_words), key, "_kept"
        )
        return filtered_df.select(
            *df.columns,
            F.array_join("_kept", " ").alias("kept_text"),
            (F.size("_words") - F.size("_kept")).alias("n_removed"),
        )


class Lemmatizer:
    """Cleans text by dictionary lemmatisation, after Unicode compatibility normalisation.

    Lemmas are normalised once in the dictionary rather than at each occurrence. Stop words map to
    an empty lemma in the same dictionary, so each word needs a single lookup.
    """

    def __init__(
        self,
        stop_words: DataFrame,
        lexicon: DataFrame,
        max_inline: int = MAX_INLINE_ENTRIES,
    ):
        normalized_word, normalized_lemma = (
            tokens.collapse_spaces(arabic.normalize_for_lookup(F.col(c)))
            for c in ("word", "lemma")
        )
        stop_df = stop_words.select(
            normalized_word.alias("word"), F.lit("").alias("value")
        )
        lemma_df = (
            get_top_ranked_analyses(lexicon.select("token", "analysis_rank", "lemma"))
            .filter(F.length("lemma") > 0)
            .select(F.col("token").alias("word"), normalized_lemma.alias("value"))
        )
        entries = (
            lemma_df.unionByName(stop_df)
            .groupBy("word")
            .agg(F.min("value").alias("value"))
        )
        self._lemmas = Dictionary(entries, max_inline)

    def clean(self, df: DataFrame, key: Sequence[str], text: str = "text") -> DataFrame:
        """Add ``clean_text``: space-separated lemmas, keeping out-of-vocabulary words."""
        normalized_df = df.withColumn(
            "_folded", arabic.normalize_for_lookup(F.col(text))
        )
        words = arabic.extract_core_script_runs(F.col("_folded"), MIN_WORD_LENGTH)
        lemmatized_df = self._lemmas.replace_words(
            normalized_df, key, words, "_lemmas", lambda word: word
        )
        return lemmatized_df.select(
            *df.columns, F.array_join("_lemmas", " ").alias("clean_text")
        )
