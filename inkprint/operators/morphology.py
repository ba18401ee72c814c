"""Morphological feature lookups against a lexicon.

The lexicon is any analyser's output as a table, one row per analysis: ``token``,
``analysis_rank`` (lower is more likely), ``pos``, ``cas``, ``num``, ``voice`` and ``lemma``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkprint.functions import tokens
from inkprint.functions.tokens import SENTENCE_BREAK
from inkprint.operators.dictionary import (
    MAX_INLINE_ENTRIES,
    MAX_INLINE_WORDS,
    Dictionary,
    WordSet,
)
from inkprint.operators.relational import lookup_join
from inkprint.session import checkpoint_reliably, run_concurrently

MatchMode = Literal["first", "any"]

NOMINATIVE_CASES = ("n", "nom", "nominative")


def get_top_ranked_analyses(lexicon: DataFrame) -> DataFrame:
    """Return the row with the lowest ``analysis_rank`` for each token."""
    value_cols = [c for c in lexicon.columns if c != "token"]
    best = F.min_by(F.struct(*value_cols), "analysis_rank")
    return lexicon.groupBy("token").agg(best.alias("best")).select("token", "best.*")


class MorphologyLookup:
    """Looks up each word's morphological features from its top-ranked analysis or any analysis.

    A small lexicon is inlined in the query plan (``is_inline``). A larger one is joined.
    """

    # A word's dictionary value has a one-letter code for each of its features.
    _CODES = {
        "nouns": "N",
        "verbs": "V",
        "adverbs": "A",
        "nominatives": "C",
        "singulars": "S",
    }

    def __init__(
        self,
        lexicon: DataFrame,
        match: MatchMode = "first",
        max_inline: int = MAX_INLINE_ENTRIES,
    ):
        if match not in ("first", "any"):
            raise ValueError(f"match must be 'first' or 'any', not {match!r}")

        def matches(predicate: Column) -> Column:
            return (
                F.min_by(predicate, "analysis_rank")
                if match == "first"
                else F.bool_or(predicate)
            )

        predicates = {
            "nouns": F.col("pos").contains("noun"),
            "verbs": F.col("pos").contains("verb"),
            "adverbs": F.col("pos").startswith("adv"),
            "nominatives": F.col("cas").isin(*NOMINATIVE_CASES),
            "singulars": F.col("num") == "s",
        }
        codes = [
            F.when(matches(predicates[feature]), code)
            for feature, code in self._CODES.items()
        ]
        self._words = lexicon.groupBy(F.col("token").alias("word")).agg(
            F.concat_ws("", *codes).alias("value"),
            matches(F.col("voice") == "p").alias("passive"),
        )
        spark = lexicon.sparkSession
        sentence_break = spark.range(1).select(F.lit(SENTENCE_BREAK))
        passives = self._words.filter("passive").select("word").union(sentence_break)
        self._codes, self._passives_and_break = run_concurrently(
            spark,
            [
                partial(
                    Dictionary, self._words.filter(F.col("value") != ""), max_inline
                ),
                partial(WordSet, passives, min(max_inline, MAX_INLINE_WORDS)),
            ],
        )
        self.is_inline = self._codes.is_inline and self._passives_and_break.is_inline

    def count(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        words: Column,
        tokens_with_breaks: Column,
    ) -> DataFrame:
        """Add morphological feature counts for each text.

        ``n_nouns``, ``n_verbs``, ``n_adverbs``, ``n_nominatives`` and ``n_singulars`` come from
        ``words``. ``n_passive_sentences`` comes from ``tokens_with_breaks``, the output of
        ``tokens.tokenize_with_sentence_breaks``. ``key_cols`` must uniquely identify a row.
        """
        if not self.is_inline:
            return self._count_by_join(df, key_cols, words, tokens_with_breaks)
        encoded = self._codes.replace_words(
            df, key_cols, words, "_codes", lambda _: F.lit("")
        )
        encoded = encoded.withColumn("_codes", F.array_join("_codes", ""))
        encoded = encoded.withColumn("_marks", tokens_with_breaks)
        n_codes = F.octet_length("_codes")
        with_passives = self._passives_and_break.retain_in(encoded, key_cols, "_marks")
        counts = {
            f"n_{feature}": n_codes - F.octet_length(F.replace("_codes", F.lit(code)))
            for feature, code in self._CODES.items()
        }
        n_passive = F.regexp_count(
            F.array_join("_marks", ""), F.lit(f"[^{SENTENCE_BREAK}]+")
        )
        with_counts = with_passives.withColumns(
            {**counts, "n_passive_sentences": n_passive}
        )
        return with_counts.drop("_codes", "_marks")

    @cached_property
    def _table(self) -> DataFrame:
        return checkpoint_reliably(self._words.toDF("_word", "_code", "_passive"))

    def _count_by_join(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        words: Column,
        tokens_with_breaks: Column,
    ) -> DataFrame:
        """Count features with a single explode, join and aggregation.

        Non-key columns are passed through on each row's first token only.
        """

        def tag_words(word_array: Column, sentence_index: Column) -> Column:
            tag = sentence_index.alias("_in")
            return F.transform(
                word_array, lambda word: F.struct(word.alias("_word"), tag)
            )

        sentences = F.split(
            F.array_join(tokens_with_breaks, " "), f"[{SENTENCE_BREAK}]"
        )
        by_sentence = F.transform(
            sentences,
            lambda sentence, i: tag_words(tokens.split_on_spaces(sentence), i),
        )
        tagged_words = F.concat(
            tag_words(words, F.lit(None).cast("int")), F.flatten(by_sentence)
        )
        exploded = df.withColumn("_listed", tagged_words).select(
            *df.columns, F.posexplode_outer("_listed").alias("_place", "_token")
        )
        value_cols = [column for column in df.columns if column not in key_cols]
        is_first = F.ifnull("_place", F.lit(0)) == 0
        passthrough_cols = [
            F.when(is_first, F.col(column)).alias(column) for column in value_cols
        ]
        occurrences = exploded.select(*key_cols, *passthrough_cols, "_token.*")

        codes = F.when(F.col("_in").isNull(), F.col("_code"))
        passive_sentences = F.collect_set(F.when(F.col("_passive"), F.col("_in")))
        return (
            lookup_join(occurrences, self._table, "_word", spread_by=key_cols)
            .groupBy(*key_cols)
            .agg(
                *(
                    F.first(column, ignorenulls=True).alias(column)
                    for column in value_cols
                ),
                *(
                    F.count_if(codes.contains(code)).cast("int").alias(f"n_{feature}")
                    for feature, code in self._CODES.items()
                ),
                F.size(passive_sentences).alias("n_passive_sentences"),
            )
        )


def analyse_words(vocabulary: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``n_analyses``, ``pos`` and ``lemma`` to a table of distinct words.

    Both sides have one row per word, so the join has no skew at any size.
    """
    analyses = lexicon.select(
        F.col("token").alias("word"), "analysis_rank", "pos", "lemma"
    )
    by_word = analyses.groupBy("word").agg(
        F.count_distinct("analysis_rank").alias("n_analyses"),
        F.min_by("pos", "analysis_rank").alias("pos"),
        F.min_by("lemma", "analysis_rank").alias("lemma"),
    )
    return vocabulary.join(by_word, "word", "left").select(
        *vocabulary.columns,
        F.ifnull("n_analyses", F.lit(0)).cast("int").alias("n_analyses"),
        "pos",
        F.when(F.length("lemma") > 0, F.col("lemma"))
        .otherwise(F.col("word"))
        .alias("lemma"),
    )
