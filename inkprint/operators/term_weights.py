"""TF-IDF keyed by term instead of hash bucket, giving the same weighting in interpretable form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkprint.functions.arrays import run_lengths
from inkprint.operators.relational import lookup_join

MIN_DOCUMENT_FREQUENCY = 2


def document_frequencies(
    docs_df: DataFrame, terms: Column, is_train: Column
) -> DataFrame:
    """Count the training rows (``df``) and total rows (``count``) that contain each ``term``."""
    term = F.explode(F.array_distinct(terms))
    doc_terms_df = docs_df.select(is_train.alias("_train"), term.alias("term"))
    return doc_terms_df.groupBy("term").agg(
        F.count_if("_train").alias("df"), F.count("*").alias("count")
    )


def compute_tfidf(
    docs_df: DataFrame,
    key: Sequence[str],
    terms: Column,
    frequencies_df: DataFrame,
    n_train: int,
    min_doc_freq: int = MIN_DOCUMENT_FREQUENCY,
) -> DataFrame:
    """Return ``term``, ``tf``, ``df`` and ``tfidf`` for each distinct term in each row.

    Terms are counted within each row, so only the join to ``frequencies_df`` (the output of
    ``document_frequencies``) may shuffle. Materialize it first, as it is read more than once.
    """
    sorted_terms = F.col("_ordered")
    term_counts_df = (
        docs_df.select(*key, F.sort_array(terms).alias("_ordered"))
        .select(
            *key,
            F.array_distinct(sorted_terms).alias("term"),
            run_lengths(sorted_terms).alias("tf"),
        )
        .select(*key, F.inline(F.arrays_zip("term", "tf")))
    )
    train_vocab_df = frequencies_df.filter(F.col("df") > 0).select("term", "df")
    joined_df = lookup_join(
        term_counts_df, train_vocab_df, "term", spread_by=key, key_counts=frequencies_df
    )
    doc_freq = F.ifnull("df", F.lit(0))
    tfidf = F.when(
        doc_freq >= min_doc_freq, F.col("tf") * F.log((n_train + 1) / (doc_freq + 1))
    ).otherwise(0.0)
    return joined_df.select(
        *key, "term", "tf", doc_freq.alias("df"), tfidf.alias("tfidf")
    )
