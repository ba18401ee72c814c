"""Exploratory analysis jobs that build the chart data comparing human and machine texts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.functions import tokens
from inkprint.operators import frequency, profile, sketches, splits
from inkprint.operators.corpus import filter_labelled
from inkprint.operators.relational import explode_dimensions
from inkprint.plans import vocabulary
from inkprint.plans.preprocessing import preprocessed_stage, read_stemmed
from inkprint.plans.vocabulary import METHOD_AND_SOURCE
from inkprint.schema import CLASSES, CORPUS_COLUMNS, GENERATION_METHODS, TEXT_KEY
from inkprint.session import run_concurrently
from inkprint.sources.tables import read_table
from inkprint.sources.workspace import Workspace

CLASS_BINS = 40
SOURCE_BINS = 30
GROUP_WORDS = 10
SAMPLE_FRACTION = 0.5
LENGTH_PERCENTILES = (5, 25, 50, 75, 95, 99)


def _build_pivot_table(lengths_df: DataFrame) -> DataFrame:
    return profile.pivot_mean(
        lengths_df,
        "source_model",
        "generation_method",
        GENERATION_METHODS,
        F.col("n_words"),
        1,
    )


def _build_word_histogram_table(lengths_df: DataFrame) -> DataFrame:
    label = F.when(F.col("label").isin(*CLASSES), F.col("label"))
    exploded = explode_dimensions(
        lengths_df, {"label": label, "source_model": F.col("source_model")}
    )
    n_bins = F.when(F.col("dimension") == "label", CLASS_BINS).otherwise(SOURCE_BINS)
    group_cols = ["dimension", "group_value"]
    bins = profile.compute_histogram(
        exploded.dropna(subset="group_value"), group_cols, "n_words", n_bins
    )
    return bins.drop("bin_end")


def _build_ttr_table(stemmed: DataFrame) -> DataFrame:
    return profile.compute_type_token_ratios(
        filter_labelled(stemmed), F.col("clean_words"), ["label"], decimals=4
    )


def _build_group_summary(lengths_df: DataFrame, word_counts: DataFrame) -> DataFrame:
    length_stats = profile.compute_length_stats(lengths_df, METHOD_AND_SOURCE)
    top_words = frequency.aggregate_top_words(
        word_counts, METHOD_AND_SOURCE, GROUP_WORDS
    )
    join_condition = [
        length_stats[c].eqNullSafe(top_words[c]) for c in METHOD_AND_SOURCE
    ]
    return length_stats.join(top_words, join_condition, "left").select(
        *[length_stats[c] for c in METHOD_AND_SOURCE],
        F.col("n_texts").alias("n_docs"),
        "avg_words",
        "std_words",
        *[
            F.coalesce(name, F.array()).alias(name)
            for name in ("top_words", "top_counts")
        ],
    )


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
) -> DataFrame:
    """Write all exploration tables and return a summary by generation method and source model.

    Cleaning and word counting run once; all word frequency tables roll up from those counts.
    """
    workspace = Workspace(spark, work_dir, force=force)
    cleaned = preprocessed_stage(workspace, data_dir)
    stemmed = cleaned.withColumn(
        "clean_words", tokens.split_on_spaces(F.col("clean_text"))
    )
    grain_cols = ["label", *METHOD_AND_SOURCE]
    word_counts, lengths_df = workspace.stage_group(
        ["clean_word_counts", "text_lengths"],
        lambda: [
            frequency.word_counts(stemmed, F.col("clean_words"), grain_cols),
            profile.with_lengths(cleaned).select(*grain_cols, "n_chars", "n_words"),
        ],
    )
    group_counts = frequency.sum_word_counts(word_counts, METHOD_AND_SOURCE)
    table_builders = {
        "avg_word_count_table": lambda: _build_pivot_table(lengths_df),
        "zipf_rank_frequency": lambda: vocabulary.build_zipf_table(group_counts),
        "wordcloud_weights": lambda: vocabulary.build_wordcloud_table(word_counts),
        "top_ngrams_by_class": lambda: vocabulary.build_ngram_table(cleaned),
        "ttr_by_class": lambda: _build_ttr_table(stemmed),
        "word_count_histogram": lambda: _build_word_histogram_table(lengths_df),
    }

    def write_report(name: str) -> None:
        workspace.report(name, table_builders[name]())

    run_concurrently(spark, [partial(write_report, name) for name in table_builders])
    return _build_group_summary(lengths_df, group_counts)


def avg_words_pivot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish mean word counts with source models as rows and generation methods as columns."""
    pivot_df = _build_pivot_table(
        profile.with_lengths(read_table(spark, data_dir, "abstracts"))
    )
    return Workspace(spark, work_dir).publish("avg_word_count_table", pivot_df)


def style_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean cleaned text length across human authors and source models."""
    lengths_df = read_stemmed(spark, data_dir).select(
        "source_model",
        F.greatest(F.size("clean_words"), F.lit(1)).alias("n_words"),
        F.length(F.array_join("clean_words", " ")).alias("n_chars"),
    )
    stats = profile.compute_length_stats(lengths_df, ["source_model"])
    return stats.select(
        "source_model", "avg_words", "avg_chars", F.col("n_texts").alias("n_docs")
    )


def char_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of text length in characters for each class."""
    lengths_df = profile.with_lengths(
        filter_labelled(read_table(spark, data_dir, "abstracts"))
    )
    return profile.compute_histogram(
        lengths_df, ["label"], "n_chars", F.lit(CLASS_BINS)
    )


def word_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of word counts for each class and each source model."""
    return _build_word_histogram_table(
        profile.with_lengths(read_table(spark, data_dir, "abstracts"))
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text length percentiles per source model, as a summary robust to outliers."""
    texts = read_table(spark, data_dir, "abstracts").dropna(subset="text")
    estimates = sketches.percentiles(
        texts, F.length("text"), ["source_model"], LENGTH_PERCENTILES
    )
    return estimates.select(
        "source_model",
        "pct",
        F.col("count").alias("n_texts"),
        F.col("value").alias("approx_chars"),
    )


def ttr_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the type-token ratio of human and machine texts over the whole corpus."""
    return _build_ttr_table(read_stemmed(spark, data_dir))


def sampled_ttr_by_class(
    spark: SparkSession, data_dir: str, *, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Estimate each class's type-token ratio from a sample; only sampled texts are cleaned."""
    sampled = splits.sample(
        filter_labelled(read_stemmed(spark, data_dir)), TEXT_KEY, fraction
    )
    ratios = profile.compute_type_token_ratios(sampled, F.col("clean_words"), ["label"])
    return ratios.select("label", F.col("n_docs").alias("n_sampled"), "mean_ttr")


def bernoulli_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Return a reproducible Bernoulli sample of the corpus."""
    texts = read_table(spark, data_dir, "abstracts").select(*TEXT_KEY, *CORPUS_COLUMNS)
    return splits.sample(texts, TEXT_KEY, fraction)
