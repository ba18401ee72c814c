"""Vocabulary jobs: word frequencies, top-N rankings and corpus-level statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.functions import tokens
from inkprint.operators import frequency, morphology, sketches
from inkprint.operators.corpus import filter_labelled
from inkprint.plans.preprocessing import read_stemmer
from inkprint.schema import HUMAN, TEXT_KEY
from inkprint.session import checkpoint_reliably, run_concurrently
from inkprint.sources.tables import read_table, read_texts
from inkprint.sources.workspace import Workspace

EXPORTED_WORDS = 50
TOP_NGRAMS = 15
JOURNAL_WORDS = 10
ZIPF_WORDS = 100
CLOUD_WORDS = 300
STOCK_PHRASE_ONE_IN = 5_000

METHOD_AND_SOURCE = ["generation_method", "source_model"]
CLASS_AND_METHOD = ["label", "generation_method"]


def build_zipf_table(counts: DataFrame) -> DataFrame:
    """Build Zipf rank-frequency curves from word counts grouped by ``METHOD_AND_SOURCE``."""
    non_null_counts = counts.dropna(subset=METHOD_AND_SOURCE)
    return frequency.compute_rank_frequency(
        non_null_counts, METHOD_AND_SOURCE, ZIPF_WORDS
    )


def build_wordcloud_table(counts: DataFrame) -> DataFrame:
    """Build word cloud weights by ``CLASS_AND_METHOD``; a null method marks the class rollup."""
    method = F.col("generation_method")
    rollup_keys = F.array_distinct(F.array(F.lit(None), method))
    exploded_counts = filter_labelled(counts).withColumn(
        "generation_method", F.explode(rollup_keys)
    )
    total_counts = frequency.sum_word_counts(exploded_counts, CLASS_AND_METHOD)
    return frequency.compute_wordcloud_weights(
        total_counts, CLASS_AND_METHOD, CLOUD_WORDS
    )


def build_ngram_table(cleaned_df: DataFrame) -> DataFrame:
    """Return the top n-grams per class from a materialized DataFrame with ``clean_text``."""
    words = tokens.split_on_spaces(F.col("clean_text"))
    ngrams = frequency.explode_ngrams(
        filter_labelled(cleaned_df), words, keep=["label"]
    )
    return frequency.get_most_frequent_pruned(
        ngrams, ["label", "n"], TOP_NGRAMS, "ngram"
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each cleaned word in the corpus."""
    return frequency.clean_word_counts(
        read_texts(spark, data_dir), read_stemmer(spark, data_dir)
    )


def word_count_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw word per class."""
    words = tokens.split_on_ascii_whitespace(F.col("text"))
    return frequency.word_counts(read_texts(spark, data_dir), words, ["label"])


def export_top_words(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the most frequent cleaned words per class as spreadsheet-compatible CSV files."""
    workspace = Workspace(spark, work_dir)
    class_name = F.when(F.col("label") == HUMAN, "human").otherwise("ai")
    texts = filter_labelled(read_texts(spark, data_dir))
    counts = frequency.clean_word_counts(
        texts, read_stemmer(spark, data_dir), ["label"]
    )
    ranked_df = frequency.get_most_frequent(counts, ["label"], EXPORTED_WORDS)
    output_df = ranked_df.select(
        class_name.alias("class_name"), "word_rank", "word", "count"
    )
    top_words = workspace.save_stage("top_words", output_df)

    write_report = partial(workspace.report, columns=["word", "count"], bom=True)
    reports = {
        f"top_words_{name}": top_words.filter(top_words.class_name == name)
        for name in ("human", "ai")
    }
    run_concurrently(
        spark, [partial(write_report, name, df) for name, df in reports.items()]
    )
    return top_words


def top_words_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent cleaned words per class and generation method."""
    texts = filter_labelled(read_texts(spark, data_dir)).dropna(
        subset="generation_method"
    )
    counts = frequency.clean_word_counts(
        texts, read_stemmer(spark, data_dir), CLASS_AND_METHOD
    )
    return frequency.get_most_frequent(counts, CLASS_AND_METHOD, TOP_NGRAMS)


def top_words_by_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent cleaned words per journal, handling data skew across journals."""
    texts = read_table(spark, data_dir, "abstracts")
    stemmer = read_stemmer(spark, data_dir)
    return frequency.get_top_words_skew_aware(
        texts, stemmer, "journal_id", JOURNAL_WORDS
    )


def zipf_rank_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank-frequency curve per generation method and source model."""
    texts = read_texts(spark, data_dir)
    stemmer = read_stemmer(spark, data_dir)
    return build_zipf_table(
        frequency.clean_word_counts(texts, stemmer, METHOD_AND_SOURCE)
    )


def wordcloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word cloud weights per class, and per class and generation method."""
    texts = read_texts(spark, data_dir)
    stemmer = read_stemmer(spark, data_dir)
    return build_wordcloud_table(
        frequency.clean_word_counts(texts, stemmer, CLASS_AND_METHOD)
    )


def top_ngrams_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent unigrams, bigrams and trigrams per class (human or machine)."""
    cleaned_df = read_stemmer(spark, data_dir).clean(
        filter_labelled(read_texts(spark, data_dir)), TEXT_KEY
    )
    return build_ngram_table(
        checkpoint_reliably(cleaned_df.select("label", "clean_text"))
    )


def ngram_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every unigram, bigram and trigram in the cleaned texts of ``feature_rows``."""
    feature_rows = read_texts(spark, data_dir, "feature_rows")
    return frequency.count_ngrams(feature_rows, tokens.terms(F.col("text_clean")))


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent bigrams with bounded error, without shuffling the bigram table."""
    feature_rows = read_texts(spark, data_dir, "feature_rows")
    bigrams = frequency.explode_ngrams(
        feature_rows, tokens.terms(F.col("text_clean")), sizes=[2]
    )
    frequent_bigrams = sketches.frequent_items(bigrams, "ngram", STOCK_PHRASE_ONE_IN)
    return frequent_bigrams.withColumnsRenamed(
        {"ngram": "bigram", "total": "n_bigrams"}
    )


def approx_vocabulary_by_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per journal without shuffling individual words."""
    words = tokens.words(F.col("text"))
    return sketches.distinct_words(read_texts(spark, data_dir), words, ["journal_id"])


def corpus_hapax_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of tokens in the cleaned corpus that occur exactly once."""
    return frequency.summarize_vocabulary(word_count(spark, data_dir)).drop(
        "entropy_bits"
    )


def corpus_word_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of the word distribution in the cleaned texts of ``feature_rows``."""
    feature_rows = read_table(spark, data_dir, "feature_rows")
    counts = frequency.word_counts(
        feature_rows, tokens.split_on_ascii_whitespace(F.col("text_clean"))
    )
    return frequency.summarize_vocabulary(counts).select(
        "n_tokens", "n_types", "entropy_bits"
    )


def vocabulary_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, hapax ratio and entropy of each source's full cleaned vocabulary."""
    texts = read_texts(spark, data_dir)
    stemmer = read_stemmer(spark, data_dir)
    counts = frequency.clean_word_counts(texts, stemmer, ["source_model"])
    return frequency.summarize_vocabulary(counts, ["source_model"])


def light_stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word form to its light stem and count the forms per stem."""
    return frequency.build_stem_vocabulary(read_texts(spark, data_dir))


def analyse_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each distinct word's lemma in the lexicon, identifying out-of-vocabulary words."""
    counts = frequency.word_counts(
        read_texts(spark, data_dir), tokens.words(F.col("text"))
    )
    vocabulary = counts.withColumnRenamed("count", "occurrences")
    return morphology.analyse_words(
        vocabulary, read_table(spark, data_dir, "morph_lexicon")
    )
