"""Corpus preprocessing jobs, for the full cleaning pipeline and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.functions import arabic, tokens
from inkprint.operators.cleaning import Lemmatizer, Stemmer
from inkprint.operators.splits import head_per_class
from inkprint.schema import CLASSES, CORPUS_COLUMNS, TEXT_KEY
from inkprint.sources.tables import read_table, read_texts
from inkprint.sources.workspace import Workspace

PREVIEW_RAW_CHARS = 300
PREVIEW_CLEAN_CHARS = 200


def read_stemmer(spark: SparkSession, data_dir: str) -> Stemmer:
    """Create a stemmer using the stop words in ``data_dir``."""
    return Stemmer(read_table(spark, data_dir, "stop_words"))


def read_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and add a ``clean_words`` column, computed on the fly."""
    return read_stemmer(spark, data_dir).with_words(
        read_texts(spark, data_dir), TEXT_KEY
    )


def preprocessed_stage(workspace: Workspace, data_dir: str) -> DataFrame:
    """Return the ``preprocessed`` stage, building it from the corpus if needed."""

    def build() -> DataFrame:
        texts = read_texts(workspace.spark, data_dir).select(*TEXT_KEY, *CORPUS_COLUMNS)
        return read_stemmer(workspace.spark, data_dir).clean(texts, TEXT_KEY)

    return workspace.stage("preprocessed", build)


def preprocess_corpus(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
) -> DataFrame:
    """Persist the corpus after normalisation, stop word removal and light stemming."""
    return preprocessed_stage(Workspace(spark, work_dir, force=force), data_dir)


def preprocess_corpus_lemmas(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
) -> DataFrame:
    """Persist the corpus after NFKC normalisation and dictionary-based lemmatisation."""

    def build() -> DataFrame:
        lemmatizer = Lemmatizer(
            read_table(spark, data_dir, "stop_words"),
            read_table(spark, data_dir, "morph_lexicon"),
        )
        texts = read_texts(spark, data_dir).select(*TEXT_KEY, *CORPUS_COLUMNS)
        return lemmatizer.clean(texts, TEXT_KEY)

    return Workspace(spark, work_dir, force=force).stage("lemmatized", build)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip diacritics and tatweel, normalise letter variants and collapse whitespace."""
    normalized = arabic.normalize(F.col("text"))
    return read_texts(spark, data_dir).select(*TEXT_KEY, normalized.alias("normalized"))


def normalize_nfkc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise presentation forms and ligatures with NFKC, and flag the texts that changed."""
    text = F.col("text")
    normalized = read_table(spark, data_dir, "abstracts").withColumn(
        "nfkc_text", arabic.nfkc(text)
    )
    is_changed = F.col("nfkc_text") != tokens.null_to_empty(text)
    return normalized.select(*TEXT_KEY, "nfkc_text", is_changed.alias("changed"))


def keep_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove non-Arabic characters from each text."""
    script_text = arabic.keep_script(F.col("text"))
    return read_texts(spark, data_dir).select(
        *TEXT_KEY, script_text.alias("script_text")
    )


def tokenize_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and count the Arabic-only tokens in each text."""
    words = arabic.extract_script_tokens(F.col("text"))
    tokenized = read_texts(spark, data_dir).select(*TEXT_KEY, words.alias("tokens"))
    return tokenized.withColumn("n_tokens", F.size("tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words, including spelling variants, and single-letter words from each text."""
    filtered = read_stemmer(spark, data_dir).remove_stop_words(
        read_texts(spark, data_dir), TEXT_KEY
    )
    return filtered.select(*TEXT_KEY, "kept_text", "n_removed")


def clean_vs_raw_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare text length before and after cleaning."""
    cleaned = read_stemmer(spark, data_dir).clean(read_texts(spark, data_dir), TEXT_KEY)
    lengths_df = cleaned.select(
        F.length("text").alias("raw"), F.length("clean_text").alias("clean")
    )
    return lengths_df.agg(
        F.avg("raw").alias("avg_original_chars"),
        F.avg("clean").alias("avg_clean_chars"),
        F.min("clean").alias("min_clean_chars"),
        F.max("clean").alias("max_clean_chars"),
    )


def preview_texts(
    spark: SparkSession, data_dir: str, *, per_class: int = 2
) -> DataFrame:
    """Return truncated previews of the first texts in each class, before and after cleaning."""
    texts = read_table(spark, data_dir, "abstracts").dropna(subset="text")
    preview_df = head_per_class(texts, TEXT_KEY, dict.fromkeys(CLASSES, per_class))
    cleaned = read_stemmer(spark, data_dir).clean(preview_df, TEXT_KEY)
    return cleaned.select(
        *TEXT_KEY,
        "label",
        "source_model",
        F.substring("text", 1, PREVIEW_RAW_CHARS).alias("text_start"),
        F.substring("clean_text", 1, PREVIEW_CLEAN_CHARS).alias("clean_start"),
    )
