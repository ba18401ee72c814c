"""Ingestion jobs that build the labelled corpus and profile its size, balance and text lengths."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkprint.operators import corpus, profile
from inkprint.operators.relational import explode_dimensions
from inkprint.schema import CORPUS_COLUMNS
from inkprint.sources.tables import read_raw_tables, read_table
from inkprint.sources.workspace import Workspace

log = logging.getLogger(__name__)

_DIMENSION = ["dimension", "group_value"]


def get_or_build_labelled_stage(workspace: Workspace, data_dir: str) -> DataFrame:
    """Return the ``labelled_raw`` stage, building it from the raw tables if needed."""
    return workspace.stage(
        "labelled_raw",
        lambda: corpus.labelled_corpus(read_raw_tables(workspace.spark, data_dir)),
    )


def build_labelled_corpus(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
) -> DataFrame:
    """Unpivot the wide raw tables into a labelled corpus of human and machine texts and save it."""
    corpus_df = get_or_build_labelled_stage(
        Workspace(spark, work_dir, force=force), data_dir
    )
    log.info("The labelled corpus has %d rows", corpus_df.count())
    return corpus_df


def _with_pct(counts_df: DataFrame) -> DataFrame:
    total = F.sum("n_texts").over(Window.partitionBy("dimension"))
    return counts_df.withColumn("pct", profile.percent(F.col("n_texts"), total))


def acquisition_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
) -> DataFrame:
    """Profile the ingested data by class, source and method, and write a null count report."""
    workspace = Workspace(spark, work_dir, force=force)
    corpus_df = get_or_build_labelled_stage(workspace, data_dir)
    workspace.report("corpus_null_counts", profile.null_counts(corpus_df))
    dimensions = {name: F.col(name) for name in CORPUS_COLUMNS if name != "text"}
    stats_df = profile.compute_length_stats(
        explode_dimensions(profile.with_lengths(corpus_df), dimensions), _DIMENSION
    )
    length_cols = ["avg_chars", "min_chars", "max_chars", "std_chars", "avg_words"]
    return _with_pct(stats_df).select(*_DIMENSION, "n_texts", "pct", *length_cols)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the human, machine and unlabelled texts, with their percentages."""
    distribution_df = profile.compute_group_percentages(
        read_table(spark, data_dir, "abstracts"), ["label"]
    )
    class_name = corpus.class_name(F.col("label"))
    return distribution_df.select(
        "label", class_name.alias("class_name"), "n_texts", "pct"
    )


def corpus_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the texts per source model and per generation method, with their percentages."""
    dimensions = {name: F.col(name) for name in ("source_model", "generation_method")}
    exploded_df = explode_dimensions(
        read_table(spark, data_dir, "abstracts"), dimensions
    )
    return _with_pct(
        exploded_df.groupBy(*_DIMENSION).agg(F.count("*").alias("n_texts"))
    )


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw text length statistics per class, in characters and words."""
    lengths_df = profile.with_lengths(read_table(spark, data_dir, "abstracts"))
    char_cols = [
        F.col(f"{name}_chars").alias(f"{name}_len")
        for name in ("avg", "min", "max", "std")
    ]
    stats_df = profile.compute_length_stats(lengths_df, ["label"])
    return stats_df.select("label", *char_cols, "avg_words", "min_words", "max_words")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the corpus."""
    return profile.null_counts(read_table(spark, data_dir, "abstracts"))
