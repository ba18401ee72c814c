"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, reweight.

Each stage takes a SparkSession, the previous stage's output, and the data directory, which also
contains ``labels`` and ``benchmark``. Stage outputs are written to Parquet and read back, so losing
an executor recomputes at most part of one stage, and an interrupted run can resume.

Null texts are treated as empty, so null, empty and blank documents deduplicate to one row, which
mixing then drops because it has zero weight. Duplicate rows are reduced to one. Rows without an id
are excluded from training and near-duplicate detection. Extra columns pass through unchanged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from inkprint.llm import decontamination, exact_dedup, jobs, mixing, simhash, toxicity
from inkprint.sources import files
from inkprint.sources.tables import read_table
from inkprint.sources.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, jobs.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    windows = decontamination.build_benchmark_windows(
        read_table(spark, data_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, windows)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents according to the default mix, numbering their copies in ``epoch``."""
    return mixing.mix_corpus(docs, jobs.DEFAULT_MIX, mixing.word_count("text"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in a data directory.

    Reusing ``work_dir`` resumes the run, unless its stages were built from another data directory.
    """
    workspace = Workspace(spark, work_dir).depending_on(
        data_dir=files.qualify_path(spark, sf_dir)
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.stage(name, partial(stage, spark, docs, sf_dir))
    return docs
