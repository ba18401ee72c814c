"""Unpivot wide source records into the long-format labelled corpus."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkprint.operators.relational import union_all
from inkprint.schema import CLASSES, HUMAN, HUMAN_SOURCE, MACHINE, MACHINE_SOURCES

log = logging.getLogger(__name__)

HUMAN_COLUMN = "original_abstract"
MACHINE_COLUMNS = {source: f"{source}_generated_abstract" for source in MACHINE_SOURCES}

# Source values of this many characters or fewer are treated as placeholders.
PLACEHOLDER_CHARS = 10


def labelled_corpus(dfs_by_method: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per non-placeholder text from wide tables keyed by generation method.

    Each table is scanned once. Texts are not deduplicated.
    """
    return union_all(
        unpivot_texts(wide_df, method) for method, wide_df in dfs_by_method.items()
    )


def unpivot_texts(wide_df: DataFrame, generation_method: str) -> DataFrame:
    """Unpivot a wide table's texts. The human column is required; machine columns are optional."""
    if HUMAN_COLUMN not in wide_df.columns:
        raise ValueError(
            f"The {generation_method} records have no column {HUMAN_COLUMN}"
        )
    text_cols = {HUMAN_SOURCE: HUMAN_COLUMN}
    for source, column in MACHINE_COLUMNS.items():
        if column in wide_df.columns:
            text_cols[source] = column
        else:
            log.info("The %s records have no %s texts", generation_method, source)

    values = [
        F.col(column).cast("string").alias(source)
        for source, column in text_cols.items()
    ]
    long_df = filter_longer_than(
        wide_df.unpivot("paper_id", values, "source_model", "text")
    )
    label = F.when(F.col("source_model") == HUMAN_SOURCE, HUMAN).otherwise(MACHINE)
    return long_df.select(
        "paper_id",
        F.lit(generation_method).alias("generation_method"),
        "source_model",
        label.alias("label"),
        "text",
    )


def filter_longer_than(df: DataFrame, n_chars: int = PLACEHOLDER_CHARS) -> DataFrame:
    """Keep rows whose text has more than ``n_chars`` code points."""
    return df.filter(F.length("text") > n_chars)


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows labelled as human or machine."""
    return df.filter(F.col("label").isin(*CLASSES))


def class_name(label: Column) -> Column:
    """Map a label to 'Human' or 'AI'. Null labels stay null."""
    return F.when(label == HUMAN, "Human").when(label.isNotNull(), "AI")
