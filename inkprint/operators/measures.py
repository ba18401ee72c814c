"""Type casting and sanitization for the modelling files, whose fields are all read as strings."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkprint.functions.numbers import parse_number
from inkprint.functions.tokens import null_to_empty
from inkprint.operators.corpus import filter_labelled
from inkprint.schema import MEASURES

log = logging.getLogger(__name__)


def get_existing_columns(
    df: DataFrame, expected: Sequence[str] = MEASURES
) -> list[str]:
    """Return the ``expected`` columns that exist (case-insensitive) and warn about missing ones."""
    columns = {column.lower() for column in df.columns}
    missing = [name for name in expected if name.lower() not in columns]
    if missing:
        log.warning("Skipping absent feature columns: %s", ", ".join(missing))
    return [name for name in expected if name not in missing]


def parse_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``columns`` as doubles; invalid or non-finite values become null."""
    return df.withColumns({column: parse_number(F.col(column)) for column in columns})


def sanitize_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return typed rows with a numeric label; invalid measures become 0 and null text ''."""
    typed = parse_numeric_columns(df, ["label", *measures]).filter(
        F.col("label").isNotNull()
    )
    filled = {measure: F.coalesce(measure, F.lit(0.0)) for measure in measures}
    return typed.withColumns(
        {
            **filled,
            "row_id": typed.row_id.cast("bigint"),
            "text_clean": null_to_empty(typed.text_clean),
        }
    )


def get_trainable_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Apply ``sanitize_rows`` and keep the rows labelled 0 or 1 for classifier training."""
    return filter_labelled(sanitize_rows(df, measures)).withColumn(
        "label", F.col("label").try_cast("int")
    )
