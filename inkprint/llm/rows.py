"""Row helpers that tolerate nulls, duplicate ids and column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(text: str | Column) -> Column:
    """Replace null text with the empty string."""
    return F.ifnull(text, F.lit(""))


def utf8_bytes(text: str | Column) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def row_key(key: str | Column, text: str | Column) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return F.named_struct(F.lit("id"), key, F.lit("text_hash"), F.xxhash64(text))


def pack_rows(docs: DataFrame, **derived: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct so that ``derived`` columns cannot collide with them."""
    return docs.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in derived.items())
    )


def unpacked(rows: DataFrame) -> DataFrame:
    """Restore the original columns from the output of ``pack_rows``."""
    return rows.select("row.*")
