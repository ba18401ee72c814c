"""Order-preserving word lookups against a lookup table.

A table within the size limits is inlined in the query plan (``is_inline``), so the lookup is a
projection that needs no shuffle or streaming state. A larger table is joined to the exploded
words, which are then collected back into arrays. Both strategies return the same rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkprint.operators.relational import lookup_join
from inkprint.session import checkpoint_reliably

MAX_INLINE_WORDS = 5_000
MAX_INLINE_ENTRIES = 100_000
MAX_INLINE_ENTRY_BYTES = 256

_ENTRIES_PER_MAP = 6

WordTransform = Callable[[Column], Column]


class WordSet:
    """The distinct words of a table's ``word`` column.

    In all methods, ``key_cols`` must uniquely identify a row.
    """

    def __init__(self, words: DataFrame, max_inline: int = MAX_INLINE_WORDS):
        self._table = words.select("word").filter(F.length("word") > 0)
        collected = _collect_if_small(
            self._table.withColumn("value", F.lit("")), max_inline
        )
        self.is_inline = collected is not None
        self._holds_word = (
            _build_in_predicate({word for _, word, _ in collected})
            if self.is_inline
            else None
        )

    def exclude_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``word`` is not in the set. Supports streaming at any set size."""
        if not self.is_inline:
            return df.join(self._table, "word", "left_anti")
        return df.filter(f"NOT ({self._holds_word})")

    def remove_from(
        self, df: DataFrame, key_cols: Sequence[str], column: str
    ) -> DataFrame:
        """Remove the members of the set from the array ``column``."""
        return self._filter(df, key_cols, column, members=False)

    def retain_in(
        self, df: DataFrame, key_cols: Sequence[str], column: str
    ) -> DataFrame:
        """Keep only the members of the set in the array ``column``."""
        return self._filter(df, key_cols, column, members=True)

    def _filter(
        self, df: DataFrame, key_cols: Sequence[str], column: str, members: bool
    ) -> DataFrame:
        if self.is_inline:
            predicate = self._holds_word if members else f"NOT ({self._holds_word})"
            return df.withColumn(
                column, F.expr(f"filter(`{column}`, word -> {predicate})")
            )
        on_match, fallback = (
            (_identity, _empty_string) if members else (_empty_string, _identity)
        )
        entries = self._table.distinct().withColumn("value", on_match(F.col("word")))
        return _replace_by_join(df, key_cols, F.col(column), column, entries, fallback)


class Dictionary:
    """A lookup table with one non-null string ``value`` for each distinct ``word``."""

    def __init__(self, entries: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        collected = _collect_if_small(entries, max_inline)
        self.is_inline = collected is not None
        self._lookup = _build_inline_lookup(collected) if self.is_inline else None
        self._entries = entries

    @cached_property
    def _table(self) -> DataFrame:
        return checkpoint_reliably(self._entries.select("word", "value"))

    def replace_words(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        words: Column,
        output_col: str,
        fallback: WordTransform,
    ) -> DataFrame:
        """Add ``output_col``, mapping each of ``words`` to its value or to ``fallback(word)``.

        Words mapped to '' are dropped. ``key_cols`` must uniquely identify a row.
        """
        if not self.is_inline:
            return _replace_by_join(
                df, key_cols, words, output_col, self._table, fallback
            )
        replaced = F.transform(
            words, lambda word: F.coalesce(self._lookup(word), fallback(word))
        )
        return df.withColumn(output_col, F.array_remove(replaced, ""))


def _identity(word: Column) -> Column:
    return word


def _empty_string(_: Column) -> Column:
    return F.lit("")


def _collect_if_small(
    entries: DataFrame, max_entries: int
) -> list[tuple[int, str, str]] | None:
    """Collect ``(hash, word, value)`` entries; return None if too many or any is too long."""
    within_size_limit = (
        F.octet_length("word") + F.octet_length("value") <= MAX_INLINE_ENTRY_BYTES
    )
    bounded = entries.select(
        F.hash("word").alias("hash"),
        F.when(within_size_limit, F.col("word")).alias("word"),
        F.when(within_size_limit, F.col("value")).alias("value"),
    )
    collected = bounded.limit(max_entries + 1).toArrow()
    if collected.num_rows > max_entries or collected["word"].null_count:
        return None
    return list(zip(*collected.to_pydict().values(), strict=True))


def _build_in_predicate(words: set[str]) -> str:
    # Column.isin would make several JVM calls per word. Non-alphabetic words are written as hex
    # literals, so nothing needs escaping.
    literals = [
        f"'{w}'" if w.isalpha() else f"string(X'{w.encode().hex()}')" for w in words
    ]
    return f"word IN ({', '.join(sorted(literals))})" if literals else "false"


def _build_inline_lookup(entries: list[tuple[int, str, str]]) -> WordTransform:
    # Spark map lookups are linear scans, so bucket the entries into many small maps by word
    # hash. The JSON is parsed once, during Catalyst constant folding.
    buckets = [{} for _ in range(len(entries) // _ENTRIES_PER_MAP + 1)]
    for word_hash, word, value in entries:
        buckets[word_hash % len(buckets)][word] = value
    buckets_json = json.dumps(buckets, ensure_ascii=False, separators=(",", ":"))
    buckets_col = F.from_json(F.lit(buckets_json), "array<map<string, string>>")
    return lambda word: buckets_col[F.pmod(F.hash(word), F.lit(len(buckets)))][word]


def _replace_by_join(
    df: DataFrame,
    key_cols: Sequence[str],
    words: Column,
    output_col: str,
    entries: DataFrame,
    fallback: WordTransform,
) -> DataFrame:
    keyed = df.withColumn("_key", F.struct(*key_cols))
    occurrences = keyed.select("_key", F.posexplode(words).alias("position", "word"))
    value = F.coalesce("value", fallback(F.col("word"))).alias("value")
    replaced = (
        lookup_join(occurrences, entries, "word", spread_by=["_key", "position"])
        .filter(value != "")
        .groupBy("_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", value)))["value"].alias(
                "_values"
            )
        )
    )
    return (
        keyed.join(replaced, "_key", "left")
        .withColumn(output_col, F.coalesce("_values", F.array().cast("array<string>")))
        .drop("_key", "_values")
    )
