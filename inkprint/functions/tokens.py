"""Word tokenisation and sentence splitting.

Two definitions of whitespace are used. Style features and cleaning split on Unicode whitespace;
``terms`` and ``quick_word_count`` split on ASCII whitespace only, matching MLlib's tokenisers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"


def chars_from_code_points(*ranges: int | tuple[int, int]) -> str:
    """Build a string from individual code points and inclusive code point ranges."""
    spans = [span if isinstance(span, tuple) else (span, span) for span in ranges]
    return "".join(
        chr(code) for first, last in spans for code in range(first, last + 1)
    )


ASCII_WHITE_SPACE = chars_from_code_points((0x09, 0x0D), 0x20)

# Every character with the Unicode White_Space property.
WHITE_SPACE = chars_from_code_points(
    (0x09, 0x0D),
    0x20,
    0x85,
    0xA0,
    0x1680,
    (0x2000, 0x200A),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

SENTENCE_ENDS = ".!?\N{ARABIC QUESTION MARK}\N{DEVANAGARI DANDA}\N{HORIZONTAL ELLIPSIS}"
SENTENCE_BREAK = "."


def null_to_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """Split text into words on Unicode whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(null_to_empty(text), SPACE), "")


def split_on_ascii_whitespace(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(null_to_empty(text), r"\s"), "")


def split_on_spaces(text: Column) -> Column:
    """Split text into words without a regex, assuming spaces are its only whitespace."""
    return F.array_remove(F.split(null_to_empty(text), " "), "")


def terms(text: Column, keep_empty: bool = False) -> Column:
    """Split text into lowercase terms for TF-IDF, n-gram tables and word vectors.

    With ``keep_empty``, leading and repeated whitespace yields empty terms, as in MLlib's
    ``Tokenizer``.
    """
    if keep_empty:
        return F.split(
            F.rtrim(F.lower(null_to_empty(text)), F.lit(ASCII_WHITE_SPACE)), r"\s"
        )
    return split_on_ascii_whitespace(F.lower(text))


def quick_word_count(text: Column) -> Column:
    """Approximate the word count as the number of ASCII whitespace runs plus one.

    Leading and trailing whitespace adds to the count, and the empty string counts as one word.
    """
    return F.array_size(F.split(text, r"\s+"))


def collapse_spaces(text: Column) -> Column:
    """Trim the text and collapse each whitespace run to a single space."""
    return F.array_join(words(text), " ")


def replace_rare_chars(text: Column, rare_chars: str, replacement: str) -> Column:
    """Replace a few rare characters; several times faster than a regex class or ``translate``.

    A cheap ``contains`` check runs first. If a character is absent, the search string is empty,
    which makes the replacement a no-op.
    """
    replaced = text
    for char in rare_chars:
        search = F.when(text.contains(char), char).otherwise("")
        replaced = F.replace(replaced, search, F.lit(replacement))
    return replaced


def _normalize_sentence_ends(text: Column) -> Column:
    return replace_rare_chars(
        null_to_empty(text), SENTENCE_ENDS.replace(SENTENCE_BREAK, ""), SENTENCE_BREAK
    )


def sentences(text: Column) -> Column:
    """Split text on sentence terminators into trimmed, non-empty sentences."""
    segments = F.split(_normalize_sentence_ends(text), re.escape(SENTENCE_BREAK))
    return F.array_remove(F.transform(segments, trim), "")


def tokenize_with_sentence_breaks(text: Column) -> Column:
    """Split text into words, emitting a ``SENTENCE_BREAK`` token for each sentence terminator."""
    padded_break = F.lit(f" {SENTENCE_BREAK} ")
    return words(
        F.replace(_normalize_sentence_ends(text), F.lit(SENTENCE_BREAK), padded_break)
    )


def sentence_lengths(tokens: Column) -> Column:
    """Count the words in each sentence, given the output of ``tokenize_with_sentence_breaks``."""
    markers = F.transform(
        tokens, lambda token: F.when(token == SENTENCE_BREAK, " ").otherwise("w")
    )
    return F.transform(
        split_on_spaces(F.array_join(markers, "")), lambda run: F.octet_length(run)
    )


def word_windows(tokens: Column, window_size: int) -> Column:
    """Return a sliding window per token as a struct (``w0``, ``w1``, ...), null-padded at the end."""
    shifted = [
        F.slice(tokens, i + 1, F.size(tokens)).alias(f"w{i}")
        for i in range(window_size)
    ]
    return F.arrays_zip(*shifted)
