"""Stylometric features computed from the text alone. Empty input yields 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkprint.functions.arrays import array_sum
from inkprint.functions.numbers import ratio_or_zero
from inkprint.functions.tokens import NON_SPACE, replace_rare_chars

DECIMALS = 6

SINGLE_QUOTES = "'\N{LEFT SINGLE QUOTATION MARK}\N{RIGHT SINGLE QUOTATION MARK}"
TANWEEN_PATTERN = "[\N{ARABIC FATHATAN}-\N{ARABIC KASRATAN}]"
LINK_PATTERN = rf"(?i:https?://|ftp://|www\.){NON_SPACE}+"

# Passive verb vowel pattern: a prefix letter with damma, then a kasra later in the word.
PASSIVE_PREFIX = "[يتنم]\N{ARABIC DAMMA}"
KASRA = "\N{ARABIC KASRA}"


def whitespace_ratio(text: Column, words: Column) -> Column:
    """Return the fraction of characters that are whitespace, i.e. not part of any word."""
    n_spaces = F.length(text) - F.length(F.array_join(words, ""))
    return F.round(ratio_or_zero(n_spaces, F.length(text)), DECIMALS)


def count_single_quotes(text: Column) -> Column:
    """Count single quotation marks."""
    return F.length(text) - F.length(replace_rare_chars(text, SINGLE_QUOTES, ""))


def count_tanween_marks(text: Column) -> Column:
    """Count tanween (nunation) marks."""
    return F.regexp_count(text, F.lit(TANWEEN_PATTERN))


def count_links(text: Column) -> Column:
    """Count URLs. A substring pre-check skips the regex for most texts."""
    may_have_link = text.contains("://") | text.contains("w.") | text.contains("W.")
    return F.when(may_have_link, F.regexp_count(text, F.lit(LINK_PATTERN))).otherwise(0)


def hapax_ratio(word_counts: Column, n_words: Column) -> Column:
    """Return the number of words that occur exactly once, divided by the total word count."""
    n_hapaxes = F.size(word_counts) - F.size(F.array_remove(word_counts, 1))
    return F.round(ratio_or_zero(n_hapaxes, n_words), DECIMALS)


def word_entropy(word_counts: Column, n_words: Column) -> Column:
    """Compute Shannon entropy in bits as ``log2 N - sum(c log2 c) / N``.

    Counts of 1 contribute nothing to the sum and are skipped.
    """
    sum_c_log_c = array_sum(
        F.array_remove(word_counts, 1), lambda count: count * F.log2(count)
    )
    return F.round(entropy_bits(n_words, sum_c_log_c), DECIMALS)


def entropy_bits(n_words: Column, sum_c_log_c: Column) -> Column:
    """Compute entropy from the total word count and the sum of ``c log2 c`` over distinct words."""
    return F.greatest(F.log2(n_words) - F.try_divide(sum_c_log_c, n_words), F.lit(0.0))


def length_variance(lengths: Column) -> Column:
    """Compute the population variance of integer lengths using exact sums and a single division."""
    n = F.size(lengths).cast("double")
    numerator = n * array_sum(lengths, lambda x: x * x) - F.pow(array_sum(lengths), 2)
    return F.round(ratio_or_zero(numerator, n * n), DECIMALS)


def looks_passive(sentence: Column) -> Column:
    """Check whether any word has the vowel pattern of a passive verb.

    The regex consumes each word once, from its first prefix match onwards, so it runs in linear
    time even if a word repeats the prefix without a kasra.
    """
    matches = F.regexp_extract_all(sentence, F.lit(f"{PASSIVE_PREFIX}{NON_SPACE}*"), 0)
    return F.array_join(matches, "").contains(KASRA)
