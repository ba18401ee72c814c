"""Spelling normalisation, script filtering and light stemming for Arabic."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkprint.functions.tokens import (
    NON_SPACE,
    chars_from_code_points,
    collapse_spaces,
    null_to_empty,
)

# Short vowels and dagger alef; honorific and Quranic annotation signs; tatweel (elongation mark).
VOWEL_MARKS = chars_from_code_points((0x064B, 0x065F), 0x0670)
ANNOTATION_MARKS = chars_from_code_points(
    (0x0610, 0x061A),
    (0x06D6, 0x06DC),
    (0x06DF, 0x06E4),
    (0x06E7, 0x06E8),
    (0x06EA, 0x06ED),
)
TATWEEL = "\N{ARABIC TATWEEL}"

# Letter variants that writers use interchangeably, mapped to their canonical forms.
ALEF_VARIANTS = {"أ": "ا", "إ": "ا", "آ": "ا", "ٱ": "ا", "ى": "ي"}
LETTER_VARIANTS = {**ALEF_VARIANTS, "ة": "ه"}

# Regex character ranges: the Arabic and Arabic Supplement blocks; SCRIPT adds Arabic Extended-A.
CORE_SCRIPT = r"\x{0600}-\x{06FF}\x{0750}-\x{077F}"
SCRIPT = CORE_SCRIPT + r"\x{08A0}-\x{08FF}"

# Prefixes are the definite article and its proclitics; suffixes are plural and pronoun endings.
PREFIXES = ("وال", "بال", "كال", "فال", "لل", "ال")
SUFFIXES = ("ات", "ون", "ين", "ان", "ها", "هم", "هن", "كم", "كن", "نا", "تم")
MIN_STEM_LENGTH = 3


def _translate_variants(
    text: Column, variants: dict[str, str], delete_chars: str
) -> Column:
    return F.translate(
        null_to_empty(text),
        "".join(variants) + delete_chars,
        "".join(variants.values()),
    )


def strip_diacritics(text: Column) -> Column:
    """Remove vowel and annotation marks."""
    return _translate_variants(text, {}, VOWEL_MARKS + ANNOTATION_MARKS)


def strip_tatweel(text: Column) -> Column:
    """Remove tatweel (elongation) characters."""
    return _translate_variants(text, {}, TATWEEL)


def unify_letters(text: Column) -> Column:
    """Replace each letter variant with its canonical form."""
    return _translate_variants(text, LETTER_VARIANTS, "")


def fold_spelling(text: Column) -> Column:
    """Apply ``strip_diacritics``, ``strip_tatweel`` and ``unify_letters`` in a single pass."""
    return _translate_variants(
        text, LETTER_VARIANTS, VOWEL_MARKS + ANNOTATION_MARKS + TATWEEL
    )


def normalize(text: Column) -> Column:
    """Normalise spelling and collapse whitespace."""
    return collapse_spaces(fold_spelling(text))


def nfkc(text: Column) -> Column:
    """Apply Unicode NFKC normalisation using the ICU library that Spark 4 bundles for collations.

    Spark treats reflection calls as non-deterministic, so use this in a projection, not inside an
    aggregate or a join condition.
    """
    normalizer_class = F.lit("com.ibm.icu.text.Normalizer")
    compat_mode = F.lit(True)
    return F.java_method(
        normalizer_class, F.lit("compose"), null_to_empty(text), compat_mode
    )


def normalize_for_lookup(text: Column) -> Column:
    """Normalise for dictionary lookups: apply NFKC, strip vowel marks and unify alef variants.

    Teh marbuta is preserved.
    """
    return _translate_variants(nfkc(text), ALEF_VARIANTS, VOWEL_MARKS)


def extract_script_runs(
    text: Column, min_length: int = 1, script: str = SCRIPT
) -> Column:
    """Extract the maximal runs of ``script`` with at least ``min_length`` characters."""
    return F.regexp_extract_all(
        null_to_empty(text), F.lit(f"[{script}]{{{min_length},}}"), 0
    )


def extract_core_script_runs(text: Column, min_length: int = 1) -> Column:
    """Like ``extract_script_runs``, but skip runs that contain an Arabic Extended-A character."""
    pattern = f"(?<![{SCRIPT}])[{CORE_SCRIPT}]{{{min_length},}}+(?![{SCRIPT}])"
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def keep_script(text: Column, script: str = SCRIPT) -> Column:
    """Keep only the runs of ``script``, joined by single spaces."""
    return F.array_join(extract_script_runs(text, script=script), " ")


def extract_script_tokens(text: Column, script: str = CORE_SCRIPT) -> Column:
    """Extract the words that consist entirely of ``script`` characters."""
    pattern = f"(?<!{NON_SPACE})[{script}]++(?!{NON_SPACE})"
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def strip_prefix(word: Column, prefixes: Sequence[str] = PREFIXES) -> Column:
    """Strip the longest matching prefix that leaves at least ``MIN_STEM_LENGTH`` characters."""
    stem = word
    for length, group in groupby(sorted(prefixes, key=len), key=len):
        can_strip = reduce(or_, map(word.startswith, group)) & _can_strip_affix(
            word, length
        )
        stem = F.when(can_strip, F.substr(word, F.lit(length + 1))).otherwise(stem)
    return stem


def strip_suffix(word: Column, suffixes: Sequence[str] = SUFFIXES) -> Column:
    """Strip the longest matching suffix that leaves at least ``MIN_STEM_LENGTH`` characters."""
    stem = word
    for length, group in groupby(sorted(suffixes, key=len), key=len):
        can_strip = F.substring(word, -length, length).isin(*group) & _can_strip_affix(
            word, length
        )
        stem = F.when(
            can_strip, F.substring(word, 1, F.length(word) - length)
        ).otherwise(stem)
    return stem


def _can_strip_affix(word: Column, affix_length: int) -> Column:
    return F.length(word) >= affix_length + MIN_STEM_LENGTH


def light_stems(words: Column) -> Column:
    """Stem each word in an array by stripping at most one prefix, then at most one suffix."""
    without_prefixes = F.transform(words, lambda word: strip_prefix(word))
    return F.transform(without_prefixes, lambda word: strip_suffix(word))
