"""PII pseudonymization using only built-in DataFrame functions.

Regexes detect email, street, IPv4 and IPv6 addresses, bank accounts (IBAN), and card, social
security and phone numbers, the last three in Western or Arabic-Indic digits. A person mention is a
title or a known given name followed by a name; standalone occurrences of that given or family name
in the same document also match. Mentions are normalized to entities, so ``+1 (202) 555-0142`` and
``202.555.0142``, or ``Ivanov`` and ``Ivanova`` in Cyrillic, resolve to the same entity. Each entity
gets one surrogate across the corpus, formatted to match each original mention.

Only the mentions and the texts that contain them are shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkprint.llm.bloom import sparse_left_join
from inkprint.llm.rows import row_key
from inkprint.llm.scripts import (
    ARABIC_DIGITS,
    FEMALE,
    FEMININE_ENDING,
    MALE,
    NAME_SHAPE,
    UNKNOWN,
    given_names,
    titles,
)
from inkprint.llm.surrogates import ENTITY_COLUMNS, assign_surrogates
from inkprint.operators.relational import filter_computed, salted_join
from inkprint.session import checkpoint_reliably

_TITLES = titles(FEMALE, MALE, UNKNOWN)
_GIVEN_NAMES = given_names(FEMALE, MALE)
_GIVEN_NAME = f"(?:{'|'.join(_GIVEN_NAMES)})"
_NAME = f"(?:{_GIVEN_NAME}|{NAME_SHAPE})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_DIGIT = f"[0-9{ARABIC_DIGITS}]"

# Country codes by IBAN length, from the ISO 13616 registry.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH DE GB GE IE ME RS",
    23: "AE IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "LY PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW",
    31: "MT",
}

# Java regular expressions for each kind of mention.
EMAIL = r"(?<![.%+-])[\p{L}\p{N}_.%+-]++@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,63}"
IPV6 = (
    r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)(?=::?\p{XDigit})"
    rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,6}}:(?:(?::{_HEXTET}){{1,6}}|:))(?!\.\d|:\w+\.\d)"
)
IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
DIGIT_GROUPS = {
    "card": r"(?<!\d\.)(?:\d{4}(?:[ -]\d{4}){3}|\d{16}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+(?!0)\d(?:[ .-]?\(?\d\)?){7,14}",
}
NUMBERS = {
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    **{kind: pattern.replace(r"\d", _DIGIT) for kind, pattern in DIGIT_GROUPS.items()},
    "street": r"[1-9]\d{0,4}[A-Za-z]? (?:\p{Lu}\p{Ll}++ ){1,3}"
    r"(?:Street|Avenue|Road|Lane|Drive|Boulevard|Terrace|St|Ave|Rd|Blvd)",
}
PERSON = rf"(?:{'|'.join(_TITLES)})\.? {_NAME}(?: {NAME_SHAPE})?|{_GIVEN_NAME}(?: {_GIVEN_NAME})? {NAME_SHAPE}"

# The lookaheads reject most words early, without trying the alternatives they guard.
_MENTION_PATTERN = (
    rf"{EMAIL}|(?=....:){IPV6}|(?=[{_DIGIT}(+])(?:{'|'.join(NUMBERS.values())})"
    rf"|(?=[A-Z]{{2}}\d)(?:{IBAN})|(?![a-z])(?:{PERSON})"
)
_ONE_OR_SEVEN = f"[17{ARABIC_DIGITS[1]}{ARABIC_DIGITS[7]}]"
_AFTER_COUNTRY_CODE = (
    rf"(?<=^\+{_ONE_OR_SEVEN})|(?<=^\+(?!{_ONE_OR_SEVEN}){_DIGIT}{{2,3}})(?!{_DIGIT})"
)
_AROUND_SPACES = "(?<= )|(?= )"
_BEFORE_LAST_WORD = r"(?= \S+$)"
_SIGNIFICANT_HEX = "(?i)[1-9a-f]|(?<=[1-9a-f]0{0,2})0"


def pseudonymize_pii(
    docs: DataFrame, secret: str, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's id, ``safe_text`` and ``replacements`` (``kind`` and ``surrogate``).

    Entities map one-to-one to surrogates, and no surrogate collides with a real value found in the
    corpus. Null texts and texts without PII are returned unchanged. The result is deterministic
    for a given ``secret`` and corpus.
    """
    if not secret:
        raise ValueError("Surrogates need a secret key")
    keyed_docs = docs.select(row_key(key, text).alias("doc"), F.col(text).alias("text"))
    parts = checkpoint_reliably(_resolve_entities(_extract_mention_parts(keyed_docs)))
    pii_parts = parts.filter(F.col("entity.kind").isNotNull())
    surrogates = assign_surrogates(pii_parts.select("entity.*"), secret)
    surrogates = surrogates.select(
        F.struct(*ENTITY_COLUMNS).alias("entity"), "surrogate"
    )
    replaced = salted_join(
        pii_parts, surrogates, "entity", spread_by=["doc", "mention_no"]
    )
    unchanged = parts.filter(F.col("entity.kind").isNull())
    parts = replaced.unionByName(unchanged, allowMissingColumns=True)

    segment = F.struct(
        "mention_no", "part_no", "entity.kind", _format_surrogate().alias("text")
    )
    edits = parts.groupBy("doc", "has_person").agg(
        F.collect_list(segment).alias("pieces")
    )
    with_edits = sparse_left_join(keyed_docs, edits, "doc").withColumn(
        "pieces", F.sort_array("pieces")
    )
    replacements = F.transform(
        F.filter("pieces", lambda p: p["kind"].isNotNull()),
        lambda p: F.struct(p["kind"].alias("kind"), p["text"].alias("surrogate")),
    )
    return with_edits.select(
        F.col("doc.id").alias(key),
        F.when(F.col("pieces").isNull(), F.col("text"))
        .otherwise(_rebuild_text())
        .alias("safe_text"),
        F.ifnull(replacements, F.array()).alias("replacements"),
    )


def _with_word_boundaries(pattern: str) -> Column:
    return F.lit(rf"(?<![a-z])(?<![\p{{L}}\p{{N}}_])(?:{pattern})(?![\p{{L}}\p{{N}}_])")


def _classify_mention(mention: Column) -> Column:
    patterns = {"email": EMAIL, "ipv6": IPV6, **NUMBERS, "iban": IBAN, "person": PERSON}
    return F.coalesce(
        *(F.when(mention.rlike(f"^(?:{p})$"), kind) for kind, p in patterns.items())
    )


def _extract_mention_parts(docs: DataFrame) -> DataFrame:
    """Split mentions into parts, with the original text in ``written`` and a ``kind`` for PII.

    Titles, spaces, dialling codes and street suffixes are not PII. In a document that names a
    person, every name-like word is also extracted as a candidate mention with a null kind.
    """
    matched = docs.withColumn(
        "mentions",
        F.regexp_extract_all("text", _with_word_boundaries(_MENTION_PATTERN), 0),
    )
    matched = filter_computed(matched, F.size("mentions") > 0)
    has_person = F.exists("mentions", lambda mention: mention.rlike(f"^(?:{PERSON})$"))
    matched = matched.withColumn("has_person", has_person)
    mentions_with_names = F.regexp_extract_all(
        "text", _with_word_boundaries(f"{_MENTION_PATTERN}|{_NAME}"), 0
    )
    all_mentions = F.when(F.col("has_person"), mentions_with_names).otherwise(
        F.col("mentions")
    )
    indexed_mentions = F.posexplode(all_mentions).alias("mention_no", "mention")
    mentions = matched.select("doc", "has_person", indexed_mentions)

    mention = F.col("mention")
    kind = F.col("kind")
    original = F.col("written")
    split_mention = (
        F.when(kind == "person", F.split(mention, _AROUND_SPACES))
        .when(kind == "phone", F.split(mention, _AFTER_COUNTRY_CODE))
        .when(kind == "street", F.split(mention, _BEFORE_LAST_WORD))
        .otherwise(F.array(mention))
    )
    parts = mentions.withColumn("kind", _classify_mention(mention)).withColumn(
        "n_parts", F.size(split_mention)
    )
    parts = parts.select("*", F.posexplode(split_mention).alias("part_no", "written"))

    is_last = F.col("part_no") == F.col("n_parts") - 1
    is_name = ~F.rtrim(original, F.lit(".")).isin(" ", *_TITLES)
    name_kind = F.when(original.isin(_GIVEN_NAMES) | ~is_last, "given").otherwise(
        "family"
    )
    title = F.regexp_extract(mention, r"^\p{L}*", 0)
    gender = F.coalesce(
        *(F.when(original.isin(given_names(g)), g) for g in (FEMALE, MALE)),
        *(F.when(title.isin(titles(g)) & ~is_last, g) for g in (FEMALE, MALE)),
        F.lit(UNKNOWN),
    )
    part_kind = (
        F.when(kind == "person", F.when(is_name, name_kind))
        .when(kind == "street", F.when(~is_last, kind))
        .when(is_last, kind)
    )
    return parts.withColumns({"kind": part_kind, "gender": gender}).drop(
        "mention", "n_parts"
    )


def _resolve_entities(parts: DataFrame) -> DataFrame:
    """Deduplicate parts and add ``entity``. Standalone names inherit it from a full mention."""
    kind, original = F.col("kind"), F.col("written")
    with_ascii_digits = F.translate(original, ARABIC_DIGITS, string.digits)
    normalized = (
        F.when(
            kind.isin(*DIGIT_GROUPS, "iban"),
            F.regexp_replace(with_ascii_digits, r"\W", ""),
        )
        .when(kind.isin("email", "street"), F.lower(original))
        .when(kind == "ipv6", _expand_ipv6(original))
        .when(kind == "family", F.regexp_replace(original, FEMININE_ENDING, ""))
        .otherwise(original)
    )
    part_entity = F.when(
        kind.isNotNull(), F.struct(kind, "gender", normalized.alias("value"))
    )
    entity = F.ifnull(
        part_entity, F.min(part_entity).over(Window.partitionBy("doc", "written"))
    )
    return parts.distinct().withColumn("entity", entity).drop("kind", "gender")


def _expand_ipv6(address: Column) -> Column:
    """Normalize an IPv6 address to eight lowercase groups without leading zeros."""
    zero_groups = F.repeat(F.lit("0:"), 8 - F.regexp_count(address, F.lit(_HEXTET)))
    expanded = F.replace(
        F.lower(address), F.lit("::"), F.concat(F.lit(":"), zero_groups)
    )
    return F.regexp_replace(expanded, r"\b0+(?=\w)|:$", "")


def _format_surrogate() -> Column:
    """Format a part's ``surrogate`` with the original's separators, numerals, case or suffix."""
    kind = F.col("entity.kind")
    original = F.col("written")
    surrogate = F.col("surrogate")

    def substitute_chars(
        pattern: str, merge: Callable[[Column, Column], Column]
    ) -> Column:
        """Merge surrogate characters matching ``pattern`` (all if empty) into the original form."""
        surrogate_chars = F.regexp_extract_all(surrogate, F.lit(pattern or "."), 0)
        return F.array_join(
            F.zip_with(F.split(original, pattern), surrogate_chars, merge), ""
        )

    def prepend_separator(separator: Column, digit: Column) -> Column:
        return F.concat_ws("", separator, digit)

    def match_case(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    number = substitute_chars(f"[A-Z{_DIGIT}]", prepend_separator)
    arabic_number = F.translate(number, string.digits, ARABIC_DIGITS)
    number = F.when(original.rlike(f"[{ARABIC_DIGITS}]"), arabic_number).otherwise(
        number
    )
    # A surrogate address with extra digits no longer fits the original's compressed format.
    n_old, n_new = (
        F.regexp_count(col, F.lit(_SIGNIFICANT_HEX)) for col in (original, surrogate)
    )
    address = F.when(
        n_old == n_new, substitute_chars(_SIGNIFICANT_HEX, prepend_separator)
    ).otherwise(surrogate)
    return (
        F.when(kind.isNull(), original)
        .when(kind.isin(*DIGIT_GROUPS, "iban"), number)
        .when(kind.isin("email", "street"), substitute_chars("", match_case))
        .when(kind == "ipv6", match_case(original, address))
        .when(
            kind == "family",
            F.concat(surrogate, F.regexp_extract(original, FEMININE_ENDING, 0)),
        )
        .otherwise(surrogate)
    )


def _rebuild_text() -> Column:
    """Rebuild ``text`` by interleaving the gaps between mentions with the new ``pieces``."""

    def build_gap_segment(gap: Column, mention_no: Column) -> Column:
        sort_key = [mention_no.alias("mention_no"), F.lit(-1).alias("part_no")]
        return F.struct(*sort_key, F.lit("").alias("kind"), gap.alias("text"))

    split_with_names = F.when(
        F.col("has_person"),
        F.split("text", _with_word_boundaries(f"{_MENTION_PATTERN}|{_NAME}")),
    )
    gap_texts = split_with_names.otherwise(
        F.split("text", _with_word_boundaries(_MENTION_PATTERN))
    )
    gaps = F.transform(gap_texts, build_gap_segment)
    return F.array_join(F.sort_array(F.concat(gaps, "pieces"))["text"], "")
