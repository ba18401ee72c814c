"""Generate and validate keyed surrogates for PII using only DataFrame functions.

An entity consists of a ``kind``, a ``gender`` and a canonical ``value``. Its surrogate is derived
from the HMAC of these fields under a secret key, and preserves kind, gender, script and format.
Candidates are checked across the corpus and regenerated if they collide with a real value or
another entity's surrogate. If a format has too few possible values, retries gradually widen it.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkprint.functions.arrays import let
from inkprint.llm.scripts import FEMALE, MALE, SCRIPTS, Script
from inkprint.operators.relational import top_k, union_all
from inkprint.session import checkpoint_reliably

ENTITY_COLUMNS = ["kind", "gender", "value"]
ATTEMPTS_PER_WIDTH = 4
MAX_ATTEMPTS = 64

_KNOWN_NAME_ATTEMPTS = 2
_HMAC_BLOCK_BYTES = 64


def hmac_sha256(secret: str, message: Column) -> Column:
    """Return the hex HMAC-SHA-256. The query plan exposes the secret, so restrict access to it."""
    key = secret.encode()
    key = hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK_BYTES, b"\0")))
        for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign each distinct entity a ``surrogate`` unique among its kind's surrogates and values.

    A surrogate depends only on the secret and the entity, unless a collision forces a retry.
    """
    pending = checkpoint_reliably(entities.select(ENTITY_COLUMNS).distinct())
    unique_key, assigned = ["kind", "surrogate"], []
    real_values = pending.select("kind", F.col("value").alias("surrogate"))
    for attempt in range(MAX_ATTEMPTS):
        seed = F.xxhash64(
            hmac_sha256(secret, F.concat_ws(":", F.lit(attempt), *ENTITY_COLUMNS))
        )
        candidates = pending.withColumn("seed", seed).select(
            *ENTITY_COLUMNS, _draw(attempt).alias("surrogate")
        )
        reserved = union_all([real_values, *(df.select(unique_key) for df in assigned)])
        accepted = top_k(candidates, unique_key, ENTITY_COLUMNS, 1, "place").join(
            reserved, unique_key, "left_anti"
        )
        assigned.append(checkpoint_reliably(accepted.drop("place")))
        if assigned[-1].count() == pending.count():
            return union_all(assigned)
        pending = checkpoint_reliably(
            pending.join(assigned[-1], ENTITY_COLUMNS, "left_anti")
        )
    raise RuntimeError(
        f"No free surrogate for {pending.count()} entities after {MAX_ATTEMPTS} draws"
    )


def _draw(attempt: int) -> Column:
    """Generate a candidate surrogate for each row's entity from its ``seed``."""
    kind = F.col("kind")
    value = F.col("value")
    extra_width = attempt // ATTEMPTS_PER_WIDTH
    extra_digits = F.lit("0" * extra_width)
    return (
        F.when(kind == "email", _fake_email(value, extra_digits))
        .when(kind == "ip", _fake_ipv4(value, keep_widths=not extra_width))
        .when(kind == "ipv6", _fake_ipv6(value, keep_widths=not extra_width))
        .when(kind == "iban", _fake_iban(value))
        .when(kind == "street", _fake_street_address(F.concat(extra_digits, value)))
        .when(kind == "card", _fake_card_number(F.concat(value, extra_digits)))
        .when(
            kind == "given",
            _dispatch_by_script(
                value, lambda script: _fake_given_name(script, attempt)
            ),
        )
        .when(
            kind == "family",
            _dispatch_by_script(
                value, lambda script: _fake_family_name(script, extra_width)
            ),
        )
        .otherwise(_randomize_chars(F.concat(value, extra_digits)))
    )


def _random_int(limit: Column | int, *salt: Column | str | int) -> Column:
    """Derive an integer in ``[0, limit)`` from the row's seed, independently for each salt."""
    return F.pmod(F.xxhash64("seed", *map(F.lit, salt)), F.lit(limit)).cast("int")


def _random_choice(options: Sequence[str], *salt: Column | str | int) -> Column:
    return F.get(
        F.split(F.lit(" ".join(options)), " "), _random_int(len(options), *salt)
    )


def _dispatch_by_script(text: Column, build: Callable[[Script], Column]) -> Column:
    """Apply ``build`` to the script of ``text``, falling back to Latin for unsupported scripts."""
    latin, *other_scripts = SCRIPTS
    branches = [
        F.when(text.rlike(rf"\p{{Is{script.name}}}"), build(script))
        for script in other_scripts
    ]
    return F.coalesce(*branches, build(latin))


def _randomize_chars(text: Column) -> Column:
    """Replace digits with digits, vowels with vowels and other letters with consonants.

    All other characters are preserved.
    """

    def replace_char(character: Column, index: Column) -> Column:
        def random_letter(script: Script) -> Column:
            vowel = F.when(
                character.isin(*script.vowels), _random_choice(script.vowels, index)
            )
            return vowel.otherwise(_random_choice(script.consonants, index))

        return (
            F.when(character.between("0", "9"), _random_choice(string.digits, index))
            .when(
                character.rlike(r"[\p{L}\p{N}]"),
                _dispatch_by_script(character, random_letter),
            )
            .otherwise(character)
        )

    return F.array_join(F.transform(F.split(text, ""), replace_char), "")


def _fake_email(address: Column, extra_digits: Column) -> Column:
    """Randomize an email address, preserving its top-level domain."""
    without_tld = F.regexp_extract(address, r"^(.*)\.", 1)
    padded = F.replace(without_tld, F.lit("@"), F.concat(extra_digits, F.lit("@")))
    return F.concat_ws(
        ".", _randomize_chars(padded), F.substring_index(address, ".", -1)
    )


def _fake_ipv4(address: Column, keep_widths: bool) -> Column:
    def replace_octet(original: Column, index: Column) -> Column:
        same_width = (
            F.when(F.length(original) == 1, _random_int(10, index))
            .when(F.length(original) == 2, 10 + _random_int(90, index))
            .otherwise(100 + _random_int(156, index))
        )
        return (same_width if keep_widths else _random_int(256, index)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), replace_octet), ".")


def _fake_ipv6(address: Column, keep_widths: bool) -> Column:
    """Randomize all hextets but the first (the scope), preserving zeros if ``keep_widths``."""

    def replace_hextet(original: Column, index: Column) -> Column:
        lower_bound = F.pow(
            16, F.length(original) - 1 if keep_widths else F.lit(3)
        ).cast("int")
        is_preserved = (index == 0) | (F.lit(keep_widths) & (original == "0"))
        replacement = F.lower(F.hex(lower_bound + _random_int(15 * lower_bound, index)))
        return F.when(is_preserved, original).otherwise(replacement)

    return F.array_join(F.transform(F.split(address, ":"), replace_hextet), ":")


def _fake_iban(iban: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = F.substring(iban, 1, 2)

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    def with_check_digits(account: Column) -> Column:
        characters = F.split(F.concat(account, country, F.lit("00")), "")
        check_digits = 98 - F.aggregate(characters, F.lit(0), update_remainder)
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)

    return let(
        F.upper(_randomize_chars(F.lower(F.substr(iban, F.lit(5))))), with_check_digits
    )


def _fake_street_address(address: Column) -> Column:
    """Randomize the house number and street name. The number never has a leading zero."""
    first_digit = _random_choice(string.digits[1:], "house")
    return F.concat(first_digit, _randomize_chars(F.substr(address, F.lit(2))))


def _fake_card_number(digits: Column) -> Column:
    """Generate a card number with the same first (network) digit and a valid Luhn check digit."""

    def with_check_digit(payload: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            doubled = F.translate(digit, string.digits, "0246813579")
            return F.when(index % 2 == 0, doubled).otherwise(digit).cast("int")

        terms = F.transform(F.split(F.reverse(payload), ""), luhn_term)
        return F.concat(
            payload,
            F.pmod(-F.aggregate(terms, F.lit(0), lambda acc, x: acc + x), F.lit(10)),
        )

    middle_digits = _randomize_chars(F.substr(digits, F.lit(3)))
    return let(F.concat(F.substring(digits, 1, 1), middle_digits), with_check_digit)


def _fake_given_name(script: Script, attempt: int) -> Column:
    """Pick a known name of the same gender on early attempts, then fall back to a synthetic one."""

    def name_for_gender(gender: str) -> Column:
        if attempt < _KNOWN_NAME_ATTEMPTS:
            return _random_choice(script.given_names[gender].split(), "name")
        return _generate_name(
            script, attempt // ATTEMPTS_PER_WIDTH, script.given_endings[gender], 0
        )

    gender = F.ifnull(
        F.nullif("gender", F.lit("")), _random_choice([FEMALE, MALE], "gender")
    )
    return F.when(gender == FEMALE, name_for_gender(FEMALE)).otherwise(
        name_for_gender(MALE)
    )


def _fake_family_name(script: Script, extra_syllables: int) -> Column:
    def generate_part(_: Column, index: Column) -> Column:
        stem = _generate_name(script, extra_syllables, script.family_endings, index)
        return F.concat(F.lit(script.family_prefix), stem)

    return F.array_join(F.transform(F.split("value", "-"), generate_part), "-")


def _generate_name(
    script: Script, extra_syllables: int, endings: str, salt: Column | int
) -> Column:
    syllables = [
        consonant + vowel for consonant in script.consonants for vowel in script.vowels
    ]
    stem = [
        _random_choice(syllables, salt, index) for index in range(2 + extra_syllables)
    ]
    return F.initcap(F.concat(*stem, _random_choice(endings.split(), salt, "ending")))
