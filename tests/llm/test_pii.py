"""Test that PII surrogates preserve format, gender and script, are unique, and are consistent across mentions."""

from __future__ import annotations

import hmac
import ipaddress
import re

import pytest

from inkprint.llm.pii import pseudonymize_pii
from inkprint.llm.scripts import FEMALE, MALE, SCRIPTS
from inkprint.llm.surrogates import assign_surrogates, hmac_sha256
from inkprint.sources.tables import create_small_dataframe
from tests.helpers import apply_column_function, physical_plan
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

# All people, numbers and keys in this file are synthetic test data.
SECRET = "a key for tests"
PII_TEXTS = {
    1: "Call +1 (202) 555-0142 or 202.555.0142, not +44 20 7946 0018.",
    2: "\N{GRINNING FACE} Jo.Ek7@Mail.example.com; иван@пример.рф\n10.201.3.44, 078-05-1120",
    3: "4111 1111 1111 1111 is 4111111111111111! jo.ek7@mail.example.com",
    4: "Ms Emma Quill met Dr. Peter Quill-Hart and Mr Zed Ox. Later Quill and Emma left Paris.",
    5: "Иван Ветров и Ольга Ветрова",
    6: "قالت السيدة فاطمة البحري ذلك",
    7: f"{generate_text(30_000, 7)} 202-555-0142",
    10: "GB82 WEST 1234 5698 7654 32 BIC, GB82WEST12345698765432, BE68 5390 0754 7034",
    11: "2001:db8::8a2e:370:7034 2001:0DB8:0000:0000:0000:8A2E:0370:7034 fe80::1 2001:db8:a0::",
    12: "From 221B Old Quill Street to 221b Old Quill St. and 7 Ox Road",
    13: "اتصل على +١ (٢٠٢) ٥٥٥-٠١٤٢ أو +٤٤ ٢٠ ٧٩٤٦ ٠٠١٨",
}
ROWS_WITHOUT_PII = [
    *edge_case_rows(),
    (8, "Version 1.2.3.4.5 of 2024-01-15, pi 3.1415926535897932, a@b, Emma said"),
    (
        9,
        "feed::add at 2024:10:30, DE12 3456, XX82WEST12345698765432, 12 long Roads, Wall Street",
    ),
    (14, "The code as of 2024::\n\n    print(1)"),
]


def shape(text):
    for char_range in ("0-9", "a-z", "A-Z", "а-я"):
        text = re.sub(f"[{char_range}]", char_range[0], text)
    return text


@pytest.fixture(scope="module")
def replaced(spark):
    rows = [
        *ROWS_WITHOUT_PII,
        *PII_TEXTS.items(),
        (1, PII_TEXTS[1]),
        (None, PII_TEXTS[3]),
    ]
    return pseudonymize_pii(with_clashing_columns(documents(spark, rows)), SECRET)


@pytest.fixture(scope="module")
def rows(replaced):
    return replaced.collect()


@pytest.fixture(scope="module")
def texts(rows):
    return {row.doc_id: row.safe_text for row in rows if row.replacements}


def test_text_without_pii_is_unchanged_and_plan_has_no_python_udfs(replaced, rows):
    assert to_multiset(row[:2] for row in rows if not row.replacements) == to_multiset(
        ROWS_WITHOUT_PII
    )
    assert len(rows) == len(ROWS_WITHOUT_PII) + len(PII_TEXTS) + 2
    assert not re.search("Python|Pandas|Arrow", physical_plan(replaced))


def test_replaces_numbers_and_addresses_preserving_format(texts):
    for doc_id in (1, 2, 3, 7):
        assert shape(texts[doc_id]) == shape(PII_TEXTS[doc_id])
    original_pii_pattern = r"0142|7946|(?i:jo\.ek)|иван|201\.3|05-1120|1111"
    assert not re.search(original_pii_pattern, " ".join(texts.values()))
    assert re.fullmatch(r"Call \+1 .* or .*, not \+44 .*", texts[1])
    ipaddress.ip_address(re.search(r"\n(.*),", texts[2])[1])
    digits = [int(digit) for digit in texts[3].split()[5][:16]]
    assert digits[0] == 4
    assert (
        sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])
    ) % 10 == 0


def test_mentions_of_same_entity_share_surrogate(texts):
    national_number = re.sub(r"\D", "", texts[7][-12:])
    assert re.sub(r"\D", "", texts[1]).startswith(
        f"1{national_number}{national_number}44"
    )
    assert "".join(texts[3].split()[:4]) == texts[3].split()[5][:16]
    assert texts[2].split()[1].lower() == texts[3].split()[-1] + ";"
    assert texts[None] == texts[3]


def test_names_preserve_gender_script_and_coreference(texts):
    latin, cyrillic, arabic = (script.given_names for script in SCRIPTS)
    pattern = r"Ms (\w+) (\w+) met Dr\. (\w+) \w+-\w+ and Mr (\w+) \w+\. Later \2 and \1 left Paris\."
    female_name, _, male_name, other_male_name = re.fullmatch(
        pattern, texts[4]
    ).groups()
    assert female_name in latin[FEMALE].split()
    assert len({male_name, other_male_name} & {*latin[MALE].split()}) == 2
    male_name, _, female_name = re.fullmatch(
        r"(\w+) ([А-Я][а-я]+) и (\w+) \2а", texts[5]
    ).groups()
    assert (
        male_name in cyrillic[MALE].split() and female_name in cyrillic[FEMALE].split()
    )
    assert (
        re.fullmatch(r"قالت السيدة (\w+) ال[ء-ي]+ي ذلك", texts[6])[1]
        in arabic[FEMALE].split()
    )
    assert not re.search(
        "Emma|Quill|Peter|Zed|Иван|Ветров|فاطمة|البحري", " ".join(texts.values())
    )


def test_ibans_preserve_country_and_spacing_with_valid_check_digits(texts):
    assert shape(texts[10]) == shape(PII_TEXTS[10])
    spaced, compact, other = texts[10].replace(" BIC,", ",").replace(" ", "").split(",")
    assert spaced == compact and (compact[:2], other[:2]) == ("GB", "BE")
    for iban in (compact, other):
        assert iban[4:] not in PII_TEXTS[10].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_equivalent_ipv6_addresses_share_surrogate_and_preserve_notation(texts):
    short, full, *others = map(ipaddress.ip_address, texts[11].split())
    assert short == full and others[0].is_link_local
    assert (
        len({short, *others} - set(map(ipaddress.ip_address, PII_TEXTS[11].split())))
        == 3
    )
    assert re.sub(r"\w", "x", texts[11]) == re.sub(r"\w", "x", PII_TEXTS[11])
    assert texts[11].split()[:2] == [short.compressed, short.exploded.upper()]


def test_ipv6_surrogates_stay_valid_when_value_space_is_exhausted(spark):
    originals = [f"fe80::{number:x}" for number in range(1, 16)]
    safe_text = (
        pseudonymize_pii(documents(spark, [(1, " ".join(originals))]), SECRET)
        .first()
        .safe_text
    )
    assert (
        len(
            {ipaddress.ip_address(address).compressed for address in safe_text.split()}
            - {*originals}
        )
        == 15
    )


def test_street_addresses_preserve_type_and_share_surrogate_when_abbreviated(texts):
    assert shape(texts[12]) == shape(PII_TEXTS[12])
    pattern = r"From ([1-9].+) Street to (.+) St\. and ([1-9].+) Road"
    full, abbreviated, other = re.fullmatch(pattern, texts[12]).groups()
    assert full.lower() == abbreviated.lower() != "221b old quill" and other != "7 Ox"


def test_phone_numbers_preserve_digit_script_and_share_surrogate_across_scripts(texts):
    assert re.sub("[٠-٩]", "0", texts[13]) == re.sub("[٠-٩]", "0", PII_TEXTS[13])
    normalized_text = re.sub(r"\d", lambda match: str(int(match[0])), texts[13])
    numbers = re.findall(r"\+[-() \d]+\d", normalized_text)
    assert len(numbers) == 2 and all(number in texts[1] for number in numbers)


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(spark):
    entities = [("phone", "", f"{number:03d}") for number in range(150)]
    entities_df = create_small_dataframe(
        spark, entities * 2, "kind string, gender string, value string"
    )
    surrogates = [
        row.surrogate for row in assign_surrogates(entities_df, SECRET).collect()
    ]
    assert (
        len(surrogates) == len({*surrogates} - {value for *_, value in entities}) == 150
    )


def test_surrogates_are_deterministic_per_secret(spark, texts):
    docs = documents(spark, [(9, PII_TEXTS[3])])
    same_key_text, other_key_text = (
        pseudonymize_pii(docs, key).first().safe_text for key in (SECRET, "other")
    )
    assert same_key_text == texts[3] != other_key_text


@pytest.mark.parametrize("secret", [SECRET, "é" * 70])
def test_hmac_matches_standard_library(spark, secret):
    expected = hmac.new(secret.encode(), "né".encode(), "sha256").hexdigest()
    assert apply_column_function(
        spark, lambda message: hmac_sha256(secret, message), ["né"]
    ) == [expected]
