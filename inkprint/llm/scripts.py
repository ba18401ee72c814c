"""Alphabets and personal names per script, used to detect names and generate surrogates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

FEMALE, MALE, UNKNOWN = "female", "male", ""


@dataclass(frozen=True)
class Script:
    """A writing system, identified by its Unicode script name. Word lists are space-separated."""

    name: str
    vowels: str
    consonants: str
    titles: Mapping[str, str]
    given_names: Mapping[str, str]
    given_endings: Mapping[str, str]
    family_endings: str
    family_prefix: str = ""


SCRIPTS = (
    Script(
        "Latin",
        vowels="aeiou",
        consonants="bcdfghjklmnprstvwz",
        titles={
            FEMALE: "Mrs Ms Miss Frau Mme Sra",
            MALE: "Mr Herr Sr",
            UNKNOWN: "Dr Prof",
        },
        given_names={
            FEMALE: "Mary Patricia Jennifer Elizabeth Susan Jessica Sarah Emily Emma Olivia Sophie "
            "Julia Maria Anna Laura Carmen Isabel Claire Ursula Monika",
            MALE: "James John Robert Michael William David Richard Joseph Thomas Daniel Peter Paul "
            "George Carlos José Miguel Pierre Jacques Klaus Stefan",
        },
        given_endings={FEMALE: "na lia ra", MALE: "n rik do"},
        family_endings="son ton ley man berg ler",
    ),
    Script(
        "Cyrillic",
        vowels="аеиоуя",
        consonants="бвгдзклмнпрстфш",
        titles={FEMALE: "госпожа Госпожа", MALE: "господин Господин"},
        given_names={
            FEMALE: "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия",
            MALE: "Иван Алексей Сергей Дмитрий Андрей Михаил Николай Владимир Павел Александр",
        },
        given_endings={FEMALE: "на лия ра", MALE: "мир слав н"},
        family_endings="нов лев кин",
    ),
    Script(
        "Arabic",
        vowels="اوي",
        consonants="بتجحدرزسشعفقكلمن",
        titles={FEMALE: "السيدة الدكتورة", MALE: "السيد الدكتور"},
        given_names={
            FEMALE: "فاطمة عائشة مريم زينب خديجة ليلى سارة سلمى نادية سميرة",
            MALE: "محمد أحمد عمر خالد يوسف إبراهيم مصطفى طارق سليمان محمود",
        },
        given_endings={FEMALE: "لة مة رة", MALE: "د م ر"},
        family_endings="ري ني دي",
        family_prefix="ال",
    ),
)

# Matches a name-like word: capitalised or, since Arabic has no case, an adjective of origin (nisba).
NAME_SHAPE = r"(?:\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?|ال[ء-ي]{2,12}ي)"

# The Arabic-Indic digits from zero to nine.
ARABIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"

# Matches the feminine suffix of a Russian family name.
FEMININE_ENDING = "(?<=ов|ев|ёв|ин)а$"


def titles(*genders: str) -> list[str]:
    """Return the honorific titles for ``genders`` across all scripts."""
    return [
        word for s in SCRIPTS for g in genders for word in s.titles.get(g, "").split()
    ]


def given_names(*genders: str) -> list[str]:
    """Return the known given names for ``genders`` across all scripts."""
    return [word for s in SCRIPTS for g in genders for word in s.given_names[g].split()]
