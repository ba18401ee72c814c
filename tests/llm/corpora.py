"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.sources.tables import create_small_dataframe

SYLLABLES = "ba ke lo mi nu ra se ti vo zu chen dar fil gor hum ñe ö".split()

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_NAMES = (
    "row id digest count place found score predicted size group draw slice copies row_key print "
    "word bits _salt _block _words a.b"
).split()


def words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: nulls, blanks, very long text, unusual characters, duplicate rows and IDs."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r"),
        (-4, "one"),
        (-5, "Two WORDS"),
        (-6, "two words"),
        (
            -7,
            "ÉCOLE İ \N{KELVIN SIGN}\N{NO-BREAK SPACE}\x00 \x1c \N{GRINNING FACE} نص عربي",
        ),
        (-8, "École İ k\N{NO-BREAK SPACE}\x00 \x1c \N{GRINNING FACE} نص عربي"),
        (-9, generate_text(60_000, 901)),
        (-10, generate_text(70, 902)),
        (-10, generate_text(70, 902)),
        (-11, generate_text(70, 903)),
        (-11, generate_text(70, 904)),
        (None, generate_text(70, 905)),
        (None, None),
        (2**62, generate_text(70, 906)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    return create_small_dataframe(
        spark, list(rows), "doc_id long, text string"
    ).repartition(n_partitions)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_NAMES)
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
