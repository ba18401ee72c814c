"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton.

Texts are normalised and split into words: A to Z are lower-cased, and every non-alphanumeric ASCII
character is a separator. The automaton indexes each sliding word window (n-gram) of each benchmark
item, with words dictionary-encoded to keep it small. Every document is scanned once, without a
shuffle, and its matches are mapped back to offsets in the original text.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Sequence
from itertools import product, repeat
from typing import Any

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from inkprint.functions.arrays import let
from inkprint.llm.batches import values
from inkprint.llm.bloom import sparse_left_join
from inkprint.llm.rows import pack_rows, row_key, unpacked, utf8_bytes
from inkprint.llm.spans import locate_words, merge_ranges, total_length
from inkprint.session import checkpoint_reliably

WINDOW_WORDS = 10
MAX_WINDOWS = 200_000

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_WINDOW_BYTES = 256
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()
# A code's leading and trailing characters use disjoint alphabets, so matches align to word starts.
# The alphabets are small because the automaton searches a state's edges linearly.
_LEADING, _TRAILING = (
    "".join(map(chr, range(first, first + 64))) for first in (64, 128)
)
_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "first_word", "end_word")]
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)

Matcher = tuple[
    ahocorasick.Automaton, dict[bytes, str], str, list[tuple[int, list[str]]]
]


def build_benchmark_windows(
    benchmark: DataFrame,
    *,
    key: str = "item_id",
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    min_words: int = 1,
) -> DataFrame:
    """Return a benchmark's distinct pairs of ``item_id`` (as a string) and normalised ``window``.

    Each of the ``fields``, such as a question and its answer, is windowed separately. A field
    shorter than ``window_words`` becomes a single window, unless it has fewer than ``min_words``;
    increase that threshold if answers are as common as "yes". A null id becomes the empty string.
    """

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        ngrams = F.transform(
            starts, lambda i: F.array_join(F.slice(words, i, window_words), " ")
        )
        return F.when(F.size(words) >= max(min_words, 1), ngrams)

    item_id = F.ifnull(F.col(key).cast("string"), F.lit(""))
    texts = benchmark.select(
        item_id.alias("item_id"), F.explode(F.array(*fields)).alias("text")
    )
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)
    return texts.select(
        "item_id", F.explode(let(words, build_ngrams)).alias("window")
    ).distinct()


def find_contamination(
    docs: DataFrame,
    windows: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    max_windows: int = MAX_WINDOWS,
) -> DataFrame:
    """Return each row's id, ``n_words``, ``n_hit``, sorted matching ``item_ids`` and ``spans``.

    A word is a hit if it lies within any match of a window from ``build_benchmark_windows``. A span
    is a run of such words, given as half-open code point and word ranges in the original text.

    The automaton is broadcast, so it is limited to about ``max_windows`` windows, roughly 200 MB by
    default. A very long window counts as several. A larger benchmark is split into shards that are
    scanned in separate passes, with the same result.
    """
    scanned = _scan(docs.select(key, text), windows, key, text, max_windows)
    return scanned.select(F.col("row")[key].alias(key), "found.*")


def drop_contaminated(
    docs: DataFrame,
    windows: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    max_windows: int = MAX_WINDOWS,
) -> DataFrame:
    """Drop rows that contain any window from ``build_benchmark_windows``."""
    return unpacked(
        _scan(docs, windows, key, text, max_windows).where(F.col("found.n_hit") == 0)
    )


def _scan(
    docs: DataFrame, windows: DataFrame, key: str, text: str, max_windows: int
) -> DataFrame:
    """Return packed rows with scan results in ``found``, accumulated across benchmark shards."""
    windows = checkpoint_reliably(windows)
    weighted_count = windows.agg(
        F.sum(F.ceil(F.octet_length("window") / _WINDOW_BYTES))
    ).first()[0]
    n_shards = math.ceil((weighted_count or 1) / max_windows)
    rows = pack_rows(docs, row_key=row_key(key, text))

    def scan_shard(shard: int, df: DataFrame, previous: Column) -> DataFrame:
        shard_windows = windows.where(
            F.pmod(F.xxhash64("item_id", "window"), F.lit(n_shards)) == shard
        )
        return df.withColumn(
            "found",
            _find_window_matches(
                shard_windows, utf8_bytes(F.col("row")[text]), previous
            ),
        )

    scanned = scan_shard(0, rows, F.lit(None).cast(from_arrow_type(_SCAN_RESULT_TYPE)))
    for shard in range(1, n_shards):
        hits = scanned.select("row_key", F.explode(F.array("found")).alias("found"))
        hits = hits.where(F.col("found.n_hit") > 0).distinct()
        scanned = scan_shard(
            shard, sparse_left_join(rows, hits, "row_key"), F.col("found")
        )
    return scanned


def _find_window_matches(windows: DataFrame, text: Column, previous: Column) -> Column:
    matcher = windows.sparkSession.sparkContext.broadcast(
        _build_matcher(windows.toArrow())
    )

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def match_windows(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        pairs = zip(values(texts), values(previous_results), strict=True)
        return pa.array(
            [_scan_text(matcher.value, *pair) for pair in pairs], _SCAN_RESULT_TYPE
        )

    return match_windows(text, previous)


def _build_matcher(windows: pa.Table) -> Matcher:
    """Build the automaton, word codes, unknown-word code and per-pattern (length, item ids)."""
    ids_by_window = defaultdict(list)
    for item_id, window in zip(
        values(windows["item_id"]), values(windows["window"]), strict=True
    ):
        ids_by_window[tuple(window.encode().split())].append(item_id)
    vocabulary = sorted({word for window in ids_by_window for word in window})
    n_trailing = len(vocabulary).bit_length() // 6
    unused_codes = map("".join, product(_LEADING, *[_TRAILING] * n_trailing))
    unknown_code = next(unused_codes)
    codes = dict(zip(vocabulary, unused_codes, strict=False))

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, window in enumerate(ids_by_window):
        automaton.add_word("".join(map(codes.get, window)), pattern_id)
    automaton.make_automaton()
    return (
        automaton,
        codes,
        unknown_code,
        [(len(window), ids) for window, ids in ids_by_window.items()],
    )


def _scan_text(
    matcher: Matcher, text: bytes, previous: dict[str, Any] | None
) -> dict[str, Any]:
    automaton, codes, unknown_code, patterns = matcher
    words = text.translate(_NORMALIZATION_TABLE).split()
    encoded = "".join(map(codes.get, words, repeat(unknown_code)))
    matches = automaton.iter(encoded) if patterns else ()
    hits = [
        ((last_index + 1) // len(unknown_code), pattern_id)
        for last_index, pattern_id in matches
    ]
    ranges = [(end - patterns[pattern_id][0], end) for end, pattern_id in hits]
    item_ids = {
        item
        for pattern_id in {pattern_id for _, pattern_id in hits}
        for item in patterns[pattern_id][1]
    }
    if previous:
        ranges += [(span["first_word"], span["end_word"]) for span in previous["spans"]]
        item_ids.update(previous["item_ids"])
    ranges = merge_ranges(ranges)
    offsets = (
        locate_words(text.decode(errors="replace"), _SEPARATORS, ranges)
        if ranges
        else []
    )
    return {
        "n_words": len(words),
        "n_hit": total_length(ranges),
        "item_ids": sorted(item_ids),
        "spans": [
            (*char_range, *word_range)
            for char_range, word_range in zip(offsets, ranges, strict=True)
        ],
    }
