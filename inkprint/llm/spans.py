"""Utilities for half-open word or code point ranges within a text."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

Range = tuple[int, int]


def merge_ranges(ranges: Iterable[Range]) -> list[Range]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    merged: list[Range] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def total_length(ranges: Iterable[Range]) -> int:
    """Return the total length of the ranges, which must not overlap."""
    return sum(end - start for start, end in ranges)


def locate_words(text: str, separators: bytes, ranges: Iterable[Range]) -> list[Range]:
    """Convert word ranges to code point ranges, splitting words on the ASCII ``separators``."""
    is_word_char = np.ones(129, dtype=bool)
    is_word_char[list(separators)] = False
    code_points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    boundaries = np.flatnonzero(
        np.diff(
            is_word_char.take(code_points, mode="clip"), prepend=False, append=False
        )
    )
    return [
        (int(boundaries[2 * start]), int(boundaries[2 * end - 1]))
        for start, end in ranges
    ]


def replace_ranges(text: str, ranges: Iterable[Range], filler: str = "") -> str:
    """Replace each range in the text with ``filler``. The ranges must already be merged."""
    boundaries = [0, *(offset for pair in ranges for offset in pair), len(text)]
    return filler.join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
