"""Remove passages duplicated across documents using a word-level sparse suffix array.

Each window of ``min_words`` words selects a minimizer: the position of its lowest-hashing short
n-gram. The selection depends only on content, so identical windows select the same position.
Adjacent windows usually share a minimizer, so only about one suffix in twenty is retained. The
first pass counts the n-grams at these positions (the seeds). The second pass sorts the suffixes
whose seed may be shared. Comparing adjacent suffixes extends each match to the right, and doing
the same with the preceding words extends it to the left. Overlapping matches are then merged into
passages of any length.

The result is equivalent to comparing all windows, with words represented by their 32-bit hashes.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from inkprint.llm.batches import (
    Batches,
    find_run_starts,
    rows_to_batches,
    values,
    rebatch_by_group,
)
from inkprint.llm.bloom import BloomFilter, might_contain, sparse_left_join
from inkprint.llm.rows import row_key, utf8_bytes
from inkprint.llm.spans import locate_words, merge_ranges, replace_ranges, total_length
from inkprint.operators.relational import MAX_HOT_KEYS, find_hot_keys
from inkprint.session import checkpoint_reliably

MIN_WORDS = 50
SUFFIXES_PER_SLICE = 1_024

# Window states: found in no other document, only in later documents, or in an earlier document.
_ALONE, _ORIGINAL, _COPY = range(3)
_SUFFIXES_PER_BATCH = 8_192
_SEPARATORS = string.whitespace.encode()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_DOC_TYPE = pa.struct({"id": pa.int64(), "text_hash": pa.int64()})
_SUFFIX_SCHEMA = pa.schema(
    {
        "doc": _DOC_TYPE,
        "seed": "int64",
        "place": "int64",
        "before": "binary",
        "after": "binary",
    }
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_repeated": pa.int64(),
        "n_removed": pa.int64(),
        "repeated_spans": _SPANS_TYPE,
        "removed_spans": _SPANS_TYPE,
        "clean_text": pa.string(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_words: int = MIN_WORDS,
    suffixes_per_slice: int = SUFFIXES_PER_SLICE,
) -> DataFrame:
    """Return each row's id, total/repeated/removed word counts, spans and ``clean_text``.

    Words are split on ASCII whitespace and must match exactly. A word is repeated if it is part of
    ``min_words`` consecutive words that also occur in a document with a different id, and removed
    if that id is smaller. Spans are half-open code point ranges in the original text. Duplicates
    within a document or between rows with the same id are ignored, and rows with a null id are
    excluded from matching. Texts with nothing to remove, including nulls, are returned unchanged.
    """
    if min_words < 4:
        raise ValueError(f"A passage has at least 4 words, not {min_words}")
    rows = docs.select(row_key(F.col(key).cast("long"), text), text).toDF("doc", "text")
    texts = rows.where(F.col("doc.id").isNotNull()).withColumn(
        "text", utf8_bytes("text")
    )
    suffixes = _build_sorted_suffixes(texts, min_words, suffixes_per_slice)
    runs = F.collect_list(F.struct("start", "end", "state")).alias("runs")
    rows_with_runs = sparse_left_join(
        rows, _find_repeated_ranges(suffixes, min_words).groupBy("doc").agg(runs), "doc"
    )

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def remove_passages_udf(originals: pa.Array, matches: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_remove_passages, values(originals), values(matches))),
            _RESULT_TYPE,
        )

    result = remove_passages_udf(utf8_bytes("text"), "runs")
    result = result.withField("clean_text", F.ifnull(result["clean_text"], "text"))
    deduplicated = rows_with_runs.select("doc", result.alias("result"))
    return deduplicated.select(F.col("doc.id").alias(key), "result.*")


def _find_shared_seeds(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each ``seed`` that occurs in more than one row, with its suffix ``count``."""

    @F.arrow_udf("array<struct<seed long, count long>>")
    def count_seeds(column: pa.Array) -> pa.Array:
        seeds_per_doc = (
            _find_minimizers(_word_hashes(text), min_words)[0]
            for text in values(column)
        )
        seed_counts = [
            np.unique(seeds.view(np.int64), return_counts=True)
            for seeds in seeds_per_doc
        ]
        offsets = np.cumsum(
            [0, *(len(seeds) for seeds, _ in seed_counts)], dtype=np.int32
        )
        fields = np.hstack([np.empty((2, 0), np.int64), *seed_counts])
        entries = pa.StructArray.from_arrays(list(fields), ["seed", "count"])
        return pa.ListArray.from_arrays(offsets, entries)

    by_seed = texts.select(F.inline_outer(count_seeds("text"))).dropna().groupBy("seed")
    totals = by_seed.agg(F.sum("count").alias("count"), F.count("*").alias("n_rows"))
    return totals.where(F.col("n_rows") > 1).drop("n_rows")


def _build_sorted_suffixes(
    texts: DataFrame, min_words: int, suffixes_per_slice: int
) -> DataFrame:
    """Return candidate duplicate suffixes, grouped by seed and sorted within each ``group``.

    A hot seed with ``n`` suffixes is salted into up to ``sqrt(n)`` groups, flagged as ``sliced``.
    """
    shared_seeds = checkpoint_reliably(_find_shared_seeds(texts, min_words))
    bloom_bits = BloomFilter.of(shared_seeds, F.col("seed")).to_array()
    bloom = texts.sparkSession.sparkContext.broadcast(bloom_bits)

    def extract_candidates(batches: Batches) -> Batches:
        docs = (
            row
            for batch in batches
            for row in zip(*map(values, batch.columns), strict=True)
        )
        candidates = (
            suffix
            for doc in docs
            for suffix in _extract_suffixes(*doc, min_words, bloom.value)
        )
        return rows_to_batches(candidates, _SUFFIX_SCHEMA)

    # At most MAX_HOT_KEYS seeds can exceed this threshold, so they all fit in the hot key list.
    hot_threshold = (shared_seeds.agg(F.sum("count")).first()[0] or 0) // MAX_HOT_KEYS
    hot_seeds = find_hot_keys(
        shared_seeds, "seed", F.col("count"), max(suffixes_per_slice, hot_threshold)
    )
    n_suffixes = F.col("_weight")
    n_slices = F.ceil(F.least(n_suffixes / suffixes_per_slice, F.sqrt(n_suffixes)))
    salted_key = F.xxhash64("seed", F.pmod(F.xxhash64("doc", "place"), n_slices))
    suffixes = texts.mapInArrow(extract_candidates, from_arrow_schema(_SUFFIX_SCHEMA))
    grouped = suffixes.join(
        hot_seeds, F.xxhash64("seed") == F.col("_hot"), "left"
    ).select(
        salted_key.alias("group"),
        n_slices.isNotNull().alias("sliced"),
        *suffixes.drop("seed").columns,
    )
    return grouped.repartition("group").sortWithinPartitions("group", "after")


def _find_repeated_ranges(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Return word ranges shared with other documents, merging slices with one row per window."""
    ranges = suffixes.mapInArrow(
        partial(_compare_adjacent_suffixes, min_words),
        "doc struct<id long, text_hash long>, start long, end long, state long, window long",
    )
    doc_id = F.col("doc.id")
    window_hash = F.col("window")
    across_slices = Window.partitionBy(
        window_hash, F.when(window_hash.isNull(), doc_id)
    )
    state = (
        F.when(window_hash.isNull(), F.col("state"))
        .when(F.min(doc_id).over(across_slices) < doc_id, _COPY)
        .when(F.max(doc_id).over(across_slices) > doc_id, _ORIGINAL)
        .otherwise(F.max("state").over(across_slices))
    )
    return ranges.withColumn("state", state).where(F.col("state") != _ALONE)


def _word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, text.split()), np.uint32)


def _ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Compute a 64-bit hash of every ``n`` consecutive words along the last axis."""
    sums = (
        sliding_window_view(words.astype(np.uint64), n, -1)
        @ np.full(n, _HASH_MULTIPLIER).cumprod()
    )
    return sums ^ (sums >> 32)


def _find_minimizers(words: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Return each minimizer's seed, position, and the start and end of the windows selecting it."""
    if len(words) < min_words:
        return np.empty(0, np.uint64), *np.empty((3, 0), np.int64)
    seed_length = min_words // 4
    seeds = _ngram_hashes(words, seed_length)
    seeds_per_window = min_words - seed_length + 1
    # Pack the position into the low 32 bits so the sliding minimum picks the leftmost seed on ties.
    minima = (seeds >> 32 << 32) | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while step := min(width, seeds_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    starts = find_run_starts(minima)
    positions = (minima[starts] & 0xFFFFFFFF).view(np.int64)
    return (
        seeds[positions],
        positions,
        starts,
        np.append(starts[1:], len(minima)) + min_words - 1,
    )


def _extract_suffixes(
    doc: dict, text: bytes, min_words: int, bloom: np.ndarray
) -> Iterator[tuple]:
    """Yield suffixes that pass the Bloom filter, with their windows' left and right context."""
    words = _word_hashes(text)
    seeds, *ranges = _find_minimizers(words, min_words)
    candidates = np.column_stack([seeds.view(np.int64), *ranges])[
        might_contain(bloom, seeds)
    ]
    for seed, position, start, end in candidates.tolist():
        yield doc, seed, position, words[start:position][::-1].tobytes(), words[
            position:end
        ].tobytes()


def _compare_adjacent_suffixes(min_words: int, batches: Batches) -> Batches:
    """Yield runs of resolved windows, plus one hashed row per window other slices may share."""
    for suffixes in rebatch_by_group(batches, "group", _SUFFIXES_PER_BATCH):
        before, n_before = _to_padded_matrix(suffixes["before"], min_words)
        after, n_after = _to_padded_matrix(suffixes["after"], min_words)
        offsets = np.arange(min_words)
        window_mask = (min_words - n_after[:, None] <= offsets) & (
            offsets <= n_before[:, None]
        )
        states = _window_states(suffixes, before, after, window_mask)
        is_unresolved = (
            window_mask & (states != _COPY) & np.asarray(suffixes["sliced"])[:, None]
        )

        resolved = np.where(is_unresolved, _ALONE, states).ravel()
        starts = find_run_starts(resolved)
        lengths = np.diff(starts, append=len(resolved))
        is_shared = resolved[starts] != _ALONE
        yield _build_word_ranges(
            suffixes,
            states,
            starts[is_shared],
            lengths[is_shared],
            pa.nulls(is_shared.sum(), "i8"),
        )

        rows = is_unresolved.any(axis=1)
        hashes = _ngram_hashes(np.hstack([before[rows, ::-1], after[rows]]), min_words)[
            :, :0:-1
        ]
        yield _build_word_ranges(
            suffixes,
            states,
            np.flatnonzero(is_unresolved),
            1,
            hashes[is_unresolved[rows]].view("i8"),
        )


def _window_states(
    suffixes: pa.RecordBatch,
    before: np.ndarray,
    after: np.ndarray,
    window_mask: np.ndarray,
) -> np.ndarray:
    """Return the state of the window starting ``offset`` words before each suffix, for all offsets.

    Two windows are equal if their suffixes are connected by adjacent rows with a long enough
    longest common prefix (LCP) in both directions: to the right in suffix order, and to the left
    when sorted by the preceding words.
    """
    groups = suffixes["group"].to_numpy()
    ids = suffixes["doc"].field("id").to_numpy()
    order = pc.sort_indices(
        suffixes, [("group", "ascending"), ("before", "ascending")]
    ).to_numpy()
    right_lcp = _common_prefix_lengths(groups, after)
    left_lcp = _common_prefix_lengths(groups[order], before[order])
    rank = np.argsort(order)
    states = np.full(window_mask.shape, _ALONE)
    for offset in np.flatnonzero(window_mask.any(axis=0)):
        rows = np.flatnonzero(window_mask[:, offset])
        right_run = np.cumsum(right_lcp < after.shape[1] - offset)[rows]
        window_ids = (
            right_run * (len(ids) + 1) + np.cumsum(left_lcp < offset)[rank[rows]]
        )
        window_order = np.argsort(window_ids, kind="stable")
        rows, starts = rows[window_order], find_run_starts(window_ids[window_order])
        min_ids, max_ids = (
            np.repeat(
                ufunc.reduceat(ids[rows], starts), np.diff(starts, append=len(rows))
            )
            for ufunc in (np.minimum, np.maximum)
        )
        states[rows, offset] = np.select(
            [min_ids < ids[rows], max_ids > ids[rows]], [_COPY, _ORIGINAL]
        )
    return states


def _to_padded_matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack word hashes into a zero-padded matrix and return it with the unpadded row lengths."""
    lengths = pc.binary_length(column).to_numpy() // 4
    matrix = np.zeros((len(column), width), dtype=np.uint32)
    matrix[np.arange(width) < lengths[:, None]] = np.frombuffer(
        b"".join(values(column)), np.uint32
    )
    return matrix, lengths


def _common_prefix_lengths(groups: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Count the leading words each row shares with the previous row; -1 at the start of a group."""
    lcp = np.logical_and.accumulate(words == np.roll(words, 1, axis=0), axis=1).sum(
        axis=1
    )
    lcp[find_run_starts(groups)] = -1
    return lcp


def _build_word_ranges(
    suffixes: pa.RecordBatch,
    states: np.ndarray,
    flat_indices: np.ndarray,
    n_windows: Any,
    hashes: Any,
) -> pa.RecordBatch:
    """Build the word range covered by ``n_windows`` windows from each flat index of ``states``."""
    rows, offsets = np.divmod(flat_indices, states.shape[1])
    last_start = suffixes["place"].to_numpy()[rows] - offsets
    return pa.record_batch(
        {
            "doc": suffixes["doc"].take(rows),
            "start": last_start - n_windows + 1,
            "end": last_start + states.shape[1],
            "state": states[rows, offsets],
            "window": hashes,
        }
    )


def _remove_passages(text: bytes, runs: list[dict[str, int]] | None) -> tuple:
    """Build the result row for one document. Its cleaned text is null if nothing is removed."""
    n_words = len(text.split())
    if not runs:
        return n_words, 0, 0, [], [], None
    repeated = merge_ranges((run["start"], run["end"]) for run in runs)
    removed = merge_ranges(
        (run["start"], run["end"]) for run in runs if run["state"] == _COPY
    )
    original = text.decode(errors="replace")
    repeated_spans, removed_spans = (
        locate_words(original, _SEPARATORS, r) for r in (repeated, removed)
    )
    clean_text = replace_ranges(original, removed_spans) if removed else None
    return (
        n_words,
        total_length(repeated),
        total_length(removed),
        repeated_spans,
        removed_spans,
        clean_text,
    )
