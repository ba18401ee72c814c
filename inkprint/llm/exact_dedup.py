"""Exact deduplication by two-pass Bloom filtering.

The first pass inserts every text's hash into a Bloom filter that also tracks which bits are set
twice. Each task builds its own sparse filter, and these are merged per shard, so no machine holds
the full filter. Only the bits set twice are kept, folded into a filter of bounded size.
The second pass probes that filter for each row. Rows that miss are guaranteed unique and skip the
shuffle; only the duplicate candidates are shuffled and compared by SHA-256.

Texts are duplicates if they are identical after lower-casing A to Z.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkprint.llm.batches import Batches, coalesce_batches, find_run_starts, values
from inkprint.llm.bloom import (
    BITS_PER_HASH,
    MAX_FILTER_BYTES,
    BloomFilter,
    bit_mask,
    word_index,
    round_up_word_count,
)
from inkprint.llm.rows import pack_rows, unpacked, utf8_bytes
from inkprint.operators.relational import salted_join, top_k
from inkprint.session import checkpoint_reliably, get_shuffle_partitions

_HASHES_PER_TASK = 2_000_000
_FILTER_PARTS = ("word", "once", "twice")


def find_exact_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and binary text ``digest``.

    In each duplicate group, the row with the largest id is kept; null ids rank last. Rows with the
    same id and text all count towards ``group_size`` and get the same ``kept`` value.
    """
    hashed = checkpoint_reliably(
        docs.select(F.col(key).alias("id"), _text_digest(text).alias("digest"))
    )
    candidates, unique = split_duplicate_candidates(hashed, hashed, max_filter_bytes)
    groups = candidates.groupBy("digest").agg(
        F.max("id").alias("last"), F.count("*").alias("count")
    )
    groups = checkpoint_reliably(groups.filter(F.col("count") > 1))
    joined = salted_join(
        candidates, groups, "digest", spread_by=["id"], key_counts=groups
    )
    keep_id = F.ifnull("last", "id")
    return joined.unionByName(unique, allowMissingColumns=True).select(
        F.col("id").alias(key),
        keep_id.alias("keep_id"),
        F.ifnull("count", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and breaking ties arbitrarily."""
    rows = pack_rows(docs, id=F.col(key), digest=_text_digest(text))
    candidates, unique = split_duplicate_candidates(
        rows, checkpoint_reliably(rows.select("digest")), max_filter_bytes
    )
    deduplicated = top_k(candidates, ["digest"], [F.desc_nulls_last("id")], 1, "place")
    return unpacked(deduplicated).union(unpacked(unique))


def split_duplicate_candidates(
    rows: DataFrame, digests: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into duplicate candidates and unique rows.

    A row is a candidate if its ``digest`` may occur more than once in the materialised ``digests``.
    """
    spark = rows.sparkSession
    n_rows = digests.count()
    digest_hash = F.xxhash64("digest")
    n_tasks = max(n_rows // _HASHES_PER_TASK, spark.sparkContext.defaultParallelism)
    n_shards = max(n_tasks, get_shuffle_partitions(spark))

    def build_partial_filters(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, _HASHES_PER_TASK):
            word = batch["word"].to_numpy()
            bits = batch["bits"].to_numpy()
            yield _shard_filter(
                _merge_filter_words(word, bits, np.zeros_like(bits)), n_shards
            )

    filter_entries = digests.coalesce(n_tasks).select(
        (word_index(digest_hash) % round_up_word_count(n_rows)).alias("word"),
        bit_mask(digest_hash).alias("bits"),
    )
    filter_schema = ", ".join(f"{name} array<long>" for name in _FILTER_PARTS)
    shards = filter_entries.mapInArrow(
        build_partial_filters, f"shard long, {filter_schema}"
    ).groupBy("shard")
    duplicate_bits = checkpoint_reliably(
        shards.applyInArrow(_find_duplicate_bits, "word long, bits long")
    )
    return BloomFilter.folded(duplicate_bits, max_filter_bytes).split(rows, digest_hash)


def _text_digest(text: str) -> Column:
    """Return the SHA-256 digest of the normalised text.

    Uses a UDF because Spark's ``translate`` would cost many times more than the hashing itself.
    """

    @F.arrow_udf("binary")
    def lower_case_sha256(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(t.lower()).digest() for t in values(texts)], pa.binary()
        )

    return lower_case_sha256(utf8_bytes(text))


def _merge_filter_words(
    word: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> list[np.ndarray]:
    """Merge the entries for each filter word pairwise, recording bits set in both in ``twice``."""
    order = np.argsort(word)
    word, once, twice = word[order], once[order], twice[order]
    while len(starts := find_run_starts(word)) < len(word):
        index_in_run = np.arange(len(word)) - np.repeat(
            starts, np.diff(starts, append=len(word))
        )
        right = np.flatnonzero(index_in_run % 2)
        twice[right - 1] |= twice[right] | (once[right - 1] & once[right])
        once[right - 1] |= once[right]
        word, once, twice = (np.delete(column, right) for column in (word, once, twice))
    return [word, once, twice]


def _shard_filter(columns: list[np.ndarray], n_shards: int) -> pa.RecordBatch:
    """Partition a task's sparse filter into one row per shard."""
    shard = columns[0] % n_shards
    order = np.argsort(shard)
    starts = find_run_starts(shard[order])
    offsets = np.append(starts, len(order)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, column[order]) for column in columns
    ]
    return pa.record_batch(
        [shard[order][starts], *list_arrays], ["shard", *_FILTER_PARTS]
    )


def _find_duplicate_bits(shard: pa.Table) -> pa.Table:
    """Merge a shard and return the words with enough bits set twice to hold a duplicate hash."""
    columns = (
        shard[name].combine_chunks().flatten().to_numpy() for name in _FILTER_PARTS
    )
    word, _, twice = _merge_filter_words(*columns)
    is_candidate = np.bitwise_count(twice.view(np.uint64)) >= BITS_PER_HASH
    return pa.table({"word": word[is_candidate], "bits": twice[is_candidate]})
