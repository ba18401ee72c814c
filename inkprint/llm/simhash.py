"""Near-duplicate detection by SimHash, with a byte-position inverted index and count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index has a posting list for each (position, byte). Pairs that share enough posting lists become
candidates, which are then verified by their exact Hamming distance.

A single index would have only 2,048 posting lists, so the pair count would grow quadratically with
the corpus. The index is therefore sharded: each fingerprint is split into ``d + 2`` blocks and
assigned to one shard per pair of blocks, since near-duplicates share at least two. Oversized shards
are split recursively on the remaining bits until all are small. No near-duplicate pair is lost.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkprint.llm.batches import Batches, find_run_starts, values, rebatch_by_group
from inkprint.llm.bloom import BloomFilter
from inkprint.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from inkprint.llm.rows import pack_rows, unpacked, utf8_bytes
from inkprint.operators.relational import salted_join, top_k, union_all
from inkprint.session import checkpoint_reliably

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_SHARD_SIZE = 512
HASH_SEED = 42

_FINGERPRINT_BYTES = 8
_SHINGLES_PER_BLOCK = 1 << 15
_ENTRIES_PER_BATCH = 2_048


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a signed long: the bits set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is one shingle; one with no words hashes to zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value, shingle_words) for value in values(texts)], pa.int64()
        )

    return simhash(utf8_bytes(text))


def find_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's smallest id).

    Rows that share an id form one document with the edges of all their texts. A row with a null id
    adds no edges; it gets the component with an identical fingerprint, or null if there is none.
    """
    fingerprints = docs.select(
        F.col(key).alias("id"), fingerprint(text, shingle_words).alias("print")
    )
    clustered = cluster_fingerprints(checkpoint_reliably(fingerprints), max_distance)
    return clustered.select("id", "print", "component_id").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each component, plus all rows with a null id.

    Rows that share a retained id are deduplicated by text.
    """
    docs_with_id = docs.select(F.col(key).alias("id"), text).filter(
        F.col("id").isNotNull()
    )
    clustered = find_near_duplicates(
        docs_with_id,
        key="id",
        text=text,
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    id_counts = clustered.groupBy(
        "id", (F.col("id") != F.col("component_id")).alias("goes")
    ).count()
    duplicate_ids = checkpoint_reliably(
        id_counts.filter(F.col("goes") | (F.col("count") > 1))
    )

    rows = pack_rows(docs, id=F.col(key), text_hash=F.xxhash64(text))
    id_hash = F.xxhash64("id")
    candidates, unaffected = BloomFilter.of(duplicate_ids, id_hash).split(
        rows.dropna(subset="id"), id_hash
    )
    retained = candidates.join(duplicate_ids.filter("goes"), "id", "left_anti")
    deduplicated = top_k(retained, ["id", "text_hash"], ["id"], 1, "place")
    return union_all(
        map(unpacked, [deduplicated, unaffected, rows.filter(F.col("id").isNull())])
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_shard_size: int = MAX_SHARD_SIZE,
) -> DataFrame:
    """Add ``component_id`` to materialized (``id``, ``print``) rows, indexing duplicates once."""
    if not 0 <= max_distance <= 3:
        raise ValueError(
            f"Eight bytes can index distances of 0 to 3 bits, not {max_distance}"
        )
    nodes = fingerprints.groupBy("print").agg(
        F.min("id").alias("node"), F.count("*").alias("count")
    )
    nodes = checkpoint_reliably(nodes.withColumn("node", F.col("node").cast("long")))
    components = nodes.select("print", F.col("node").alias("component_id"))
    if max_distance:
        entries = _assign_shards(nodes.dropna(), max_distance, max_shard_size)
        by_shard = entries.repartition("shard").sortWithinPartitions("shard")
        edges = by_shard.mapInArrow(
            partial(_find_shard_edges, max_distance), EDGE_SCHEMA
        )
        labelled_nodes = nodes.join(connected_components(edges), "node", "left")
        components = labelled_nodes.select(
            "print", F.ifnull("hub", "node").alias("component_id")
        )
    return salted_join(
        fingerprints, components, "print", spread_by=["id"], key_counts=nodes
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False)
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, dtype=np.int64)
    while block := b"".join(islice(hashes, _SHINGLES_PER_BLOCK)):
        bit_counts += (
            np.unpackbits(np.frombuffer(block, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    majority = np.packbits(2 * bit_counts > len(words) - width + 1)
    return int.from_bytes(majority.tobytes(), "big", signed=True)


def _assign_shards(
    nodes: DataFrame, max_distance: int, max_shard_size: int
) -> DataFrame:
    """Assign fingerprints to shards, dropping singleton shards. ``fixed`` masks the shared bits."""
    pending = nodes.select("print", "node", F.lit(0).cast("long").alias("fixed"))
    child_masks = {0: _refine_masks(0, max_distance)}
    completed = []
    while True:
        masks = F.map_from_arrays(
            F.lit(np.array(list(child_masks))), F.lit(list(child_masks.values()))
        )
        shard = F.xxhash64("fixed", F.col("print").bitwiseAND(F.col("fixed")))
        entries = pending.select(
            "print", "node", F.explode(masks[F.col("fixed")]).alias("fixed")
        )
        entries = entries.withColumn("shard", shard)
        sizes = checkpoint_reliably(
            entries.groupBy("shard", "fixed").count().filter(F.col("count") > 1)
        )
        with_sizes = entries.join(sizes, ["shard", "fixed"])
        is_oversized = F.col("count") > max_shard_size

        oversized_masks = (
            sizes.filter(is_oversized).agg(F.collect_set("fixed")).first()[0]
        )
        child_masks = {
            mask: refined
            for mask in oversized_masks
            if len(refined := _refine_masks(mask, max_distance))
        }
        if not child_masks:
            return union_all([*completed, with_sizes])
        with_sizes = checkpoint_reliably(with_sizes)
        needs_split = is_oversized & F.col("fixed").isin(list(child_masks))
        completed.append(with_sizes.filter(~needs_split))
        pending = with_sizes.filter(needs_split)


def _refine_masks(mask: int, max_distance: int) -> np.ndarray:
    """Return wider masks such that near-duplicates matching on ``mask`` match on at least one.

    The first split assigns whole bytes to blocks round-robin. Later splits assign single bits and
    leave one bit per byte unmasked, so the same bytes remain for count filtering. Splitting stops
    once a shard can hold at most 1,024 distinct fingerprints.
    """
    n_blocks = max_distance + 2
    byte_masks = [0xFF << 8 * position for position in range(_FINGERPRINT_BYTES)]
    free_bits = [1 << bit for bit in range(64) if bit % 8 and not mask >> bit & 1]
    units = free_bits if mask else byte_masks
    blocks = [
        sum(units[offset::n_blocks])
        for offset in range(n_blocks)
        if len(units) >= n_blocks
    ]
    pair_masks = np.array(
        [left | right for left, right in combinations(blocks, 2)], dtype=np.uint64
    )
    return pair_masks.view(np.int64) | mask


def _find_shard_edges(max_distance: int, batches: Batches) -> Batches:
    """Count-filter and verify each shard's pairs, yielding only the edges needed to connect them."""
    for entries in rebatch_by_group(batches, "shard", _ENTRIES_PER_BATCH):
        n_entries = len(entries)
        nodes = entries["node"].to_numpy()
        fingerprints = entries["print"].to_numpy().view(np.uint64)
        shards = np.unique(entries["shard"].to_numpy(), return_inverse=True)[1]
        is_fixed_byte = (
            entries["fixed"].to_numpy().view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
            == 0xFF
        )

        entry_idx, position = np.nonzero(~is_fixed_byte)
        byte = fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)[
            entry_idx, position
        ]
        left, right = _posting_list_pairs(
            (shards[entry_idx] * _FINGERPRINT_BYTES + position) * 256 + byte, entry_idx
        )
        pairs, match_counts = np.unique(left * n_entries + right, return_counts=True)
        left, right = np.divmod(pairs, n_entries)

        is_candidate = (
            match_counts + is_fixed_byte.sum(axis=1)[left]
            >= _FINGERPRINT_BYTES - max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        within_distance = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield build_star_edges(
            nodes[left[within_distance]], nodes[right[within_distance]]
        )


def _posting_list_pairs(
    list_ids: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs of entries that share a posting list, once per shared list."""
    order = np.argsort(list_ids, kind="stable")
    starts = find_run_starts(list_ids[order])
    positions = np.arange(len(order))
    lengths = np.diff(starts, append=len(order))
    n_later = np.repeat(starts + lengths, lengths) - positions - 1
    left = np.repeat(positions, n_later)
    right = (
        left
        + 1
        + np.arange(len(left))
        - np.repeat(np.cumsum(n_later) - n_later, n_later)
    )
    return entries[order][left], entries[order][right]
