"""Random forest training on sparse vectors, with one Spark job per tree level.

MLlib's forest densifies every row and reads all of a node's candidate features for each of its
rows, though nearly all TF-IDF weights are 0. Here each task builds histograms from only the stored
entries of its rows, the histograms are shuffled by tree, and the driver collects the best split per
node. The algorithm is the same: Poisson bootstrap, 32 bins, sqrt(n_features) candidates per node,
and Gini impurity.

At each level the features are permuted and divided into subsets, and each node samples one subset.
A node's candidates are therefore a uniform sample, independent of its ancestors', and a row's
entries for those candidates take a single lookup. Sampling does not depend on partitioning.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkprint.functions.vectors import stored_arrays, stored_entries, vector_size
from inkprint.ml.forest_model import (
    N_BINS,
    SparseForestModel,
    iter_binned_blocks,
    get_zero_bins,
    make_node_router,
    build_threshold_matrix,
    tree_batches,
)
from inkprint.ml.vectorize import INPUT_VECTOR
from inkprint.session import checkpoint_reliably

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_ROWS_PER_TASK = 25_000
_MAX_WAITING_ENTRIES = 6_000_000
_COPY_BITS = 4
_SPLIT = (
    "node long, position long, cut long, gain double, n_left long, n_left_machine long"
)


def get_vector_stats(df: DataFrame) -> tuple[int, int, int]:
    """Return the row count, the vector size and the total number of implicit zeros."""
    width, (_, values) = vector_size(F.col(INPUT_VECTOR)), stored_arrays(
        F.col(INPUT_VECTOR)
    )
    stats = df.agg(F.count("*"), F.max(width), F.sum(width - F.size(values))).first()
    return tuple(stat or 0 for stat in stats)


def compute_split_thresholds(df: DataFrame, width: int) -> DataFrame:
    """Return the candidate split ``threshold`` values for each feature ``position``.

    Low-cardinality features split between all distinct values, others around 0 and at quantiles.
    """
    position = F.col("position")
    value = F.col("weight")
    n = F.col("count")
    entries = df.select(F.inline(stored_entries(F.col(INPUT_VECTOR)))).filter(
        value != 0
    )
    zeros = df.sparkSession.range(width).select("id", F.lit(0.0), F.lit(0))
    counts = entries.groupBy(position, value).count().union(zeros)

    window = Window.partitionBy(position).orderBy(value)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = F.try_divide(F.sum(n).over(window) - n / 2, F.sum(n).over(full_window))
    ranked = counts.withColumns(
        {
            "quantile": F.floor(rank * (N_BINS - 2)),
            "n_values": F.count("*").over(full_window),
        }
    )
    next_value = F.lead(value).over(window)
    ends_quantile = F.lead("quantile").over(window) != F.col("quantile")
    is_boundary = (
        (F.col("n_values") <= N_BINS) | (value == 0) | (next_value == 0) | ends_quantile
    )
    threshold = F.when(is_boundary, value / 2 + next_value / 2)
    return ranked.select(position, threshold.alias("threshold")).dropna()


class BinnedExamples:
    """Binned training data, checkpointed in blocks for reuse across forests."""

    def __init__(self, df: DataFrame, n_rows: int, width: int):
        sort_keys = [("position", "ascending"), ("threshold", "ascending")]
        self.thresholds = (
            compute_split_thresholds(df, width).toArrow().sort_by(sort_keys)
        )
        self.zero_bins = get_zero_bins(build_threshold_matrix(self.thresholds, width))
        row_hash = F.xxhash64(*df.columns)
        hashed_df = df.select(row_hash, "label", *stored_arrays(F.col(INPUT_VECTOR)))
        blocks = hashed_df.toDF("identity", "label", "positions", "values").mapInArrow(
            partial(_pack_blocks, self.thresholds, width),
            "identities binary, labels binary, lengths binary, codes binary",
        )
        self.blocks = checkpoint_reliably(
            blocks.coalesce(math.ceil(n_rows / _ROWS_PER_TASK))
        )

    def grow(self, n_trees: int, max_depth: int, seed: int) -> SparseForestModel:
        """Fit a random forest on all the training examples."""
        width = len(self.zero_bins)
        n_batches = len(tree_batches(n_trees))
        n_tasks = min(n_batches, self.blocks.rdd.getNumPartitions())
        sizes = self._root_sizes(n_trees, seed)
        nodes = _create_leaves(0, np.arange(n_trees), sizes)
        for depth in range(max_depth):
            subsets, subset_ids = sample_feature_subsets(width, len(sizes), depth, seed)
            is_impure = (sizes[:, 1] > 0) & (sizes[:, 1] < sizes[:, 0])
            level = SimpleNamespace(
                nodes={name: nodes[name] for name in ("position", "cut", "left")},
                first=len(nodes["left"]) - len(sizes),
                sizes=sizes,
                hands=subsets,
                drawn=np.where(is_impure, subset_ids, len(subsets)),
                zero_bins=self.zero_bins,
                n_trees=n_trees,
                depth=depth,
                seed=seed,
            )
            level_bc = self.blocks.sparkSession.sparkContext.broadcast(level)
            histograms = self.blocks.mapInArrow(
                partial(_build_histograms, level_bc), "batch long, tally binary"
            )
            by_tree = histograms.repartitionById(n_tasks, F.col("batch").cast("int"))
            splits = by_tree.mapInArrow(
                partial(_choose_splits, level_bc), _SPLIT
            ).toArrow()
            level_bc.destroy()
            if not len(splits):
                break
            nodes, sizes = _add_child_nodes(nodes, level, splits.sort_by("node"))
        params = {
            "numTrees": n_trees,
            "maxDepth": max_depth,
            "featuresCol": INPUT_VECTOR,
        }
        return SparseForestModel(
            pa.table(nodes), self.thresholds, width=width, **params
        )

    def _root_sizes(self, n_trees: int, seed: int) -> np.ndarray:
        """Return the total and machine-labelled row counts of each tree's bootstrap sample."""

        def count_samples(batches: Batches) -> Batches:
            sampler = make_bootstrap_sampler(n_trees, seed)
            sizes = np.zeros((2, n_trees), np.int64)
            for row_hashes, labels in _unpack_blocks(batches):
                for trees in tree_batches(n_trees):
                    weights = sampler(trees, row_hashes)
                    sizes[:, trees] += np.stack([weights, weights * labels]).sum(
                        2, dtype=np.int64
                    )
            yield pa.record_batch(
                [np.arange(n_trees), *sizes], ["tree", "n", "n_machine"]
            )

        labels_df = self.blocks.select("identities", "labels")
        counts = labels_df.mapInArrow(
            count_samples, "tree long, n long, n_machine long"
        )
        return np.array(sorted(counts.groupBy("tree").sum("n", "n_machine").collect()))[
            :, 1:
        ]


def sample_feature_subsets(
    width: int, n_nodes: int, depth: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a level's feature subsets and the index of the subset assigned to each node.

    The last subset is padded with features from the first.
    """
    rng = np.random.default_rng([seed, 1, depth])
    subset_size = math.ceil(math.sqrt(width))
    subsets = np.resize(
        rng.permutation(width), (math.ceil(width / subset_size), subset_size)
    )
    return subsets, rng.integers(len(subsets), size=n_nodes)


def make_bootstrap_sampler(
    n_trees: int, seed: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that maps tree IDs and row hashes to Poisson(1) bootstrap weights."""
    factors = (
        np.random.default_rng([seed, 0]).integers(2**64, size=n_trees, dtype=np.uint64)
        | 1
    )
    cdf = np.cumsum([1 / math.e / math.factorial(n) for n in range(2**_COPY_BITS - 1)])
    weights = np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)
    return lambda trees, hashes: weights.take(
        (factors[trees, None] * hashes >> 48).view(np.int64)
    )


def _create_leaves(
    first: int, trees: np.ndarray, sizes: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "tree": trees,
        "position": np.zeros(len(trees), np.int32),
        "cut": np.full(len(trees), N_BINS, np.int8),
        "left": first + np.arange(len(trees)),
        "gain": np.zeros(len(trees)),
        "share": sizes[:, 1] / np.maximum(sizes[:, 0], 1),
    }


def _add_child_nodes(
    nodes: dict[str, np.ndarray], level: SimpleNamespace, splits: pa.Table
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Add two leaves per split and return the updated nodes and the new leaves' sample counts."""
    parents, position, split_bin, gain, *left = (
        column.to_numpy() for column in splits.columns
    )
    first_child = len(nodes["left"])
    left = np.column_stack(left)
    sizes = np.hstack([left, level.sizes[parents - level.first] - left]).reshape(-1, 2)
    children = _create_leaves(first_child, np.repeat(nodes["tree"][parents], 2), sizes)
    updated_nodes = {
        name: np.concatenate([nodes[name], children[name]]) for name in nodes
    }
    updates = {
        "position": position,
        "cut": split_bin,
        "gain": gain,
        "left": children["left"][::2],
    }
    for name, values in updates.items():
        updated_nodes[name][parents] = values
    return updated_nodes, sizes


def _pack_blocks(thresholds: pa.Table, width: int, batches: Batches) -> Batches:
    matrix = build_threshold_matrix(thresholds, width)
    for batch in batches:
        for rows, lengths, codes in iter_binned_blocks(
            batch["positions"], batch["values"], matrix
        ):
            block = {
                "identities": batch["identity"][rows].to_numpy(),
                "labels": batch["label"][rows].to_numpy().astype(np.uint8),
                "lengths": lengths.astype(np.int32),
                "codes": codes.astype(np.uint32),
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in block.items()}
            )


def _unpack_blocks(batches: Batches) -> Iterator[list[np.ndarray]]:
    dtypes = {
        "identities": np.uint64,
        "labels": np.uint8,
        "lengths": np.int32,
        "codes": np.uint32,
    }
    for batch in batches:
        for i in range(len(batch)):
            names = batch.column_names
            yield [
                np.frombuffer(batch[name][i].as_py(), dtypes[name]) for name in names
            ]


def _group_entries_by_subset(
    hands: np.ndarray,
    width: int,
    labels: np.ndarray,
    lengths: np.ndarray,
    codes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's entries sorted by feature subset, and their counts per subset and row.

    ``hands`` holds the subsets. Each entry encodes its offset within the subset, its bin and its
    label. The counts include a trailing empty subset for nodes that should not be split.
    """
    rows = np.repeat(np.arange(len(lengths)), lengths)
    slots = np.empty(width, np.int32)
    slots[hands.ravel()[:width]] = np.arange(width)
    slots = slots.take(codes // N_BINS)
    dup_idx = np.flatnonzero(slots < hands.size - width)
    slots = np.insert(slots, dup_idx, slots[dup_idx] + width)
    rows = np.insert(rows, dup_idx, rows[dup_idx])
    codes = np.insert(codes, dup_idx, codes[dup_idx])
    subset = slots // hands.shape[1]
    bins = (codes & (N_BINS - 1)).view(np.int32)
    entries = ((slots - subset * hands.shape[1]) * N_BINS + bins) * 2 + labels.take(
        rows
    )
    counts = np.bincount(
        subset * len(lengths) + rows, minlength=(len(hands) + 1) * len(lengths)
    )
    return entries.take(np.argsort(subset.astype(np.uint16), kind="stable")), counts


def _build_histograms(shared: Broadcast, batches: Batches) -> Batches:
    """Count sampled rows per (node, candidate feature, bin, label) cell for each tree batch."""
    level = shared.value
    buffers = defaultdict(list)
    n_buffered = 0
    sampler = make_bootstrap_sampler(level.n_trees, level.seed)
    make_block_router = make_node_router(level.nodes, level.zero_bins)
    subset_by_node = np.append(np.full(level.first, len(level.hands)), level.drawn)
    width = len(level.zero_bins)
    cells_per_node = level.hands.shape[1] * N_BINS * 2

    def flush() -> Batches:
        while buffers:
            batch_id, chunks = buffers.popitem()
            packed = np.sort(np.concatenate(chunks))
            histogram = _compress_histogram(
                *_sum_counts_by_cell(packed >> _COPY_BITS, packed & (2**_COPY_BITS - 1))
            )
            yield pa.record_batch({"batch": [batch_id], "tally": [histogram]})

    for row_hashes, labels, lengths, codes in _unpack_blocks(batches):
        n_rows = len(labels)
        descend = make_block_router(lengths, codes)
        entries, counts = _group_entries_by_subset(
            level.hands, width, labels, lengths, codes
        )
        ends, has_entries = np.cumsum(counts), counts > 0
        for batch_id, trees in enumerate(tree_batches(level.n_trees)):
            weights = sampler(trees, row_hashes)
            sampled = np.flatnonzero(weights > 0)
            tree = sampled // n_rows
            rows = sampled - tree * n_rows
            node_ids = descend(tree + trees[0], rows, level.depth)
            groups = subset_by_node.take(node_ids) * n_rows + rows
            hits = np.flatnonzero(has_entries.take(groups))
            if len(hits):
                groups = groups.take(hits)
                n = counts.take(groups)
                hit_idx = np.repeat(np.arange(len(hits)), n)
                entry_idx = (ends.take(groups) - np.cumsum(n)).take(
                    hit_idx
                ) + np.arange(len(hit_idx))
                bases = node_ids.take(
                    hits
                ) * cells_per_node << _COPY_BITS | weights.take(sampled.take(hits))
                buffers[batch_id].append(
                    bases.take(hit_idx) + (entries.take(entry_idx) << _COPY_BITS)
                )
                n_buffered += len(hit_idx)
            if n_buffered > _MAX_WAITING_ENTRIES:
                yield from flush()
                n_buffered = 0
        del descend
    yield from flush()


def _sum_counts_by_cell(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(cells, prepend=-1) > 0)
    return cells[starts], np.add.reduceat(counts, starts)


def _compress_histogram(cells: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the cell IDs, then byte-shuffle the histogram and compress it with zstd.

    Deltas and counts are small, so grouping bytes of equal significance compresses well.
    """
    values = np.append(np.diff(cells, prepend=0), counts)
    planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def _decompress_histogram(tally: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(
        pa.decompress(tally[8:], int.from_bytes(tally[:8]), "zstd"), np.uint8
    )
    deltas, counts = (
        np.stack(planes.reshape(8, -1), axis=1).view(np.int64).reshape(2, -1)
    )
    return np.cumsum(deltas), counts


def _choose_splits(shared: Broadcast, batches: Batches) -> Batches:
    """Merge partial histograms incrementally and yield each node's best split, if it has one."""
    merged = {}
    for batch in batches:
        for batch_id, compressed in zip(
            batch["batch"].to_pylist(), batch["tally"], strict=True
        ):
            partials = [
                _decompress_histogram(compressed.as_py()),
                *merged.get(batch_id, []),
            ]
            cells, counts = map(np.concatenate, zip(*partials, strict=True))
            order = np.argsort(cells, kind="stable")
            merged[batch_id] = [_sum_counts_by_cell(cells[order], counts[order])]
    for (histogram,) in merged.values():
        yield _find_best_splits(shared.value, *histogram)


def _find_best_splits(
    level: SimpleNamespace, cells: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Return the split with the highest positive Gini gain for each node.

    Each non-empty bin defines one candidate: that bin and those further from 0 versus the rest.
    """
    n_machine = _sum_counts_by_cell(cells // 2, counts * (cells & 1))[1]
    cells, n = _sum_counts_by_cell(cells // 2, counts)
    candidates = cells // N_BINS
    bins = cells & (N_BINS - 1)
    node, offset = np.divmod(candidates, level.hands.shape[1])
    position = level.hands[level.drawn[node - level.first], offset]
    is_first = np.diff(candidates, prepend=-1) > 0
    zero_bin = level.zero_bins[position]
    bounds = np.append(np.flatnonzero(is_first), len(cells))
    group = np.cumsum(is_first)
    start = bounds[group - 1]
    end = bounds[group]
    is_negative = bins < zero_bin

    def count_left(bin_counts: np.ndarray, node_counts: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(bin_counts))
        return np.where(
            is_negative, sums[1:] - sums[start], node_counts - (sums[end] - sums[:-1])
        )

    size, n_node_machine = level.sizes.take(node - level.first, axis=0).T
    n_left = count_left(n, size)
    n_left_machine = count_left(n_machine, n_node_machine)
    rate_diff = n_left_machine / np.maximum(n_left, 1) - n_node_machine / size
    gain = np.where(
        bins == zero_bin,
        0,
        2 * rate_diff**2 * n_left * size / np.maximum(size - n_left, 1),
    )
    split_bin = np.where(
        is_negative, bins, np.maximum(np.roll(bins, 1) * ~is_first, zero_bin)
    )

    starts = np.flatnonzero(np.diff(node, prepend=-1) > 0)
    max_gain = np.repeat(
        np.maximum.reduceat(gain, starts), np.diff(starts, append=len(node))
    )
    best = np.flatnonzero((gain == max_gain) & (gain > 0))
    best = best[np.diff(node[best], prepend=-1) > 0]
    columns = [
        column[best]
        for column in (node, position, split_bin, gain, n_left, n_left_machine)
    ]
    return pa.record_batch(
        columns, ["node", "position", "cut", "gain", "n_left", "n_left_machine"]
    )
