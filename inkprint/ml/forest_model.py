"""Random forest pipeline stage for sparse vectors, with scoring and persistence."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkprint.functions.vectors import stored_arrays
from inkprint.sources import files

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BINS = 32
TREES_PER_BATCH = 10

_MAX_BLOCK_ROWS = 4_096
_MAX_BLOCK_CELLS = 96 << 20


def build_threshold_matrix(thresholds: pa.Table, width: int) -> np.ndarray:
    """Pivot sorted (position, threshold) pairs to one row per feature, padded with infinity."""
    positions = thresholds["position"].to_numpy()
    matrix = np.full((width, N_BINS), np.inf)
    bins = np.arange(len(positions)) - np.searchsorted(positions, positions)
    matrix[positions, bins] = thresholds["threshold"].to_numpy()
    return matrix


def get_zero_bins(matrix: np.ndarray) -> np.ndarray:
    """Return the bin that implicit zeros fall into for each feature."""
    return (matrix < 0).sum(axis=1, dtype=np.uint8)


def iter_binned_blocks(
    positions: pa.Array, values: pa.Array, matrix: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each block's row slice, entry counts per row and codes (position * N_BINS + bin)."""
    block_size = min(_MAX_BLOCK_ROWS, max(1, _MAX_BLOCK_CELLS // len(matrix)))
    for start in range(0, len(positions), block_size):
        rows = slice(start, start + block_size)
        codes = positions[rows].flatten().to_numpy().astype(np.int64) * N_BINS
        block_values = values[rows].flatten().to_numpy()
        step = N_BINS
        while step := step // 2:
            codes += step * (matrix.take(codes + (step - 1)) < block_values)
        yield rows, positions[rows].value_lengths().to_numpy(), codes


def make_node_router(
    nodes: dict[str, np.ndarray], zero_bins: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], Callable[..., np.ndarray]]:
    """Return a factory of per-block functions that route rows ``n_levels`` below given nodes."""
    is_used = np.zeros(len(zero_bins), bool)
    is_used[nodes["position"]] = True
    # Features that no node splits on all map to slot 0, which is never read.
    slots = np.cumsum(is_used) * is_used
    default_bins = np.append(np.uint8(0), zero_bins[is_used])
    node_slots = slots[nodes["position"]]
    left = nodes["left"]
    split_bin = nodes["cut"].astype(np.uint8)

    def make_block_router(
        lengths: np.ndarray, codes: np.ndarray
    ) -> Callable[..., np.ndarray]:
        n_rows = len(lengths)
        bins = np.repeat(default_bins, n_rows)
        offsets = node_slots * n_rows
        entry_rows = np.repeat(np.arange(n_rows), lengths)
        bins[slots.take(codes // N_BINS) * n_rows + entry_rows] = codes & (N_BINS - 1)

        def descend(
            node_ids: np.ndarray, rows: np.ndarray, n_levels: int
        ) -> np.ndarray:
            for _ in range(n_levels):
                node_ids = left.take(node_ids) + (
                    bins.take(offsets.take(node_ids) + rows) > split_bin.take(node_ids)
                )
            return node_ids

        return descend

    return make_block_router


def tree_batches(n_trees: int) -> list[np.ndarray]:
    """Split the tree IDs into batches that are processed together."""
    return np.split(
        np.arange(n_trees), range(TREES_PER_BATCH, n_trees, TREES_PER_BATCH)
    )


class SparseForestModel(Model, HasFeaturesCol, MLReadable, MLWritable):
    """Adds ``rawPrediction``, ``probability`` and ``prediction``, as MLlib's forest does.

    Row ``t`` of ``nodes`` is the root of tree ``t``. A vector is routed to row ``left`` if its bin
    at ``position`` is at most ``cut``, and to row ``left + 1`` otherwise. A leaf points to itself.
    """

    numTrees = Param(Params._dummy(), "numTrees", "the number of trees")
    maxDepth = Param(
        Params._dummy(), "maxDepth", "the most splits from a root to a leaf"
    )
    width = Param(Params._dummy(), "width", "the size of the input vectors")

    def __init__(
        self,
        nodes: pa.Table | None = None,
        thresholds: pa.Table | None = None,
        **params: int | str,
    ):
        super().__init__()
        self.tables = {"nodes": nodes, "thresholds": thresholds}
        self._set(**params)

    @property
    def numFeatures(self) -> int:
        """The size of the input vectors."""
        return self.getOrDefault("width")

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's Gini impurity decrease, normalised per tree and averaged over trees."""
        splits = self.tables["nodes"].filter(
            self.tables["nodes"]["gain"].to_numpy() > 0
        )
        tree, position, gain = (
            splits[name].to_numpy() for name in ("tree", "position", "gain")
        )
        importances = np.bincount(
            position, gain / np.bincount(tree, gain)[tree], self.numFeatures
        )
        return DenseVector(importances / (importances.sum() or 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n_trees, depth, width = map(
            self.getOrDefault, ("numTrees", "maxDepth", "width")
        )
        required_cols = ("position", "cut", "left", "share")
        arrays = {name: self.tables["nodes"][name].to_numpy() for name in required_cols}
        model_bc = dataset.sparkSession.sparkContext.broadcast(
            (arrays, self.tables["thresholds"])
        )

        @F.arrow_udf("double")
        def predict_probability(positions: pa.Array, values: pa.Array) -> pa.Array:
            nodes, thresholds = model_bc.value
            matrix = build_threshold_matrix(thresholds, width)
            votes = np.zeros(len(positions))
            make_block_router = make_node_router(nodes, get_zero_bins(matrix))
            for rows, lengths, codes in iter_binned_blocks(positions, values, matrix):
                descend = make_block_router(lengths, codes)
                for roots in tree_batches(n_trees):
                    for leaves in descend(
                        roots[:, None], np.arange(len(lengths)), depth
                    ):
                        votes[rows] += nodes["share"].take(leaves)
                del descend
            return pa.array(votes / n_trees)

        prob = predict_probability(*stored_arrays(F.col(self.getFeaturesCol())))
        outputs = {
            "rawPrediction": array_to_vector(
                F.array((1 - prob) * n_trees, prob * n_trees)
            ),
            "probability": array_to_vector(F.array(1 - prob, prob)),
            "prediction": (prob > 0.5).cast("double"),
        }
        return dataset.withColumns(outputs)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the params, plus both model tables as Parquet."""
        return _SparseForestModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with ``write``."""
        return _SparseForestModelReader(cls)


class _SparseForestModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for name, table in self.instance.tables.items():
            indexed = table.append_column("number", pa.array(np.arange(len(table))))
            self.sparkSession.createDataFrame(indexed).write.parquet(
                files.join(path, name)
            )


class _SparseForestModelReader(DefaultParamsReader):
    def load(self, path: str) -> SparseForestModel:
        model = super().load(path)
        for name in model.tables:
            indexed = self.sparkSession.read.parquet(files.join(path, name)).toArrow()
            model.tables[name] = indexed.sort_by("number").drop_columns("number")
        return model
