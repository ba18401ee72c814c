"""Arithmetic on array-typed embeddings, and accessors for MLlib vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkprint.functions.arrays import array_sum, let


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm, or null if the vector or any of its elements is null."""
    return array_sum(vector, lambda value: value * value)


def unit_vector(vector: Column) -> Column:
    """L2-normalise a vector, returning null unless its values are finite and not all zero."""

    def scale(norm: Column) -> Column:
        is_valid = (norm > 0) & (norm < math.inf)
        return F.when(is_valid, F.transform(vector, lambda value: value / norm))

    return let(F.sqrt(squared_norm(vector)), scale)


def unit_vectors(vectors: Column) -> Column:
    """Apply ``unit_vector`` to an array of vectors, dropping those that cannot be normalised."""
    return F.array_compact(F.transform(vectors, unit_vector))


def mean_pairwise_cosine(units: Column) -> Column:
    """Return the mean pairwise cosine similarity of unit vectors, or 0 for fewer than two.

    The vectors must have the same dimension. Pairs are never materialised: the squared norm of
    the vectors' sum equals ``n`` plus twice the sum of their pairwise cosine similarities.
    """
    vector_sum = F.aggregate(
        units,
        F.array_repeat(F.lit(0.0), F.size(F.get(units, 0))),
        lambda acc, vector: F.zip_with(acc, vector, lambda a, b: a + b),
    )
    n = F.size(units).cast("double")
    return F.when(n >= 2, (squared_norm(vector_sum) - n) / (n * (n - 1))).otherwise(0.0)


def vector_size(vector: Column) -> Column:
    """Return the dimension of a sparse or dense MLlib vector."""
    unwrapped = F.unwrap_udt(vector)
    return F.coalesce(unwrapped["size"], F.size(unwrapped["values"]))


def stored_arrays(vector: Column) -> tuple[Column, Column]:
    """Return the indices and values stored in a sparse or dense MLlib vector."""
    unwrapped = F.unwrap_udt(vector)
    n_values = F.size(unwrapped["values"])
    dense_indices = F.slice(F.sequence(F.lit(0), n_values), 1, n_values)
    return F.coalesce(unwrapped["indices"], dense_indices), unwrapped["values"]


def stored_entries(vector: Column) -> Column:
    """Return an MLlib vector's stored ``(position, weight)`` pairs, which may include zeros."""
    indices, values = stored_arrays(vector)
    return F.arrays_zip(indices.alias("position"), values.alias("weight"))


def nonzero_positions(vector: Column) -> Column:
    """Return the ascending indices of an MLlib vector's non-zero values, without densifying it."""
    masked_indices = F.zip_with(
        *stored_arrays(vector),
        lambda index, value: F.when(value == 0, -1).otherwise(index),
    )
    return F.array_remove(masked_indices, -1)


def nonzero_weights(vector: Column) -> Column:
    """Return the non-zero values, in the same order as ``nonzero_positions``."""
    return F.array_remove(F.unwrap_udt(vector)["values"], 0.0)
