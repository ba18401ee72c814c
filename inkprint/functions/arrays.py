"""Array expressions that Spark does not provide."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Spark's subexpression elimination does not apply inside lambdas: an array referenced in a lambda
    is recomputed for every element, which takes quadratic time on long texts.
    """
    return F.transform(F.array(value), func)[0]


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Apply ``func`` to each array element and sum the results in double precision."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + func(x.cast("double")))


def run_lengths(values: Column) -> Column:
    """Return the length of each run of equal elements (value counts, if the array is sorted)."""

    def find_run_ends(items: Column) -> Column:
        ends = F.transform(
            items,
            lambda item, i: F.when(item == F.get(items, i + 1), 0).otherwise(i + 1),
        )
        return F.array_remove(ends, 0)

    def ends_to_lengths(ends: Column) -> Column:
        return F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(0))
        )

    return let(let(values, find_run_ends), ends_to_lengths)
