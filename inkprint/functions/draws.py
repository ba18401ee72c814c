"""Deterministic pseudo-random values derived from a row's key.

``rand``, ``sample`` and ``randomSplit`` depend on row order and partitioning, so their results can
change when a task is recomputed or a table is rewritten. A hash of the key is stable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Hash the key to a uniform value in [0, 1). Different salts give independent values."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)
    return F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )
