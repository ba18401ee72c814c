"""Generic relational operators optimized for skewed data and expensive expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 1_000_000

_ROW_OVERHEAD_BYTES = 48


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on an expensive derived column without evaluating it twice.

    Catalyst pushes a plain filter below the projection by inlining the column's whole
    expression. Using a generator prevents this predicate pushdown.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(0))))).drop(
        "_kept"
    )


def explode_computed(
    df: DataFrame, keep_cols: Sequence[str], values: Column, output_col: str
) -> DataFrame:
    """Explode an expensive derived array without evaluating it twice, dropping null elements.

    With a plain ``explode``, Catalyst infers a non-empty filter and inlines the array into it.
    """
    return df.select(*keep_cols, F.explode_outer(values).alias(output_col)).filter(
        F.col(output_col).isNotNull()
    )


def explode_dimensions(df: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per dimension, adding ``dimension`` and a string ``group_value``."""
    dimension_structs = [
        F.struct(
            F.lit(name).alias("dimension"), value.cast("string").alias("group_value")
        )
        for name, value in dimensions.items()
    ]
    return df.select("*", F.inline(F.array(*dimension_structs)))


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark's window group limit keeps only ``k`` rows per group and task before the shuffle, so a
    large group never lands in a single task. That optimization is disabled for large ``k``, in
    which case groups are first reduced to their top ``k`` rows per hash bucket.
    """
    spark = df.sparkSession

    def rank_and_limit(
        candidates_df: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= k
        )

    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        bucket = F.pmod(
            F.xxhash64(*df.columns), F.lit(spark.sparkContext.defaultParallelism)
        )
        df = rank_and_limit(df, [*group_cols, bucket])
    return rank_and_limit(df, group_cols)


def find_hot_keys(df: DataFrame, key: str, weight: Column, threshold: int) -> DataFrame:
    """Return the hash (``_hot``) and total weight (``_weight``) of keys above ``threshold``.

    The result is capped so it can be broadcast. Keys beyond the cap are treated as non-skewed.
    """
    key_weights_df = df.groupBy(F.xxhash64(key).alias("_hot")).agg(
        F.sum(weight).alias("_weight")
    )
    hot_keys_df = key_weights_df.filter(F.col("_weight") > threshold)
    return F.broadcast(
        hot_keys_df.orderBy(F.desc("_weight"), "_hot").limit(MAX_HOT_KEYS)
    )


def split_hot_groups(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows from groups larger than ``max_rows`` and all remaining rows."""
    hot_keys_df = find_hot_keys(df, key, F.lit(1), max_rows)
    is_hot = F.xxhash64(key) == F.col("_hot")
    return df.join(hot_keys_df, is_hot, "left_semi"), df.join(
        hot_keys_df, is_hot, "left_anti"
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a flat-schema DataFrame as the build side of a join."""
    column_sizes = [
        F.ifnull(F.octet_length(df[c].cast("string")), F.lit(0)) for c in df.columns
    ]
    return df.agg(F.sum(sum(column_sizes, F.lit(_ROW_OVERHEAD_BYTES)))).first()[0] or 0


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    *,
    spread_by: Sequence[str],
    key_counts: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join ``df`` to a lookup table of any size, salting hot keys to handle heavy skew.

    Each hot key gets a number of salts proportional to its row count. Its rows are assigned a salt
    by hashing ``spread_by``, and only the lookup rows of hot keys are replicated. Pass precomputed
    ``key_counts`` (``join_key``, ``count``) to avoid an extra scan.
    """
    weights_df, weight = (
        (df, F.lit(1)) if key_counts is None else (key_counts, F.col("count"))
    )
    hot_keys_df = find_hot_keys(weights_df, join_key, weight, rows_per_salt)
    n_salts = F.ifnull(F.ceil(F.col("_weight") / rows_per_salt), F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            hot_keys_df, F.xxhash64(join_key) == F.col("_hot"), "left"
        )
        return joined_df.select(*side_df.columns, salt.alias("_salt"))

    left_df = add_salt(df, F.pmod(F.xxhash64(*spread_by), n_salts))
    right_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left_df.join(right_df, [join_key, "_salt"], "left").drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    *,
    spread_by: Sequence[str],
    key_counts: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join by broadcast if the lookup table's estimated size fits, else by ``salted_join``."""
    if estimate_size_bytes(lookup_df) <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), join_key, "left")
    return salted_join(
        df,
        lookup_df,
        join_key,
        spread_by=spread_by,
        key_counts=key_counts,
        rows_per_salt=rows_per_salt,
    )
