"""Deterministic sampling and train/validation/test splits.

In all functions, ``key`` names the columns that identify a row. A row's assignment depends only
on its key and the seed, never on the order or partitioning of the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkprint.functions.draws import uniform
from inkprint.operators.corpus import filter_labelled
from inkprint.operators.profile import percent
from inkprint.operators.relational import union_all
from inkprint.schema import MACHINE, SEED, SPLITS

# An exact split hashes each class into this many equal-width buckets and ranks at most two.
RANDOM_BUCKETS = 1 << 16


@dataclass(frozen=True)
class Shares:
    """Target ratios of the train and validation sets; the test set gets the remainder."""

    train: float = 0.70
    val: float = 0.15

    def __post_init__(self) -> None:
        if not (self.train >= 0 and self.val >= 0 and self.ends[1] <= 1):
            raise ValueError(
                f"Shares must be non-negative and sum to at most 1: {self}"
            )

    @property
    def ends(self) -> tuple[Fraction, Fraction]:
        """Cumulative upper bounds of the train and validation sets, between 0 and 1."""
        train, val = (
            Fraction(ratio).limit_denominator() for ratio in (self.train, self.val)
        )
        return train, train + val


DEFAULT_SPLIT_RATIOS = Shares()


def sample(
    rows: DataFrame, key: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample each row independently with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    return rows.filter(uniform(key, seed, "sample") < fraction)


def sample_bottom_k(
    rows: DataFrame, random_value: Column, k: int, n_rows: int
) -> DataFrame:
    """Return the ``k`` of ``n_rows`` rows with the lowest uniform ``random_value``.

    A pre-filter with a wide safety margin leaves about ``2 * k`` rows to sort, regardless of the
    number of tasks.
    """
    return (
        rows.filter(random_value * n_rows < 2 * k + 100).orderBy(random_value).limit(k)
    )


def stratified_sample(
    rows: DataFrame, key: Sequence[str], max_rows: int, seed: int = SEED
) -> DataFrame:
    """Return at most ``max_rows`` labelled rows, using a proportional bottom-k sample per class."""
    random_value = uniform(key, seed, "bounded sample")
    label = F.col("label")
    class_sizes = dict(filter_labelled(rows).groupBy(label).count().collect())
    n_rows = sum(class_sizes.values())
    is_sampled = F.lit(False)
    for label_value, size in class_sizes.items():
        quota = (
            1 + (max_rows - len(class_sizes)) * size // n_rows
            if n_rows > max_rows
            else size
        )
        random_values_df = rows.filter(label == label_value).select(
            random_value.alias("draw")
        )
        bottom_k_df = sample_bottom_k(random_values_df, F.col("draw"), quota, size)
        is_sampled |= (label == label_value) & (
            random_value <= bottom_k_df.agg(F.max("draw")).first()[0]
        )
    return rows.filter(is_sampled)


def head_per_class(
    rows: DataFrame, key: Sequence[str], quotas: Mapping[int, int]
) -> DataFrame:
    """Return the first ``quotas[label]`` rows per label by key. Each task keeps only that many."""
    return union_all(
        rows.filter(F.col("label") == label).orderBy(*key).limit(quota)
        for label, quota in quotas.items()
    )


def random_split(
    rows: DataFrame,
    key: Sequence[str],
    shares: Shares = DEFAULT_SPLIT_RATIOS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each labelled row a random ``split_name``, independently and without a shuffle.

    Every class, like any other subset, matches the target ratios up to sampling noise.
    """
    random_value = uniform(key, seed, "split")
    train_end, val_end = map(float, shares.ends)
    return filter_labelled(rows).withColumn(
        "split_name", _split_name(random_value >= train_end, random_value >= val_end)
    )


def exact_split(
    rows: DataFrame,
    key: Sequence[str],
    shares: Shares = DEFAULT_SPLIT_RATIOS,
    seed: int = SEED,
) -> DataFrame:
    """Stratify labelled rows into splits of exact size, adding ``class_size`` and ``split_name``.

    Equivalent to sorting each class by a random value, but avoids the full sort. Row counts per
    bucket locate the buckets containing the two split boundaries. Only those are ranked, and all
    other rows are assigned by comparison with the two boundary rows.
    """
    random_value = uniform(key, seed, "split")
    sort_key = F.struct(random_value.alias("_draw"), *key)
    bucketed_df = filter_labelled(rows).select(
        "label",
        F.floor(random_value * RANDOM_BUCKETS).alias("_slice"),
        sort_key.alias("_order"),
    )

    class_size = F.col("class_size")
    bucket_start = F.col("_before")
    bucket_size = F.col("count")
    val_start, test_start = (
        F.call_function("div", class_size * end.numerator, F.lit(end.denominator))
        for end in shares.ends
    )
    class_window = Window.partitionBy("label")
    bucket_end = bucket_start + bucket_size - 1
    boundary_buckets_df = (
        bucketed_df.groupBy("label", "_slice")
        .count()
        .withColumn("class_size", F.sum(bucket_size).over(class_window))
        .withColumn(
            "_before",
            F.sum(bucket_size).over(class_window.orderBy("_slice")) - bucket_size,
        )
        .filter(
            F.least(val_start, class_size - 1).between(bucket_start, bucket_end)
            | test_start.between(bucket_start, bucket_end)
        )
    )

    # Both broadcasts are bounded: two buckets and one boundaries row for each of the two classes.
    rank = F.row_number().over(Window.partitionBy("label", "_slice").orderBy("_order"))
    boundaries_df = (
        bucketed_df.join(F.broadcast(boundary_buckets_df), ["label", "_slice"])
        .withColumn("_place", bucket_start + rank - 1)
        .groupBy("label", "class_size")
        .agg(
            F.max(F.when(F.col("_place") == val_start, F.col("_order"))).alias(
                "_first_val"
            ),
            F.max(F.when(F.col("_place") == test_start, F.col("_order"))).alias(
                "_first_test"
            ),
        )
    )
    split_name = _split_name(
        sort_key >= F.col("_first_val"), sort_key >= F.col("_first_test")
    )
    joined_df = filter_labelled(rows).join(F.broadcast(boundaries_df), "label")
    return joined_df.select(*rows.columns, "class_size", split_name.alias("split_name"))


def _split_name(is_past_train: Column, is_past_val: Column) -> Column:
    train, val, test = SPLITS
    return F.when(is_past_val, test).when(is_past_train, val).otherwise(train)


def filter_by_split(rows: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return rows.filter(F.col("split_name").isin(*split_names))


def get_train_val_test(rows: DataFrame) -> list[DataFrame]:
    """Return the train, validation and test DataFrames, in that order."""
    return [filter_by_split(rows, name) for name in SPLITS]


def compute_class_balance(rows: DataFrame) -> DataFrame:
    """Compute each split's row count and machine-class percentage, ignoring unlabelled rows."""
    counts_df = rows.groupBy("split_name").agg(
        F.count("label").alias("n_rows"),
        F.count_if(F.col("label") == MACHINE).alias("n_machine"),
    )
    machine_pct = percent(F.col("n_machine"), F.col("n_rows"), decimals=1)
    return counts_df.filter(F.col("n_rows") > 0).withColumn("machine_pct", machine_pct)
