"""Descriptive statistics of a corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkprint.functions.numbers import round_half_up
from inkprint.functions.tokens import quick_word_count

# The type-token ratio is not meaningful for texts with this many words or fewer.
TTR_MIN_WORDS = 5


def null_counts(df: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column."""
    return df.agg(*[F.count_if(df[c].isNull()).alias(c) for c in df.columns])


def percent(part: Column, total: Column, decimals: int = 2) -> Column:
    """Return ``part`` as a rounded percentage of ``total``."""
    return F.round(100 * part / total, decimals)


def compute_group_percentages(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's row count (``n_texts``) and percentage of all rows (``pct``)."""
    counts_df = df.groupBy(*group_cols).agg(F.count("*").alias("n_texts"))
    return counts_df.withColumn(
        "pct", percent(F.col("n_texts"), df.agg(F.count("*")).scalar())
    )


def with_lengths(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_chars`` and the approximate word count ``n_words``; both are null for null text."""
    return df.withColumns(
        {"n_chars": F.length(text), "n_words": quick_word_count(F.col(text))}
    )


def compute_length_stats(lengths_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate ``with_lengths`` output into ``n_texts`` and avg/min/max/std lengths per group."""
    agg_funcs = {"avg": F.avg, "min": F.min, "max": F.max, "std": F.stddev_samp}
    return lengths_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_texts"),
        *[
            agg_func(f"n_{unit}").alias(f"{name}_{unit}")
            for unit in ("chars", "words")
            for name, agg_func in agg_funcs.items()
        ],
    )


def pivot_mean(
    df: DataFrame,
    index: str,
    pivot_col: str,
    values: Sequence[str],
    measure: Column,
    decimals: int,
) -> DataFrame:
    """Pivot on the given ``values`` of ``pivot_col``, computing the rounded mean of ``measure``."""
    measure_df = df.select(index, pivot_col, measure.alias("_measure"))
    means = [
        F.avg(F.when(F.col(pivot_col) == value, F.col("_measure"))) for value in values
    ]
    agg_exprs = [
        F.round(mean, decimals).alias(v) for mean, v in zip(means, values, strict=True)
    ]
    return measure_df.groupBy(index).agg(*agg_exprs)


def compute_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n_bins: Column
) -> DataFrame:
    """Compute an equal-width histogram of an integer column per group, including empty bins.

    A single scan counts the distinct values; each group's min, max and bins are derived from those
    counts. ``n_bins`` may depend on ``group_cols``. Returns ``bin``, ``bin_start``, ``bin_end``
    and ``n_texts`` for each group.
    """
    group_window = Window.partitionBy(*group_cols)
    # Drop nulls after aggregating; filtering first would make Catalyst compute the value twice.
    value_counts_df = (
        df.select(*group_cols, F.col(value_col).cast("long").alias("_value"))
        .groupBy(*group_cols, "_value")
        .agg(F.count("_value").alias("count"))
        .filter(F.col("count") > 0)
        .withColumn("_low", F.min("_value").over(group_window))
        .withColumn("_span", F.max("_value").over(group_window) - F.col("_low"))
    )
    low, span = F.col("_low"), F.col("_span")
    raw_bin = F.call_function(
        "div", n_bins * (F.col("_value") - low), F.greatest(span, F.lit(1))
    )
    bin_counts_df = (
        value_counts_df.groupBy(
            *group_cols,
            low,
            span,
            F.least(raw_bin, n_bins - 1).cast("int").alias("bin"),
        )
        .agg(F.sum("count").alias("count"))
        .groupBy(*group_cols, low, span)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "_filled"
            )
        )
    )
    bin_index = F.col("bin")
    return bin_counts_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), n_bins - 1))
    ).select(
        *group_cols,
        bin_index,
        (low + bin_index * span / n_bins).alias("bin_start"),
        (low + (bin_index + 1) * span / n_bins).alias("bin_end"),
        F.ifnull(F.col("_filled")[bin_index], F.lit(0)).alias("n_texts"),
    )


def compute_type_token_ratios(
    df: DataFrame, words: Column, group_cols: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Compute ``mean_ttr``, population ``std_ttr`` and ``n_docs`` per group.

    Texts with ``TTR_MIN_WORDS`` words or fewer are excluded.
    """
    n_words = F.size("_words")
    ratio = F.when(
        n_words > TTR_MIN_WORDS, F.array(F.size(F.array_distinct("_words")) / n_words)
    )
    ratios_df = df.select(*group_cols, words.alias("_words")).select(
        *group_cols, F.explode(ratio).alias("ttr")
    )
    mean, stddev = F.avg("ttr"), F.stddev_pop("ttr")
    if decimals is not None:
        mean = round_half_up(mean, decimals)
        stddev = round_half_up(stddev, decimals)
    return ratios_df.groupBy(*group_cols).agg(
        mean.alias("mean_ttr"), stddev.alias("std_ttr"), F.count("*").alias("n_docs")
    )


def describe(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max per group and ``feature``.

    All features are aggregated in one pass, and only the result is unpivoted to long format.
    """
    agg_funcs = {
        "n_values": F.count,
        "mean_value": F.avg,
        "std_value": F.stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }

    def summarize_feature(feature: str) -> Column:
        value = F.col(feature).cast("double")
        agg_exprs = [
            agg_func(value).alias(name) for name, agg_func in agg_funcs.items()
        ]
        return F.struct(F.lit(feature).alias("feature"), *agg_exprs)

    wide_df = df.groupBy(*group_cols).agg(
        F.array(*map(summarize_feature, features)).alias("_summaries")
    )
    return wide_df.select(*group_cols, F.inline("_summaries"))
