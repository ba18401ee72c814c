"""Mix sources to target weights by sampling whole documents to fit each source's token budget.

A source's target is met with full epochs plus one partial epoch. For the partial epoch, documents
are stratified by exact length. Most of the budget is allocated proportionally, which preserves the
source's length distribution, and a bounded knapsack over the counts fills the remainder. Each
length's quota of documents is then sampled using a seeded hash of their ids.

Planning uses only ids and sizes. The plan is applied to the full rows as one sampling threshold per
source and length.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkprint.functions.draws import uniform
from inkprint.llm.batches import values
from inkprint.llm.rows import pack_rows, unpacked, utf8_bytes
from inkprint.operators.relational import lookup_join
from inkprint.session import checkpoint_reliably, get_shuffle_partitions

KNAPSACK_RESERVE_TOKENS = 1 << 15

WeightsFn = Callable[[DataFrame], DataFrame]
"""Adds ``weight`` to a table that has one row for each ``source``."""

_ROW_NUMBER_BITS = 33


def word_count(text: str | Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        byte_classes = bytes(
            0x20 if bytes([byte]).isspace() else 0x78 for byte in range(256)
        )
        return pa.array(
            [(b" " + t).translate(byte_classes).count(b" x") for t in values(texts)],
            "int64",
        )

    return count_words(utf8_bytes(text))


def named_weights(weights: Mapping[str | None, float]) -> WeightsFn:
    """Return a function that assigns ``weights`` by source name, defaulting to zero."""
    cases = [
        F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def repeating_weights(pattern: Sequence[float]) -> WeightsFn:
    """Return a function that cycles ``pattern`` over sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = sources.orderBy(F.asc_nulls_last("source"))
        ordered = checkpoint_reliably(
            ordered.withColumn("_place", F.monotonically_increasing_id())
        )
        partition_id = F.shiftright("_place", _ROW_NUMBER_BITS).cast("int")
        sizes = dict(ordered.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
        )
        rank = (
            F.get(F.lit(np.array(list(offsets))), partition_id)
            + F.col("_place") % 2**_ROW_NUMBER_BITS
        )
        weight = F.get(
            F.lit(np.array(pattern, dtype=float)), (rank % len(pattern)).cast("int")
        )
        return ordered.withColumn("weight", weight).drop("_place")

    return assign_weights


@dataclass(frozen=True)
class Mix:
    """Settings for splitting ``budget_factor`` times the total tokens by source ``weights``.

    Each target is capped at ``max_epochs`` times its source's size. The excess is redistributed to
    the other sources, or left unallocated if all are capped. Null is treated as a regular source.
    """

    weights: WeightsFn
    budget_factor: float = 1.0
    max_epochs: float = 2.0
    seed: int = 42


def plan_mix(
    docs: DataFrame,
    config: Mix,
    size: Column,
    *,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Return each row's id, source, ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` is a document's token count; null and negative sizes count as zero, and such documents
    get no copies. Duplicate rows count as separate documents. The result is deterministic given the
    ids, sizes and seed, except for tie-breaking between rows that share an id.
    """
    plan = _build_sampling_plan(
        _add_random_draws(docs, config, size, key, source), config
    )
    copies = (F.col("epochs") + F.col("once_more").cast("long")).alias("copies")
    key_columns = [F.col("id").alias(key), F.col("group.source").alias(source)]
    return plan.select(*key_columns, "size", "source_size", "target", copies)


def mix_corpus(
    docs: DataFrame,
    config: Mix,
    size: Column,
    *,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Replicate rows according to ``plan_mix``, adding or overwriting a 1-based ``epoch``."""
    rows = _add_random_draws(docs, config, size, key, source)
    stratum = F.struct("group", "size")
    draw = F.col("draw")
    in_partial_epoch = F.col("once_more")
    cutoff = F.max(F.when(in_partial_epoch, F.struct(draw, "place_in_tie")))
    thresholds = _build_sampling_plan(rows, config).groupBy(
        stratum.alias("cell"), "epochs"
    )
    splits_tie = (F.min(F.when(~in_partial_epoch, draw)) == cutoff["draw"]).alias(
        "splits_tie"
    )
    thresholds = checkpoint_reliably(
        thresholds.agg(F.count("*").alias("count"), cutoff.alias("last"), splits_tie)
    )
    joined = lookup_join(
        rows.withColumn("cell", stratum),
        thresholds,
        "cell",
        spread_by=["draw"],
        key_counts=thresholds,
    )

    flagged = joined.withColumn("once_more", draw <= F.col("last.draw"))
    if thresholds.filter("splits_tie").count():
        # Rows with the same id get the same draw, so break ties at the cutoff by row number.
        is_tied = (F.col("splits_tie") & (draw == F.col("last.draw"))).eqNullSafe(True)
        row_num = F.row_number().over(
            Window.partitionBy("cell").orderBy(F.col("row").cast("string"))
        )
        tied = joined.filter(is_tied).withColumn(
            "once_more", row_num <= F.col("last.place_in_tie")
        )
        flagged = flagged.filter(~is_tied).union(tied)

    copies = F.col("epochs") + F.when(in_partial_epoch, 1).otherwise(0)
    sampled = flagged.filter(copies > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), copies))
    )
    return unpacked(
        sampled.withColumn("row", F.col("row").withField("epoch", F.col("epoch")))
    )


def fit_budget(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: int,
    seed: int,
    reserve: int = KNAPSACK_RESERVE_TOKENS,
) -> np.ndarray:
    """Return the number of documents to sample per size so the total is closest to ``budget``.

    ``sizes`` must be ascending. All but about ``reserve`` tokens are allocated proportionally,
    longest documents first, with each length's unused share carried over to the next. The remainder
    is solved exactly as a knapsack problem.
    """
    quotas = np.zeros_like(counts)
    total = int(sizes @ counts)
    proportional_budget = max(budget - reserve, 0)
    cumulative_tokens = 0
    allocated = 0
    for i in np.flatnonzero(sizes)[::-1]:
        cumulative_tokens += int(sizes[i] * counts[i])
        quotas[i] = min(
            counts[i],
            (proportional_budget * cumulative_tokens // total - allocated) // sizes[i],
        )
        allocated += int(sizes[i] * quotas[i])
    return quotas + _solve_knapsack(sizes, counts - quotas, budget - allocated, seed)


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve bounded subset sum by binary splitting of the counts, trying sizes in seeded order."""
    limit, bundles = 2 * budget, []
    for i in np.random.default_rng(seed).permutation(np.flatnonzero(sizes)):
        remaining = min(counts[i], limit // sizes[i])
        n_docs = 1
        while remaining > 0:
            bundles.append((i, min(n_docs, remaining)))
            remaining, n_docs = remaining - n_docs, 2 * n_docs

    reachable = np.arange(limit + 1) == 0
    last_bundle = np.zeros(limit + 1, dtype=np.int32)
    for bundle_id, (i, n_docs) in enumerate(bundles):
        if reachable[budget]:
            break
        tokens = sizes[i] * n_docs
        new_sums = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_sums], last_bundle[new_sums] = True, bundle_id

    sums = np.flatnonzero(reachable)
    quotas = np.zeros_like(counts)
    nearest_sum = sums[np.argmin(np.abs(sums - budget))]
    while nearest_sum:
        i, n_docs = bundles[last_bundle[nearest_sum]]
        quotas[i] += n_docs
        nearest_sum -= sizes[i] * n_docs
    return quotas


def _add_random_draws(
    docs: DataFrame, config: Mix, size: Column, key: str, source: str
) -> DataFrame:
    """Pack each row with its id, source, size and a seeded uniform ``draw``.

    The source is wrapped in a ``group`` struct to make it a null-safe join key.
    """
    return pack_rows(
        docs,
        id=F.col(key),
        group=F.struct(F.col(source).alias("source")),
        size=F.greatest(size.cast("long"), F.lit(0)),
        draw=uniform([key], config.seed, "mix"),
    )


def _build_sampling_plan(packed_rows: DataFrame, config: Mix) -> DataFrame:
    """Compute full ``epochs`` per document and flag the lowest draws with ``once_more``."""
    n_buckets = get_shuffle_partitions(packed_rows.sparkSession)
    rows = checkpoint_reliably(
        packed_rows.drop("row").withColumn("slice", F.floor(F.col("draw") * n_buckets))
    )
    length_counts = rows.groupBy("group", "size").agg(F.count("*").alias("n_docs"))
    quotas = _allocate_quotas(
        length_counts.join(_compute_source_targets(rows, config), "group"), config.seed
    )

    # Bucket by draw to avoid ranking a whole (source, length) stratum in one window partition.
    buckets = (
        rows.groupBy("group", "size", "slice").count().join(quotas, ["group", "size"])
    )
    running_count = F.sum("count").over(
        Window.partitionBy("group", "size").orderBy("slice")
    )
    buckets = buckets.withColumn(
        "quota", F.col("quota") - running_count + F.col("count")
    )
    draw_window = Window.partitionBy("group", "size", "slice").orderBy("draw")
    row_num = F.row_number().over(draw_window)
    return rows.join(buckets, ["group", "size", "slice"]).withColumns(
        {
            "once_more": row_num <= F.col("quota"),
            "place_in_tie": row_num - F.rank().over(draw_window) + 1,
        }
    )


def _compute_source_targets(rows: DataFrame, config: Mix) -> DataFrame:
    """Compute each group's ``source_size`` and allocate its ``target`` by water-filling.

    The tokens per unit of weight increase until the budget is allocated or all sources are capped.
    """
    sizes = rows.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = checkpoint_reliably(
        config.weights(sizes.withColumn("source", F.col("group.source")))
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (config.budget_factor * total - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = F.least(weight * level, cap)
            return sources.select("group", "source_size", target.alias("target"))
        level = next_level


def _allocate_quotas(length_counts: DataFrame, seed: int) -> DataFrame:
    """Compute the full ``epochs`` and partial-epoch document ``quota`` per source and length.

    A task holds one source's distinct lengths: at most about ``sqrt(2n)`` for ``n`` tokens.
    """

    @F.arrow_udf("array<long>")
    def compute_quotas(
        sizes: pa.Array, counts: pa.Array, budgets: pa.Array
    ) -> pa.Array:
        sources = zip(values(sizes), values(counts), values(budgets), strict=True)
        source_quotas = [
            fit_budget(np.array(s), np.array(c), budget, seed)
            for s, c, budget in sources
        ]
        return pa.array(source_quotas, pa.list_(pa.int64()))

    strata = F.sort_array(F.collect_list(F.struct("size", "n_docs"))).alias("cells")
    sources = length_counts.groupBy("group", "source_size", "target").agg(strata)
    target_tokens = F.round("target").cast("long")
    epoch_tokens = F.greatest("source_size", F.lit(1))
    source_quotas = sources.withColumns(
        {
            "size": F.col("cells.size"),
            "quota": compute_quotas(
                "cells.size", "cells.n_docs", target_tokens % epoch_tokens
            ),
        }
    )
    per_length = F.inline(F.arrays_zip("size", "quota"))
    quotas = source_quotas.select("group", "source_size", "target", per_length)
    epochs = F.when(
        F.col("size") > 0, F.call_function("div", target_tokens, epoch_tokens)
    ).otherwise(0)
    return quotas.withColumn("epochs", epochs)
