"""Test source targets against iterative budget redistribution, and the knapsack solver against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inkprint.llm import mixing
from inkprint.sources.tables import create_small_dataframe
from tests import helpers
from tests.llm.corpora import to_multiset, edge_case_rows, with_clashing_columns

SCHEMA = "doc_id long, source string, tokens long"
RNG = random.Random(3)
SOURCES = ["web"] * 6 + ["Books", "books", "", "é", "\N{GRINNING FACE}", "ﬁ", None]
ROWS = [
    *((i, RNG.choice(SOURCES), RNG.randint(0, 90)) for i in range(900)),
    *((i, "web", 7) for i in range(900, 1_400)),
    *[(1_400, "copies", 5)] * 40,
    (None, "web", 12),
    (1_401, "hollow", None),
    (1_402, "single", 1_000),
]


def reference_targets(rows, budget_factor, max_epochs):
    sizes = Counter()
    for _, source, tokens in rows:
        sizes[source] += tokens or 0
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([3, 1, 2])))
    targets, budget = {}, budget_factor * sizes.total()
    while weights:
        allocations = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source
            for source in weights
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | allocations
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del weights[source]
    return sizes, targets


def build_mix(**options):
    return mixing.Mix(mixing.repeating_weights([3, 1, 2]), **options), F.col("tokens")


@pytest.mark.parametrize("budget_factor", [0.2, 1.5, 5.0])
def test_sources_meet_token_targets(spark, budget_factor):
    docs = with_clashing_columns(create_small_dataframe(spark, ROWS, SCHEMA))
    plan = mixing.plan_mix(docs, *build_mix(budget_factor=budget_factor)).collect()
    (sizes, targets), sampled_tokens = (
        reference_targets(ROWS, budget_factor, 2),
        Counter(),
    )
    assert to_multiset(entry[:3] for entry in plan) == to_multiset(
        (i, source, n or 0) for i, source, n in ROWS
    )
    for entry in plan:
        assert entry.source_size == sizes[entry.source]
        assert entry.target == pytest.approx(targets[entry.source])
        assert 0 <= entry.copies <= (2 if entry.size else 0)
        sampled_tokens[entry.source] += entry.size * entry.copies
    for source, target in targets.items():
        assert abs(sampled_tokens[source] - target) <= {"copies": 3, "single": 500}.get(
            source, 0.5
        )


def test_sampling_depends_on_seed_not_partitioning(spark):
    def collect_plan(docs, seed):
        return to_multiset(mixing.plan_mix(docs, *build_mix(seed=seed)))

    docs = create_small_dataframe(spark, ROWS, SCHEMA)
    baseline = collect_plan(docs, 1)
    with helpers.settings(spark, {"shuffle.partitions": 3}):
        assert (
            collect_plan(
                create_small_dataframe(spark, ROWS[::-1], SCHEMA).repartition(5), 1
            )
            == baseline
        )
    assert collect_plan(docs, 2) != baseline


def test_mix_upsamples_documents_and_excludes_unweighted_sources(spark):
    rows = [(1, "a", 10), (2, "b", 10), (3, None, 10), (4, None, 0)]
    docs = with_clashing_columns(
        create_small_dataframe(spark, rows, SCHEMA)
    ).withColumn("epoch", F.lit("old"))
    config = mixing.Mix(mixing.named_weights({"a": 2, None: 1}))
    corpus = mixing.mix_corpus(docs, config, F.col("tokens"))
    assert " Exchange" not in helpers.physical_plan(corpus)
    assert corpus.columns == docs.columns
    assert to_multiset(corpus.select("doc_id", "epoch")) == to_multiset(
        [(1, 1), (1, 2), (3, 1)]
    )


def test_mix_matches_plan_with_duplicate_rows(spark):
    docs = create_small_dataframe(spark, ROWS * 3, SCHEMA)
    plan = mixing.plan_mix(docs, *build_mix()).collect()
    expected = to_multiset(entry[:3] for entry in plan for _ in range(entry.copies))
    assert any(n_copies % 3 for n_copies in expected.values())
    assert to_multiset(mixing.mix_corpus(docs, *build_mix()).drop("epoch")) == expected


def test_weights_repeat_across_partitions(spark):
    names = [f"s{number:03d}" for number in range(200)] + [None]
    sources = create_small_dataframe(spark, list(zip(names[::-1])), "source string")
    with helpers.settings(spark, {"adaptive.coalescePartitions.enabled": False}):
        weighted_df = mixing.repeating_weights([3, 1, 2])(sources)
    assert to_multiset(weighted_df) == to_multiset(zip(names, cycle([3, 1, 2])))


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 4), max_size=5), st.floats(0, 1)
)
def test_fit_budget_is_optimal_for_small_budgets(size_histogram, budget_fraction):
    sizes, counts = (
        np.array(sorted(size_histogram.items()), dtype=np.int64).reshape(-1, 2).T
    )
    budget = int(budget_fraction * (sizes @ counts))
    selected_counts = mixing.fit_budget(sizes, counts, budget, seed=0)
    min_error = min(
        abs(sizes @ candidate - budget)
        for candidate in product(*map(range, counts + 1))
    )
    assert all(0 <= selected_counts) and all(selected_counts <= counts)
    assert abs(sizes @ selected_counts - budget) == min_error


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    sizes = np.arange(5, 20_000, 3)
    counts = 10**12 // sizes**2
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = mixing.fit_budget(sizes, counts, budget, seed=0)
    assert sizes @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, abs=0.01)


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [text for _, text in edge_case_rows()]
    expected = [len((text or "").encode().split()) for text in texts]
    assert helpers.apply_column_function(spark, mixing.word_count, texts) == expected
