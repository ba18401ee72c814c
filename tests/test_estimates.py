"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from inkprint.plans import evaluation, exploration, vocabulary
from tests import brute_force
from tests.helpers import read_table_rows


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_vocabulary_sizes(spark, data_dir):
    counts_by_journal = defaultdict(Counter)
    for row in read_table_rows(data_dir, "abstracts"):
        counts_by_journal[row["journal_id"]].update(brute_force.words(row["text"]))
    estimates = vocabulary.approx_vocabulary_by_journal(spark, data_dir).collect()
    assert len(estimates) == len(counts_by_journal)
    for journal_id, n_tokens, approx_types in estimates:
        n_types = len(counts_by_journal[journal_id])
        assert n_tokens == counts_by_journal[journal_id].total()
        assert abs(approx_types - n_types) <= (max(3, n_types / 10) if n_types else 0)


def test_approx_length_percentiles(spark, data_dir):
    lengths_by_source = defaultdict(list)
    for row in read_table_rows(data_dir, "abstracts"):
        if row["text"] is not None:
            lengths_by_source[row["source_model"]].append(len(row["text"]))
    estimates = exploration.approx_length_quantiles(spark, data_dir).collect()
    assert (
        len({row[:2] for row in estimates})
        == len(estimates)
        == 6 * len(lengths_by_source)
    )
    for source, pct, n, n_chars in estimates:
        lengths = sorted(lengths_by_source[source])
        ranks = range(
            bisect_left(lengths, n_chars) + 1, bisect_right(lengths, n_chars) + 1
        )
        assert n == len(lengths)
        assert min(abs(rank - n * pct / 100) for rank in ranks) <= n / 1000 + 1


def test_approx_frequent_bigrams(spark, data_dir):
    texts = [row["text_clean"] for row in read_table_rows(data_dir, "feature_rows")]
    counts = Counter(
        " ".join(pair) for text in texts for pair in pairwise(brute_force.terms(text))
    )
    n = counts.total()
    estimates = vocabulary.approx_frequent_bigrams(spark, data_dir).collect()
    assert {row.bigram for row in estimates} >= {
        b for b, c in counts.items() if c >= n / 5_000
    }
    for bigram, approx_count, n_bigrams in estimates:
        assert n_bigrams == n
        assert counts[bigram] >= n / 10_000
        assert abs(approx_count - counts[bigram]) <= n / 10_000


def assert_auc_close(approx_df, exact_df):
    expected = {row[:-1]: row.roc_auc for row in exact_df.collect()}
    assert {r[:-1]: r.approx_auc for r in approx_df.collect()} == pytest.approx(
        expected, abs=1e-3
    )


def test_approx_roc_auc(spark, data_dir):
    approx_df = evaluation.approx_roc_auc(spark, data_dir)
    assert_auc_close(approx_df, evaluation.roc_auc(spark, data_dir))


def test_sampled_type_token_ratio(spark, small_dir):
    exact = {
        row.label: row for row in exploration.ttr_by_class(spark, small_dir).collect()
    }
    sampled = exploration.sampled_ttr_by_class(spark, small_dir).collect()
    assert len(sampled) == 2
    for label, n_sampled, mean_ttr in sampled:
        n = exact[label].n_docs
        assert abs(n_sampled - n / 2) <= 2.5 * math.sqrt(n)
        assert abs(mean_ttr - exact[label].mean_ttr) <= 5 * exact[
            label
        ].std_ttr / math.sqrt(n)
