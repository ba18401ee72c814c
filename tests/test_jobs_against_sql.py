"""Check that every job with a DuckDB reference query returns the same rows as that query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from inkprint.cli import JOBS
from tests.helpers import assert_matches_sql

STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}

# Jobs that must return rows, write files or complete a stream even on empty input tables.
JOBS_SUPPORTING_EMPTY_INPUT = [
    "batch_vs_stream",
    "build_labelled_corpus",
    "clean_vs_raw_length",
    "corpus_hapax_ratio",
    "corpus_word_entropy",
    "export_top_words",
    "feature_describe",
    "load_feature_csv",
    "null_counts",
    "select_best_model",
    "stream_features",
    "stream_ingest_json",
    "stream_output_accuracy",
    "stream_output_metrics",
    "stream_word_counts",
]

CASES = [
    *(("sample", name) for name in STATEMENTS),
    *(("awkward", name) for name in STATEMENTS),
    *(("empty", name) for name in JOBS_SUPPORTING_EMPTY_INPUT),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    data_dirs = {"sample": small_dir, "awkward": odd_dir, "empty": empty_dir}

    def compare(tables, name):
        assert_matches_sql(
            JOBS[name](spark, data_dirs[tables]), data_dirs[tables], STATEMENTS[name]
        )

    cases = [
        t.callspec.params for t in request.session.items if "outcomes" in t.fixturenames
    ]
    futures = {}
    with ThreadPoolExecutor(3) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        for case in cases:
            pool = stream_pool if case["name"].startswith("stream") else batch_pool
            futures[case["tables"], case["name"]] = pool.submit(compare, **case)
    return futures


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference_sql(outcomes, tables, name):
    outcomes[tables, name].result()


@pytest.mark.parametrize(
    "wrong", ["n_texts + 1 AS n_texts", "pct + 1e-6 AS pct", "0 AS label"]
)
def test_assert_matches_sql_detects_small_differences(spark, odd_dir, wrong):
    statement = f"SELECT * REPLACE ({wrong}) FROM ({STATEMENTS['class_distribution']})"
    with pytest.raises(AssertionError):
        assert_matches_sql(
            JOBS["class_distribution"](spark, odd_dir), odd_dir, statement
        )
