"""Test the jobs and the pipeline end to end on sample, edge-case and empty datasets."""

from __future__ import annotations

import os
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from inkprint.llm import jobs, jobs_sql
from inkprint.sources.tables import read_table
from inkprint.sources.workspace import Workspace
from tests import odd_tables
from tests.helpers import assert_matches_sql, get_modification_times, read_table_rows
from tests.llm.corpora import CLASHING_NAMES, to_multiset, edge_case_rows, generate_text
from tests.test_lost_executors import losing_the_executor

STATEMENTS = {
    jobs.exact_duplicates: jobs_sql.EXACT_DUPLICATES,
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_CONTAMINATION,
    jobs.archive_pages: jobs_sql.ARCHIVED_PAGES,
}

# Synthetic documents; "slarvo" is an invented insult.
LONG = generate_text(4_000, 500)
ROWS = [
    *edge_case_rows(),
    *((i, generate_text(30, i) + " slarvo" * (i % 4 == 0)) for i in range(100)),
    (100, f"{generate_text(30, 100)} you Slarvo!"),
    (101, generate_text(30, 1).encode().upper().decode()),
    (102, LONG),
    (103, f"{LONG} more"),
    (104, f"{generate_text(30, 104)} {generate_text(12, 600)}"),
]


def tables(rows):
    ids, texts = zip(*rows, strict=True)
    sources = [[None, "web", "books"][len(text or "") % 3] for text in texts]
    extra_columns = {name: [name] * len(rows) for name in CLASHING_NAMES}
    return {
        "documents": pa.table(
            {"doc_id": ids, "text": texts, "source": sources, **extra_columns}
        ),
        "labels": pa.table(
            {"doc_id": range(100), "toxic": [int(i % 4 == 0) for i in range(100)]}
        ),
        "benchmark": pa.table({"item_id": [1], "text": [generate_text(20, 600)]}),
        "pages": pa.table({"page_id": ids, "url": sources, "html": texts}),
    }


@pytest.fixture(scope="module")
def no_rows_dir(tmp_path_factory):
    empty_tables = {name: table.slice(0, 0) for name, table in tables(ROWS).items()}
    return odd_tables.write(tmp_path_factory.mktemp("no_rows"), empty_tables)


@pytest.mark.parametrize("job", [*jobs.JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, no_rows_dir, job):
    assert job(spark, no_rows_dir).collect() == []


@pytest.mark.parametrize("job", STATEMENTS)
def test_jobs_match_reference_sql(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), small_dir, STATEMENTS[job])


def test_tokenizer_dir_accepts_uri(spark, tiny_dir, monkeypatch):
    expected = to_multiset(jobs.document_tokens(spark, tiny_dir))
    monkeypatch.setenv(
        "TOKENIZER_DIR", Path(os.environ["TOKENIZER_DIR"]).resolve().as_uri()
    )
    assert to_multiset(jobs.document_tokens(spark, tiny_dir)) == expected


def test_detects_toxicity_in_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_dir, "labels")
    }
    rows = jobs.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.8
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.01
    )


def test_held_out_labels_are_excluded_from_training(spark, tiny_dir):
    docs, labels = (
        read_table(spark, tiny_dir, name) for name in ("documents", "labels")
    )
    assert not jobs.fit_toxicity(docs, labels.filter(jobs.is_held_out())).weights


def test_each_pipeline_stage_removes_expected_rows(spark, tmp_path):
    data_dir = odd_tables.write(tmp_path / "data", tables(ROWS))
    work_dir = tmp_path / "work"
    mixed_df = corpus_pipeline.run(spark, data_dir, work_dir)
    docs, removed_ids = read_table(spark, data_dir, "documents"), []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = Workspace(spark, work_dir).load_stage(name)
        assert stage_df.schema == docs.schema
        assert to_multiset(stage_df) <= to_multiset(docs)
        removed_ids.append(
            Counter(
                row[0] for row in (to_multiset(docs) - to_multiset(stage_df)).elements()
            )
        )
        docs = stage_df
    toxic = range(0, 101, 4)
    exact_duplicates = [1, -2, None, -6, -10]
    near_duplicates = [103, -1]
    contaminated = [104]
    assert removed_ids == list(
        map(Counter, (toxic, exact_duplicates, near_duplicates, contaminated))
    )

    def count_words(df):
        return sum(len(row.text.encode().split()) for row in df.collect())

    assert to_multiset(mixed_df.drop("epoch")) <= to_multiset(docs) + to_multiset(docs)
    assert (
        abs(count_words(mixed_df) - 1.5 * count_words(docs))
        <= len(dict(ROWS)[-9].split()) / 2
    )
    mtimes_before = get_modification_times(work_dir)
    assert to_multiset(corpus_pipeline.run(spark, data_dir, work_dir)) == to_multiset(
        mixed_df
    )
    assert get_modification_times(work_dir) == mtimes_before


def test_stages_are_not_reused_across_data_dirs(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("all", lambda _, docs, __: docs)])
    other_dir = odd_tables.write(tmp_path / "data", tables(ROWS))
    work_dir = tmp_path / "work"
    corpus_pipeline.run(spark, tiny_dir, work_dir)
    assert to_multiset(
        corpus_pipeline.run(spark, other_dir, work_dir)["doc_id", "text"]
    ) == to_multiset(ROWS)


@pytest.mark.parametrize(
    "job", [jobs.near_duplicates, jobs.source_mix, jobs.archive_pages]
)
def test_jobs_recover_from_lost_shuffle_output(spark, tiny_dir, job):
    expected = to_multiset(job(spark, tiny_dir))
    with losing_the_executor(spark):
        assert to_multiset(job(spark, tiny_dir)) == expected


def test_cli_runs_without_package_installed_on_workers(tiny_dir, tmp_path):
    root = str(Path(corpus_pipeline.__file__).parent)
    script = f"import sys; sys.path.append({root!r}); import inkprint.llm.__main__ as m; m.main()"
    submit_args = f"--conf spark.ui.enabled=false --conf spark.checkpoint.dir={tmp_path} pyspark-shell"
    environment = {**os.environ, "PYTHONPATH": "", "PYSPARK_SUBMIT_ARGS": submit_args}
    arguments = ["exact_duplicates", tiny_dir, "result", "--master", "local[1]"]
    command = [sys.executable, "-c", script, *arguments]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
    assert pq.read_table(tmp_path / "result").num_rows == len(
        read_table_rows(tiny_dir, "documents")
    )
