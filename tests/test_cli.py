"""Tests for the CLI, run against the shared test SparkSession."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from inkprint import cli
from tests.helpers import write_inbox_files


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)


def test_passes_options_to_job_and_does_not_overwrite_output(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    args = [
        "stratified_split",
        odd_dir,
        "--work-dir",
        str(tmp_path),
        "--output",
        output_dir,
    ]
    cli.main([*args, "--shares", "0", "1"])
    assert {row.split_name for row in spark.read.parquet(output_dir).collect()} == {
        "val"
    }
    assert (tmp_path / "stages" / "split_val").is_dir()
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(args)


def test_passes_stream_settings_to_job(tmp_path, capsys):
    write_inbox_files(tmp_path, ["{}"] * 4)
    cli.main(
        [
            "stream_progress_log",
            "",
            "--json-dir",
            str(tmp_path),
            "--files-per-batch",
            "2",
        ]
    )
    assert "|4|4|2|" in capsys.readouterr().out.replace(" ", "")


def test_rejects_unsupported_job_options(odd_dir):
    with pytest.raises(SystemExit):
        cli.main(["null_counts", odd_dir, "--force"])
