"""Streams over several micro-batches and restarts. All records are made up for the tests."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from inkprint.operators.cleaning import Stemmer
from inkprint.operators.dictionary import MAX_INLINE_WORDS
from inkprint.plans import streams, streams_sql
from inkprint.sources import files
from inkprint.sources.tables import read_table, table_path
from inkprint.sources.workspace import Workspace
from inkprint.streaming import inbox
from inkprint.streaming.outputs import (
    STATE_STORE_PROVIDER_KEY,
    BatchFolders,
    ParquetAppendSink,
    RunningTotalsSink,
)
from inkprint.streaming.runner import StreamSettings
from tests import odd_tables
from tests.helpers import (
    assert_matches_sql,
    write_inbox_files,
    read_report_rows,
    get_modification_times,
)


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (streams.stream_ingest_json, "stream_inbox"),
        (streams.stream_preprocess, "stream_inbox"),
        (streams.stream_features, "stream_inbox"),
        (streams.stream_word_counts, "stream_inbox"),
        (streams.stream_accuracy_by_hour, "stream_outputs"),
    ],
)
def test_instalments_and_a_replay_add_up_to_the_whole(
    spark, odd_dir, tmp_path, job, source
):
    tables = odd_tables.build_tables()
    rows = tables.pop(source)
    data_dir = odd_tables.write(tmp_path / "data", tables)
    work_dir = tmp_path / "work"
    watched = tmp_path / "data" / f"{source}.parquet"
    watched.mkdir()
    one_by_one = StreamSettings(files_per_batch=1)

    def arrive(part):
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), watched / f"{part}.parquet"
        )

    arrive(0)
    arrive(1)
    job(spark, data_dir, work_dir, settings=one_by_one)
    # As after a crash: the second batch is written, but not recorded as done.
    for commit in work_dir.glob("streams/*/checkpoint/commits/*1*"):
        commit.unlink()
    arrive(2)
    job(spark, data_dir, work_dir, settings=one_by_one)

    (output,) = work_dir.glob("streams/*/output")
    before = get_modification_times(output)
    result = job(spark, data_dir, work_dir, settings=one_by_one)
    assert get_modification_times(output) == before
    assert_matches_sql(result, odd_dir, getattr(streams_sql, job.__name__.upper()))


def test_a_folder_of_json_files_is_parsed_and_left_in_place(spark, tmp_path):
    folder = tmp_path / "inbox"
    write_inbox_files(folder, ['{\n  "text": "a",\n  "label": 1\n}\n', '{"text": "cut'])
    (folder / "other name.json").write_text('{"text": "b"}')
    rows = streams.stream_ingest_json(spark, "", json_dir=str(folder)).collect()
    by_text = {row.text: row for row in rows}
    assert by_text["a"] == (0, "a", 1, None, None, False)
    assert by_text[None] == (1, None, None, None, None, True)
    assert by_text["b"].file_no not in (None, 0, 1)
    assert len(list(folder.iterdir())) == 3


def test_old_and_empty_files_get_exactly_one_row(spark, tmp_path):
    folder = tmp_path / "in box"

    def run():
        stored = streams.stream_ingest_json(
            spark, "", tmp_path / "work", json_dir=str(folder)
        )
        return sorted(
            (row.file_no, row.text, row.malformed) for row in stored.collect()
        )

    write_inbox_files(folder, ['{"text": "new"}', ""])
    assert run() == [(0, "new", False), (1, None, True)]
    write_inbox_files(folder, ['{"text": "old"}'], first_number=2)
    os.utime(folder / "record_000002.json", (time.time() - 30 * 86_400,) * 2)
    assert run() == run() == [(0, "new", False), (1, None, True), (2, "old", False)]


def test_source_options_reach_spark(spark, tmp_path):
    write_inbox_files(tmp_path, ["{}"] * 3)
    only_the_last = StreamSettings(source_options={"pathGlobFilter": "*2.json"})
    stored = streams.stream_ingest_json(
        spark, "", json_dir=str(tmp_path), settings=only_the_last
    )
    assert [row.file_no for row in stored.collect()] == [2]


def test_the_progress_log_counts_each_file_once(spark, tmp_path):
    write_inbox_files(tmp_path / "inbox", ["{}", "broken"] * 12 + ["{}"])
    summary = streams.stream_progress_log(
        spark, "", tmp_path, json_dir=str(tmp_path / "inbox")
    )
    assert summary.collect() == [(25, 25, 3)]
    log = read_report_rows(tmp_path, "stream_progress_log")
    assert list(log[0]) == [
        "elapsed_s",
        "batch_id",
        "input_rows",
        "input_rps",
        "proc_rps",
    ]
    assert [(r["batch_id"], r["input_rows"]) for r in log] == [
        ("0", "10"),
        ("1", "10"),
        ("2", "5"),
    ]
    assert all(float(value) >= 0 for row in log for value in row.values())


def test_the_progress_log_spans_instalments_failures_and_idle_restarts(spark, tmp_path):
    watched = tmp_path / "stream_inbox.parquet"
    watched.mkdir()
    rows = odd_tables.build_tables()["stream_inbox"].slice(0, 4)

    def run():
        one_by_one = StreamSettings(files_per_batch=1)
        return streams.stream_progress_log(
            spark, tmp_path, tmp_path, settings=one_by_one
        ).collect()

    pq.write_table(rows, watched / "0.parquet")
    assert run() == [(4, 4, 1)]
    pq.write_table(rows, watched / "1.parquet")
    os.utime(watched / "1.parquet", (time.time() - 60,) * 2)
    (watched / "2.parquet").write_text("deliberately not Parquet")
    with pytest.raises(StreamingQueryException):
        run()
    assert len(read_report_rows(tmp_path, "stream_progress_log")) == 2
    pq.write_table(rows, watched / "2.parquet")
    assert run() == run() == [(12, 12, 3)]
    log = read_report_rows(tmp_path, "stream_progress_log")
    assert [
        row["batch_id"] for row in sorted(log, key=lambda r: float(r["elapsed_s"]))
    ] == [*"012"]


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_the_progress_log_of_a_table(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    n = read_table(spark, data_dir, "stream_inbox").count()
    assert streams.stream_progress_log(spark, data_dir).collect() == [(n, n, min(n, 1))]


def test_batch_folders_read_their_input_once(spark, tmp_path):
    write_inbox_files(tmp_path / "inbox", ["{}"] * 3)
    output = BatchFolders(Workspace(spark, tmp_path), "copy")
    progress = output.run(inbox.read_json_stream(spark, str(tmp_path / "inbox")))
    assert [batch.input_rows for batch in progress] == [3]


def test_at_the_time_limit_the_running_batch_may_finish(spark, tmp_path):
    def slowly(batch):
        time.sleep(4)
        return batch

    write_inbox_files(tmp_path / "inbox", ["{}"])
    limited = StreamSettings(follow=True, trigger_seconds=0.2, time_limit_s=3)
    output = BatchFolders(Workspace(spark, tmp_path), "slow")
    arriving = inbox.read_json_stream(spark, str(tmp_path / "inbox"), limited)
    assert [batch.batch_id for batch in output.run(arriving, limited, slowly)] == [0]
    assert output.read(arriving.schema).count() == 1
    assert spark.streams.active == []


def test_a_failure_is_logged_and_raised(spark, tmp_path, caplog):
    write_inbox_files(tmp_path / "inbox", ["{}"])
    arriving = inbox.read_json_stream(spark, str(tmp_path / "inbox"))
    failing = arriving.select(F.raise_error("payload").cast("int").alias("never"))
    with pytest.raises(StreamingQueryException):
        ParquetAppendSink(Workspace(spark, tmp_path), "failing").run(failing)
    assert "The stream failed" in caplog.text


def test_word_counts_with_a_stop_list_too_large_for_the_plan(spark, odd_dir):
    stemmer = Stemmer(read_table(spark, odd_dir, "stop_words"), max_inline=1)
    arriving = inbox.read_parquet_stream(
        spark, table_path(odd_dir, "stream_inbox"), inbox.INBOX_SCHEMA
    )
    words = stemmer.occurrences(inbox.parse_records(arriving), ["label"])
    key = ["label", "word"]
    totals = RunningTotalsSink(
        Workspace(spark), "counts", words.groupBy(*key).count(), key
    ).run()
    assert_matches_sql(totals, odd_dir, streams_sql.STREAM_WORD_COUNTS)


def test_cleaning_with_a_stop_list_too_large_for_the_plan(spark, odd_dir, tmp_path):
    unused = [f"unused{i}" for i in range(MAX_INLINE_WORDS)]
    long_list = pa.table({"word": odd_tables.STOP_WORDS + unused})
    data_dir = odd_tables.write(
        tmp_path, {**odd_tables.build_tables(), "stop_words": long_list}
    )
    cleaned = streams.stream_preprocess(spark, data_dir)
    assert_matches_sql(cleaned, odd_dir, streams_sql.STREAM_PREPROCESS)


def test_totals_are_read_from_the_last_snapshot_onwards(spark, tmp_path, monkeypatch):
    write_inbox_files(tmp_path / "inbox", list("abac"))
    one_by_one = StreamSettings(files_per_batch=1)
    arriving = inbox.read_json_stream(spark, str(tmp_path / "inbox"), one_by_one)
    counts = arriving.groupBy("payload").count()
    totals = RunningTotalsSink(
        Workspace(spark, tmp_path), "counts", counts, ["payload"], 2
    )
    totals.run()
    # The batch that made the last snapshot is replayed.
    for commit in tmp_path.glob("streams/*/checkpoint/commits/*3*"):
        commit.unlink()
    write_inbox_files(tmp_path / "inbox", ["a"], first_number=4)
    listed, matching = [], files.matching

    def recording(*arguments):
        listed.extend(found := matching(*arguments))
        return found

    monkeypatch.setattr(files, "matching", recording)
    current = totals.run()
    assert {path.split("/")[-2] for path in listed if "/batch_" in path} == {
        "batch_000004"
    }
    assert dict(current.collect()) == {"a": 3, "b": 1, "c": 1}
    folders_read = {path.split("/")[-2] for path in current.inputFiles()}
    assert folders_read == {"totals_000003", "batch_000004"}


@pytest.mark.parametrize("chosen", [None, "HDFSBacked"])
def test_state_is_on_disk_unless_the_caller_chose_otherwise(
    spark, odd_dir, tmp_path, chosen
):
    session = spark.newSession()
    if chosen:
        session.conf.set(
            STATE_STORE_PROVIDER_KEY, session.conf.get(STATE_STORE_PROVIDER_KEY)
        )
    before = session.conf.get(STATE_STORE_PROVIDER_KEY, None)
    streams.stream_word_counts(session, odd_dir, tmp_path)
    recorded = (tmp_path / "streams/word_counts/checkpoint/offsets/0").read_text()
    assert f"{chosen or 'RocksDB'}StateStoreProvider" in recorded
    assert session.conf.get(STATE_STORE_PROVIDER_KEY, None) == before
