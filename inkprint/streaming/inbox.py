"""Streaming sources. An inbox DataFrame has one row per file, with ``file_no`` and ``payload``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from inkprint.functions import records
from inkprint.operators.relational import filter_computed
from inkprint.sources import files
from inkprint.sources.tables import create_small_dataframe
from inkprint.streaming.runner import DEFAULT_SETTINGS, StreamSettings

INBOX_SCHEMA = "file_no bigint, written_at timestamp, payload string"

_NUMBERED_FILE_PATTERN = r"/record_(\d{1,18})\.json$"

# By default Spark ignores files over a week older than the newest. This makes it track all files.
_MAX_FILE_AGE = "36500d"


def _create_stream_reader(
    spark: SparkSession, settings: StreamSettings
) -> DataStreamReader:
    options = {
        "maxFilesPerTrigger": settings.files_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
    }
    return spark.readStream.options(**options).options(**settings.source_options)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Read a Parquet file or directory as a stream."""
    parent, _, name = (
        files.require_path(spark, path, "Stream input").rstrip("/").rpartition("/")
    )
    # The file source requires a directory or glob. Braces make a glob that also matches one file.
    glob = f"{parent}/{{{name}}}" if parent else f"{{{name}}}"
    return _create_stream_reader(spark, settings).schema(schema).parquet(glob)


def read_json_stream(
    spark: SparkSession, folder: str, settings: StreamSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read a directory of single-record JSON files as an inbox stream.

    Files are read as plain text, so malformed JSON cannot fail the query. ``record_000042.json``
    gets ``file_no`` 42; files with other name formats get a hash of their path. Files are read
    regardless of age. Spark emits no row for zero-byte files; use ``empty_files`` to list them.
    """
    raw_df = _create_stream_reader(spark, settings).text(
        files.require_path(spark, folder, "Inbox"), wholetext=True
    )
    return raw_df.select(
        _extract_file_number(F.col("_metadata.file_path")),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("payload"),
    )


def empty_files(
    spark: SparkSession, folder: str, settings: StreamSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``file_no`` and an empty ``payload`` for each zero-byte file currently in ``folder``."""
    binary_df = (
        spark.read.options(**settings.source_options).format("binaryFile").load(folder)
    )
    all_files_df = create_small_dataframe(
        spark, list(zip(binary_df.inputFiles())), "uri string"
    )
    non_empty_files_df = binary_df.select(
        _extract_file_number(F.col("_metadata.file_path"))
    )
    empty_files_df = all_files_df.select(_extract_file_number(F.col("uri"))).subtract(
        non_empty_files_df
    )
    return empty_files_df.withColumn("payload", F.lit(""))


def _extract_file_number(uri: Column) -> Column:
    file_no = F.regexp_extract(uri, _NUMBERED_FILE_PATTERN, 1).try_cast("bigint")
    return F.coalesce(file_no, F.xxhash64(F.regexp_replace(uri, ":///", ":/"))).alias(
        "file_no"
    )


def parse_records(inbox_df: DataFrame) -> DataFrame:
    """Parse each payload, adding the four record fields, ``malformed`` and ``ingest_timestamp``.

    A payload that is not a single valid JSON object is flagged as malformed and gets null fields.
    On a stream, ``ingest_timestamp`` is the micro-batch timestamp, which is stable across replays.
    """
    payload = F.col("payload")
    return (
        inbox_df.withColumn("malformed", ~records.is_json_object(payload))
        .withColumn(
            "_record", F.when(~F.col("malformed"), records.parse_record_fields(payload))
        )
        .select("*", "_record.*", F.current_timestamp().alias("ingest_timestamp"))
        .drop("_record")
    )


def filter_string_text(parsed_df: DataFrame) -> DataFrame:
    """Keep parsed records whose ``text`` is a JSON string, including the empty string."""
    return filter_computed(
        parsed_df, records.has_string_text(F.col("payload"), F.col("text"))
    )
