"""Write web pages as WARC 1.1 archives and read archives in parallel byte-range splits.

Record boundaries cannot be determined from a split alone, because a payload may contain the magic
bytes or even entire archives. Each task therefore emits candidate records with the offset of the
next record. The valid records are those reachable from the start of the file. They are resolved by
pointer jumping: in NumPy within a split, and in ``log2(n)`` joins across the ``n`` splits of a
file. Each split is then read from its first verified record.

Tasks access files through Arrow, which supports HDFS, S3, GCS, Azure and mounted directories.
"""

from __future__ import annotations

import gzip
import io
import math
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from inkprint.llm.batches import Batches, find_roots, rows_to_batches, values
from inkprint.llm.bloom import sparse_left_join
from inkprint.llm.rows import utf8_bytes
from inkprint.llm.warc_records import (
    RECORD_END,
    decode_http_body,
    find_magic_offsets,
    read_record,
    split_http_message,
)
from inkprint.operators.relational import salted_join
from inkprint.session import checkpoint_reliably
from inkprint.sources import files

MAX_URL_CHARS = 8_192
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_TYPICAL_COMPRESSION_RATIO = 4
_BASE32_ALPHABET = string.ascii_uppercase + "234567"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, following the WARC convention."""
    hex_chunks = [F.substring(F.sha1(payload), pos, 10) for pos in range(1, 41, 10)]
    digits = F.concat(*(F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    return F.translate(
        digits, string.digits + string.ascii_uppercase[:22], _BASE32_ALPHABET
    )


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row to a new folder and return each file's ``path`` and ``n_records``.

    Payloads may be text or binary, and null is written as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ID becomes the response record
    and the others become revisit records that refer to it. Null IDs sort first, and duplicate rows
    produce duplicate records. A null, blank or overlong URL is replaced with a URN. Records are
    gzipped individually unless ``gzip_level`` is None.

    Each task writes to a hidden temporary file and renames it on completion, so retries are
    idempotent.
    """
    spark = pages_df.sparkSession
    folder = files.qualify_path(pages_df.sparkSession, folder)
    if files.matching(spark, folder, "*"):
        raise FileExistsError(f"Archives need a new or empty folder, not {folder}")
    records_df = _add_revisit_originals(
        _build_captures(pages_df, key, url, payload), min_revisit_bytes
    )
    serialized_df = records_df.select(
        _serialize_record((date or datetime.now(UTC)).astimezone(UTC))
    )
    writer = partial(_write_file, folder, gzip_level)
    manifest_df = checkpoint_reliably(
        serialized_df.mapInArrow(writer, "path string, n_records long")
    )
    files.mark_complete(spark, folder)
    return manifest_df


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int | None = None,
    strict: bool = True,
    decode_bodies: bool = False,
) -> DataFrame:
    """Read the WARC archives at a file path, folder or glob into one row per record.

    The columns are ``path``, ``offset``, ``headers`` (keyed by lowercase name), ``http_head`` and
    ``payload``. A corrupt or truncated record fails the read. With ``strict=False``, the file's
    preceding records are returned instead, followed by one row with null headers. By default, a
    split decompresses to about ``spark.sql.files.maxPartitionBytes``.

    Payloads are returned as stored. Set ``decode_bodies`` to decode chunked transfer encoding and
    gzip or deflate compression; payloads that fail to decode become null.
    """
    split_bytes = (
        split_bytes
        or spark._jconf.filesMaxPartitionBytes() // _TYPICAL_COMPRESSION_RATIO
    )
    files_df = spark.read.format("binaryFile").load(path).select("path", "length")
    archives_df = checkpoint_reliably(
        files_df.withColumn("n_splits", F.ceil(F.col("length") / split_bytes))
    )
    n_splits, max_splits_per_file = archives_df.agg(
        F.sum("n_splits"), F.max("n_splits")
    ).first()

    def repartition_by_split(df: DataFrame) -> DataFrame:
        offsets_df = df.select("path", "length", "offset")
        return offsets_df.repartitionByRange(n_splits or 1, "path", "offset")

    reachable_df = archives_df.select(
        "path", "length", F.lit(0).cast("long").alias("offset")
    )
    split_starts = F.sequence("offset", F.col("length") - 1, F.lit(split_bytes))
    splits_df = repartition_by_split(
        reachable_df.withColumn("offset", F.explode(split_starts))
    )
    schema = "path string, length long, offset long, jump long"
    edges_df = checkpoint_reliably(
        splits_df.mapInArrow(partial(_find_candidate_records, split_bytes), schema)
    )

    # The first record of a split must be at the start of the file or at a jump target.
    node_cols = reachable_df.columns
    target_cols = ["path", "length", F.col("jump").alias("offset")]
    edges_df = edges_df.join(
        edges_df.select(target_cols).union(reachable_df).distinct(), node_cols
    )
    for _ in range(math.ceil(math.log2((max_splits_per_file or 0) + 1))):
        edges_df = checkpoint_reliably(edges_df)
        reachable_df = checkpoint_reliably(
            reachable_df.union(
                edges_df.join(reachable_df, node_cols).select(target_cols)
            )
        )
        first_hop_df = edges_df.select(*target_cols, F.col("offset").alias("origin"))
        edges_df = (
            first_hop_df.join(edges_df, node_cols)
            .drop("offset")
            .withColumnRenamed("origin", "offset")
        )

    start_offsets_df = repartition_by_split(
        reachable_df.where(F.col("offset") < F.col("length"))
    )
    reader = partial(_read_splits, split_bytes, strict, decode_bodies)
    return start_offsets_df.mapInArrow(reader, from_arrow_schema(_RECORD_SCHEMA))


def build_page_index(records_df: DataFrame) -> DataFrame:
    """Return the page ID and the full payload's size and digest for each response and revisit.

    A revisit inherits the size and digest of the response it references, and ``refers_to`` holds
    that response's page ID. All three are null if the response is missing from the input.
    """
    headers = F.col("headers")
    record_type = F.col("record_type")
    metadata_df = records_df.select(
        headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        F.ifnull(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response_id"
        ),
    )
    metadata_df = checkpoint_reliably(metadata_df)
    responses_df = metadata_df.where(record_type == "response")
    revisits_df = metadata_df.where(record_type == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    originals_df = (
        responses_df.withColumnRenamed("page_id", "refers_to")
        .drop("record_type")
        .distinct()
    )
    resolved_df = salted_join(
        revisits_df, originals_df, "response_id", spread_by=["page_id"]
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "response_id"
    )


def _build_captures(pages_df: DataFrame, key: str, url: str, payload: str) -> DataFrame:
    """Return each payload with a ``capture`` struct of ``id``, header-safe ``uri`` and checksum."""
    page_id = F.col(key)
    clean_url = F.regexp_replace(F.trim(url), r"[\x00-\x1F\x7F]", "")
    uri = F.when(
        F.length(clean_url).between(1, MAX_URL_CHARS),
        F.regexp_replace(clean_url, " ", "%20"),
    )
    uri = uri.otherwise(F.concat_ws(":", F.lit("urn:page"), page_id))
    content = F.ifnull(F.col(payload).cast("binary"), F.lit(b""))
    capture = F.struct(
        page_id.alias("id"), uri.alias("uri"), F.xxhash64(content).alias("checksum")
    )
    return pages_df.select(capture.alias("capture"), content.alias("payload"))


def _add_revisit_originals(captures_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each revisit's ``original``. Matches on SHA-256, as SHA-1 collisions can be forged."""
    eligible_df = captures_df.where(F.length("payload") >= min_revisit_bytes)
    digests_df = checkpoint_reliably(
        eligible_df.select("capture", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    original = F.max("capture").alias("original")
    groups_df = digests_df.groupBy("digest").agg(original, F.count("*").alias("count"))
    groups_df = checkpoint_reliably(groups_df.where(F.col("count") > 1))
    duplicates_df = salted_join(
        digests_df, groups_df, "digest", spread_by=["capture"], key_counts=groups_df
    )
    revisits_df = duplicates_df.where(F.col("capture") != F.col("original")).select(
        "capture", "original"
    )
    return sparse_left_join(captures_df, revisits_df.distinct(), "capture")


def _serialize_record(date: datetime) -> Column:
    def build_record_id(capture: Column) -> Column:
        hex_digest = F.md5(F.to_json(capture))
        uuid_template = "<urn:uuid:$1-$2-3$3-8$4-$5>"
        return F.regexp_replace(
            hex_digest, "(.{8})(.{4}).(...).(...)(.*)", uuid_template
        )

    capture = F.col("capture")
    original = F.col("original")
    payload = F.col("payload")
    is_revisit = original.isNotNull()
    timestamp = F.lit(f"{date:%Y-%m-%dT%H:%M:%SZ}")
    http_head = utf8_bytes(F.format_string(_HTTP_HEADER_TEMPLATE, F.length(payload)))
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(payload)
    block = F.concat(http_head, F.lit(RECORD_END), stored_payload)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(capture),
        "WARC-Date": timestamp,
        "WARC-Target-URI": capture["uri"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), payload_digest(payload)),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": F.when(is_revisit, timestamp),
        PAGE_ID_FIELD: capture["id"],
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    warc_header = utf8_bytes(F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines))
    return F.concat(warc_header, F.lit(RECORD_END), block, F.lit(RECORD_END)).alias(
        "record"
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(uri_path)}"
    )


def _write_file(folder: str, gzip_level: int | None, batches: Batches) -> Batches:
    records = (record for batch in batches for record in values(batch["record"]))
    if (first_record := next(records, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc{'' if gzip_level is None else '.gz'}"
    file_system, output_dir = _resolve_filesystem(folder)
    file_system.create_dir(output_dir)
    temp_path = f"{output_dir}/_{uuid.uuid4().hex}.open"
    n_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for record in chain([first_record], records):
            file.write(
                record
                if gzip_level is None
                else gzip.compress(record, gzip_level, mtime=0)
            )
            n_records += 1
    file_system.move(temp_path, f"{output_dir}/{file_name}")
    yield pa.record_batch({"path": [f"{folder}/{file_name}"], "n_records": [n_records]})


def _open_splits(batches: Batches, split_bytes: int) -> Iterator[tuple]:
    """Yield the open file, path, file size, start offset and split end offset for each row."""
    for batch in batches:
        for path, file_size, offset in zip(*map(values, batch.columns), strict=True):
            file_system, fs_path = _resolve_filesystem(path)
            with io.BufferedReader(
                file_system.open_input_file(fs_path), 1 << 20
            ) as file:
                next_split_start = offset - offset % split_bytes + split_bytes
                yield file, path, file_size, offset, min(file_size, next_split_start)


def _find_candidate_records(split_bytes: int, batches: Batches) -> Batches:
    """Yield every offset that parses as a record, along with its ``jump`` target.

    The target is the first offset past the split reached by following successors, or the end of
    the file if the chain breaks within the split.
    """
    for file, path, file_size, start, end in _open_splits(batches, split_bytes):
        edges = [
            (offset, record.successor)
            for offset in sorted(find_magic_offsets(file, start, end))
            if (record := read_record(file, file_size, offset, with_block=False))
        ]
        if edges:
            offsets, successors = np.array(edges).T
            successor_indices = np.searchsorted(offsets, successors)
            pointers = np.where(
                np.isin(successors, offsets), successor_indices, np.arange(len(edges))
            )
            exit_offsets = successors[find_roots(pointers)]
            file_metadata = {
                "path": [path] * len(edges),
                "length": [file_size] * len(edges),
            }
            jumps = np.where(exit_offsets < end, file_size, exit_offsets)
            yield pa.record_batch({**file_metadata, "offset": offsets, "jump": jumps})


def _read_splits(
    split_bytes: int, strict: bool, decode_bodies: bool, batches: Batches
) -> Batches:
    def iter_rows() -> Iterator[tuple]:
        for file, path, file_size, offset, end in _open_splits(batches, split_bytes):
            while offset < end and (record := read_record(file, file_size, offset)):
                http_head, payload = split_http_message(record)
                payload = (
                    decode_http_body(http_head, payload) if decode_bodies else payload
                )
                yield path, offset, list(record.headers.items()), http_head, payload
                offset = record.successor
            if offset < end and strict:
                raise ValueError(f"No complete WARC record at byte {offset} of {path}")
            if offset < end:
                yield path, offset, None, None, b""

    return rows_to_batches(iter_rows(), _RECORD_SCHEMA)
