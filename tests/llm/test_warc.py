"""Test lossless WARC round trips with payloads that resemble records, and handling of corrupt archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from inkprint.llm.warc import build_page_index, read_archives, write_archives
from inkprint.llm.warc_records import decode_http_body
from inkprint.sources.tables import create_small_dataframe
from tests.llm.corpora import to_multiset, with_clashing_columns

SCHEMA = "page_id long, url string, html binary"


def record(block, length=None):
    header = "WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\ncontent-length: "
    return f"{header}{length or len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


# Synthetic pages, several with bytes crafted to mislead the parser.
PAGES = [
    (1, "http://example.com/a b\r\nWARC-Type: forged", b"<p>same</p>"),
    (2, None, b"<p>same</p>"),
    (None, "", b"<p>same</p>"),
    (3, "http://example.com/é", None),
    (4, "x" * 100_000, b""),
    (5, "http://example.com/nested", record(b"inner") * 200),
    (6, "http://example.com/nested.gz", gzip.compress(record(b"inner")) * 200),
    (7, "http://example.com/joins-the-true-chain", record(b"tail")[:-4]),
    (8, "http://example.com/overshoots", record(b"", 10**12) + b"WARC/1.1\r\n" * 50),
    (9, "http://example.com/large", random.Random(9).randbytes(30_000)),
    *[(10, "http://example.com/repeated", b"twice")] * 2,
    *((i, f"http://example.com/{i}", b"page %d" % (i % 20)) for i in range(11, 60)),
]


def reference_index(pages, min_revisit_bytes):
    for page_id, _, html in pages:
        payload = html or b""
        canonical_id = max(
            i
            for i, _, other_html in pages
            if (other_html or b"") == payload and i is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = page_id != canonical_id and len(payload) >= min_revisit_bytes
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_reference


@pytest.mark.parametrize(
    ("gzip_level", "split_bytes", "min_revisit_bytes"),
    [(None, 4_001, 0), (0, 5_003, 7), (6, 10**6, 0)],
)
def test_round_trip(spark, tmp_path, gzip_level, split_bytes, min_revisit_bytes):
    pages = with_clashing_columns(
        create_small_dataframe(spark, PAGES, SCHEMA)
    ).coalesce(1)
    output_dir = str(tmp_path / "my archives 100%")
    manifest = write_archives(
        pages, output_dir, gzip_level=gzip_level, min_revisit_bytes=min_revisit_bytes
    )
    records = read_archives(spark, output_dir, split_bytes=split_bytes)
    assert sum(row.n_records for row in manifest.collect()) == len(PAGES)
    assert to_multiset(build_page_index(records)) == to_multiset(
        reference_index(PAGES, min_revisit_bytes)
    )
    payloads = {str(page_id): html or b"" for page_id, _, html in PAGES}
    for row in records.collect():
        is_response = row.headers["warc-type"] == "response"
        assert row.payload == (payloads[row.headers["page-id"]] if is_response else b"")
    for path in Path(output_dir).glob("*.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_reports_corrupt_records(spark, tmp_path):
    valid_bytes = record(b"first") + gzip.compress(record(b"second"))
    (tmp_path / "cut.warc").write_bytes(
        valid_bytes + record(record(b"inner") * 9)[:-20]
    )
    (tmp_path / "other.warc").write_bytes(b"no archive")
    (tmp_path / "empty.warc").touch()
    rows = sorted(
        read_archives(spark, str(tmp_path), split_bytes=97, strict=False).collect()
    )
    assert [
        (row.offset, row.payload, row.headers and row.headers["note"]) for row in rows
    ] == [
        (0, b"first", "one two"),
        (len(record(b"first")), b"second", "one two"),
        (len(valid_bytes), b"", None),
        (0, b"", None),
    ]
    with pytest.raises(
        PythonException, match=f"No complete WARC record at byte {len(valid_bytes)}"
    ):
        read_archives(spark, str(tmp_path / "cut.warc")).collect()


def test_rejects_non_empty_output_dir(spark, tmp_path):
    (tmp_path / "earlier.warc").touch()
    with pytest.raises(FileExistsError):
        write_archives(create_small_dataframe(spark, PAGES, SCHEMA), str(tmp_path))


def chunked(body):
    chunks = [
        *(body[offset : offset + 100] for offset in range(0, len(body), 100)),
        b"",
    ]
    return b"".join(b"%X;note=1\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)


# A synthetic page in valid HTTP encodings, followed by corrupt bodies and an unknown encoding.
BODY = b"<p>" + random.Random(1).randbytes(500) + b"\r\n0\r\n\r\n</p>"
HTTP_RESPONSE_CASES = [
    (b"Content-Type: text/html", BODY, BODY),
    (b"X-Earlier-Content-Encoding: gzip\r\nContent-Encoding: identity", BODY, BODY),
    (b"Transfer-Encoding: Chunked", chunked(BODY), BODY),
    (
        b"transfer-encoding: chunked\r\nCONTENT-ENCODING: gzip",
        chunked(gzip.compress(BODY)),
        BODY,
    ),
    (b"Transfer-Encoding: gzip, chunked", chunked(gzip.compress(BODY)), BODY),
    (
        b"Content-Encoding: x-gzip",
        gzip.compress(BODY[:9]) + gzip.compress(BODY[9:]) + b"\n",
        BODY,
    ),
    (b"Content-Encoding: deflate", zlib.compress(BODY), BODY),
    (b"Content-Encoding: deflate", zlib.compress(BODY, wbits=-15), BODY),
    (b"Content-Encoding: gzip", b"", b""),
    (b"Content-Encoding: gzip", gzip.compress(BODY)[:-20], None),
    (
        b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
        chunked(BODY)[:150],
        None,
    ),
    (b"Transfer-Encoding: chunked", b"FFFFFFFFFFFFFFFF\r\nshort", None),
    (b"Content-Encoding: unheard-of", BODY, None),
]


def test_decodes_http_bodies_when_enabled(spark, tmp_path):
    blocks = [
        b"HTTP/1.1 200 OK\r\n%b\r\n\r\n%b" % (headers, raw_body)
        for headers, raw_body, _ in HTTP_RESPONSE_CASES
    ]
    http_content_type = b"Content-Type: application/http\r\nNote:"
    archive = b"".join(
        record(block).replace(b"Note:", http_content_type, 1) for block in blocks
    )
    (tmp_path / "crawl.warc").write_bytes(archive + record(b"no message"))
    rows = sorted(read_archives(spark, str(tmp_path), decode_bodies=True).collect())
    assert [row.payload for row in rows] == [
        *(body for *_, body in HTTP_RESPONSE_CASES),
        b"no message",
    ]


def test_decompression_respects_size_limit():
    header = b"Content-Encoding: gzip"
    zeros = bytes(100_000)
    assert decode_http_body(header, gzip.compress(zeros), limit=len(zeros)) == zeros
    assert decode_http_body(header, gzip.compress(zeros), limit=len(zeros) - 1) is None
    assert decode_http_body(header, gzip.compress(zeros) * 2, limit=len(zeros)) is None
