"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import re
from contextlib import closing
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
MAX_FILE_BYTES = 256 << 20

# Writer options that force a _SUCCESS marker even on clusters that disable it.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists; otherwise raise ``FileNotFoundError`` mentioning ``what``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path}")
    return path


def forbid_overwriting_input(df: DataFrame, folder: str) -> None:
    """Raise if ``df`` reads from ``folder``, since an overwrite would delete its input first."""
    fs, hadoop_path = _get_fs_and_path(df.sparkSession, folder)
    if fs.exists(hadoop_path):
        prefix = fs.makeQualified(hadoop_path).toUri().getPath() + "/"
        if any(
            unquote(urlsplit(file).path).startswith(prefix) for file in df.inputFiles()
        ):
            raise ValueError(f"Cannot replace {folder} by rows that are read from it")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a success marker. Data files alone may be a partial write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Add the success marker to a directory after a multi-step write."""
    write_text_file(spark, join(folder, SUCCESS_MARKER), "")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file without starting a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    return read_bytes(spark, path).decode() if exists(spark, path) else ""


def read_bytes(
    spark: SparkSession, path: str, max_bytes: int = MAX_FILE_BYTES
) -> bytes:
    """Read a file of at most ``max_bytes`` on the driver, so executors need no access to it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if (size := fs.getFileStatus(hadoop_path).getLen()) > max_bytes:
        raise ValueError(f"{path} has {size} bytes, more than the {max_bytes} allowed")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def list_complete_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return sorted directories under ``parent`` that match a glob and have a success marker."""
    markers = matching(spark, parent, f"{pattern}/{SUCCESS_MARKER}")
    return [marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers]


def matching(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return sorted paths under ``parent`` that match a glob."""
    escaped_parent = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", str(parent))
    fs, glob = _get_fs_and_path(spark, join(escaped_parent, pattern))
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or [])
