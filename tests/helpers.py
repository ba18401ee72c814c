"""Test helpers for reading and comparing results."""

from __future__ import annotations

import csv
import math
import os
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.sources.tables import create_small_dataframe


def read_table_rows(data_dir: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def apply_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_small_dataframe(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    )
    return [
        row[1]
        for row in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def find_report_file(work_dir: Path, name: str) -> Path:
    (path,) = Path(work_dir, "reports", name).glob("*.csv")
    return path


def read_report_rows(work_dir: Path, name: str) -> list[dict[str, str]]:
    with find_report_file(work_dir, name).open(
        encoding="utf-8-sig", newline=""
    ) as file:
        return list(csv.DictReader(file))


def get_modification_times(folder: Path) -> dict[Path, int]:
    """Return each file's modification time, for asserting that no writes occurred."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def mark_stage_incomplete(work_dir: Path, name: str) -> None:
    """Delete a stage's success marker to simulate an interrupted write."""
    Path(work_dir, "stages", name, "_SUCCESS").unlink()


def write_inbox_files(
    folder: Path, payloads: Sequence[str], first_number: int = 0
) -> None:
    """Write one inbox file per payload, with mtimes one second apart for deterministic ordering."""
    folder.mkdir(exist_ok=True)
    base_mtime = time.time() - 3_600
    for file_no, payload in enumerate(payloads, first_number):
        path = folder / f"record_{file_no:06d}.json"
        path.write_text(payload, encoding="utf-8")
        os.utime(path, (base_mtime + file_no,) * 2)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override ``spark.sql.*`` configuration values."""
    original_values = {name: spark.conf.get(f"spark.sql.{name}") for name in values}
    for name, value in values.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(f"spark.sql.{name}", value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert column names and rows match a DuckDB query, in any row order, with float tolerance."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def to_naive_utc(value: Any) -> Any:
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = [tuple(map(to_naive_utc, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [repr(row[i]) for i in non_float_indices])


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
