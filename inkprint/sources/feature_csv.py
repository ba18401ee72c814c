"""CSV I/O for modelling data: one UTF-8 dataset per split, with headers and doubled quotes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.sources import files

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's placeholder for an empty partition value in directory names.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV dataset as strings, allowing multiline fields and null-padding short rows."""
    return spark.read.options(**CSV_OPTIONS).csv(
        path, inferSchema=False, multiLine=True, mode="PERMISSIVE"
    )


def read_splits(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each split's CSV dataset as strings and union them, adding a ``split_name`` column.

    If the files have no ``row_id`` column, increasing IDs are generated in scan order.
    """
    if not paths:
        raise ValueError("At least one split must be given")
    for split, path in paths.items():
        files.require_path(spark, path, f"CSV of split {split!r}")
    split_dfs = [
        read_csv_as_strings(spark, path).withColumn("split_name", F.lit(split))
        for split, path in paths.items()
    ]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), split_dfs)
    defaults = {"row_id": F.monotonically_increasing_id(), "model_name": F.lit(None)}
    missing_cols = {
        name: col.cast("string")
        for name, col in defaults.items()
        if name not in df.columns
    }
    return df.withColumns(missing_cols)


def write_splits(
    df: DataFrame, folder: str, mode: str = "errorifexists"
) -> dict[str, str]:
    """Write CSV partitioned by ``split_name`` in a single pass and return each split's path.

    Multiline CSV files are not splittable, so each task writes its own file to keep read
    parallelism equal to write parallelism.
    """
    writer = df.write.options(**CSV_OPTIONS, **files.MARK_SUCCESS).partitionBy(
        "split_name"
    )
    writer.option("partitionOverwriteMode", "static").csv(
        folder, mode=mode, quoteAll=True
    )
    paths = files.matching(df.sparkSession, folder, "split_name=*")
    names = [unquote(path.rpartition("/split_name=")[2]) for path in paths]
    return {
        "" if name == _HIVE_DEFAULT_PARTITION else name: path
        for name, path in zip(names, paths, strict=True)
    }
