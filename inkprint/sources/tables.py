"""Parquet readers. Each table is a ``NAME.parquet`` file or directory in the data directory."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inkprint.schema import GENERATION_METHODS
from inkprint.sources import files

MAX_TASKS_PER_SPLIT = 8


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in the data directory."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return spark.read.parquet(
        files.require_path(spark, table_path(data_dir, name), f"Table {name}")
    )


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "abstracts"
) -> DataFrame:
    """Read a table and repartition it if needed for parallel text processing."""
    return repartition_for_parallelism(read_table(spark, data_dir, name))


def repartition_for_parallelism(
    df: DataFrame, batch_df: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` if its input splits would leave at least half the cores idle.

    Text analysis costs far more than a shuffle, even for a few compressed megabytes. Large
    inputs already have enough splits and are returned unchanged. For a streaming DataFrame,
    pass a batch read of the same files as ``batch_df``.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = (df if batch_df is None else batch_df).rdd.getNumPartitions()
    if 0 < 2 * n_splits <= n_cores:
        return df.repartition(min(n_cores, n_splits * MAX_TASKS_PER_SPLIT))
    return df


def read_raw_tables(
    spark: SparkSession, data_dir: str, methods: Sequence[str] = GENERATION_METHODS
) -> dict[str, DataFrame]:
    """Read the wide-format ``raw_METHOD`` table for each generation method."""
    return {method: read_table(spark, data_dir, f"raw_{method}") for method in methods}


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet directories into one DataFrame, which is empty if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_small_dataframe(spark, [], schema)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
