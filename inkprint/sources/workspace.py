"""Manage a job's output directory of named stages, reports, models and streams."""

from __future__ import annotations

import copy
import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from inkprint.session import run_concurrently, ensure_checkpoint_dir
from inkprint.sources import files
from inkprint.sources.feature_csv import CSV_OPTIONS
from inkprint.sources.tables import table_path

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
OPTIONS_FILE = "_OPTIONS.json"

BuildFn = Callable[[], DataFrame]


def load_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    """Load a pipeline saved by a workspace, raising if it is missing or incomplete."""
    if not files.is_complete(spark, folder):
        raise FileNotFoundError(f"Model missing or half-written: {folder}")
    return PipelineModel.load(folder)


def read_build_options(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the options that a stage or model was built with."""
    return json.loads(
        files.read_text_file(spark, files.join(folder, OPTIONS_FILE)) or "{}"
    )


class Workspace:
    """Named outputs under one root directory, on durable storage that survives executor loss.

    A stage is a Parquet table that truncates lineage and lets an interrupted job resume. Complete
    stages are reused, missing or incomplete ones are built, and ``force`` rebuilds them all.
    The root defaults to a new directory under ``spark.checkpoint.dir``.

    Only named outputs are overwritten; the root and its other contents are left untouched.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, *, force: bool = False
    ):
        self.spark = spark
        self.root = str(
            root
            or files.join(ensure_checkpoint_dir(spark), f"inkprint-{uuid.uuid4().hex}")
        )
        self.force = force
        self.options: dict[str, Any] = {}

    def depending_on(self, **options: Any) -> Workspace:
        """Return a copy of this workspace with additional JSON-serializable build options.

        Options are saved with each stage and model, and a mismatch triggers a rebuild.
        """
        workspace = copy.copy(self)
        workspace.options = json.loads(json.dumps({**self.options, **options}))
        return workspace

    def _can_reuse(self, kind: str, name: str) -> bool:
        path = self.path(kind, name)
        if self.force or not files.is_complete(self.spark, path):
            return False
        return read_build_options(self.spark, path) == self.options

    def _store_options(self, path: str) -> None:
        if self.options:
            files.write_text_file(
                self.spark, files.join(path, OPTIONS_FILE), json.dumps(self.options)
            )

    def path(self, kind: str, name: str) -> str:
        """Return the directory of a named output, e.g. ``path("stages", "preprocessed")``."""
        if not re.fullmatch(r"[A-Za-z0-9]\w*", name):
            raise ValueError(
                f"An output name is letters, digits and underscores, not {name!r}"
            )
        return files.join(self.root, kind, name)

    def has_stage(self, name: str) -> bool:
        """Return whether the stage exists and is complete."""
        return files.is_complete(self.spark, self.path("stages", name))

    def load_stage(self, name: str) -> DataFrame:
        """Read a stage, raising if it is missing or incomplete."""
        if not self.has_stage(name):
            raise FileNotFoundError(
                f"Stage {name} is missing or half-written in {self.root}"
            )
        return self.spark.read.parquet(self.path("stages", name))

    def save_stage(
        self,
        name: str,
        df: DataFrame,
        *,
        overwrite: bool = True,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Write a stage, partitioned by the ``by`` columns, and read it back."""
        if not overwrite and self.has_stage(name):
            raise FileExistsError(f"Stage {name} already exists in {self.root}")
        path = self.path("stages", name)
        files.forbid_overwriting_input(df, path)
        df.write.options(**files.MARK_SUCCESS).partitionBy(*by).parquet(
            path, mode="overwrite"
        )
        self._store_options(path)
        log.info("Wrote stage %s", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage(self, name: str, build_fn: BuildFn) -> DataFrame:
        """Load the stage if it is reusable; otherwise build it with ``build_fn`` and save it."""
        if self._can_reuse("stages", name):
            log.info("Reusing stage %s", name)
            return self.load_stage(name)
        return self.save_stage(name, build_fn())

    def stage_group(
        self,
        names: Sequence[str],
        build_fn: Callable[[], Sequence[DataFrame]],
        *,
        all_or_none: bool = False,
    ) -> list[DataFrame]:
        """Load or build the stages defined by one ``build_fn`` call, running writes concurrently.

        With ``all_or_none``, all stages are rebuilt if any of them cannot be reused.
        """
        stale_names = [name for name in names if not self._can_reuse("stages", name)]
        to_build = names if stale_names and all_or_none else stale_names
        stage_dfs = dict(zip(names, build_fn(), strict=True)) if to_build else {}

        def save_or_load(name: str) -> DataFrame:
            return (
                self.save_stage(name, stage_dfs[name])
                if name in to_build
                else self.load_stage(name)
            )

        return run_concurrently(
            self.spark, [partial(save_or_load, name) for name in names]
        )

    def row_count(self, name: str) -> int:
        """Count the rows in a complete stage using Parquet metadata, without reading any columns."""
        return self.load_stage(name).count()

    def report(
        self,
        name: str,
        df: DataFrame,
        *,
        columns: Sequence[str] = (),
        bom: bool = False,
    ) -> None:
        """Write a summary table as a single CSV file with a header, overwriting any existing one.

        Rows are sorted by all columns from left to right before ``columns``, if given, are selected.
        ``bom`` prepends a byte order mark, which spreadsheets need to display Arabic.
        """
        first_col, *other_cols = columns or df.columns
        header = [BYTE_ORDER_MARK + first_col if bom else first_col, *other_cols]
        sorted_df = df.repartition(1).sortWithinPartitions(*df.columns)
        path = self.path("reports", name)
        sorted_df.select(first_col, *other_cols).toDF(*header).write.options(
            **CSV_OPTIONS
        ).csv(path, "overwrite")
        log.info("Wrote report %s", path)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Compute a summary table once, save it as both a stage and a report, and return it."""
        saved_df = self.save_stage(name, df)
        self.report(name, saved_df)
        return saved_df

    def can_reuse_model(self, name: str) -> bool:
        """Return whether a complete model with matching options exists and ``force`` is off."""
        return self._can_reuse("models", name)

    def save_model(
        self,
        name: str,
        model: PipelineModel,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> PipelineModel:
        """Save a fitted pipeline and any ``tables`` needed to serve it, overwriting the old model."""
        path = self.path("models", name)
        tables = tables or {}
        for df in tables.values():
            files.forbid_overwriting_input(df, path)
        model.write().overwrite().save(path)
        for table_name, df in tables.items():
            df.write.parquet(table_path(path, table_name))
        self._store_options(path)
        files.mark_complete(self.spark, path)
        log.info("Saved model %s", path)
        return model

    def load_model(self, name: str) -> PipelineModel:
        """Load the pipeline saved under ``name``."""
        return load_pipeline(self.spark, self.path("models", name))

    def model(self, name: str, fit_fn: Callable[[], PipelineModel]) -> PipelineModel:
        """Load the model if it is reusable; otherwise fit it with ``fit_fn`` and save it."""
        return (
            self.load_model(name)
            if self.can_reuse_model(name)
            else self.save_model(name, fit_fn())
        )
