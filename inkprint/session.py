"""Helpers for SparkSession setup, checkpointing and concurrent job execution."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 12

DEFAULT_SPARK_CONF = {"spark.sql.session.timeZone": "UTC"}


def build_session(
    app_name: str = "inkprint", master: str | None = None
) -> SparkSession:
    """Build a session with ``DEFAULT_SPARK_CONF``; cluster and ``spark-submit`` values override it."""
    # Limit retained executions: each micro-batch adds two query plans, and ours can be large.
    builder = SparkSession.builder.appName(app_name).config(
        "spark.sql.ui.retainedExecutions", 100
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.sparkContext.getConf()
    defaults = dict(DEFAULT_SPARK_CONF)
    if _is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in defaults.items():
        if not existing_conf.contains(name):
            spark.conf.set(name, value)
    return spark


@contextmanager
def by_default(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the user or cluster has already set it."""
    was_unset = spark.conf.get(name, None) is None
    if was_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(name)


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Ensure a checkpoint directory is set for ``DataFrame.checkpoint`` and return its path.

    ``spark.checkpoint.dir`` must point to durable storage accessible to all executors. Only
    local-mode sessions may omit it, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="inkprint-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cache_per_worker(spark: SparkSession, load: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``load`` so that it runs once per Python worker instead of once per task.

    Workers retain broadcast values across tasks, so an empty broadcast list serves as the cache.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_load() -> T:
        if not cache.value:
            cache.value.append(load())
        return cache.value[0]

    return get_or_load


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_concurrency: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores.

    The actions inherit the caller's job group and tags. Results are returned in input order.
    """
    with ThreadPoolExecutor(min(max_concurrency, MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
