"""Grid search with cross-validation.

Unlike MLlib's ``CrossValidator``, it keeps the score of every fold, assigns folds independently
of partitioning, and runs small fits concurrently.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkprint.functions.draws import uniform
from inkprint.ml.classifiers import ClassifierFamily, Hyperparameters, with_scores
from inkprint.operators import metrics
from inkprint.operators.relational import union_all
from inkprint.schema import SEED
from inkprint.session import run_concurrently

log = logging.getLogger(__name__)

N_FOLDS = 3

_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class Trial:
    """Results for one hyperparameter setting: the size and weighted F1 of each held-out fold."""

    setting: Hyperparameters
    fold_sizes: tuple[int, ...]
    fold_scores: tuple[float, ...]

    @property
    def mean_f1(self) -> float:
        """The mean weighted F1 across folds, used for model selection."""
        return fmean(self.fold_scores)


def cross_validate(
    df: DataFrame,
    key: Sequence[str],
    family: ClassifierFamily,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    n_searches: int = 1,
) -> list[Trial]:
    """Return one trial per setting in the family's grid, all evaluated on the same folds.

    When ``n_searches`` searches run concurrently, the limit on parallel fits is split among them.
    """
    folds_df = df.withColumn("fold", F.floor(uniform(key, seed, "fold") * n_folds))
    spark = df.sparkSession
    param_grid = family.settings()
    train_dfs = [folds_df.filter(F.col("fold") != fold) for fold in range(n_folds)]
    fitters = run_concurrently(
        spark, [partial(family.fitter, train_df) for train_df in train_dfs]
    )

    def run_fold(fold: int, setting_idx: int) -> DataFrame:
        model = fitters[fold](param_grid[setting_idx])
        scored = with_scores(model, folds_df.filter(F.col("fold") == fold))
        return scored.select(
            F.lit(setting_idx).alias("setting"), "fold", "label", "prediction"
        )

    fits = [
        partial(run_fold, *pair)
        for pair in product(range(n_folds), range(len(param_grid)))
    ]
    parallelism = math.ceil(_max_parallel_fits(df) / n_searches)
    predictions = union_all(run_concurrently(spark, fits, parallelism))
    counts = metrics.compute_confusion_counts(predictions, ["setting", "fold"])
    results = {
        (row.setting, row.fold): (row.n_records, row.f1_weighted)
        for row in metrics.with_metrics(counts, decimals=None).collect()
    }

    def build_trial(setting_idx: int) -> Trial:
        fold_results = [
            results.get((setting_idx, fold), (0, 0.0)) for fold in range(n_folds)
        ]
        return Trial(param_grid[setting_idx], *zip(*fold_results, strict=True))

    return [build_trial(setting_idx) for setting_idx in range(len(param_grid))]


def _max_parallel_fits(df: DataFrame) -> int:
    """Return the maximum number of concurrent fits.

    Each fit caches its own copy of the data, so large fits that saturate the cores are queued.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(_TASKS_PER_CORE * n_cores / df.rdd.getNumPartitions())


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean F1, preferring the earlier setting on ties."""
    return max(trials, key=lambda trial: trial.mean_f1)


def tune(
    df: DataFrame,
    key: Sequence[str],
    family: ClassifierFamily,
    n_folds: int = N_FOLDS,
    n_searches: int = 1,
) -> tuple[Model, Trial, float]:
    """Run the grid search and refit the best setting on all rows.

    Return the model, its trial and the total elapsed seconds.
    """
    start_time = time.perf_counter()
    best = select_best_trial(
        cross_validate(df, key, family, n_folds, n_searches=n_searches)
    )
    model = family.fit(df, **best.setting)
    elapsed = time.perf_counter() - start_time
    log.info(
        "%s: %s has mean F1 %.4f (%.1f s)",
        family.name,
        best.setting,
        best.mean_f1,
        elapsed,
    )
    return model, best, elapsed
