"""The three classifier families, training data preparation and scoring."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkprint.ml import forest
from inkprint.ml.vectorize import INPUT_VECTOR, drop_slot_metadata
from inkprint.operators.splits import stratified_sample
from inkprint.schema import CLASSES, MACHINE, SEED
from inkprint.session import checkpoint_reliably

Hyperparameters = Mapping[str, Any]

# Declaring the number of classes saves MLlib a pass over the data and works if a class is absent.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}

# MLlib's random forest stores four bytes per zero, so this limit costs 200 MB per fit.
MAX_FILLED_ZEROS = 50_000_000


@dataclass(frozen=True)
class ClassifierFamily:
    """A classifier type with its base hyperparameters and the search grid that overrides them.

    ``rows_per_task`` is the minimum number of rows that justifies a task. Every training iteration
    is a Spark job, so over-partitioning a small training set slows it down. Once all cores are in
    use, partitions grow by a factor of ``task_growth`` before more are added. ``max_train_rows``
    optionally bounds training time: the SVM makes about 300 passes over the data.
    """

    name: str
    folder: str
    estimator: type[Estimator]
    base: Hyperparameters
    grid: Mapping[str, Sequence[Any]]
    rows_per_task: int
    max_train_rows: int | None = None
    task_growth: int = 4

    def settings(self) -> list[Hyperparameters]:
        """Return every hyperparameter combination, in grid order."""
        combinations = product(*self.grid.values())
        return [dict(zip(self.grid, values, strict=True)) for values in combinations]

    def layout(
        self, n_rows: int, n_cores: int, max_rows: int | None = None
    ) -> tuple[int, int]:
        """Return the number of rows to train on and the number of partitions to use."""
        n_rows = min(n_rows, max_rows or self.max_train_rows or n_rows)
        max_partitions = math.ceil(n_rows / self.rows_per_task)
        return n_rows, max(
            1, min(max_partitions, n_cores), max_partitions // self.task_growth
        )

    def fit(self, examples_df: DataFrame, **params: Any) -> Model:
        """Fit on ``prepare_training_examples`` output, with ``params`` overriding ``base``."""
        return self.fitter(examples_df)(params)

    def fitter(self, examples_df: DataFrame) -> Callable[[Hyperparameters], Model]:
        """Return a fit function that reuses any shared setup across hyperparameter combinations."""

        def fit(params: Hyperparameters) -> Model:
            estimator = self.estimator(
                featuresCol=INPUT_VECTOR, **{**self.base, **params}
            )
            return estimator.fit(examples_df)

        return fit


class ForestFamily(ClassifierFamily):
    """Random forests, using MLlib if dense vectors are affordable and a sparse trainer if not."""

    def fitter(self, examples_df: DataFrame) -> Callable[[Hyperparameters], Model]:
        """Return a fit function that reuses binned examples across hyperparameter combinations."""
        n_rows, n_features, n_zeros = forest.get_vector_stats(examples_df)
        fit_dense = super().fitter(examples_df)
        if n_zeros <= MAX_FILLED_ZEROS:
            return fit_dense
        binned_examples = forest.BinnedExamples(examples_df, n_rows, n_features)

        def fit(params: Hyperparameters) -> Model:
            remaining_params = {**self.base, **params}
            forest_args = [
                remaining_params.pop(name) for name in ("numTrees", "maxDepth", "seed")
            ]
            remaining_params.pop("cacheNodeIds", None)
            needs_mllib = remaining_params != {"featureSubsetStrategy": "sqrt"}
            return (
                fit_dense(params) if needs_mllib else binned_examples.grow(*forest_args)
            )

        return fit


LOGISTIC_REGRESSION = ClassifierFamily(
    name="LogisticRegression",
    folder="logistic_regression",
    estimator=LogisticRegression,
    base={"family": "binomial", "regParam": 0.01, "maxIter": 100},
    grid={"regParam": (0.001, 0.01, 0.1), "maxIter": (200,)},
    rows_per_task=25_000,
    max_train_rows=10_000_000,
)
RANDOM_FOREST = ForestFamily(
    name="RandomForest",
    folder="random_forest",
    estimator=RandomForestClassifier,
    base={
        "featureSubsetStrategy": "sqrt",
        "numTrees": 100,
        "maxDepth": 8,
        "seed": SEED,
        "cacheNodeIds": True,
    },
    grid={"numTrees": (100, 200), "maxDepth": (8, 12)},
    rows_per_task=1_000,
    task_growth=100,
)
LINEAR_SVM = ClassifierFamily(
    name="LinearSVM",
    folder="linear_svm",
    estimator=LinearSVC,
    base={"regParam": 0.1, "maxIter": 100},
    grid={"regParam": (0.01, 0.1, 1.0)},
    rows_per_task=25_000,
    max_train_rows=2_000_000,
)
FAMILIES = (LOGISTIC_REGRESSION, RANDOM_FOREST, LINEAR_SVM)


def prepare_training_examples(
    vectorized_df: DataFrame,
    key: Sequence[str],
    n_rows: int,
    family: ClassifierFamily,
    max_rows: int | None = None,
) -> DataFrame:
    """Return keys, labels and feature vectors for up to ``max_rows`` (default: the family's limit).

    Rows are partitioned and sorted by key so that a random forest draws the same bootstrap samples
    across runs and task retries. The result is checkpointed, so training iterations and recovery
    from executor loss read from shared storage instead of recomputing from the texts.
    """
    if n_rows == 0:
        raise ValueError("There are no train rows labelled 0 or 1")
    n_cores = vectorized_df.sparkSession.sparkContext.defaultParallelism
    sample_size, n_partitions = family.layout(n_rows, n_cores, max_rows)
    if sample_size < n_rows:
        vectorized_df = stratified_sample(vectorized_df, key, sample_size)
    examples_df = drop_slot_metadata(vectorized_df.select(*key, "label", INPUT_VECTOR))
    partitioned_df = examples_df.repartition(n_partitions, *key).sortWithinPartitions(
        *key
    )
    return checkpoint_reliably(partitioned_df.withMetadata("label", _BINARY_LABEL))


def get_feature_weights(classifier: Model) -> list[float]:
    """Return each feature's coefficient or importance. Zero means it has no effect on scores."""
    is_forest = hasattr(classifier, "featureImportances")
    weights = classifier.featureImportances if is_forest else classifier.coefficients
    return weights.toArray().tolist()


def with_scores(model: Transformer, df: DataFrame) -> DataFrame:
    """Add ``score`` and a binary ``prediction`` from a classifier or a pipeline ending in one.

    The score is the probability that the text is machine-generated, or the signed margin of an SVM.
    """
    output_df = model.transform(df)
    is_probabilistic = "probability" in output_df.columns
    score_col, threshold = (
        ("probability", 0.5) if is_probabilistic else ("rawPrediction", 0.0)
    )
    scored_df = output_df.select(
        *df.columns, vector_to_array(score_col)[MACHINE].alias("score")
    )
    return scored_df.withColumn("prediction", (F.col("score") > threshold).cast("int"))
