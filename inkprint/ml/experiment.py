"""Train and compare classifiers on rows from the modeling files."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import cached_property, partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkprint.functions.numbers import round_half_up
from inkprint.ml import tuning, vectorize
from inkprint.ml.classifiers import (
    LOGISTIC_REGRESSION,
    ClassifierFamily,
    prepare_training_examples,
    with_scores,
)
from inkprint.ml.settings import DEFAULT_TRAINING, Training
from inkprint.operators import measures, metrics
from inkprint.operators.relational import union_all
from inkprint.operators.splits import filter_by_split
from inkprint.schema import CLASSES, ROW_KEY
from inkprint.session import run_concurrently
from inkprint.sources.tables import create_small_dataframe
from inkprint.sources.workspace import Workspace


class Experiment:
    """Holds the usable train, validation and test rows and fits models on the train split only.

    ``lines`` contains ``row_id``, ``split_name``, ``text_clean``, ``label`` and the measures, as
    string or typed columns. Each model is a single pipeline that maps ``text_clean`` and the
    measures to a prediction.
    """

    def __init__(self, lines: DataFrame, training: Training = DEFAULT_TRAINING):
        self.spark = lines.sparkSession
        self.training = training
        self.measures = measures.get_existing_columns(lines)
        self.rows = measures.get_trainable_rows(lines, self.measures)
        self.train = filter_by_split(self.rows, "train")
        self.held_out = filter_by_split(self.rows, "val", "test")
        self._examples: dict[tuple[int, int], DataFrame] = {}

    @cached_property
    def class_sizes(self) -> dict[int, int]:
        """The row count for each label present in the train split."""
        return dict(self.train.groupBy("label").count().collect())

    @cached_property
    def vectorizer(self) -> PipelineModel:
        """The fitted TF-IDF and vector assembly pipeline shared by all classifiers."""
        n_buckets = self.training.n_buckets
        min_doc_freq = self.training.min_df
        return vectorize.fit_vectorizer(
            self.train, "text_clean", self.measures, n_buckets, min_doc_freq
        )

    def examples(self, family: ClassifierFamily) -> DataFrame:
        """Return vectorized training rows for ``family``, memoized by row and partition count."""
        n_rows = sum(self.class_sizes.values())
        n_cores = self.spark.sparkContext.defaultParallelism
        layout = family.layout(n_rows, n_cores, self.training.max_train_rows)
        if layout not in self._examples:
            self._examples[layout] = self._lay_out(self.vectorizer, family)
        return self._examples[layout]

    def _lay_out(self, vectorizer: Transformer, family: ClassifierFamily) -> DataFrame:
        vectorized_df = vectorizer.transform(self.train)
        n_rows = sum(self.class_sizes.values())
        return prepare_training_examples(
            vectorized_df, ROW_KEY, n_rows, family, self.training.max_train_rows
        )

    def fit_untuned(self, family: ClassifierFamily) -> PipelineModel:
        """Fit a model with the family's base hyperparameters."""
        return vectorize.append_stages(
            self.vectorizer, family.fit(self.examples(family))
        )

    def fit_on_style_alone(self) -> PipelineModel | None:
        """Fit a logistic regression to convergence using only the measures.

        Returns None unless both classes are present.
        """
        if len(self.class_sizes) < len(CLASSES):
            return None
        assembler = VectorAssembler(
            inputCols=self.measures, outputCol=vectorize.INPUT_VECTOR
        )
        examples_df = self._lay_out(assembler, LOGISTIC_REGRESSION)
        classifier = LOGISTIC_REGRESSION.fit(examples_df, maxIter=1_000, tol=1e-12)
        return PipelineModel([assembler, classifier])

    def cross_validate(self, family: ClassifierFamily) -> list[tuning.Trial]:
        """Cross-validate the family's grid and return one trial per hyperparameter combination."""
        return tuning.cross_validate(
            self.examples(family), ROW_KEY, family, self.training.n_folds
        )

    def tuned(
        self, workspace: Workspace, families: Sequence[ClassifierFamily]
    ) -> dict[str, PipelineModel]:
        """Return tuned models by family name. Reuse saved models, and tune and save the rest."""
        workspace, n_folds = (
            workspace.depending_on(**asdict(self.training)),
            self.training.n_folds,
        )
        families_to_tune = [
            family
            for family in families
            if not workspace.can_reuse_model(family.folder)
        ]

        def tune_and_save(
            family: ClassifierFamily, examples_df: DataFrame
        ) -> PipelineModel:
            classifier, best_trial, elapsed_s = tuning.tune(
                examples_df, ROW_KEY, family, n_folds, len(families_to_tune)
            )
            summary = [
                (
                    family.name,
                    json.dumps(best_trial.setting),
                    best_trial.mean_f1,
                    elapsed_s,
                )
            ]
            schema = "model string, setting string, mean_f1 double, elapsed_s double"
            workspace.report(
                f"{family.folder}_tuning",
                create_small_dataframe(self.spark, summary, schema),
            )
            model = vectorize.append_stages(self.vectorizer, classifier)
            return workspace.save_model(family.folder, model)

        actions = {
            family.name: (
                partial(tune_and_save, family, self.examples(family))
                if family in families_to_tune
                else partial(workspace.load_model, family.folder)
            )
            for family in families
        }
        return dict(
            zip(actions, run_concurrently(self.spark, actions.values()), strict=True)
        )

    def predictions(self, model: PipelineModel) -> DataFrame:
        """Return the ``score`` and ``prediction`` for every validation and test row."""
        scored_df = with_scores(model, self.held_out)
        return scored_df.select(*ROW_KEY, "split_name", "label", "score", "prediction")

    def all_predictions(self, models: Mapping[str, PipelineModel]) -> DataFrame:
        """Union the predictions of several models, with each name in the ``model`` column."""
        return union_all(
            self.predictions(model).withColumn("model", F.lit(name))
            for name, model in models.items()
        )


def scorecard(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-group confusion counts, class sizes and rounded metrics, including ROC AUC."""
    metrics_df = metrics.with_metrics(
        metrics.compute_confusion_counts(predictions_df, group_cols)
    )
    joined_df = metrics_df.join(
        metrics.roc_auc(predictions_df, group_cols), list(group_cols)
    )
    return joined_df.withColumn(
        "roc_auc", round_half_up(F.col("roc_auc"), metrics.DECIMALS)
    )
