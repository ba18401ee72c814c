"""Batch detection of machine-generated text, from raw data to persisted predictions.

The ``training`` keyword arguments are the fields of ``inkprint.ml.settings.Training``.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.ml.detector import Detector, Featurizer
from inkprint.ml.experiment import Experiment, scorecard
from inkprint.ml.settings import Training
from inkprint.operators import metrics, splits
from inkprint.operators.relational import union_all
from inkprint.operators.similarity import DEEP_FEATURES, Encoders
from inkprint.plans.acquisition import get_or_build_labelled_stage
from inkprint.plans.datasets import to_feature_csv_rows
from inkprint.plans.training import compare_model_families
from inkprint.schema import CLASSES, MACHINE, PAPER_KEY, SPLITS, TEXT_KEY
from inkprint.session import run_concurrently
from inkprint.sources.tables import read_texts, repartition_for_parallelism
from inkprint.sources.workspace import Workspace


def _score_corpus(
    workspace: Workspace,
    data_dir: str,
    detector_dir: str | None,
    encoders: Encoders | None,
    training: Training,
) -> DataFrame:
    spark = workspace.spark
    if detector_dir is None:
        texts = repartition_for_parallelism(
            get_or_build_labelled_stage(workspace, data_dir)
        )
        featurizer = Featurizer.read(spark, data_dir, encoders)
        fitted_detector = Detector.fit_on_texts(
            workspace, featurizer, texts, PAPER_KEY, training
        )
        detector_dir = fitted_detector.save(workspace, "delivery_detector")
    detector = Detector.load(spark, detector_dir, encoders, data_dir)
    return detector.score(read_texts(spark, data_dir), TEXT_KEY)


def batch_score_corpus(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    detector_dir: str | None = None,
    encoders: Encoders | None = None,
    **training: int,
) -> DataFrame:
    """Classify every text in the corpus with a saved detector and persist the predictions.

    If ``detector_dir`` is omitted, a detector is first fitted on the raw data and saved in the
    workspace as ``models/delivery_detector``.
    """
    workspace = Workspace(spark, work_dir)
    scored = _score_corpus(
        workspace, data_dir, detector_dir, encoders, Training(**training)
    )
    predictions = scored.select(*TEXT_KEY, "label", "score", "predicted_label")
    return workspace.save_stage("corpus_predictions", predictions)


def machine_share_by_journal(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    detector_dir: str | None = None,
    encoders: Encoders | None = None,
    **training: int,
) -> DataFrame:
    """Compute the share of each journal's texts classified as machine-generated."""
    workspace = Workspace(spark, work_dir)
    scored = _score_corpus(
        workspace, data_dir, detector_dir, encoders, Training(**training)
    )
    label = F.col("label")
    predicted = F.col("predicted_label")
    n_flagged = F.count_if(predicted == MACHINE)
    return scored.groupBy("journal_id").agg(
        F.count("*").alias("n_texts"),
        F.count_if(label.isin(*CLASSES)).alias("n_labelled"),
        F.count_if(label == MACHINE).alias("n_machine"),
        n_flagged.alias("n_flagged"),
        (n_flagged / F.count("*")).alias("flagged_share"),
        F.count_if(predicted == label).alias("n_correct"),
    )


def build_best_detector(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    encoders: Encoders | None = None,
    **training: int,
) -> DataFrame:
    """Tune all three classifiers on the corpus and save the one with the best validation score.

    The model is saved with the featurizer used in training, so batch and stream scoring can
    load ``models/best_detector`` directly. Returns the scorecard for all three classifiers.
    """
    featurizer = Featurizer.read(spark, data_dir, encoders)
    workspace = Workspace(spark, work_dir, force=force)
    workspace = workspace.depending_on(
        lines="corpus", encoders=featurizer.encoder_names
    )

    def build_feature_rows() -> DataFrame:
        texts = splits.random_split(read_texts(spark, data_dir), TEXT_KEY)
        defaults = {
            name: F.lit(0.0)
            for name in DEEP_FEATURES
            if name not in featurizer.features
        }
        return to_feature_csv_rows(
            featurizer.prepare(texts, TEXT_KEY).withColumns(defaults)
        )

    experiment = Experiment(
        workspace.stage("corpus_lines", build_feature_rows), Training(**training)
    )
    best_model, model_scorecard = compare_model_families(workspace, experiment)
    Detector.from_measures(featurizer, best_model).save(workspace, "best_detector")
    return model_scorecard


def detect_end_to_end(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    encoders: Encoders | None = None,
    **training: int,
) -> DataFrame:
    """Train, save and evaluate a detector from raw data, and return predictions for every text.

    A rerun with the same ``work_dir`` resumes at the first incomplete stage and reuses the saved
    splits and detector. Batch and stream scoring can load ``models/detector``.
    """
    workspace = Workspace(spark, work_dir, force=force)
    featurizer = Featurizer.read(spark, data_dir, encoders)

    texts = get_or_build_labelled_stage(workspace, data_dir)
    cleaned = workspace.stage(
        "labelled_clean",
        lambda: featurizer.clean(repartition_for_parallelism(texts), PAPER_KEY),
    )
    workspace = workspace.depending_on(encoders=featurizer.encoder_names)
    features_df = workspace.stage(
        "labelled_features",
        lambda: featurizer.describe(cleaned, PAPER_KEY).drop("text"),
    )
    train, val, test = workspace.stage_group(
        [f"labelled_{name}" for name in SPLITS],
        lambda: splits.get_train_val_test(splits.random_split(features_df, PAPER_KEY)),
    )

    training_config = Training(**training)
    workspace = workspace.depending_on(**asdict(training_config))
    if workspace.can_reuse_model("detector"):
        detector = Detector(featurizer, workspace.load_model("detector"))
    else:
        detector = Detector.fit(featurizer, train, PAPER_KEY, training_config)
        detector.save(workspace, "detector")

    output_cols = [
        *PAPER_KEY,
        "label",
        "clean_text",
        "split_name",
        "score",
        "predicted_label",
    ]
    predictions = workspace.stage(
        "labelled_predictions",
        lambda: detector.classify(union_all([train, val, test])).select(*output_cols),
    )
    _report_test_metrics(workspace, predictions)
    return predictions


def _report_test_metrics(workspace: Workspace, predictions: DataFrame) -> None:
    group_cols = ["split_name"]
    test = splits.filter_by_split(predictions, "test").withColumnRenamed(
        "predicted_label", "prediction"
    )
    reports = {
        "test_metrics": scorecard(test, group_cols).select(
            "n_records", *metrics.METRICS, "roc_auc"
        ),
        "confusion_matrix": metrics.confusion_matrix(
            metrics.compute_confusion_counts(test, group_cols), []
        ),
    }
    run_concurrently(
        workspace.spark, [partial(workspace.report, *item) for item in reports.items()]
    )
