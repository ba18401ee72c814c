"""Jobs that train, tune, compare and inspect classifiers on the modelling dataset.

``**training`` accepts the fields of ``inkprint.ml.settings.Training``: ``max_train_rows``,
``n_folds``, ``n_buckets`` and ``min_df``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.functions import tokens
from inkprint.ml import importance, throughput, tuning, word_vectors
from inkprint.ml.classifiers import (
    FAMILIES,
    LINEAR_SVM,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    ClassifierFamily,
    prepare_training_examples,
    with_scores,
)
from inkprint.ml.experiment import Experiment, scorecard
from inkprint.ml.settings import Training
from inkprint.operators import metrics
from inkprint.operators.similarity import Encoders, encoder_names
from inkprint.operators.splits import filter_by_split
from inkprint.plans.datasets import get_or_build_model_input_stages
from inkprint.schema import ROW_KEY, TEXT_KEY
from inkprint.session import run_concurrently
from inkprint.sources import feature_csv
from inkprint.sources.tables import read_texts, create_small_dataframe
from inkprint.sources.workspace import Workspace

TOP_IMPORTANCES = 25
MIN_PROBABILITY = 1e-6


def _build_experiment(
    spark: SparkSession, data_dir: str, training: Mapping[str, int]
) -> Experiment:
    return Experiment(read_texts(spark, data_dir, "feature_rows"), Training(**training))


def _tune_and_predict(
    workspace: Workspace,
    experiment: Experiment,
    family: ClassifierFamily,
    column_to_param: Mapping[str, str],
) -> DataFrame:
    """Return held-out predictions with the tuned hyperparameters in ``column_to_param`` as columns."""
    model = experiment.tuned(workspace, [family])[family.name]
    param_columns = {
        name: F.lit(model.stages[-1].getOrDefault(param))
        for name, param in column_to_param.items()
    }
    return experiment.predictions(model).withColumns(param_columns)


def train_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    **training: int,
) -> DataFrame:
    """Tune and save the logistic regression baseline, and score the held-out rows."""
    workspace = Workspace(spark, work_dir, force=force)
    experiment = _build_experiment(spark, data_dir, training)
    column_to_param = {"reg_param": "regParam"}
    return _tune_and_predict(
        workspace, experiment, LOGISTIC_REGRESSION, column_to_param
    )


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    **training: int,
) -> DataFrame:
    """Tune and save a random forest, and score the held-out rows."""
    workspace = Workspace(spark, work_dir, force=force)
    experiment = _build_experiment(spark, data_dir, training)
    column_to_param = {"num_trees": "numTrees", "max_depth": "maxDepth"}
    return _tune_and_predict(workspace, experiment, RANDOM_FOREST, column_to_param)


def train_linear_svm(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    **training: int,
) -> DataFrame:
    """Tune and save a linear support vector machine, and score the held-out rows."""
    workspace = Workspace(spark, work_dir, force=force)
    experiment = _build_experiment(spark, data_dir, training)
    column_to_param = {"reg_param": "regParam"}
    return _tune_and_predict(workspace, experiment, LINEAR_SVM, column_to_param)


def train_and_select_detector(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    csv_paths: Mapping[str, str] | None = None,
    **training: int,
) -> DataFrame:
    """Tune all three classifiers, select on validation, evaluate on test and save the best model.

    Splits are read from the ``feature_rows`` table, or from the CSV files in ``csv_paths``. Batch
    and streaming inference can load ``models/best_pipeline``, provided they use the same encoders
    that produced those files.
    """
    workspace = Workspace(spark, work_dir, force=force)
    if csv_paths:
        read_splits = partial(feature_csv.read_splits, spark, csv_paths)
        feature_rows = workspace.depending_on(csv_paths=repr(csv_paths)).stage(
            "feature_lines", read_splits
        )
        experiment = Experiment(feature_rows, Training(**training))
    else:
        experiment = _build_experiment(spark, data_dir, training)
    return compare_model_families(workspace, experiment)[1]


def compare_model_families(
    workspace: Workspace, experiment: Experiment
) -> tuple[PipelineModel, DataFrame]:
    """Save the best tuned model by validation macro F1 and return it with the full scorecard."""
    models = experiment.tuned(workspace, FAMILIES)
    predictions = workspace.save_stage(
        "held_out_predictions", experiment.all_predictions(models)
    )
    card = workspace.save_stage(
        "scorecard", scorecard(predictions, ["model", "split_name"])
    )

    best_row = metrics.select_best_on_validation(card).first()
    if best_row is None:
        raise ValueError("There are no validation rows to choose a model on")
    _save_best_model(workspace, models[best_row.model], card)
    return models[best_row.model], card.select(
        "model",
        "split_name",
        "n_human",
        "n_machine",
        "false_positives",
        "false_negatives",
        "accuracy",
        "f1_macro",
        "f1_weighted",
        "roc_auc",
        (F.col("model") == best_row.model).alias("is_best"),
    )


def _save_best_model(
    workspace: Workspace, best_model: PipelineModel, card: DataFrame
) -> None:
    *tfidf_stages, assembler, classifier = best_model.stages
    indexed_columns = list(enumerate(assembler.getInputCols()))
    feature_order = create_small_dataframe(
        workspace.spark, indexed_columns, "position int, feature string"
    )
    test_metrics = filter_by_split(card, "test").select(
        "model", *metrics.METRICS, "roc_auc"
    )
    run_concurrently(
        workspace.spark,
        [
            partial(workspace.save_model, "best_pipeline", best_model),
            partial(
                workspace.save_model, "best_classifier", PipelineModel([classifier])
            ),
            partial(workspace.save_model, "best_tfidf", PipelineModel(tfidf_stages)),
            partial(
                workspace.report, "feature_order", feature_order, columns=["feature"]
            ),
            partial(workspace.report, "test_metrics", test_metrics),
        ],
    )


def train_on_model_inputs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    fast: bool = False,
    encoders: Encoders | None = None,
    family: ClassifierFamily = LOGISTIC_REGRESSION,
    **training: int,
) -> DataFrame:
    """Tune a classifier on the stored corpus feature vectors and evaluate it on held-out splits."""
    workspace = Workspace(spark, work_dir, force=force)
    config = Training(**training)
    train_df, val_df, test_df = get_or_build_model_input_stages(
        workspace, data_dir, fast, encoders, config.n_buckets, config.min_df
    )

    def tune_classifier() -> PipelineModel:
        examples = prepare_training_examples(
            train_df, TEXT_KEY, train_df.count(), family, config.max_train_rows
        )
        classifier, _, _ = tuning.tune(examples, TEXT_KEY, family, config.n_folds)
        return PipelineModel([classifier])

    model_name = f"corpus_{family.folder}"
    model_workspace = workspace.depending_on(
        fast=fast, encoders=encoder_names(encoders), **asdict(config)
    )
    scored_df = with_scores(
        model_workspace.model(model_name, tune_classifier), val_df.unionByName(test_df)
    )
    predictions = scored_df.select(
        *TEXT_KEY, "split_name", "label", "score", "prediction"
    )
    return scorecard(
        workspace.save_stage(f"{model_name}_predictions", predictions), ["split_name"]
    )


def cross_validate_grid(
    spark: SparkSession, data_dir: str, **training: int
) -> DataFrame:
    """Return per-fold weighted F1 for each logistic regression regularisation strength."""
    trials = _build_experiment(spark, data_dir, training).cross_validate(
        LOGISTIC_REGRESSION
    )
    best_trial = tuning.select_best_trial(trials)
    rows = [
        (
            t.setting["regParam"],
            fold,
            sum(t.fold_sizes),
            size,
            f1,
            t.mean_f1,
            t is best_trial,
        )
        for t in trials
        for fold, (size, f1) in enumerate(zip(t.fold_sizes, t.fold_scores, strict=True))
    ]
    schema = (
        "reg_param double, fold int, n_train bigint, n_held_out bigint, "
        "f1_weighted double, mean_f1 double, is_best boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def fit_stylometric_logistic(
    spark: SparkSession, data_dir: str, **training: int
) -> DataFrame:
    """Fit a logistic regression on style features only (no TF-IDF) and score each row."""
    experiment = _build_experiment(spark, data_dir, training)
    base_columns = [*ROW_KEY, "split_name", "label"]
    model = experiment.fit_on_style_alone()
    if model is None:
        return experiment.rows.select(
            *base_columns, F.lit(0.0).alias("probability")
        ).limit(0)
    probability = F.greatest("score", F.lit(MIN_PROBABILITY))
    return with_scores(model, experiment.rows).select(
        *base_columns, probability.alias("probability")
    )


def _compute_forest_importances(experiment: Experiment) -> DataFrame:
    forest = experiment.fit_untuned(RANDOM_FOREST).stages[-1]
    return importance.get_feature_importances(
        experiment.spark, forest, experiment.measures
    )


def forest_top_importances(
    spark: SparkSession, data_dir: str, **training: int
) -> DataFrame:
    """Return the top features ranked by random forest feature importance."""
    importances = _compute_forest_importances(
        _build_experiment(spark, data_dir, training)
    )
    top_features = importance.get_top_features(importances, TOP_IMPORTANCES)
    return top_features.select("feature_rank", "feature", "importance")


def importance_by_family(
    spark: SparkSession, data_dir: str, **training: int
) -> DataFrame:
    """Compare style and vocabulary importance in a random forest, and rank the style features."""
    return importance.summarize_by_family(
        _compute_forest_importances(_build_experiment(spark, data_dir, training))
    )


def word2vec_text_vectors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    dimensions: int = word_vectors.DIMENSIONS,
    min_count: int = word_vectors.MIN_COUNT,
    n_partitions: int = word_vectors.N_PARTITIONS,
) -> DataFrame:
    """Train Word2Vec on the corpus and store the mean word vector of each text."""
    options = {
        "dimensions": dimensions,
        "min_count": min_count,
        "n_partitions": n_partitions,
    }
    workspace = Workspace(spark, work_dir, force=force).depending_on(**options)

    def build_text_vectors() -> DataFrame:
        feature_rows = read_texts(spark, data_dir, "feature_rows")
        terms = tokens.terms(F.col("text_clean"))
        train_word2vec = partial(
            word_vectors.learn_word_vectors,
            workspace,
            feature_rows,
            ROW_KEY,
            terms,
            **options,
        )
        vectors = workspace.stage("word_vectors", train_word2vec)
        return word_vectors.text_vectors(
            feature_rows, ROW_KEY, terms, vectors, dimensions
        )

    return workspace.stage("text_vectors", build_text_vectors)


def scoring_throughput(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    **training: int,
) -> DataFrame:
    """Benchmark test set scoring at several levels of parallelism and report the throughput."""
    workspace = Workspace(spark, work_dir, force=force)
    experiment = _build_experiment(spark, data_dir, training)
    model = workspace.model(
        "baseline", partial(experiment.fit_untuned, LOGISTIC_REGRESSION)
    )
    timings = throughput.benchmark_scoring(
        model, filter_by_split(experiment.rows, "test")
    )
    workspace.report("scoring_throughput", timings)
    return timings
