"""Build training datasets: splits, feature CSV files, TF-IDF weights and input vectors."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.functions import tokens, vectors
from inkprint.ml import vectorize
from inkprint.ml.vectorize import INPUT_VECTOR, N_BUCKETS, TFIDF
from inkprint.operators import measures, profile, splits, term_weights
from inkprint.operators.relational import union_all
from inkprint.operators.similarity import Encoders, encoder_names
from inkprint.operators.splits import DEFAULT_SPLIT_RATIOS, Shares, filter_by_split
from inkprint.operators.term_weights import MIN_DOCUMENT_FREQUENCY
from inkprint.plans.features import feature_tiers
from inkprint.plans.preprocessing import preprocessed_stage
from inkprint.schema import (
    CORPUS_COLUMNS,
    MEASURE_TO_FEATURE,
    FEATURES,
    HUMAN,
    MACHINE,
    ROW_KEY,
    SPLITS,
    TEXT_KEY,
)
from inkprint.session import run_concurrently
from inkprint.sources import feature_csv
from inkprint.sources.tables import read_table, read_texts
from inkprint.sources.workspace import Workspace

TRIAL_FEED_QUOTAS = {HUMAN: 60, MACHINE: 140}

_MEMBERSHIP = (*TEXT_KEY, "label", "split_name")


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    shares: Shares = DEFAULT_SPLIT_RATIOS,
) -> DataFrame:
    """Randomly assign each labelled text to train, validation or test, and save the splits.

    The stages store IDs and labels to avoid duplicating the texts.
    """

    def build_splits() -> list[DataFrame]:
        labels_df = read_table(spark, data_dir, "abstracts").select(*TEXT_KEY, "label")
        return splits.get_train_val_test(
            splits.random_split(labels_df, TEXT_KEY, shares)
        )

    workspace = Workspace(spark, work_dir, force=force)
    stage_names = [f"split_{name}" for name in SPLITS]
    return union_all(workspace.stage_group(stage_names, build_splits, all_or_none=True))


def stratified_split_exact(
    spark: SparkSession, data_dir: str, *, shares: Shares = DEFAULT_SPLIT_RATIOS
) -> DataFrame:
    """Randomly split each class into sets of exactly the requested sizes."""
    labels_df = read_table(spark, data_dir, "abstracts").select(*TEXT_KEY, "label")
    return splits.exact_split(labels_df, TEXT_KEY, shares)


def stratified_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a fixed number of texts per class as a trial feed for the streaming detector."""
    texts_df = read_table(spark, data_dir, "abstracts").select(
        *TEXT_KEY, *CORPUS_COLUMNS
    )
    return splits.head_per_class(texts_df, TEXT_KEY, TRIAL_FEED_QUOTAS)


def _split_texts_and_features(
    workspace: Workspace, data_dir: str, fast: bool, encoders: Encoders | None
) -> tuple[DataFrame, DataFrame]:
    cleaned_df, features_df = run_concurrently(
        workspace.spark,
        [
            partial(preprocessed_stage, workspace, data_dir),
            partial(feature_tiers, workspace, data_dir, fast, encoders),
        ],
    )
    return splits.random_split(cleaned_df, TEXT_KEY), features_df.drop("label")


def get_or_build_model_input_stages(
    workspace: Workspace,
    data_dir: str,
    fast: bool = False,
    encoders: Encoders | None = None,
    n_buckets: int = N_BUCKETS,
    min_df: int = MIN_DOCUMENT_FREQUENCY,
) -> list[DataFrame]:
    """Return each split's ``assembled_SPLIT`` stage, building it from the corpus if needed.

    The feature tiers are joined and assembled once into a single stage, which is then
    filtered into the three splits.
    """
    tfidf_workspace = workspace.depending_on(n_buckets=n_buckets, min_df=min_df)
    output_workspace = tfidf_workspace.depending_on(
        fast=fast, encoders=encoder_names(encoders)
    )

    def build_splits() -> list[DataFrame]:
        texts_df, features_df = _split_texts_and_features(
            workspace, data_dir, fast, encoders
        )
        train_df = filter_by_split(texts_df, "train")
        joined_df = texts_df.join(features_df, [*TEXT_KEY])
        fit_model = partial(
            vectorize.fit_tfidf, train_df, "clean_text", n_buckets, min_df
        )
        tfidf_model = tfidf_workspace.model("corpus_tfidf", fit_model)
        assembled_df = vectorize.assemble(tfidf_model.transform(joined_df), FEATURES)
        inputs_df = assembled_df.select(*_MEMBERSHIP, *FEATURES, INPUT_VECTOR)
        staged_df = output_workspace.save_stage(
            "assembled", inputs_df, by=["split_name"]
        )
        return splits.get_train_val_test(staged_df.select(inputs_df.columns))

    return output_workspace.stage_group(
        [f"assembled_{name}" for name in SPLITS], build_splits
    )


def prepare_model_inputs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    fast: bool = False,
    encoders: Encoders | None = None,
    n_buckets: int = N_BUCKETS,
    min_df: int = MIN_DOCUMENT_FREQUENCY,
) -> DataFrame:
    """Save train, validation and test sets with stylometric and TF-IDF features in one vector.

    The TF-IDF model is fitted on the training set only, to prevent leakage from held-out texts.
    """
    workspace = Workspace(spark, work_dir, force=force)
    stages = get_or_build_model_input_stages(
        workspace, data_dir, fast, encoders, n_buckets, min_df
    )
    assembled_df = union_all(stages)
    reports = {
        "split_balance": splits.compute_class_balance(assembled_df),
        "feature_summary": profile.describe(stages[0], FEATURES),
    }
    run_concurrently(
        spark, [partial(workspace.report, name, df) for name, df in reports.items()]
    )

    vector = F.col(INPUT_VECTOR)
    tfidf_indices = F.filter(
        vectors.nonzero_positions(vector), lambda idx: idx >= len(FEATURES)
    )
    return assembled_df.select(
        *_MEMBERSHIP,
        vectors.vector_size(vector).alias("vector_size"),
        F.array(*FEATURES).cast("array<double>").alias("stylometric"),
        F.size(tfidf_indices).alias("n_weights"),
    )


def to_feature_csv_rows(features_df: DataFrame) -> DataFrame:
    """Project cleaned texts, their features and split assignments to the feature CSV schema."""
    return features_df.select(
        F.col("text_id").alias("row_id"),
        "split_name",
        F.col("clean_text").alias("text_clean"),
        "label",
        F.col("source_model").alias("model_name"),
        *[
            F.col(feature).alias(measure)
            for measure, feature in MEASURE_TO_FEATURE.items()
        ],
    )


def export_feature_csv(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    fast: bool = False,
    encoders: Encoders | None = None,
) -> DataFrame:
    """Export the corpus as feature CSV files and return each split's size and class balance."""
    workspace = Workspace(spark, work_dir, force=force)
    texts_df, features_df = _split_texts_and_features(
        workspace, data_dir, fast, encoders
    )
    csv_df = to_feature_csv_rows(texts_df.join(features_df, [*TEXT_KEY]))
    return splits.compute_class_balance(
        measures.parse_numeric_columns(_round_trip_csv(workspace, csv_df), ["label"])
    )


def _round_trip_csv(workspace: Workspace, lines: DataFrame) -> DataFrame:
    paths = feature_csv.write_splits(
        lines, workspace.path("exports", "feature_csv"), "overwrite"
    )
    return feature_csv.read_splits(workspace.spark, paths) if paths else lines


def load_feature_csv(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    csv_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the feature CSV files as strings and parse them into typed, finite model inputs.

    ``csv_paths`` maps each split to its files. If omitted, the ``feature_rows`` table is
    exported to CSV first.
    """
    workspace = Workspace(spark, work_dir)
    if csv_paths:
        raw_df = feature_csv.read_splits(spark, csv_paths)
    else:
        raw_df = _round_trip_csv(workspace, read_table(spark, data_dir, "feature_rows"))
    measure_cols = measures.get_existing_columns(raw_df)
    typed_df = measures.sanitize_rows(raw_df, measure_cols).select(
        *ROW_KEY,
        "split_name",
        "text_clean",
        "label",
        F.nullif("model_name", F.lit("")).alias("model_name"),
        *measure_cols,
    )
    workspace.report("feature_csv_balance", splits.compute_class_balance(typed_df))
    return typed_df


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and class balance of the provided train, validation and test sets."""
    return splits.compute_class_balance(
        measures.parse_numeric_columns(
            read_table(spark, data_dir, "feature_rows"), ["label"]
        )
    )


def feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each measure on the training set, ignoring non-numeric values."""
    train_df = filter_by_split(read_table(spark, data_dir, "feature_rows"), "train")
    measure_cols = measures.get_existing_columns(train_df)
    return profile.describe(
        measures.parse_numeric_columns(train_df, measure_cols), measure_cols
    )


def tfidf_terms(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF for each text's unhashed terms, using training set document frequencies."""
    texts_df = read_texts(spark, data_dir, "feature_rows")
    terms = tokens.terms(F.col("text_clean"))
    is_train = F.col("split_name") == "train"
    frequencies_df = Workspace(spark, work_dir).save_stage(
        "document_frequencies",
        term_weights.document_frequencies(texts_df, terms, is_train),
    )
    n_train = texts_df.filter(is_train).count()
    return term_weights.compute_tfidf(texts_df, ROW_KEY, terms, frequencies_df, n_train)


def tfidf_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each text's non-zero hashed TF-IDF weights and save the fitted model."""
    texts_df = read_texts(spark, data_dir, "feature_rows")
    tfidf_model = vectorize.fit_tfidf(filter_by_split(texts_df, "train"), "text_clean")
    Workspace(spark, work_dir).save_model("tfidf", tfidf_model)
    entries = F.inline(vectors.stored_entries(F.col(TFIDF))).alias("bucket", "weight")
    return (
        tfidf_model.transform(texts_df)
        .select(*ROW_KEY, entries)
        .filter(F.col("weight") != 0)
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the measures and TF-IDF weights into one sparse input vector per row."""
    raw_df = read_texts(spark, data_dir, "feature_rows")
    measure_cols = measures.get_existing_columns(raw_df)
    typed_df = measures.sanitize_rows(raw_df, measure_cols)
    tfidf_df = vectorize.fit_tfidf(
        filter_by_split(typed_df, "train"), "text_clean"
    ).transform(typed_df)
    vector = F.col(INPUT_VECTOR)
    return vectorize.assemble(tfidf_df, measure_cols).select(
        *ROW_KEY,
        vectors.vector_size(vector).alias("vector_size"),
        vectors.nonzero_positions(vector).alias("positions"),
        vectors.nonzero_weights(vector).alias("weights"),
    )
