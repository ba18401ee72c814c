"""Hashed TF-IDF and its assembly with the style features into a feature vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkprint.operators import measures
from inkprint.operators.term_weights import MIN_DOCUMENT_FREQUENCY

N_BUCKETS = 20_000
TFIDF = "tfidf"
INPUT_VECTOR = "features"


def fit_tfidf(
    train: DataFrame,
    text: str,
    n_buckets: int = N_BUCKETS,
    min_df: int = MIN_DOCUMENT_FREQUENCY,
) -> PipelineModel:
    """Fit a pipeline that computes ``tfidf`` from the column ``text``. Pass training rows only.

    The model size is fixed by ``n_buckets``, regardless of vocabulary size.
    """
    if train.isEmpty():
        # MLlib cannot fit an empty DataFrame; one empty text gives the correct all-zero weights.
        train = train.sparkSession.range(1).select(F.lit("").alias(text))
    # The same terms as tokens.terms, in a stage that can be saved. MLlib's tokenisers fail on null.
    terms_sql = rf"array_remove(split(lower(coalesce(`{text}`, '')), r'\s'), '')"
    stages = [
        SQLTransformer(statement=f"SELECT *, {terms_sql} AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_term_counts", numFeatures=n_buckets),
        IDF(inputCol="_term_counts", outputCol=TFIDF, minDocFreq=min_df),
    ]
    return Pipeline(stages=stages).fit(train.select(text))


def build_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    """Build an assembler that puts ``feature_cols`` before TF-IDF and keeps invalid rows."""
    return VectorAssembler(
        inputCols=[*feature_cols, TFIDF], outputCol=INPUT_VECTOR, handleInvalid="keep"
    )


def assemble(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the feature vector. Missing features are skipped with a warning; TF-IDF is required."""
    if TFIDF not in df.columns:
        raise ValueError(
            f"Column {TFIDF} is missing: apply the fitted TF-IDF pipeline first"
        )
    return drop_slot_metadata(
        build_assembler(measures.get_existing_columns(df, feature_cols)).transform(df)
    )


def drop_slot_metadata(df: DataFrame) -> DataFrame:
    """Drop the names that the assembler assigns to all 20,000 slots of the feature vector.

    This column metadata would be serialised with every task of every training iteration and into
    every Parquet footer, costing far more than the computation itself.
    """
    return df.withMetadata(INPUT_VECTOR, {})


def append_stages(pipeline: PipelineModel, *stages: Transformer) -> PipelineModel:
    """Return a new pipeline model with the fitted ``stages`` appended."""
    return PipelineModel([*pipeline.stages, *stages])


def fit_vectorizer(
    train: DataFrame,
    text: str,
    feature_cols: Sequence[str],
    n_buckets: int = N_BUCKETS,
    min_df: int = MIN_DOCUMENT_FREQUENCY,
) -> PipelineModel:
    """Fit a pipeline that builds the feature vector from ``text`` and numeric ``feature_cols``."""
    return append_stages(
        fit_tfidf(train, text, n_buckets, min_df), build_assembler(feature_cols)
    )


def get_slot_names(
    feature_cols: Sequence[str], n_buckets: int = N_BUCKETS
) -> list[str]:
    """Return the name of each slot in the feature vector."""
    return [*feature_cols, *(f"{TFIDF}_{bucket}" for bucket in range(n_buckets))]
