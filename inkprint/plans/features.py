"""Stylometric feature extraction jobs, for individual feature groups and the full set."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkprint.operators import encoding, profile, similarity, stylometry
from inkprint.operators.morphology import MatchMode, MorphologyLookup
from inkprint.operators.similarity import (
    CONTEXTUAL,
    SEMANTIC,
    SIMILARITIES,
    Encoders,
    SimilaritySpec,
)
from inkprint.plans.preprocessing import read_stemmer
from inkprint.schema import FEATURES, HUMAN_SOURCE, TEXT_KEY
from inkprint.session import run_concurrently
from inkprint.sources.tables import read_table, read_texts
from inkprint.sources.workspace import Workspace

log = logging.getLogger(__name__)


def _compute_light_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return stylometry.with_light_features(read_texts(spark, data_dir))


def surface_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's length, whitespace ratio, and single quote, tanween and link counts."""
    return _compute_light_features(spark, data_dir).select(
        *TEXT_KEY, *stylometry.SURFACE_FEATURES
    )


def vocabulary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's hapax ratio and word entropy."""
    return _compute_light_features(spark, data_dir).select(
        *TEXT_KEY, *stylometry.VOCABULARY_FEATURES
    )


def sentence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's sentence count and sentence length variance."""
    return _compute_light_features(spark, data_dir).select(
        *TEXT_KEY, *stylometry.SENTENCE_FEATURES
    )


def morphology_features(
    spark: SparkSession, data_dir: str, *, match: MatchMode = "first"
) -> DataFrame:
    """Compute part-of-speech, case and passive features, using top-ranked analyses by default."""
    lookup = MorphologyLookup(read_table(spark, data_dir, "morph_lexicon"), match)
    features_df = stylometry.with_morphology_features(
        read_texts(spark, data_dir), TEXT_KEY, lookup
    )
    return features_df.select(*TEXT_KEY, *stylometry.MORPHOLOGY_FEATURES)


def morphology_features_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute morphology features, counting a word if any of its analyses matches."""
    return morphology_features(spark, data_dir, match="any").drop(
        "feat_f55_noun_verb_ratio"
    )


def passive_sentences_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passive sentences using diacritic patterns, without requiring a lexicon."""
    passive_counts = stylometry.with_passive_by_pattern(read_texts(spark, data_dir))
    return passive_counts.select(*TEXT_KEY, "n_sentences", "feat_f76_passive_sents")


def _compute_similarities(
    spark: SparkSession, data_dir: str, wanted: Sequence[SimilaritySpec]
) -> DataFrame:
    vectors = read_table(spark, data_dir, "sentence_vectors")
    return similarity.compute_similarity_features(
        read_texts(spark, data_dir), vectors, TEXT_KEY, wanted
    )


def sentence_similarity(
    spark: SparkSession, data_dir: str, *, dimensions: int = SEMANTIC.dimensions
) -> DataFrame:
    """Compute the mean pairwise semantic similarity of each text's first ten sentences."""
    similarity_df = _compute_similarities(
        spark, data_dir, [replace(SEMANTIC, dimensions=dimensions)]
    )
    return similarity_df.withColumnRenamed(SEMANTIC.count_column, "n_vectors")


def long_sentence_similarity(
    spark: SparkSession, data_dir: str, *, dimensions: int = CONTEXTUAL.dimensions
) -> DataFrame:
    """Compute the contextual embedding similarity of each text's first six long sentences."""
    similarity_df = _compute_similarities(
        spark, data_dir, [replace(CONTEXTUAL, dimensions=dimensions)]
    )
    return similarity_df.withColumnRenamed(CONTEXTUAL.count_column, "n_vectors")


def _build_fallback_encoders() -> Encoders:
    log.warning(
        "No encoder given: hashed trigrams stand in, which compare spelling, not meaning"
    )
    return {
        spec: encoding.hashed_ngram_encoder(spec.dimensions) for spec in SIMILARITIES
    }


def _with_encoder_names(df: DataFrame, encoders: Encoders) -> DataFrame:
    names = {
        f"{spec.vector_column}_encoder": encoding.get_encoder_name(encoders[spec])
        for spec in encoders
    }
    return df.withColumns({column: F.lit(name) for column, name in names.items()})


def encode_sentences(
    spark: SparkSession, data_dir: str, *, encoders: Encoders | None = None
) -> DataFrame:
    """Encode every sentence in the corpus, following the ``sentence_vectors`` table schema.

    ``encoders`` maps each similarity feature to a loader, such as ``encoding.onnx_encoder``.
    Falls back to hashed character trigrams if omitted. Encoder names are appended as columns.
    """
    encoders = encoders or _build_fallback_encoders()
    loaders = {spec.vector_column: loader for spec, loader in encoders.items()}
    sentences = encoding.explode_sentences(read_texts(spark, data_dir), TEXT_KEY)
    return _with_encoder_names(encoding.encode(sentences, loaders), encoders)


def encoded_similarity(
    spark: SparkSession, data_dir: str, *, encoders: Encoders | None = None
) -> DataFrame:
    """Compute both similarity features directly from encoders, without precomputed vectors.

    ``encoders`` defaults to hashed character trigrams. Encoder names are appended as columns.
    """
    texts = read_texts(spark, data_dir)
    encoders = encoders or _build_fallback_encoders()
    similarity_df = similarity.compute_similarity_from_encoders(
        texts, encoders, TEXT_KEY
    )
    return _with_encoder_names(similarity_df, encoders)


def feature_tiers(
    workspace: Workspace,
    data_dir: str,
    fast: bool = False,
    encoders: Encoders | None = None,
) -> DataFrame:
    """Join all 17 features from three stages, each storing only its own tier's columns."""
    spark = workspace.spark

    def build_light_tier() -> DataFrame:
        return _compute_light_features(spark, data_dir).select(
            *TEXT_KEY, "label", *stylometry.LIGHT_FEATURES
        )

    def build_deep_tier() -> DataFrame:
        if encoders:
            return encoded_similarity(spark, data_dir, encoders=encoders)
        return _compute_similarities(spark, data_dir, SIMILARITIES)

    build_morphology_tier = partial(morphology_features, spark, data_dir)
    tier_tasks = [
        partial(workspace.stage, "features_light", build_light_tier),
        partial(workspace.stage, "features_morphology", build_morphology_tier),
    ]
    if not fast:
        encoder_workspace = workspace.depending_on(
            encoders=similarity.encoder_names(encoders)
        )
        tier_tasks.append(
            partial(encoder_workspace.stage, "features_deep", build_deep_tier)
        )
    joined, *remaining_tiers = run_concurrently(spark, tier_tasks)
    for tier in remaining_tiers:
        joined = joined.join(tier, list(TEXT_KEY))
    if fast:
        joined = similarity.with_zero_similarities(joined)
    if missing := [feature for feature in FEATURES if feature not in joined.columns]:
        raise ValueError(
            f"The tiers lack {', '.join(missing)}; give both encoders, or rebuild"
        )
    return joined.select(*TEXT_KEY, "label", *FEATURES)


def extract_features_tiered(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    force: bool = False,
    fast: bool = False,
    encoders: Encoders | None = None,
) -> DataFrame:
    """Compute all 17 features in three persisted tiers, so a rerun rebuilds only incomplete ones.

    The deep tier gets its vectors from ``encoders`` if given, otherwise from the
    ``sentence_vectors`` table. ``fast`` skips that tier and sets its two features to 0.
    """
    return feature_tiers(
        Workspace(spark, work_dir, force=force), data_dir, fast, encoders
    )


def clean_text_features_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features from cleaned text without encoders, for detectors trained the same way."""
    cleaned = read_stemmer(spark, data_dir).clean(read_texts(spark, data_dir), TEXT_KEY)
    lookup = MorphologyLookup(read_table(spark, data_dir, "morph_lexicon"))
    features_df = stylometry.with_style_features(
        cleaned, TEXT_KEY, lookup, text="clean_text"
    )
    return similarity.with_zero_similarities(features_df).select(*TEXT_KEY, *FEATURES)


def feature_contrast_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's light feature means against the human baseline."""
    features_df = _compute_light_features(spark, data_dir).dropna(subset="source_model")
    summary = profile.describe(features_df, stylometry.LIGHT_FEATURES, ["source_model"])
    human_mean = F.max(
        F.when(F.col("source_model") == HUMAN_SOURCE, F.col("mean_value"))
    )
    return summary.select(
        "source_model",
        "feature",
        F.col("n_values").alias("n_docs"),
        "mean_value",
        "std_value",
        human_mean.over(Window.partitionBy("feature")).alias("human_mean"),
    )
