"""Embedding-based similarity features over the first sentences of a text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkprint.functions import style, tokens
from inkprint.functions.vectors import mean_pairwise_cosine, unit_vectors
from inkprint.operators.encoding import EncoderLoader, embed_sentences, get_encoder_name


@dataclass(frozen=True)
class SimilaritySpec:
    """Configuration of a mean pairwise cosine similarity feature.

    The feature compares a text's first ``n_sentences`` sentences longer than ``min_chars``.
    ``dimensions`` is the required size of precomputed vectors; encoder output may have any size.
    """

    feature: str
    vector_column: str
    dimensions: int
    n_sentences: int
    min_chars: int = 0

    @property
    def count_column(self) -> str:
        """Name of the column that counts the valid vectors used to compute the feature."""
        return f"n_{self.vector_column}"

    def sentence_numbers(self, sentences: Column) -> Column:
        """Return the 1-based positions of the sentences to compare."""
        positions = F.transform(
            sentences, lambda s, i: F.when(F.length(s) > self.min_chars, i + 1)
        )
        return F.slice(F.array_compact(positions), 1, self.n_sentences)


SEMANTIC = SimilaritySpec(
    "feat_f88_semantic_sim", "sentence_vec", dimensions=16, n_sentences=10
)
CONTEXTUAL = SimilaritySpec(
    "feat_f97_bert_sim", "cls_vec", dimensions=12, n_sentences=6, min_chars=10
)
SIMILARITIES = (SEMANTIC, CONTEXTUAL)
DEEP_FEATURES = tuple(spec.feature for spec in SIMILARITIES)

Encoders = Mapping[SimilaritySpec, EncoderLoader]


def compute_similarity_features(
    texts_df: DataFrame,
    vectors_df: DataFrame,
    key: Sequence[str],
    specs: Sequence[SimilaritySpec] = SIMILARITIES,
    text: str = "text",
) -> DataFrame:
    """Return one row per text with its ``key`` and the feature and count columns of each spec.

    ``vectors_df`` must contain ``key``, ``sentence_no`` and the vector columns. Its rows are
    deduplicated, and missing or invalid vectors are skipped. The text side of the join carries
    only keys and sentence positions, the vectors are shuffled once, and only the vectors to be
    compared are collected for each text.
    """
    position_cols = {
        f"_in_{spec.feature}": spec.sentence_numbers(F.col("_sentences"))
        for spec in specs
    }
    sentences_df = texts_df.select(
        *key, tokens.sentences(F.col(text)).alias("_sentences")
    )
    sentence_no = F.col("sentence_no")
    candidates_df = vectors_df.select(
        *key, sentence_no, *[spec.vector_column for spec in specs]
    )
    if not any(spec.min_chars for spec in specs):
        candidates_df = candidates_df.filter(
            sentence_no <= max(spec.n_sentences for spec in specs)
        )

    def collect_vectors(spec: SimilaritySpec, positions_col: str) -> Column:
        is_selected = F.array_contains(positions_col, sentence_no) & (
            F.size(spec.vector_column) == spec.dimensions
        )
        entries = F.collect_set(
            F.when(is_selected, F.struct(sentence_no, spec.vector_column))
        )
        return F.sort_array(entries)[spec.vector_column].alias(spec.vector_column)

    joined_df = sentences_df.withColumns(position_cols).join(
        candidates_df, list(key), "left"
    )
    aggregated_df = joined_df.groupBy(*key).agg(
        *map(collect_vectors, specs, position_cols)
    )
    return _compute_mean_cosines(aggregated_df, key, specs)


def compute_similarity_from_encoders(
    texts_df: DataFrame,
    encoders: Encoders,
    keep_cols: Sequence[str],
    text: str = "text",
) -> DataFrame:
    """Return ``keep_cols`` and the ``compute_similarity_features`` columns, embedding on the fly.

    Each encoder receives only the sentences that its feature compares. No shuffle is required.
    """
    sentences = F.col("_sentences")

    def embed(spec: SimilaritySpec) -> Column:
        selected = F.transform(
            spec.sentence_numbers(sentences), lambda n: F.element_at(sentences, n)
        )
        return embed_sentences(texts_df.sparkSession, encoders[spec], selected).alias(
            spec.vector_column
        )

    sentences_df = texts_df.withColumn("_sentences", tokens.sentences(F.col(text)))
    return _compute_mean_cosines(
        sentences_df.select(*keep_cols, *map(embed, encoders)),
        keep_cols,
        list(encoders),
    )


def encoder_names(encoders: Encoders | None) -> dict[str, str]:
    """Map each feature to the name of its encoder."""
    return {
        spec.feature: get_encoder_name(loader)
        for spec, loader in (encoders or {}).items()
    }


def _compute_mean_cosines(
    df: DataFrame, keep_cols: Sequence[str], specs: Sequence[SimilaritySpec]
) -> DataFrame:
    normalized_cols, output_cols = {}, []
    for spec in specs:
        vectors = F.col(spec.vector_column)
        normalized_cols[spec.vector_column] = unit_vectors(vectors)
        cosine = F.round(mean_pairwise_cosine(vectors), style.DECIMALS)
        output_cols += [
            F.size(vectors).alias(spec.count_column),
            cosine.alias(spec.feature),
        ]
    return df.withColumns(normalized_cols).select(*keep_cols, *output_cols)


def with_zero_similarities(df: DataFrame) -> DataFrame:
    """Set both ``DEEP_FEATURES`` to 0 for fast mode, which needs no encoder."""
    return df.withColumns(dict.fromkeys(DEEP_FEATURES, F.lit(0.0)))
