"""Skip-gram word embeddings and mean-pooled text embeddings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkprint.operators.frequency import word_counts
from inkprint.operators.relational import lookup_join
from inkprint.schema import SEED
from inkprint.sources.tables import create_small_dataframe
from inkprint.sources.workspace import Workspace

DIMENSIONS = 100
MIN_COUNT = 2
N_PARTITIONS = 8

# MLlib holds all vectors in one array of floats, which it broadcasts.
MAX_MATRIX_BYTES = 4 << 30

# Vectors are summed as fixed-point integers so the result does not depend on term order.
_FIXED_POINT_SCALE = float(2**32)


def learn_word_vectors(
    workspace: Workspace,
    rows: DataFrame,
    key: Sequence[str],
    terms: Column,
    dimensions: int = DIMENSIONS,
    min_count: int = MIN_COUNT,
    n_partitions: int = N_PARTITIONS,
    max_matrix_bytes: int = MAX_MATRIX_BYTES,
) -> DataFrame:
    """Return ``word``, ``count`` and ``vector`` for terms occurring at least ``min_count`` times.

    The Word2Vec model is saved in the workspace as ``word_vectors``. MLlib trains ``n_partitions``
    partitions separately and averages them, so that number affects the vectors and is never derived
    from the cluster size. A vocabulary too large for MLlib raises ``ValueError`` before fitting.
    """
    counts = workspace.stage(
        "term_counts",
        lambda: word_counts(rows, terms).filter(F.col("count") >= min_count),
    )
    n_words = counts.count()
    if n_words == 0:
        return create_small_dataframe(
            rows.sparkSession, [], "word string, count long, vector array<float>"
        )
    if (n_bytes := 4 * dimensions * n_words) > max_matrix_bytes:
        raise ValueError(
            f"{n_words:,} vectors of {dimensions} values take {n_bytes:,} bytes, and at most "
            f"{max_matrix_bytes:,} can be broadcast; raise min_count or lower dimensions"
        )
    estimator = Word2Vec(
        inputCol="terms",
        vectorSize=dimensions,
        minCount=min_count,
        numPartitions=n_partitions,
        seed=SEED,
    )
    terms_df = rows.select(*key, terms.alias("terms"))
    sorted_df = terms_df.repartition(n_partitions, *key).sortWithinPartitions(*key)
    model = workspace.model(
        "word_vectors", lambda: PipelineModel([estimator.fit(sorted_df)])
    )
    vectors = counts.join(model.stages[0].getVectors(), "word")
    return vectors.withColumn("vector", vector_to_array("vector", "float32"))


def text_vectors(
    rows: DataFrame,
    key: Sequence[str],
    terms: Column,
    vectors: DataFrame,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Compute ``n_terms``, ``n_known`` and the mean ``text_vector`` per row from word vectors."""
    fixed_point = F.transform(
        "vector", lambda value: (value * _FIXED_POINT_SCALE).cast("long")
    )
    lookup_df = vectors.select("word", fixed_point.alias("vector"))
    occurrences = rows.select(*key, F.explode_outer(terms).alias("word"))
    joined_df = lookup_join(
        occurrences, lookup_df, "word", spread_by=key, key_counts=vectors
    )
    sums_sql = ", ".join(f"ifnull(sum(vector[{dim}]), 0)" for dim in range(dimensions))
    summed_df = joined_df.groupBy(*key).agg(
        F.count("word").cast("int").alias("n_terms"),
        F.count("vector").cast("int").alias("n_known"),
        F.expr(f"array({sums_sql})").alias("text_vector"),
    )
    divisor = F.greatest("n_terms", F.lit(1)) * _FIXED_POINT_SCALE
    return summed_df.withColumn(
        "text_vector", F.transform("text_vector", lambda s: s / divisor)
    )
