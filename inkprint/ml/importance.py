"""Random forest feature importances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkprint.ml.vectorize import TFIDF, get_slot_names
from inkprint.operators.relational import top_k
from inkprint.sources.tables import create_small_dataframe

STYLE_FAMILY = "stylometric"


def get_feature_importances(
    spark: SparkSession,
    model: RandomForestClassificationModel,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Return one row per ``feature`` with its ``family`` and normalised Gini ``importance``."""
    names = get_slot_names(feature_cols, model.numFeatures - len(feature_cols))
    importances = model.featureImportances.toArray().tolist()
    rows = [
        (name, STYLE_FAMILY if slot < len(feature_cols) else TFIDF, importance)
        for slot, (name, importance) in enumerate(zip(names, importances, strict=True))
    ]
    return create_small_dataframe(
        spark, rows, "feature string, family string, importance double"
    )


def get_top_features(importances: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most important features with ``feature_rank``, breaking ties by name."""
    return top_k(importances, [], [F.desc("importance"), "feature"], n, "feature_rank")


def summarize_by_family(importances: DataFrame) -> DataFrame:
    """Merge the TF-IDF buckets into one feature, then add the rank, total and median by family."""
    feature_name = F.when(F.col("family") == TFIDF, TFIDF).otherwise(F.col("feature"))
    merged = importances.groupBy(feature_name.alias("feature"), "family").agg(
        F.sum("importance").alias("importance")
    )
    window = Window.partitionBy("family")
    return merged.withColumns(
        {
            "family_rank": F.row_number().over(
                window.orderBy(F.desc("importance"), "feature")
            ),
            "family_total": F.sum("importance").over(window),
            "family_median": F.median("importance").over(window),
        }
    )
