"""Binary classification metrics, computed for any number of models and splits at once.

Input rows have ``label``, and ``prediction`` or ``score``; machine text is the positive class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkprint.functions.numbers import ratio_or_zero, round_half_up
from inkprint.operators.corpus import filter_labelled
from inkprint.operators.relational import explode_dimensions
from inkprint.schema import CLASSES, HUMAN, MACHINE

DECIMALS = 4

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {
    "true_negatives": (HUMAN, HUMAN),
    "false_positives": (HUMAN, MACHINE),
    "false_negatives": (MACHINE, HUMAN),
    "true_positives": (MACHINE, MACHINE),
}
METRICS = (
    "accuracy",
    "f1_macro",
    "precision_macro",
    "recall_macro",
    "f1_weighted",
    "precision_weighted",
    "recall_weighted",
)


def _is_confusion_cell(name: str) -> Column:
    label, prediction = CONFUSION_CELLS[name]
    return (F.col("label") == label) & (F.col("prediction") == prediction)


def compute_confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``CONFUSION_CELLS`` and ``n_records`` where the label and prediction are 0 or 1."""
    valid = filter_labelled(predictions).filter(F.col("prediction").isin(*CLASSES))
    cell_counts = [
        F.count_if(_is_confusion_cell(name)).alias(name) for name in CONFUSION_CELLS
    ]
    return valid.groupBy(*by).agg(F.count("*").alias("n_records"), *cell_counts)


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Reshape ``compute_confusion_counts`` output into two rows per group.

    Each row has ``actual``, ``predicted_0`` and ``predicted_1``.
    """
    tn, fp, fn, tp = CONFUSION_CELLS
    matrix = F.stack(F.lit(2), F.lit(HUMAN), tn, fp, F.lit(MACHINE), fn, tp)
    return counts.select(*by, matrix.alias("actual", "predicted_0", "predicted_1"))


def with_metrics(counts: DataFrame, decimals: int | None = DECIMALS) -> DataFrame:
    """Add the ``METRICS`` columns to ``compute_confusion_counts`` output.

    Macro metrics average over the classes present as a label or prediction; weighted metrics
    weight each class by its support.
    """
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    n_records = F.col("n_records")

    def compute_class_metrics(
        true_pos: Column, false_neg: Column, false_pos: Column
    ) -> dict[str, Column]:
        return {
            "occurs": (true_pos + false_neg + false_pos > 0).cast("int"),
            "support": true_pos + false_neg,
            "precision": ratio_or_zero(true_pos, true_pos + false_pos),
            "recall": ratio_or_zero(true_pos, true_pos + false_neg),
            "f1": ratio_or_zero(2 * true_pos, 2 * true_pos + false_neg + false_pos),
        }

    human = compute_class_metrics(tn, fp, fn)
    machine = compute_class_metrics(tp, fn, fp)
    n_classes = human["occurs"] + machine["occurs"]
    metrics = {"accuracy": ratio_or_zero(tn + tp, n_records)}
    for name in ("f1", "precision", "recall"):
        weighted = human[name] * human["support"] + machine[name] * machine["support"]
        metrics[f"{name}_macro"] = ratio_or_zero(human[name] + machine[name], n_classes)
        metrics[f"{name}_weighted"] = ratio_or_zero(weighted, n_records)
    if decimals is not None:
        metrics = {
            name: round_half_up(value, decimals) for name, value in metrics.items()
        }
    return counts.withColumns(metrics)


def evaluate(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_records`` and the rounded ``METRICS`` per group in a single aggregation."""
    return with_metrics(compute_confusion_counts(predictions, by)).select(
        *by, "n_records", *METRICS
    )


def select_best_on_validation(
    evaluations: DataFrame, metric: str = "f1_macro"
) -> DataFrame:
    """Return the best model by validation ``metric`` with its test score, breaking ties by name."""
    val, test = (
        F.max(F.when(F.col("split_name") == split, F.col(metric))).alias(
            f"{split}_{metric}"
        )
        for split in ("val", "test")
    )
    candidates = (
        evaluations.groupBy("model").agg(val, test).dropna(subset=f"val_{metric}")
    )
    return candidates.orderBy(F.desc(f"val_{metric}"), "model").limit(1)


def get_misclassified(predictions: DataFrame) -> DataFrame:
    """Return the misclassified rows with their ``error_type``."""
    is_fp = _is_confusion_cell("false_positives")
    is_fn = _is_confusion_cell("false_negatives")
    error_type = F.when(is_fp, "false_positive").otherwise("false_negative")
    return predictions.filter(is_fp | is_fn).withColumn("error_type", error_type)


def compute_error_breakdown(
    predictions: DataFrame, by: Sequence[str], slice_cols: Sequence[str]
) -> DataFrame:
    """Compute error counts and accuracy per group, overall and for each value of ``slice_cols``."""
    dimensions = {"overall": F.lit("all"), **{name: F.col(name) for name in slice_cols}}
    group_cols = [*by, "dimension", "group_value"]
    counts = compute_confusion_counts(
        explode_dimensions(predictions, dimensions), group_cols
    )
    accuracy = (F.col("true_negatives") + F.col("true_positives")) / F.col("n_records")
    return counts.select(
        *group_cols,
        "n_records",
        "false_positives",
        "false_negatives",
        accuracy.alias("accuracy"),
    )


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Keep the labelled rows whose score is neither null nor NaN."""
    return filter_labelled(scored).filter(
        F.col("score").isNotNull() & ~F.isnan("score")
    )


def build_score_blocks(
    scored: DataFrame, by: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Build one block of class counts per distinct score; each tied pair adds 0.5 to ``wins``."""
    counts = scored.groupBy(*by, "score").agg(
        F.sum(F.when(F.col("label") == MACHINE, weight).otherwise(0)).alias(
            "n_machine"
        ),
        F.sum(F.when(F.col("label") == HUMAN, weight).otherwise(0)).alias("n_human"),
    )
    return counts.withColumn("wins", 0.5 * F.col("n_machine") * F.col("n_human"))


def merge_score_blocks(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's blocks, which cover disjoint score ranges, into one.

    ``wins`` is the Mann-Whitney U statistic: merging adds one for each pair of a machine row and
    a human row from a lower-scoring block.
    """
    preceding = (
        Window.partitionBy(*by)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_human_below = F.ifnull(F.sum("n_human").over(preceding), F.lit(0)).cast("double")
    return (
        blocks.withColumn("wins", F.col("wins") + F.col("n_machine") * n_human_below)
        .groupBy(*by)
        .agg(
            F.min("score").alias("score"),
            *[
                F.sum(column).alias(column)
                for column in ("n_machine", "n_human", "wins")
            ],
        )
    )


def compute_block_auc() -> Column:
    """Return the ROC AUC of a fully merged block, or 0 if a class is missing."""
    return ratio_or_zero(
        F.col("wins"), F.col("n_machine").cast("double") * F.col("n_human")
    )


def roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ``roc_auc`` per group, with ``n_machine`` and ``n_human``.

    To avoid ranking a whole group in one task, rows are aggregated by score, range-partitioned
    and ranked within each partition. This leaves one row per range for the final merge.
    """
    partitioned = (
        build_score_blocks(filter_valid_scores(scored), by)
        .repartitionByRange(*by, "score")
        .withColumn("_range", F.spark_partition_id())
    )
    merged = merge_score_blocks(merge_score_blocks(partitioned, [*by, "_range"]), by)
    return merged.select(
        *by, "n_machine", "n_human", compute_block_auc().alias("roc_auc")
    )
