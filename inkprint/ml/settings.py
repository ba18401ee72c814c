"""User-configurable training options, accepted by name by every job that fits a classifier."""

from __future__ import annotations

from dataclasses import dataclass

from inkprint.ml.tuning import N_FOLDS
from inkprint.ml.vectorize import N_BUCKETS
from inkprint.operators.term_weights import MIN_DOCUMENT_FREQUENCY


@dataclass(frozen=True)
class Training:
    """Training row limit, cross-validation folds, TF-IDF size and minimum document frequency.

    A classifier is trained on at most ``max_train_rows``, sampled by key hash and stratified by
    class. None uses the classifier family's own limit, if any. The TF-IDF weights are still fitted
    on all training rows, and every held-out row is scored.
    """

    max_train_rows: int | None = None
    n_folds: int = N_FOLDS
    n_buckets: int = N_BUCKETS
    min_df: int = MIN_DOCUMENT_FREQUENCY

    def __post_init__(self) -> None:
        if self.n_folds < 2 or (
            self.max_train_rows is not None and self.max_train_rows < 2
        ):
            raise ValueError("Training needs at least two folds and two rows")


DEFAULT_TRAINING = Training()
