"""Classify raw text using the same pipeline for training, batch scoring and streaming."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from inkprint.ml import vectorize
from inkprint.ml.classifiers import (
    LOGISTIC_REGRESSION,
    get_feature_weights,
    prepare_training_examples,
    with_scores,
)
from inkprint.ml.settings import DEFAULT_TRAINING, Training
from inkprint.operators.cleaning import Stemmer
from inkprint.operators.morphology import MorphologyLookup
from inkprint.operators.similarity import (
    Encoders,
    compute_similarity_from_encoders,
    encoder_names,
)
from inkprint.operators.stylometry import STYLE_FEATURES, with_style_features
from inkprint.schema import MEASURE_TO_FEATURE, FEATURES
from inkprint.sources import files
from inkprint.sources.tables import read_table, table_path
from inkprint.sources.workspace import Workspace, load_pipeline, read_build_options


class Featurizer:
    """Transforms raw ``text`` into ``clean_text`` and numeric ``features``.

    The features are the fifteen style features plus one similarity score per encoder. In all
    methods, ``key`` lists the columns that uniquely identify a row.
    """

    def __init__(
        self,
        stop_words: DataFrame,
        lexicon: DataFrame,
        encoders: Encoders | None = None,
    ):
        self.tables = {"stop_words": stop_words, "morph_lexicon": lexicon}
        self._encoders = encoders or {}
        self.encoder_names = encoder_names(encoders)
        self.features = (*STYLE_FEATURES, *self.encoder_names)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, encoders: Encoders | None = None
    ) -> Featurizer:
        """Load a featurizer from the ``stop_words`` and ``morph_lexicon`` tables in ``folder``."""
        stop_words = read_table(spark, folder, "stop_words")
        return cls(stop_words, read_table(spark, folder, "morph_lexicon"), encoders)

    @cached_property
    def _stemmer(self) -> Stemmer:
        return Stemmer(self.tables["stop_words"])

    @cached_property
    def _traits(self) -> MorphologyLookup:
        return MorphologyLookup(self.tables["morph_lexicon"])

    @property
    def is_projection(self) -> bool:
        """Whether both lookup tables are inlined in the query plan, so no join is needed."""
        return self._stemmer.is_inline and self._traits.is_inline

    def clean(self, texts_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add the ``clean_text`` column."""
        return self._stemmer.clean(texts_df, key)

    def describe(self, texts_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add the feature columns, computed from the raw text."""
        features_df = with_style_features(texts_df, key, self._traits)
        if self._encoders:
            features_df = compute_similarity_from_encoders(
                features_df, self._encoders, features_df.columns
            )
        return features_df.select(*texts_df.columns, *self.features)

    def prepare(self, texts_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``clean_text`` and the feature columns."""
        return self.describe(self.clean(texts_df, key), key)


@dataclass(frozen=True)
class Detector:
    """A featurizer paired with a fitted pipeline of TF-IDF, vector assembly and a classifier.

    A saved detector includes its stop words, lexicon and encoder names, which prevents
    training-serving skew in its inputs.
    """

    featurizer: Featurizer
    model: PipelineModel

    def __post_init__(self) -> None:
        *_, assembler, classifier = self.model.stages
        input_features = [
            MEASURE_TO_FEATURE.get(name, name) for name in assembler.getInputCols()[:-1]
        ]
        required_features = compress(input_features, get_feature_weights(classifier))
        if missing := [
            name for name in required_features if name not in self.featurizer.features
        ]:
            raise ValueError(
                f"The model relies on {', '.join(missing)}; give it its encoders"
            )

    @classmethod
    def fit(
        cls,
        featurizer: Featurizer,
        features_df: DataFrame,
        key: Sequence[str],
        training: Training = DEFAULT_TRAINING,
    ) -> Detector:
        """Fit on labeled ``featurizer`` output. Materialize it first, as it is read twice."""
        vectorizer = vectorize.fit_vectorizer(
            features_df,
            "clean_text",
            featurizer.features,
            training.n_buckets,
            training.min_df,
        )
        vectorized_df = vectorizer.transform(features_df)
        family = LOGISTIC_REGRESSION
        n_rows = features_df.count()
        examples_df = prepare_training_examples(
            vectorized_df, key, n_rows, family, training.max_train_rows
        )
        return cls(
            featurizer, vectorize.append_stages(vectorizer, family.fit(examples_df))
        )

    @classmethod
    def fit_on_texts(
        cls,
        workspace: Workspace,
        featurizer: Featurizer,
        texts_df: DataFrame,
        key: Sequence[str],
        training: Training = DEFAULT_TRAINING,
    ) -> Detector:
        """Fit on raw labeled texts, materializing the features as the ``detector_inputs`` stage."""
        features_df = featurizer.prepare(texts_df, key)
        inputs_df = features_df.select(
            *key, "label", "clean_text", *featurizer.features
        )
        return cls.fit(
            featurizer,
            workspace.save_stage("detector_inputs", inputs_df),
            key,
            training,
        )

    @classmethod
    def from_measures(cls, featurizer: Featurizer, pipeline: PipelineModel) -> Detector:
        """Adapt a pipeline trained on the modeling files to score raw text.

        An encoder is required for each similarity feature that affects the scores. None is needed
        if the files were exported in fast mode.
        """
        feature_exprs = {
            name: name if name in featurizer.features else "0D" for name in FEATURES
        }
        measures_sql = ", ".join(
            f"{feature_exprs[feature]} AS {name}"
            for name, feature in MEASURE_TO_FEATURE.items()
        )
        statement = f"SELECT *, clean_text AS text_clean, {measures_sql} FROM __THIS__"
        rename_stage = SQLTransformer(statement=statement)
        return cls(featurizer, PipelineModel([rename_stage, *pipeline.stages]))

    def classify(self, features_df: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted_label`` to featurized rows."""
        return with_scores(self.model, features_df).withColumnRenamed(
            "prediction", "predicted_label"
        )

    def score(self, texts_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add ``score`` and ``predicted_label`` to raw texts. Labels are not used."""
        scored_df = self.classify(self.featurizer.prepare(texts_df, key))
        return scored_df.select(*texts_df.columns, "score", "predicted_label")

    def save(self, workspace: Workspace, name: str) -> str:
        """Save the detector as a workspace model and return its folder."""
        workspace = workspace.depending_on(encoders=self.featurizer.encoder_names)
        workspace.save_model(name, self.model, self.featurizer.tables)
        return workspace.path("models", name)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        encoders: Encoders | None = None,
        data_dir: str | None = None,
    ) -> Detector:
        """Load the detector saved in ``folder``. Any encoders used in training must be provided.

        A standalone pipeline trained on the modeling files uses the lookup tables in ``data_dir``.
        """
        model = load_pipeline(spark, folder)
        provided_encoders = encoder_names(encoders)
        required_encoders = read_build_options(spark, folder).get("encoders", {})
        if not required_encoders.items() <= provided_encoders.items():
            raise ValueError(
                f"The model was fitted with the encoders {required_encoders}, not {provided_encoders}"
            )
        if data_dir and not files.exists(spark, table_path(folder, "stop_words")):
            return cls.from_measures(Featurizer.read(spark, data_dir, encoders), model)
        return cls(Featurizer.read(spark, folder, encoders), model)
