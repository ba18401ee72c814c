"""Tests for word vectors and sentence encoders."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkprint import cli
from inkprint.functions import tokens
from inkprint.ml.word_vectors import learn_word_vectors
from inkprint.operators import encoding, similarity
from inkprint.plans import datasets, features, training
from inkprint.sources.tables import read_table, create_small_dataframe
from inkprint.sources.workspace import Workspace
from tests import brute_force
from tests.helpers import get_modification_times, read_table_rows

TERMS_COLUMN = "text_clean"


def get_vocabulary_terms(data_dir):
    """Return all terms and in-vocabulary terms (corpus frequency >= 2), each keyed by row ID."""
    terms = {
        r["row_id"]: brute_force.terms(r[TERMS_COLUMN])
        for r in read_table_rows(data_dir, "feature_rows")
    }
    counts = Counter(term for row in terms.values() for term in row)
    return terms, {
        i: [term for term in row if counts[term] >= 2] for i, row in terms.items()
    }


def load_word_vectors(spark, work_dir):
    model = Workspace(spark, work_dir).load_model("word_vectors").stages[0]
    return {row.word: row.vector.toArray() for row in model.getVectors().collect()}


def test_text_vector_is_mean_of_saved_word_vectors(spark, odd_dir, tmp_path):
    rows = training.word2vec_text_vectors(spark, odd_dir, tmp_path).collect()
    terms, in_vocab = get_vocabulary_terms(odd_dir)
    vectors = load_word_vectors(spark, tmp_path)
    assert set(vectors) == {term for row in in_vocab.values() for term in row}
    assert sorted(row[:3] for row in rows) == [
        (i, len(terms[i]), len(in_vocab[i])) for i in terms
    ]
    for row in rows:
        vector_sum = sum(
            (vectors[term] for term in in_vocab[row.row_id]), np.zeros(100)
        )
        assert row.text_vector == pytest.approx(
            vector_sum / max(row.n_terms, 1), abs=1e-6
        )

    mtimes_before = get_modification_times(tmp_path)
    rerun_rows = training.word2vec_text_vectors(spark, odd_dir, tmp_path).collect()
    assert sorted(rerun_rows) == sorted(rows)
    assert get_modification_times(tmp_path) == mtimes_before


def test_rejects_vocabulary_too_large_for_mllib_before_fitting(
    spark, odd_dir, tmp_path
):
    df = read_table(spark, odd_dir, "feature_rows")
    terms = tokens.terms(F.col(TERMS_COLUMN))
    with pytest.raises(ValueError, match="raise min_count"):
        learn_word_vectors(
            Workspace(spark, tmp_path), df, ["row_id"], terms, max_matrix_bytes=8
        )
    assert not (tmp_path / "models").exists()


def test_changing_word2vec_params_rebuilds_stages(spark, odd_dir, tmp_path):
    oov_rows = training.word2vec_text_vectors(
        spark, odd_dir, tmp_path, min_count=10**9
    ).collect()
    assert {(row.n_known, *row.text_vector) for row in oov_rows} == {(0, *[0.0] * 100)}
    df = training.word2vec_text_vectors(
        spark, odd_dir, tmp_path, dimensions=7, n_partitions=3
    )
    assert all(any(row.text_vector) == (row.n_known > 0) for row in df.collect())
    model = Workspace(spark, tmp_path).load_model("word_vectors").stages[0]
    assert (model.getVectorSize(), model.getNumPartitions()) == (7, 3)


def test_intra_class_similarity_exceeds_inter_class_similarity(spark, medium_dir):
    labels = {
        row["row_id"]: row["label"]
        for row in read_table_rows(medium_dir, "feature_rows")
    }
    rows = (
        training.word2vec_text_vectors(spark, medium_dir)
        .filter("n_known > 0")
        .collect()
    )
    sums, sizes = [], []
    for label in "01":
        matrix = np.array(
            [row.text_vector for row in rows if labels[row.row_id] == label]
        )
        sums.append(
            (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).sum(axis=0)
        )
        sizes.append(len(matrix))
    intra_class_sim = (sum(s @ s for s in sums) - sum(sizes)) / sum(
        n * (n - 1) for n in sizes
    )
    assert intra_class_sim > sums[0] @ sums[1] / (sizes[0] * sizes[1])


def test_encodes_every_sentence_and_computes_similarity_features(
    spark, odd_dir, caplog
):
    encoded_df = features.encode_sentences(spark, odd_dir)
    assert "hashed trigrams stand in" in caplog.text
    assert encoded_df.first()[4:] == (
        "stand-in:hashed-3-grams:16",
        "stand-in:hashed-3-grams:12",
    )
    assert (
        encoded_df.dtypes[:4] == read_table(spark, odd_dir, "sentence_vectors").dtypes
    )
    n_sentences = {
        row[0]: row[1] for row in features.sentence_features(spark, odd_dir).collect()
    }
    expected = [
        (text_id, i + 1) for text_id, n in sorted(n_sentences.items()) for i in range(n)
    ]
    assert sorted(row[:2] for row in encoded_df.collect()) == expected

    texts_df = read_table(spark, odd_dir, "abstracts")
    features_df = similarity.compute_similarity_features(
        texts_df, encoded_df, ["text_id"]
    )
    direct_df = features.encoded_similarity(spark, odd_dir)
    assert direct_df.first().cls_vec_encoder == "stand-in:hashed-3-grams:12"
    assert sorted(direct_df.select(features_df.columns).collect()) == sorted(
        features_df.collect()
    )
    repetitive_row = (
        features_df.join(texts_df, "text_id")
        .filter(F.col("text").startswith("قصير"))
        .first()
    )
    assert (repetitive_row.n_cls_vec, repetitive_row.feat_f97_bert_sim) == (6, 1.0)
    assert repetitive_row.n_sentence_vec == 10
    assert repetitive_row.feat_f88_semantic_sim < 1


def test_last_feature_tier_supports_any_embedding_dimension(spark, odd_dir):
    encoders = dict.fromkeys(similarity.SIMILARITIES, encoding.hashed_ngram_encoder(48))
    columns = ["text_id", *similarity.DEEP_FEATURES]
    tiered_rows, direct_rows = (
        job(spark, odd_dir, encoders=encoders).select(columns).collect()
        for job in (features.extract_features_tiered, features.encoded_similarity)
    )
    assert sorted(tiered_rows) == sorted(direct_rows)
    assert any(row.feat_f88_semantic_sim for row in tiered_rows)


def test_each_encoder_receives_only_its_sentences_and_loads_once_per_worker(spark):
    n_loads = spark.sparkContext.accumulator(0)

    def make_mock_encoder(expected_sentences):
        def encode(sentences):
            if sentences != expected_sentences:
                raise ValueError(f"Unexpected sentences: {sentences}")
            return np.ones((len(sentences), 3))

        def load():
            n_loads.add(1)
            return encode

        return load

    n_texts = 6 * spark.sparkContext.defaultParallelism
    text = F.lit("Short. " * 10 + "A longer sentence. " * 10)
    texts_df = spark.range(n_texts, numPartitions=n_texts).withColumn("text", text)
    encoders = {
        similarity.SEMANTIC: make_mock_encoder(["Short"] * 10),
        similarity.CONTEXTUAL: make_mock_encoder(["A longer sentence"] * 6),
    }
    rows = similarity.compute_similarity_from_encoders(texts_df, encoders, []).collect()
    assert rows == [(10, 1, 6, 1)] * n_texts
    assert n_loads.value < 2 * n_texts


def test_changing_mode_or_encoders_rebuilds_stages(spark, odd_dir, tmp_path):
    def collect_inputs(work_dir, **options):
        return sorted(
            datasets.prepare_model_inputs(spark, odd_dir, work_dir, **options).collect()
        )

    encoders = dict.fromkeys(similarity.SIMILARITIES, encoding.hashed_ngram_encoder(48))
    fast_rows = collect_inputs(tmp_path, fast=True)
    full_rows = collect_inputs(tmp_path)
    assert fast_rows != full_rows == collect_inputs(None)
    assert collect_inputs(tmp_path, encoders=encoders) not in (fast_rows, full_rows)


def test_hashed_vectors_are_independent_of_batching():
    encode = encoding.hashed_ngram_encoder(16)()
    sentences = ["a", "كتاب قلم", "", "\N{GRINNING FACE} x"]
    assert encode(sentences).tolist() == [
        encode([sentence])[0].tolist() for sentence in sentences
    ]


def build_lookup_model(embeddings: np.ndarray) -> bytes:
    """Build a synthetic ONNX protobuf that maps each token ID to its row in ``embeddings``."""

    def varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    def field(number: int, value: int | bytes) -> bytes:
        if isinstance(value, int):
            return varint(number << 3) + varint(value)
        return varint(number << 3 | 2) + varint(len(value)) + value

    def value_info(name: bytes, element_type: int) -> bytes:
        return field(1, name) + field(2, field(1, field(1, element_type)))

    float32, int64 = 1, 7
    shape = b"".join(field(1, size) for size in embeddings.shape)
    values = embeddings.astype("<f4").tobytes()
    weights = shape + field(2, float32) + field(8, b"table") + field(9, values)
    gather = (
        field(1, b"table")
        + field(1, b"input_ids")
        + field(2, b"states")
        + field(4, b"Gather")
    )
    io_spec = field(11, value_info(b"input_ids", int64)) + field(
        12, value_info(b"states", float32)
    )
    graph = field(1, gather) + field(2, b"lookup") + field(5, weights) + io_spec
    return field(1, 8) + field(8, field(2, 13)) + field(7, graph)


def write_model(model_dir, name, embeddings):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = {"[UNK]": 0, "[CLS]": 1, "a": 2, "b": 3}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(vocabulary, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    (model_dir / f"{name}.onnx").write_bytes(build_lookup_model(embeddings))
    tokenizer.save(str(model_dir / f"{name}.json"))
    return str(model_dir / f"{name}.onnx"), str(model_dir / f"{name}.json")


def test_cli_computes_cosine_similarity_with_high_dimensional_model(
    spark, tmp_path, monkeypatch
):
    embeddings = np.random.default_rng(0).standard_normal((4, 384))
    texts_df = create_small_dataframe(
        spark, [(1, "a a b. b! a")], "text_id long, text string"
    )
    texts_df.write.parquet(str(tmp_path / "abstracts.parquet"))
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    output_dir = str(tmp_path / "result")
    paths = write_model(tmp_path, "wide", embeddings)
    options = ["--output", output_dir, "--semantic-encoder", *paths]
    cli.main(["encoded_similarity", str(tmp_path), *options])

    means = [embeddings[ids].mean(axis=0) for ids in ([1, 2, 2, 3], [1, 3], [1, 2])]
    cosines = [a @ b / np.sqrt((a @ a) * (b @ b)) for a, b in combinations(means, 2)]
    expected = (
        1,
        3,
        pytest.approx(np.mean(cosines), abs=1e-5),
        "onnx:wide.onnx:mean:128",
    )
    assert spark.read.parquet(output_dir).collect() == [expected]


def test_onnx_encoder_does_not_truncate_sentences(spark, tmp_path):
    paths = write_model(tmp_path, "lookup", np.eye(4))
    encoders = {
        pooling: encoding.onnx_encoder(
            spark, *paths, pooling, max_tokens=4, batch_size=2
        )
        for pooling in ("mean", "cls")
    }
    df = create_small_dataframe(
        spark, [(1, "a a a a a a b"), (2, "b")], "id int, sentence string"
    )
    long_row, short_row = sorted(encoding.encode(df.coalesce(1), encoders).collect())
    assert long_row.mean == pytest.approx([0, 0.3, 0.6, 0.1])
    assert short_row.mean == [0, 0.5, 0, 0.5]
    assert long_row.cls == short_row.cls == [0, 1, 0, 0]
