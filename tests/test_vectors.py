"""Test hashed TF-IDF and model input vectors against pure Python reference implementations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from inkprint.functions import vectors
from inkprint.ml import vectorize
from inkprint.plans import datasets
from inkprint.schema import FEATURES, MEASURES
from inkprint.sources.tables import create_small_dataframe
from inkprint.sources.workspace import Workspace
from tests import brute_force
from tests.helpers import read_report_rows, get_modification_times, read_table_rows


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fit_reference_tfidf(rows):
    return brute_force.tfidf(
        [row["text_clean"] for row in rows if row["split_name"] == "train"]
    )


def test_hashed_tfidf_weights_match_reference(spark, data_dir, tmp_path):
    input_rows = read_table_rows(data_dir, "feature_rows")
    compute_tfidf = fit_reference_tfidf(input_rows)
    expected = {
        (r["row_id"], b): w
        for r in input_rows
        for b, w in compute_tfidf(r["text_clean"]).items()
    }
    rows = datasets.tfidf_vectors(spark, data_dir, tmp_path).collect()
    assert len(rows) == len(expected)
    assert {row[:2]: row.weight for row in rows} == pytest.approx(expected)
    assert len(Workspace(spark, tmp_path).load_model("tfidf").stages[-1].idf) == 20_000


def test_assembled_vectors_match_reference(spark, data_dir):
    input_rows = read_table_rows(data_dir, "feature_rows")
    input_rows = {
        r["row_id"]: r for r in input_rows if brute_force.number(r["label"]) is not None
    }
    compute_tfidf = fit_reference_tfidf(input_rows.values())
    rows = datasets.assemble_features(spark, data_dir).collect()
    assert sorted(row.row_id for row in rows) == sorted(input_rows)
    for row_id, size, indices, weights in rows:
        input_row = input_rows[row_id]
        expected = {
            i: v
            for i, m in enumerate(MEASURES)
            if (v := brute_force.number(input_row[m]))
        }
        expected |= {
            17 + b: weight
            for b, weight in sorted(compute_tfidf(input_row["text_clean"]).items())
        }
        assert (size, indices) == (20_017, list(expected))
        assert weights == pytest.approx(list(expected.values()))


def test_assemble_skips_missing_features_but_requires_tfidf(spark, caplog):
    df = create_small_dataframe(
        spark, [("a b", 2.0), ("a", 0.0), (None, 1.0)], "text string, f double"
    )
    with pytest.raises(ValueError, match="tfidf"):
        vectorize.assemble(df, ["f"])

    # Using a single hash bucket produces dense vectors.
    tfidf_df = vectorize.fit_tfidf(df, "text", n_buckets=1).transform(df)
    vector = F.col(vectorize.INPUT_VECTOR)
    layout_df = vectorize.assemble(tfidf_df, ["gone", "f"]).select(
        vectors.vector_size(vector), vectors.nonzero_positions(vector)
    )
    assert list(map(tuple, layout_df.collect())) == [(2, [0, 1]), (2, [1]), (2, [0])]
    assert "gone" in caplog.text


def test_model_inputs_contain_features_and_tfidf_fitted_on_train_split(
    spark, odd_dir, tmp_path
):
    rows = sorted(datasets.prepare_model_inputs(spark, odd_dir, tmp_path).collect())
    workspace = Workspace(spark, tmp_path)
    texts = {row.text_id: row for row in workspace.load_stage("preprocessed").collect()}
    features = {
        row.text_id: row for row in datasets.feature_tiers(workspace, odd_dir).collect()
    }
    train_texts = [
        texts[row.text_id].clean_text for row in rows if row.split_name == "train"
    ]
    compute_tfidf = brute_force.tfidf(train_texts)

    assert [r.text_id for r in rows] == sorted(
        i for i in texts if texts[i].label in (0, 1)
    )
    for row in rows:
        assert row.vector_size == 20_017
        assert row.stylometric == [features[row.text_id][name] for name in FEATURES]
        assert row.n_weights == len(compute_tfidf(texts[row.text_id].clean_text))
    for val_row in workspace.load_stage("assembled_val").collect():
        values = val_row.features.toArray()
        assert list(values[:17]) == [
            features[val_row.text_id][name] for name in FEATURES
        ]
        weights = {
            bucket: weight for bucket, weight in enumerate(values[17:]) if weight
        }
        assert weights == pytest.approx(
            compute_tfidf(texts[val_row.text_id].clean_text)
        )

    assert sum(
        int(r["n_rows"]) for r in read_report_rows(tmp_path, "split_balance")
    ) == len(rows)
    assert {r["feature"] for r in read_report_rows(tmp_path, "feature_summary")} == set(
        FEATURES
    )

    mtimes_before = get_modification_times(
        tmp_path / "stages"
    ) | get_modification_times(tmp_path / "models")
    assert (
        sorted(datasets.prepare_model_inputs(spark, odd_dir, tmp_path).collect())
        == rows
    )
    assert (
        get_modification_times(tmp_path / "stages")
        | get_modification_times(tmp_path / "models")
        == mtimes_before
    )
