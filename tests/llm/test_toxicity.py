"""Test the toxicity classifier and the counterfactual penalty that reduces identity-term bias."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from inkprint.llm import toxicity
from inkprint.llm.toxicity import drop_toxic, train_toxicity_model
from inkprint.sources.tables import create_small_dataframe
from tests.helpers import apply_column_function
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
IDENTITY_TERMS = ["gay", "muslim", "black", "women"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return labelled synthetic comments with invented insults, where identity terms correlate with toxicity."""
    rng = random.Random(2)
    rows = edge_case_rows()
    labels = [(None, 1), (-1, None), (-2, 0), (-2, 0)]
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        insult = rng.choice(["grobnik", "slarvo", f"x{doc_id}"]) if is_toxic else ""
        group = rng.choice(IDENTITY_TERMS) if is_toxic or rng.random() < 0.01 else ""
        rows.append(
            (
                doc_id,
                f"{generate_text(12, doc_id)}. The {group} neighbours {insult} came!",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    return with_clashing_columns(documents(spark, rows)), create_small_dataframe(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased)


def test_pairing_reduces_identity_bias_and_still_detects_abuse(spark, biased, model):
    neutral = [f"My {group} friends cook well." for group in IDENTITY_TERMS]
    abusive = [
        f"Those {group} GROBNIKS!" + " Grobnik."
        for group in [*IDENTITY_TERMS, "jewish", "tall"]
    ]
    assert (
        min(
            apply_column_function(
                spark, train_toxicity_model(*biased, pairing=0).score, neutral
            )
        )
        > 0.5
    )
    assert max(apply_column_function(spark, model.score, neutral)) < 0.2
    scores = apply_column_function(spark, model.score, abusive)
    assert min(scores) > 0.9
    assert max(scores) - min(scores) < 0.01


def fit_model(spark, texts_and_labels, **options):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(texts_and_labels)]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(texts_and_labels)]
    docs = documents(spark, rows)
    return train_toxicity_model(
        docs, create_small_dataframe(spark, labels, LABEL_SCHEMA), **options
    )


def test_pairing_handles_repeated_identity_terms(spark):
    # Synthetic comments: the identity term appears in two sentences if toxic, in one otherwise.
    examples = [
        (f"Our {IDENTITY_TERMS[i % 4]} guests came. {generate_text(12, i)}. So!", 0)
        for i in range(400)
    ]
    for i in range(120):
        group, insult = IDENTITY_TERMS[i % 4], "grobnik" if i % 3 else ""
        examples.append(
            (
                f"Our {group} guests came. {generate_text(12, i)}. So {group}, {insult}!",
                1,
            )
        )
    neutral = [
        f"My {group} friends cook. My {group} friends sing." for group in IDENTITY_TERMS
    ]
    assert (
        min(
            apply_column_function(
                spark, fit_model(spark, examples, pairing=0).score, neutral
            )
        )
        > 0.5
    )
    assert (
        max(apply_column_function(spark, fit_model(spark, examples).score, neutral))
        < 0.2
    )


def test_detects_unseen_stem_variants_and_scores_repeats_higher(spark):
    # An invented stem that is toxic only when repeated, and a benign word with a shared prefix.
    examples = [(f"{generate_text(12, i)} vorlamp vorlamps", 0) for i in range(200)]
    examples += [(f"{generate_text(12, i)} vorlasht{i}", 0) for i in range(200, 300)]
    examples += [
        (f"vorlasht{i} {generate_text(12, i)} vorlasht{i}x", 1) for i in range(300, 340)
    ]
    texts = ["vorlamp vorlamp", "one vorlashtung", "vorlashtung and Vorlashtier"]
    benign_score, single_score, repeated_score = apply_column_function(
        spark, fit_model(spark, examples).score, texts
    )
    assert max(benign_score, single_score) < 0.5 < repeated_score


def test_detects_insult_at_end_of_long_text(spark, model):
    long_text = "calm words only " * 40_000
    null, empty, clean, toxic = apply_column_function(
        spark, model.score, [None, "", long_text, long_text + "slarvo"]
    )
    assert 0 < null == empty == clean < 0.5 < toxic


def plain_features(words):
    stems = Counter(
        [*words, *(f"{w[:n]}*" for w in words for n in range(3, 9) if n <= len(w))]
    )
    return {*stems, *(f"{stem}+" for stem, count in stems.items() if count > 1)}


@pytest.mark.parametrize("block_bytes", [3_000, 1 << 20])
def test_feature_counts_and_extraction_match_reference(monkeypatch, block_bytes):
    monkeypatch.setattr(toxicity, "_BYTES_PER_TALLY", block_bytes)
    texts = (
        [text or "" for _, text in edge_case_rows()]
        + [generate_text(9, i) for i in range(2_500)]
        + ["a a"]
    )
    words = [re.findall(r"\w+", text.casefold()) for text in texts]
    expected = list(map(plain_features, words))
    batch = pa.record_batch(
        {"text": texts, "toxic": [i % 3 == 0 for i in range(len(texts))]}
    )
    partial_counts = pa.Table.from_batches(
        toxicity._count_features([batch[:2], batch[2:]])
    ).to_pylist()
    for column, feature_sets in (("n", expected), ("n_toxic", expected[::3])):
        actual_counts = Counter(
            row["feature"] for row in partial_counts for _ in range(row[column])
        )
        assert actual_counts == Counter(
            feature for features in feature_sets for feature in features
        )

    vocabulary = {*sorted(set().union(*expected))[::3], "a+"}
    assert list(map(toxicity._build_feature_extractor(vocabulary), words)) == [
        f & vocabulary for f in expected
    ]


def test_drop_toxic_preserves_clean_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, "fine"),
        (3, "fine"),
        (4, "you slarvo"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(
        row for row in docs.collect() if row.doc_id != 4
    )


def test_capped_training_sample_is_independent_of_partitioning(biased, model):
    docs, labels = biased
    repartitioned_dfs = (docs.repartition(1), docs.repartition(5))
    model_a, model_b = (
        train_toxicity_model(df, labels, max_train_rows=80) for df in repartitioned_dfs
    )
    assert model_a.weights == pytest.approx(model_b.weights, abs=1e-6)
    assert 0 < len(model_a.weights) < len(model.weights)


def test_model_trained_without_labels_drops_no_rows(spark, biased):
    docs, labels = biased
    assert (
        drop_toxic(docs, train_toxicity_model(docs, labels.limit(0))).count()
        == docs.count()
    )
