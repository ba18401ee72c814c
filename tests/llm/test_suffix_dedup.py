"""Test repeated passage removal against a brute-force n-gram index."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from inkprint.llm.suffix_dedup import SUFFIXES_PER_SLICE, remove_repeated_passages
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)


def reference_suffix_dedup(rows, min_words):
    def extract_ngrams(text):
        tokens = (text or "").encode().split()
        return tokens, [
            tuple(tokens[i : i + min_words]) for i in range(len(tokens) - min_words + 1)
        ]

    doc_ids_by_ngram = defaultdict(set)
    for doc_id, text in rows:
        for ngram in extract_ngrams(text)[1] if doc_id is not None else []:
            doc_ids_by_ngram[ngram].add(doc_id)
    for doc_id, text in rows:
        (tokens, ngrams), repeated, removed = extract_ngrams(text), set(), set()
        for start, ngram in enumerate(ngrams if doc_id is not None else []):
            if len(doc_ids_by_ngram[ngram]) > 1:
                repeated.update(range(start, start + min_words))
            if min(doc_ids_by_ngram[ngram]) < doc_id:
                removed.update(range(start, start + min_words))
        remaining_tokens = tuple(
            token for position, token in enumerate(tokens) if position not in removed
        )
        yield doc_id, len(tokens), len(repeated), len(removed), remaining_tokens


def summarise_result(result):
    rows = result.collect()
    return to_multiset(
        (*row[:4], tuple((row.clean_text or "").encode().split())) for row in rows
    )


@pytest.mark.parametrize("suffixes_per_slice", [SUFFIXES_PER_SLICE, 2])
def test_finds_injected_passages_with_exact_word_boundaries(spark, suffixes_per_slice):
    rng = random.Random(5)
    passage = words(200, 55)
    rows = edge_case_rows()
    for doc_id in range(80):
        start = rng.randrange(130)
        length = rng.choice([0, 30, 49, 50, 51, 70])
        prefix = words(rng.randrange(60), doc_id)
        parts = [prefix, passage[start : start + length], words(9, -doc_id)]
        rows.append((doc_id, rng.choice([" ", "\n", " \t"]).join(sum(parts, []))))
    rows += [
        (80, "la " * 300),
        (81, "la " * 60),
        (82, generate_text(60, 82) + " " + generate_text(60, 82)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = remove_repeated_passages(docs, suffixes_per_slice=suffixes_per_slice)
    assert summarise_result(result) == to_multiset(reference_suffix_dedup(rows, 50))


@pytest.mark.parametrize("suffixes_per_slice", [10**6, 20])
def test_handles_overlapping_repeats_with_two_word_vocabulary(
    spark, suffixes_per_slice
):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randrange(700)))) for i in range(200)]
    result = remove_repeated_passages(
        documents(spark, rows), min_words=20, suffixes_per_slice=suffixes_per_slice
    )
    assert summarise_result(result) == to_multiset(reference_suffix_dedup(rows, 20))


def test_spans_use_original_offsets_and_other_text_is_unchanged(spark):
    shared = "un  deux\ttrois quatre cinq"
    rows = [
        (1, f"{shared} fin"),
        (2, f"\N{GRINNING FACE}é\n{shared}\n suite "),
        (3, None),
    ]
    result = remove_repeated_passages(documents(spark, rows), min_words=4)
    first, second, third = sorted(result.collect())
    assert (first.clean_text, first.removed_spans) == (rows[0][1], [])
    assert second.repeated_spans == second.removed_spans == [(3, 3 + len(shared))]
    assert second.clean_text == "\N{GRINNING FACE}é\n\n suite "
    assert third.clean_text is None
