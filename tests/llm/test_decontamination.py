"""Test Aho-Corasick contamination matching against a brute-force n-gram search."""

from __future__ import annotations

import re

import pytest

from inkprint.llm.decontamination import (
    MAX_WINDOWS,
    build_benchmark_windows,
    drop_contaminated,
    find_contamination,
)
from inkprint.sources.tables import create_small_dataframe
from tests.helpers import physical_plan
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)

QUESTION = words(30, 77)
ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, ", ".join(QUESTION[15:]) + "?"),
    (3, "Two, words!"),
    (4, "?!"),
    (5, None),
    (6, "la " * 12),
    (None, "نص عربي"),
]
ROWS = [
    *edge_case_rows(),
    (1, "«Intro» \N{GRINNING FACE} " + "--".join(QUESTION[:10]) + ". Outro"),
    (2, " ".join(QUESTION[:9])),
    (3, "x" + " ".join(QUESTION[:10])),
    (
        4,
        f"{' '.join(QUESTION)} {generate_text(20, 4)}\n{'_'.join(QUESTION[18:29])} two words",
    ),
    (5, "LA la La " * 9),
    (5, "LA la La " * 9),
]


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text, benchmark=ITEMS):
    doc_tokens = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in benchmark:
        item_tokens = tokenize(item_text)
        width = min(10, len(item_tokens))
        windows = {
            tuple(item_tokens[i : i + width])
            for i in range(len(item_tokens) - width + 1)
        } - {()}
        for start in range(len(doc_tokens)):
            if tuple(doc_tokens[start : start + width]) in windows:
                matched_positions.update(range(start, start + width))
                item_ids.add("" if item_id is None else str(item_id))
    return len(doc_tokens), len(matched_positions), tuple(sorted(item_ids))


@pytest.fixture(scope="module")
def windows(spark):
    return build_benchmark_windows(
        create_small_dataframe(spark, ITEMS, "item_id long, text string")
    )


@pytest.mark.parametrize("max_windows", [MAX_WINDOWS, 12])
def test_contamination_matches_brute_force_search(spark, windows, max_windows):
    docs = with_clashing_columns(documents(spark, ROWS))
    report = find_contamination(docs, windows, max_windows=max_windows).collect()
    assert to_multiset(
        (*row[:3], tuple(row.item_ids)) for row in report
    ) == to_multiset((doc_id, *reference_contamination(text)) for doc_id, text in ROWS)
    (span,) = next(row.spans for row in report if row.doc_id == 1)
    assert dict(ROWS)[1][span.start : span.end] == "--".join(QUESTION[:10])


def test_drops_contaminated_rows_without_shuffle(spark, windows):
    docs = with_clashing_columns(
        create_small_dataframe(spark, ROWS, "doc_id long, text string")
    )
    clean_df = drop_contaminated(docs, windows)
    assert "Exchange" not in physical_plan(clean_df)
    assert to_multiset(clean_df) == to_multiset(
        row for row in docs.collect() if not reference_contamination(row.text)[1]
    )


def test_matches_questions_and_answers_independently(spark):
    items = [
        ("a", "Who wrote the long report?", "The night clerk did"),
        ("b", "Is it so?", "yes"),
    ]
    benchmark = create_small_dataframe(
        spark, items, "name string, question string, answer string"
    )
    windows = build_benchmark_windows(
        benchmark, key="name", fields=["question", "answer"], min_words=2
    )
    docs = documents(
        spark, [(1, "who wrote the long report"), (2, "Yes: the night clerk did.")]
    )
    assert [row.item_ids for row in find_contamination(docs, windows).collect()] == [
        ["a"],
        ["a"],
    ]


def test_empty_benchmark_has_no_matches(spark, windows):
    report = find_contamination(documents(spark, ROWS), windows.limit(0))
    assert to_multiset(report.select("n_hit")) == {(0,): len(ROWS)}
