"""Test chunked token counts against each tokenizer library's count for the full text."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from inkprint.llm.token_counts import count_tokens
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0᠎ 　́'.,-é漢ع٣½\N{GRINNING FACE}\U00011db0\U0001e5d0",
    *[
        "  ",
        " ",
        " ",
        "'ll",
        "'s",
        "word",
        " The",
        "12345",
        "<|endoftext|>",
        "<|end",
        "<s>",
        "İ",
    ],
]
RNG = random.Random(8)
ROWS = [
    *edge_case_rows(),
    *(
        (i, "".join(RNG.choices(TEXT_FRAGMENTS, k=RNG.randrange(1_500))))
        for i in range(30)
    ),
    *(
        (i, "".join(RNG.choices(RNG.sample(TEXT_FRAGMENTS, 6), k=900)))
        for i in range(30, 90)
    ),
    (90, f"{generate_text(200, 1)} {'ab' * 700} {generate_text(200, 2)}"),
    (91, " " * 3_001),
    (92, "7" * 5_000),
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, name):
    docs = with_clashing_columns(documents(spark, ROWS))
    reference_count = reference_token_counter(name)
    token_counts = count_tokens(
        docs, get_tokenizer_path(name), chunk_chars=300, overlap_chars=100
    ).collect()
    assert to_multiset(row[:3] for row in token_counts) == to_multiset(
        (doc_id, len((text or "").encode()), reference_count(text or ""))
        for doc_id, text in ROWS
    )
    n_chunks = {row.doc_id: row.n_chunks for row in token_counts}
    assert n_chunks[-9] > 1_000
    assert 1 <= n_chunks[90] < len(dict(ROWS)[90]) // 300


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="A tokenizer is"):
        count_tokens(documents(spark, []), get_tokenizer_path("byte_bpe_50k.tiktoken"))
