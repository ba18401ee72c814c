"""Pure Python reference implementations for jobs that cannot be expressed in SQL."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import cache

import regex

from tests.helpers import read_table_rows

N_BUCKETS = 20_000


def words(text: str | None) -> list[str]:
    return regex.findall(r"\P{White_Space}+", text or "")


def terms(text: str | None) -> list[str]:
    return regex.findall(r"[^\t-\r ]+", (text or "").lower())


def number(field: str | None) -> float | None:
    if field is None or not set(field) <= set(" +-.eE0123456789"):
        return None
    try:
        value = float(field)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def build_lemmatizer(data_dir: str) -> Callable[[str | None], str]:
    translation_table = dict.fromkeys([*range(0x64B, 0x660), 0x670]) | str.maketrans(
        "أإآٱى", "ااااي"
    )
    core_codepoints = {*range(0x600, 0x700), *range(0x750, 0x780)}
    arabic_codepoints = core_codepoints | {*range(0x8A0, 0x900)}

    def normalize(text: str | None) -> str:
        return " ".join(
            words(
                unicodedata.normalize("NFKC", text or "").translate(translation_table)
            )
        )

    stop_words = {
        normalize(row["word"]) for row in read_table_rows(data_dir, "stop_words")
    }
    lexicon = sorted(
        read_table_rows(data_dir, "morph_lexicon"),
        key=lambda row: -row["analysis_rank"],
    )
    lemmas = {row["token"]: row["lemma"] for row in lexicon}

    def lemmatize(text: str | None) -> str:
        tokens = "".join(
            c if ord(c) in arabic_codepoints else " " for c in normalize(text)
        ).split()
        valid_tokens = [
            t
            for t in tokens
            if len(t) > 1
            and t not in stop_words
            and set(map(ord, t)) <= core_codepoints
        ]
        return " ".join(
            filter(
                None, (normalize(lemmas.get(token) or token) for token in valid_tokens)
            )
        )

    return lemmatize


@cache
def bucket(term: str) -> int:
    """Return the term's signed MurmurHash3 (x86, 32-bit, seed 42) modulo the number of buckets."""
    mask = 0xFFFFFFFF

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> (32 - bits)) & mask

    data, state = term.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return (state - (state >> 31 << 32)) % N_BUCKETS


def tfidf(
    train_texts: Sequence[str | None],
) -> Callable[[str | None], dict[int, float]]:
    """Fit IDF and return a function mapping a text to its non-zero TF-IDF weights by bucket."""
    doc_freq = Counter(b for text in train_texts for b in set(map(bucket, terms(text))))
    idf = {
        b: math.log((len(train_texts) + 1) / (n + 1))
        for b, n in doc_freq.items()
        if n >= 2
    }
    return lambda text: {
        b: tf * idf[b]
        for b, tf in Counter(map(bucket, terms(text))).items()
        if idf.get(b)
    }


def roc_auc(rows: Iterable) -> float:
    """Compute ROC AUC by pairwise comparison of rows with ``label`` and ``score``."""
    rows = list(rows)
    neg_scores, pos_scores = (
        [row["score"] for row in rows if row["label"] == c] for c in (0, 1)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    return (
        u_statistic / (len(neg_scores) * len(pos_scores))
        if neg_scores and pos_scores
        else 0.0
    )


def macro_f1(pairs: Sequence[tuple[int, int]]) -> float:
    """Compute macro-averaged F1 from (label, prediction) pairs."""
    classes = {value for pair in pairs for value in pair}
    scores = [
        2 * pairs.count((c, c)) / sum(pair.count(c) for pair in pairs) for c in classes
    ]
    return sum(scores) / len(scores)
