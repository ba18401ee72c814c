"""Credential detection using three regex rules and a character-level CNN.

The rules match assignments to sensitive names, cloud access keys and long hexadecimal strings. Any
other long token that is not a plain word is also a candidate. The CNN scores each candidate in
context, and those that meet the threshold are reported. It is trained on findings labelled as true
or false positives. A holdout set is used to calibrate probabilities and pick the highest threshold
that achieves the required recall. Rule matches are always reported, regardless of probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from inkprint.functions.draws import uniform
from inkprint.llm.batches import values
from inkprint.llm.char_cnn import CHARS_AFTER, CHARS_BEFORE, CharCnn, ValueWithContext
from inkprint.llm.logistic import fit_calibration, sigmoid
from inkprint.llm.rows import text_or_empty
from inkprint.llm.spans import merge_ranges, replace_ranges
from inkprint.operators.splits import sample_bottom_k

MAX_TRAIN_ROWS = 100_000
MIN_RECALL = 0.98
HOLDOUT_FRACTION = 0.25

# Pattern and minimum secret length for each rule. The last capture group is the secret.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
LEARNED_KIND = "learned"

_CANDIDATE_PATTERN = re.compile(
    r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-]={0,2}"
)
_PLAIN_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]{1,23}|[A-Z]{1,24}")
_SPAN_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int64",
        "end": "int64",
        "probability": "double",
        "match_start": "int64",
    }
)
_TEXTS_PER_BLOCK = 256
_LOGIT_STEP, _LOGIT_LIMIT = 1 / 64, 100.0


@dataclass(frozen=True)
class SecretScanner:
    """A trained CNN with its linear logit calibration and decision threshold."""

    network: CharCnn
    scale: float
    shift: float
    min_logit: float

    def spans(self, text: str | Column) -> Column:
        """Return the ``kind``, ``start``, ``end`` and ``probability`` of every secret in a text.

        Offsets are half-open and count code points. Spans are sorted by start, then by kind in
        ``RULES`` order, with ``LEARNED_KIND`` last. Null and empty texts have no spans.
        ``match_start`` is the offset of the full match: the name in an assignment, else ``start``.
        """

        @F.arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
        def scan_for_secrets(texts: pa.Array) -> pa.Array:
            offsets = range(0, len(texts), _TEXTS_PER_BLOCK)
            blocks = (
                self._scan(texts.slice(offset, _TEXTS_PER_BLOCK)) for offset in offsets
            )
            return pa.array(
                [spans for block in blocks for spans in block], pa.list_(_SPAN_TYPE)
            )

        return scan_for_secrets(text_or_empty(text))

    def _scan(self, texts: pa.Array) -> list[list[tuple[str, int, int, float, int]]]:
        candidates = list(_find_candidates(texts))
        spans = [[] for _ in range(len(texts))]
        logits = self.network.logits(
            [value_with_context for *_, value_with_context in candidates]
        )
        probabilities = sigmoid(self.scale * logits + self.shift)
        for candidate, logit, probability in zip(
            candidates, logits, probabilities, strict=True
        ):
            row_idx, kind, start, end, match_start, _ = candidate
            if kind != LEARNED_KIND or logit >= self.min_logit:
                spans[row_idx].append((kind, start, end, probability, match_start))
        return spans


def train_secret_scanner(
    findings: DataFrame,
    *,
    min_recall: float = MIN_RECALL,
    max_train_rows: int = MAX_TRAIN_ROWS,
    seed: int = 42,
) -> SecretScanner:
    """Train on ``findings``: a ``value``, its ``before`` and ``after`` context, and ``is_secret``.

    A quarter of the values is held out by hash and used in full for calibration and threshold
    selection. The CNN is fitted on up to ``max_train_rows`` of the remaining rows. Rows with a null
    value or label are ignored. Both splits must contain true and false positives.
    """
    labelled = findings.dropna(subset=["value", "is_secret"]).select(
        F.right(text_or_empty("before"), F.lit(CHARS_BEFORE)).alias("before"),
        "value",
        F.left(text_or_empty("after"), F.lit(CHARS_AFTER)).alias("after"),
        F.col("is_secret").cast("boolean"),
    )
    is_held_out = uniform(["value"], seed, "calibration") < HOLDOUT_FRACTION
    train_split = labelled.where(~is_held_out)
    sample_key = uniform(labelled.columns, seed, "secrets")
    train_rows = sample_bottom_k(
        train_split, sample_key, max_train_rows, train_split.count()
    ).collect()
    labels = [row.is_secret for row in train_rows]
    if len(set(labels)) < 2:
        raise ValueError("Training needs both real secrets and false alarms")
    network = CharCnn.fit([row[:3] for row in train_rows], labels, seed=seed)

    logits, n_true, n_false = _build_logit_histogram(
        labelled.where(is_held_out), network
    )
    if not (n_true.any() and n_false.any()):
        raise ValueError(
            "Too few findings to hold out both real secrets and false alarms"
        )
    # Conformal bound: a new secret is equally likely to take any of n + 1 ranks among n known ones.
    max_false_negatives = max(math.floor((1 - min_recall) * (n_true.sum() + 1)) - 1, 0)
    min_logit = float(logits[np.argmax(np.cumsum(n_true) > max_false_negatives)])
    return SecretScanner(network, *fit_calibration(logits, n_true, n_false), min_logit)


def find_secrets(
    docs: DataFrame, scanner: SecretScanner, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's id and the ``spans`` of its detected secrets."""
    return docs.select(key, scanner.spans(text).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    *,
    text: str = "text",
    filler: str = "[SECRET]",
) -> DataFrame:
    """Replace each merged range of secrets with ``filler``. Null texts stay null."""

    def redact(original: str | None, spans: list[dict]) -> str | None:
        ranges = merge_ranges((span["start"], span["end"]) for span in spans)
        return replace_ranges(original, ranges, filler) if ranges else original

    @F.arrow_udf("string")
    def redact_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(list(map(redact, values(texts), values(spans))), pa.string())

    return docs.withColumn(text, redact_spans(text, scanner.spans(text)))


def _build_logit_histogram(findings: DataFrame, network: CharCnn) -> list[np.ndarray]:
    """Return the ascending lower edges of logit bins and their true and false positive counts."""

    @F.arrow_udf("double")
    def compute_logit_bin(
        before: pa.Array, value: pa.Array, after: pa.Array
    ) -> pa.Array:
        logits = network.logits(
            list(zip(*map(values, (before, value, after)), strict=True))
        )
        return pa.array(
            np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT) // _LOGIT_STEP * _LOGIT_STEP
        )

    scored = findings.withColumn("logit", compute_logit_bin("before", "value", "after"))
    counts = scored.groupBy("logit").agg(
        F.count_if("is_secret"), F.count_if(~F.col("is_secret"))
    )
    return [column.to_numpy() for column in counts.toArrow().sort_by("logit").columns]


def _find_candidates(
    texts: pa.Array,
) -> Iterator[tuple[int, str, int, int, int, ValueWithContext]]:
    """Yield the row index, kind, offsets and context of each rule match and candidate token."""
    # Prefilter with Arrow's regex engine, which rejects most texts far faster than backtracking.
    may_match = {
        kind: pc.match_substring_regex(texts, pattern).to_pylist()
        for kind, (pattern, _) in RULES.items()
    }
    for row_idx, text in enumerate(values(texts)):
        spans = [
            (kind, *match.span(match.lastindex), match.start())
            for kind, (pattern, min_length) in RULES.items()
            if may_match[kind][row_idx]
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[match.lastindex]) >= min_length
        ]
        rule_ranges = {(start, end) for _, start, end, _ in spans}
        for match in _CANDIDATE_PATTERN.finditer(text):
            if (
                not _PLAIN_WORD_PATTERN.fullmatch(match[0])
                and match.span() not in rule_ranges
            ):
                spans.append((LEARNED_KIND, *match.span(), match.start()))
        for kind, start, end, match_start in sorted(spans, key=lambda span: span[1]):
            before = text[max(start - CHARS_BEFORE, 0) : start]
            after = text[end : end + CHARS_AFTER]
            yield row_idx, kind, start, end, match_start, (
                before,
                text[start:end],
                after,
            )
