"""Toxicity classifier with counterfactual regularization.

The model is a logistic regression on binary features indicating which stems occur in a text and
which occur repeatedly. A word's stems are the word itself and its prefixes, so inflected forms
share weights. Weights are sparse and non-negative, so benign text, however long, neither masks an
insult nor accumulates into a toxic score. Abusive text often names the groups it targets, and a
standard classifier learns to treat those identity terms as toxic. To reduce this bias, each labeled
sentence with an identity term is paired with copies that replace the term with another group and
with a neutral word, and training penalizes the squared logit difference (counterfactual logit
pairing; Garg et al., 2019).
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import fsum

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from inkprint.functions.draws import uniform
from inkprint.llm.batches import (
    Batches,
    find_run_starts,
    split_batches_by_bytes,
    values,
)
from inkprint.llm.logistic import fit_sparse_logistic, sigmoid
from inkprint.llm.rows import text_or_empty
from inkprint.operators.splits import sample_bottom_k
from inkprint.session import checkpoint_reliably

MAX_TRAIN_ROWS = 50_000
MAX_FEATURES = 4_096
MIN_ODDS_RATIO = 2.0
THRESHOLD = 0.5

# Groups of interchangeable identity terms. The first word of each group is a neutral substitute.
IDENTITY_TERMS = (
    "person woman man girl boy lady gentleman",
    "people women men girls boys ladies gentlemen",
    "ordinary female male transgender trans nonbinary",
    "ordinary gay lesbian bisexual queer homosexual heterosexual straight",
    "people gays lesbians bisexuals homosexuals heterosexuals",
    "ordinary muslim christian jewish hindu buddhist sikh catholic protestant atheist",
    "people muslims christians jews hindus buddhists sikhs catholics protestants atheists",
    "ordinary black white asian african arab latino hispanic european indigenous",
    "people blacks whites asians africans arabs latinos hispanics europeans",
    "local american chinese indian mexican russian turkish nigerian",
    "locals americans indians mexicans russians immigrants refugees foreigners",
    "ordinary disabled deaf blind autistic elderly young",
)

_PREFIX_LENGTHS = range(3, 9)
_BYTES_PER_TALLY = 1 << 20
_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?؟\n]+")
_CHANGE = pa.struct({"feature": pa.int32(), "change": pa.int32()})
_EXAMPLE = pa.struct(
    {"features": pa.list_(pa.int32()), "swaps": pa.list_(pa.list_(_CHANGE))}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model with an intercept (the logit of benign text) and feature weights.

    A feature is a word, or a prefix marked by ``*``. A trailing ``+`` requires two or more matches.
    """

    intercept: float
    weights: Mapping[str, float]

    def score(self, text: str | Column) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text scores lowest."""
        intercept = self.intercept
        weights = dict(self.weights)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            feature_sets = map(
                _build_feature_extractor(weights), map(_words, values(texts))
            )
            weight_sums = np.array(
                [fsum(map(weights.get, features)) for features in feature_sets]
            )
            return pa.array(sigmoid(intercept + weight_sums))

        return toxicity(text_or_empty(text))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    pairing: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_train_rows: int = MAX_TRAIN_ROWS,
    max_features: int = MAX_FEATURES,
    seed: int = 42,
) -> ToxicityModel:
    """Train on the full texts of up to ``max_train_rows`` labeled ids, sampled by hash.

    ``pairing`` is the weight of the counterfactual penalty; 0 disables it. Null ids and labels are
    ignored, an id is toxic if any of its labels is, and identical texts are deduplicated. Without
    toxic examples the model rejects nothing. Spark selects the ``max_features`` most predictive
    features and vectorizes the texts; only that bounded matrix is collected to the driver to fit.
    """
    texts = docs.select(F.col(key).alias("id"), text_or_empty(text).alias("text"))
    doc_labels = labels.select(
        F.col(key).alias("id"), F.col(label).cast("boolean").alias("toxic")
    )
    doc_labels = doc_labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    doc_labels = checkpoint_reliably(doc_labels.join(texts, "id", "left_semi"))
    sampled_labels = sample_bottom_k(
        doc_labels,
        uniform(["id"], seed, "toxicity"),
        max_train_rows,
        doc_labels.count(),
    )
    labeled_texts = texts.join(F.broadcast(sampled_labels), "id")
    sample = checkpoint_reliably(
        labeled_texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    )

    vocabulary = _select_features(sample, max_features)
    examples = checkpoint_reliably(_encode_examples(sample, vocabulary, identity_terms))
    table = examples.select("toxic", "features").toArrow()
    intercept, weights = fit_sparse_logistic(
        table["features"].combine_chunks(),
        table["toxic"].to_numpy(),
        len(vocabulary),
        [
            (i, j, pairing * total)
            for i, j, total in _build_penalty_matrix(examples).collect()
        ],
    )
    return ToxicityModel(
        intercept, {f: w for f, w in zip(vocabulary, weights, strict=True) if w}
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``."""
    return docs.where(model.score(text) < threshold)


def _words(text: str) -> list[str]:
    return _WORD.findall(text.casefold())


def _build_feature_extractor(
    vocabulary: Collection[str],
) -> Callable[[list[str]], set[str]]:
    """Build a function that extracts ``vocabulary`` features from a list of words in one pass."""
    automaton = ahocorasick.Automaton()
    for stem in {feature.removesuffix("+") for feature in vocabulary}:
        automaton.add_word(f" {stem} ".removesuffix("* "), stem)
    automaton.make_automaton()

    def extract_features(words: list[str]) -> set[str]:
        matches = automaton.iter(f" {' '.join(words)} ") if vocabulary else ()
        counts = Counter(stem for _, stem in matches)
        repeated = (f"{stem}+" for stem, count in counts.items() if count > 1)
        return {feature for feature in (*counts, *repeated) if feature in vocabulary}

    return extract_features


def _words_and_prefixes(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their prefixes of each length, with null where a word is too short."""
    yield words
    lengths = pc.utf8_length(words)
    for n in _PREFIX_LENGTHS:
        prefixes = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, n), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, n), prefixes, None)


def _count_features(batches: Batches) -> Batches:
    """Yield each feature's total and toxic document frequencies as partial counts per batch."""
    for batch in split_batches_by_bytes(batches, "text", _BYTES_PER_TALLY):
        doc_words = [
            pa.array(_words(text), pa.string()) for text in values(batch["text"])
        ]
        words = pa.concat_arrays(doc_words).dictionary_encode()
        n_rows = len(batch)
        row_indices = np.repeat(np.arange(n_rows), list(map(len, doc_words)))
        is_toxic = batch["toxic"].cast(pa.int64()).to_numpy()
        for stems in map(pc.dictionary_encode, _words_and_prefixes(words.dictionary)):
            codes = (
                stems.indices.cast(pa.int64())
                .fill_null(-1)
                .take(words.indices)
                .to_numpy()
            )
            pairs, counts = np.unique(
                (codes * n_rows + row_indices)[codes >= 0], return_counts=True
            )
            for suffix, matched_pairs in (("", pairs), ("+", pairs[counts > 1])):
                pair_codes, pair_rows = np.divmod(matched_pairs, n_rows)
                starts = find_run_starts(pair_codes)
                names = pc.binary_join_element_wise(
                    stems.dictionary.take(pair_codes[starts]), suffix, ""
                )
                n_texts = np.diff(starts, append=len(matched_pairs))
                n_toxic = np.add.reduceat(is_toxic[pair_rows], starts)
                yield pa.record_batch(
                    {"feature": names, "n": n_texts, "n_toxic": n_toxic}
                )
        # Arrow's pool retains freed memory; release it because later jobs reuse this worker.
        pa.default_memory_pool().release_unused()


def _select_features(sample: DataFrame, max_features: int) -> list[str]:
    """Select the top features by G statistic among those that at least double the toxicity odds."""
    base_rate = sample.agg((F.count_if("toxic") + 0.5) / (F.count("*") + 1)).first()[0]
    partial_counts = sample.mapInArrow(
        _count_features, "feature string, n long, n_toxic long"
    )
    counts = (
        partial_counts.groupBy("feature")
        .sum("n", "n_toxic")
        .toDF(*partial_counts.columns)
    )
    toxic_rate = F.col("n_toxic") / F.col("n")
    non_toxic_term = F.ifnull(
        (1 - toxic_rate) * F.ln((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    g_score = F.col("n") * (toxic_rate * F.ln(toxic_rate / base_rate) + non_toxic_term)
    is_predictive = toxic_rate * (1 - base_rate) >= MIN_ODDS_RATIO * base_rate * (
        1 - toxic_rate
    )
    ranked = (
        counts.where(is_predictive)
        .orderBy(g_score.desc(), "feature")
        .limit(max_features)
    )
    return [row.feature for row in ranked.collect()]


def _encode_examples(
    sample: DataFrame, vocabulary: list[str], identity_terms: Sequence[str]
) -> DataFrame:
    """Encode each text as feature indices (``features``) and counterfactual deltas (``swaps``)."""
    feature_index = {feature: index for index, feature in enumerate(vocabulary)}
    groups = {
        term: line.split() for line in identity_terms for term in line.split()[1:]
    }

    def encode_text(
        text: str, extract_features: Callable
    ) -> tuple[list[int], list[list[tuple[int, int]]]]:
        words, swaps = _words(text), []
        for pair in (
            ()
            if groups.keys().isdisjoint(words)
            else _generate_counterfactuals(text, groups)
        ):
            old, new = map(extract_features, pair)
            swaps.append(
                [
                    (feature_index[feature], 1 if feature in new else -1)
                    for feature in old ^ new
                ]
            )
        return sorted(map(feature_index.get, extract_features(words))), swaps

    @F.arrow_udf(from_arrow_type(_EXAMPLE))
    def encode_examples(texts: pa.Array) -> pa.Array:
        extract_features = _build_feature_extractor(feature_index)
        return pa.array(
            [encode_text(text, extract_features) for text in values(texts)], _EXAMPLE
        )

    return sample.withColumn("example", encode_examples("text")).select(
        "toxic", "example.*"
    )


def _generate_counterfactuals(
    text: str, groups: Mapping[str, list[str]]
) -> Iterator[tuple[list[str], list[str]]]:
    """Pair each sentence containing an identity term with neutral and identity-swapped variants.

    Each pair is also emitted with its words repeated, so repeated identity terms are penalized too.
    """
    for sentence in _SENTENCE.findall(text):
        words, sentence_hash = _words(sentence), zlib.crc32(sentence.encode())
        if matched_terms := groups.keys() & words:
            substitutes = {
                term: [t for t in groups[term][1:] if t != term] or [term]
                for term in matched_terms
            }
            neutral = [groups[w][0] if w in matched_terms else w for w in words]
            swapped = [
                (
                    substitutes[w][sentence_hash % len(substitutes[w])]
                    if w in matched_terms
                    else w
                )
                for w in words
            ]
            yield from (
                (words * n, variant * n)
                for variant in (neutral, swapped)
                for n in (1, 2)
            )


def _build_penalty_matrix(examples: DataFrame) -> DataFrame:
    """Return the entries of matrix ``P``, where ``w'Pw`` sums squared logit changes over swaps."""
    swaps = examples.select(F.explode("swaps").alias("swap"))
    terms = swaps.withColumn("one", F.explode("swap")).withColumn(
        "other", F.explode("swap")
    )
    product = F.col("one.change") * F.col("other.change")
    return terms.groupBy("one.feature", "other.feature").agg(F.sum(product))
