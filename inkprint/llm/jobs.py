"""Jobs that run the operators on a data directory's tables, each returning one row per input row.

``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id`` and ``toxic``;
``benchmark`` has ``item_id`` and ``text``; ``pages`` has ``page_id``, ``url`` and ``html``.
"""

from __future__ import annotations

import logging
import os
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.llm import (
    decontamination,
    exact_dedup,
    mixing,
    pii,
    secret_scan,
    simhash,
    suffix_dedup,
    token_counts,
    toxicity,
    warc,
)
from inkprint.sources import files
from inkprint.sources.tables import read_table, read_texts
from inkprint.sources.workspace import Workspace

log = logging.getLogger(__name__)

N_FOLDS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1_024
DEFAULT_MIX = mixing.Mix(
    mixing.repeating_weights([3, 1, 2]), budget_factor=1.5, max_epochs=2
)
SURROGATE_SECRET_SETTING = "spark.inkprint.surrogate.secret"
PUBLIC_TRIAL_SECRET = "public key for trial runs"


def is_held_out(key: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set for evaluation; false for null ids."""
    return (F.crc32(F.col(key).cast("string")) % N_FOLDS).eqNullSafe(0)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels outside the holdout set."""
    return toxicity.train_toxicity_model(docs, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_texts(spark, data_dir, "documents")
    score = fit_toxicity(docs, read_table(spark, data_dir, "labels")).score("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    results = exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    deduplicated = suffix_dedup.remove_repeated_passages(
        read_texts(spark, data_dir, "documents")
    )
    spans = {
        name: _listed(name, "start", "end")
        for name in ("repeated_spans", "removed_spans")
    }
    flagged = deduplicated.withColumns({**spans, "has_repeat": F.col("n_repeated") > 0})
    return flagged.withColumnRenamed("clean_text", "text")


def pseudonymised_texts(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Replace each document's PII with surrogates and report the replacement count and kinds.

    If neither ``secret`` nor ``spark.inkprint.surrogate.secret`` is set, a publicly known secret is
    used, which lets anyone verify a guess at an original value.
    """
    secret = secret or spark.conf.get(SURROGATE_SECRET_SETTING, PUBLIC_TRIAL_SECRET)
    if secret == PUBLIC_TRIAL_SECRET:
        log.warning(
            "Surrogates use a public key; set %s for real data",
            SURROGATE_SECRET_SETTING,
        )
    pseudonymized = pii.pseudonymize_pii(
        read_table(spark, data_dir, "documents"), secret
    )
    kinds = F.array_sort(F.array_distinct("replacements.kind"))
    return pseudonymized.select(
        "doc_id",
        F.col("safe_text").alias("text"),
        F.size("replacements").cast("long").alias("n_replaced"),
        F.array_join(kinds, ",").alias("kinds"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document; defaults to the byte-level BPE in ``TOKENIZER_DIR``."""
    if tokenizer_path is None:
        tokenizer_dir = os.environ["TOKENIZER_DIR"]
        tokenizer_dir = (
            tokenizer_dir
            if urlsplit(tokenizer_dir).scheme
            else f"file:{os.path.abspath(tokenizer_dir)}"
        )
        tokenizer_path = files.join(tokenizer_dir, TOKENIZER_FILE)
    counts = token_counts.count_tokens(
        read_texts(spark, data_dir, "documents"), tokenizer_path
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target under the default mix."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, DEFAULT_MIX, mixing.word_count("text"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def build_secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Report each document's secrets using rules and a network trained on labelled ``findings``.

    ``base_sha256`` hashes only the rule-based matches, so it is independent of the model. Spans
    cover the full match: for an assignment, from its name to the end of its value.
    """

    def to_full_match_span(span: Column) -> Column:
        kinds = F.lit([*secret_scan.RULES, secret_scan.LEARNED_KIND])
        return F.struct(
            span["match_start"].alias("start"),
            F.array_position(kinds, span["kind"]).alias("kind_rank"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    fields = ("kind", "start", "end")
    results = secret_scan.find_secrets(docs, secret_scan.train_secret_scanner(findings))
    return results.withColumn(
        "spans", F.sort_array(F.transform("spans", to_full_match_span))
    ).select(
        "doc_id",
        *map(count_spans, secret_scan.RULES),
        F.sha2(_listed(filter_spans(*secret_scan.RULES), *fields), 256).alias(
            "base_sha256"
        ),
        _listed("spans", *fields).alias("spans"),
        count_spans(secret_scan.LEARNED_KIND),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap: matched words, items and spans."""
    windows = decontamination.build_benchmark_windows(
        read_table(spark, data_dir, "benchmark")
    )
    results = decontamination.find_contamination(
        read_texts(spark, data_dir, "documents"), windows
    )
    return results.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _listed("spans", "start", "end").alias("spans"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all pages to ``archives/pages`` as WARC, read them back and return a page index."""
    archive_dir = Workspace(spark, work_dir).path("archives", "pages")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    results = simhash.find_near_duplicates(read_texts(spark, data_dir, "documents"))
    return results.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _listed(structs: str | Column, *fields: str) -> Column:
    """Serialise an array of structs, with colons between fields and commas between structs."""
    entries = F.transform(
        structs, lambda struct: F.concat_ws(":", *map(struct.getField, fields))
    )
    return F.array_join(entries, ",")


JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        exact_duplicates,
        near_duplicates,
        repeated_passages,
        pseudonymised_texts,
        benchmark_contamination,
        document_tokens,
        source_mix,
        archive_pages,
    )
}
