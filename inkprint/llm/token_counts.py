"""Compute exact token counts for documents of any size by aligning overlapping chunks.

A document longer than one chunk is split into overlapping chunks, which separate tasks encode with
offsets. A split can fall inside a word, so tokens near a chunk's edges may be wrong. Adjacent
chunks are therefore merged at a word that has the same offset, length and token count in both, and
lies outside the tokenizer's context margin at both edges. Merging there is exact: the left chunk
is correct up to that boundary, by induction from the start of the document, and the right chunk is
correct from it onward, because the tokenizer keeps no state across word boundaries. If any overlap
has no such boundary, the document is re-encoded with wider overlaps, if necessary until it fits in
a single chunk.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from inkprint.llm.batches import Batches, rows_to_batches, values
from inkprint.llm.rows import row_key, text_or_empty
from inkprint.llm.vocabularies import Encoder, load_encoder
from inkprint.operators.relational import union_all
from inkprint.session import checkpoint_reliably

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256
WIDENING_FACTOR = 8

_BOUNDARIES_TYPE = pa.map_(pa.string(), pa.int64())
_ENCODED_CHUNK_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "head": _BOUNDARIES_TYPE, "tail": _BOUNDARIES_TYPE}
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return each row's id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_chunks`` merged.

    Counts match the tokenizer library's for the whole text, without added special tokens,
    truncation or padding. Special token strings in the text get the library's default handling.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character")
    get_encoder = load_encoder(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("long")
    def count_single_chunk(texts: pa.Array) -> pa.Array:
        encode, _ = get_encoder()
        return pa.array(
            [sum(encode(doc_text)[1]) for doc_text in values(texts)], pa.int64()
        )

    rows = docs.select(
        row_key(key, text).alias("doc"), text_or_empty(text).alias("text")
    )
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_long = F.col("n_bytes") > chunk_chars
    short_docs = rows.where(~is_long).withColumns(
        {"n_tokens": count_single_chunk("text"), "n_chunks": F.lit(1)}
    )

    pending = rows.where(is_long).select("doc", "text")
    aligned_counts = []
    while True:
        stride = max(chunk_chars, 2 * overlap_chars)
        chunks = _encode_chunks(
            _split_into_chunks(pending, stride, overlap_chars),
            get_encoder,
            overlap_chars,
        )
        counts = checkpoint_reliably(_merge_chunk_counts(chunks))
        aligned_counts.append(counts.where("aligned").drop("aligned"))
        failed = counts.where(~F.col("aligned"))
        if failed.count() == 0:
            break
        pending = pending.join(failed, "doc", "left_semi")
        overlap_chars *= WIDENING_FACTOR

    long_docs = rows.where(is_long).join(union_all(aligned_counts), "doc")
    columns = [F.col("doc.id").alias(key), "n_bytes", "n_tokens", "n_chunks"]
    return short_docs.select(columns).union(long_docs.select(columns))


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split documents into chunks shuffled across tasks, deduplicated so each is encoded once."""
    schema = texts.select("doc", F.lit(0).cast("long").alias("start"), "text").schema
    arrow_schema = to_arrow_schema(schema)

    def split_documents(batches: Batches) -> Batches:
        chunks = (
            (doc, start, text[start : start + stride + overlap])
            for batch in batches
            for doc, text in zip(*map(values, batch.columns), strict=True)
            for start in range(0, max(len(text) - overlap, 1), stride)
        )
        return rows_to_batches(chunks, arrow_schema)

    return texts.mapInArrow(split_documents, schema).distinct()


def _encode_chunks(
    chunks: DataFrame, get_encoder: Callable[[], tuple[Encoder, int]], overlap: int
) -> DataFrame:
    """Return each chunk's ``n_tokens`` and token counts from overlap boundaries to its edges."""

    def encode_chunk(chunk: str, chunk_start: int) -> tuple[int, list, list]:
        encode, margin = get_encoder()
        offsets, counts = encode(chunk)
        starts = list(offsets)
        prefix_sums = list(accumulate(counts, initial=0))

        def find_boundaries(low: int, high: int) -> list[tuple[str, int]]:
            word_indices = range(
                bisect_left(starts, low + margin),
                bisect_right(starts, high - margin) - 1,
            )
            keys = [
                f"{chunk_start + starts[i]}-{chunk_start + starts[i + 1]}:{counts[i]}"
                for i in word_indices
            ]
            pairs = zip(keys, word_indices, strict=True)
            return [
                (key, prefix_sums[i]) for key, i in pairs if starts[i] < starts[i + 1]
            ]

        tail = [
            (key, prefix_sums[-1] - n)
            for key, n in find_boundaries(len(chunk) - overlap, len(chunk))
        ]
        return prefix_sums[-1], find_boundaries(0, overlap), tail

    @F.arrow_udf(from_arrow_type(_ENCODED_CHUNK_TYPE))
    def encode_with_offsets(texts: pa.Array, chunk_starts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(encode_chunk, values(texts), values(chunk_starts))),
            _ENCODED_CHUNK_TYPE,
        )

    encoded = chunks.withColumn("encoded", encode_with_offsets("text", "start"))
    return encoded.select("doc", "start", "encoded.*")


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate ``n_tokens`` per document. The count is exact if all overlaps are ``aligned``."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    chunk_pairs = chunks.withColumn("next_head", F.lead("head").over(doc_window))
    boundary = F.get(F.array_intersect(F.map_keys("tail"), F.map_keys("next_head")), 0)
    overlap_tokens = F.try_element_at("tail", boundary) + F.try_element_at(
        "next_head", boundary
    )
    return chunk_pairs.groupBy("doc").agg(
        F.sum(F.col("n_tokens") - F.ifnull(overlap_tokens, F.lit(0))).alias("n_tokens"),
        F.count("*").alias("n_chunks"),
        F.every(F.col("next_head").isNull() | boundary.isNotNull()).alias("aligned"),
    )
