"""Common interface to public tokenizers, returning each word's start offset and token count.

A word here is a span that the tokenizer encodes independently, so no token crosses its boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache
from itertools import accumulate, groupby, pairwise

import regex
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from inkprint.session import cache_per_worker
from inkprint.sources import files

Encoder = Callable[[str], tuple[Iterable[int], list[int]]]

MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 32

# Pre-tokenization pattern that byte-level BPE tokenizers use to split text into words.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_LOOKAHEAD_CHARS = 8


def load_encoder(spark: SparkSession, path: str) -> Callable[[], tuple[Encoder, int]]:
    """Return an encoder factory for a ``tokenizers`` .json or ``sentencepiece`` .model file.

    Tasks call the factory to get the encoder and its context margin: the number of characters from
    a chunk edge within which word boundaries may be wrong. The file, limited to
    ``files.MAX_FILE_BYTES``, is broadcast, so executors do not need a local copy.
    """
    if not path.endswith((".json", ".model")):
        raise ValueError(f"A tokenizer is a .json or a .model file, not {path}")
    if not (
        content := files.read_bytes(spark, files.require_path(spark, path, "Tokenizer"))
    ):
        raise ValueError(f"The tokenizer {path} is empty")
    broadcast_content = spark.sparkContext.broadcast(content)
    loader = (
        _load_json_encoder if path.endswith(".json") else _load_sentencepiece_encoder
    )
    return cache_per_worker(spark, lambda: loader(broadcast_content.value))


def _load_json_encoder(content: bytes) -> tuple[Encoder, int]:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]

    def encode(text: str) -> tuple[Iterable[int], list[int]]:
        encoding = tokenizer.encode(text, add_special_tokens=False)
        counts = [len(list(tokens)) for _, tokens in groupby(encoding.word_ids)]
        first_token_indices = list(accumulate(counts, initial=0))[:-1]
        return (
            encoding.token_to_chars(index)[0] for index in first_token_indices
        ), counts

    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    is_cacheable = (
        is_byte_level
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
    )
    margin = max(map(len, added_tokens), default=0) + _LOOKAHEAD_CHARS
    return (
        _build_cached_encoder(tokenizer, added_tokens, encode)
        if is_cacheable
        else encode
    ), margin


class _TokenCountCache(dict):
    """Cache of per-word token counts, computed by a byte-level model on a cache miss."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenize = tokenizer.model.tokenize
        alphabet = {ord(character) for character in pre_tokenizers.ByteLevel.alphabet()}
        unprintable_bytes = [byte for byte in range(256) if byte not in alphabet]
        self.stand_ins = {
            byte: 256 + index for index, byte in enumerate(unprintable_bytes)
        }

    def __missing__(self, word: str) -> int:
        n_tokens = len(
            self.tokenize(word.encode().decode("latin-1").translate(self.stand_ins))
        )
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = n_tokens
        return n_tokens


def _build_cached_encoder(
    tokenizer: Tokenizer, added_tokens: list[str], fallback_encoder: Encoder
) -> Encoder:
    """Build a cached encoder that returns the same counts as the library several times faster.

    It skips alignment tracking, which dominates the library's runtime. It falls back to the full
    pipeline for text containing an added token, or a character that the library's Unicode tables
    classify differently from ours.
    """
    split_words = regex.compile(BYTE_LEVEL_WORD_PATTERN).findall
    get_token_count = _TokenCountCache(tokenizer).__getitem__

    @cache
    def matches_pre_tokenizer(character: str) -> bool:
        probe = f"a{character}1{character}.{character}\t{character}"
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(probe)
        return split_words(probe) == [probe[start:end] for _, (start, end) in pieces]

    def encode(text: str) -> tuple[Iterable[int], list[int]]:
        if any(token in text for token in added_tokens) or not all(
            map(matches_pre_tokenizer, set(text))
        ):
            return fallback_encoder(text)
        words = split_words(text)
        return accumulate(map(len, words), initial=0), list(map(get_token_count, words))

    return encode


def _load_sentencepiece_encoder(content: bytes) -> tuple[Encoder, int]:
    processor = SentencePieceProcessor(model_proto=content)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    splits_at_spaces = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def encode(text: str) -> tuple[Iterable[int], list[int]]:
        encoding = processor.encode(text, return_type="offset_mapping")
        tokens = encoding["pieces"]
        first_token_indices = [0] if tokens else []
        for index, (prev_token, token) in enumerate(pairwise(tokens), 1):
            if (
                splits_at_spaces
                and token.startswith("▁")
                and not prev_token.endswith("▁")
            ):
                first_token_indices.append(index)
        counts = [
            end - start for start, end in pairwise([*first_token_indices, len(tokens)])
        ]
        return (encoding["offsets"][start][0] for start in first_token_indices), counts

    return encode, max(map(len, pieces)) + _LOOKAHEAD_CHARS
