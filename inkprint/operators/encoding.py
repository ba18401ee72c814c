"""Running sentence encoders over a corpus, the one step that needs Python workers.

An encoder is given as a loader: a function without arguments that runs once per worker and
returns a function from a list of sentences to a matrix with one row per sentence. The loaders
here are closures, which Spark sends by value, so workers need not have this package installed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import PurePosixPath
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.functions import tokens
from inkprint.session import cache_per_worker

EncodeFn = Callable[[list[str]], np.ndarray]
EncoderLoader = Callable[[], EncodeFn]

_ROWS_PER_CALL = 512


def explode_sentences(
    texts: DataFrame, key: Sequence[str], text: str = "text"
) -> DataFrame:
    """One row per ``sentence`` of each text, with its ``sentence_no`` from 1."""
    exploded = texts.select(*key, F.posexplode(tokens.sentences(F.col(text))))
    return exploded.select(
        *key, (F.col("pos") + 1).alias("sentence_no"), F.col("col").alias("sentence")
    )


def get_encoder_name(load: EncoderLoader) -> str:
    """How outputs and saved models refer to an encoder: by the ``__name__`` of its loader."""
    return getattr(load, "__name__", type(load).__name__)


def embed_sentences(
    spark: SparkSession, load: EncoderLoader, sentences: Column
) -> Column:
    """The array of vectors for an array of sentences, in whatever width the encoder gives."""
    encoder = cache_per_worker(spark, load)

    @F.arrow_udf("array<array<float>>")
    def run_encoder(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS_PER_CALL):
                rows = batch.slice(at, _ROWS_PER_CALL)
                inputs = rows.flatten().to_pylist()
                ends = rows.offsets.to_numpy()
                matrix = np.asarray(
                    encoder()(inputs) if inputs else np.empty((0, 0)), np.float32
                )
                if matrix.ndim != 2 or len(matrix) != len(inputs):
                    raise ValueError(
                        f"An encoder gave {matrix.shape} for {len(inputs)} sentences"
                    )
                starts = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
                vectors = pa.ListArray.from_arrays(starts, matrix.ravel())
                yield pa.ListArray.from_arrays(ends - ends[0], vectors)

    return run_encoder(sentences)


def encode(sentences: DataFrame, encoders: Mapping[str, EncoderLoader]) -> DataFrame:
    """Replace the column ``sentence`` by one vector column for each of the named encoders."""
    spark = sentences.sparkSession
    single = F.array(tokens.null_to_empty(F.col("sentence")))
    vectors = {
        name: embed_sentences(spark, load, single)[0] for name, load in encoders.items()
    }
    return sentences.withColumns(vectors).drop("sentence")


def hashed_ngram_encoder(dimensions: int, n: int = 3) -> EncoderLoader:
    """A stand-in where no pretrained model is at hand: signed, hashed character n-gram counts.

    Its cosines reflect shared spelling, not meaning.
    """
    multiplier = np.uint64(0x9E3779B97F4A7C15)

    def encode_all(sentences: list[str]) -> np.ndarray:
        padded = [f" {sentence}".ljust(n - 1) + " " for sentence in sentences]
        points = np.frombuffer("".join(padded).encode("utf-32-le"), dtype="<u4")
        owner = np.repeat(
            np.arange(len(padded)), [len(sentence) for sentence in padded]
        )
        n_grams = len(points) - n + 1
        hashes = np.zeros(n_grams, dtype=np.uint64)
        for offset in range(n):
            hashes = (hashes + points[offset : offset + n_grams]) * multiplier
        bits = (hashes >> np.uint64(40)).astype(np.int64)
        signs = (2 * (bits & 1) - 1) * (owner[:n_grams] == owner[n - 1 :])
        cells = owner[:n_grams] * dimensions + (bits >> 1) % dimensions
        return np.bincount(cells, signs, len(padded) * dimensions).reshape(
            -1, dimensions
        )

    def load() -> EncodeFn:
        return encode_all

    load.__name__ = f"stand-in:hashed-{n}-grams:{dimensions}"
    return load


def onnx_encoder(
    spark: SparkSession,
    model_path: str,
    tokenizer_path: str,
    pooling: Literal["mean", "cls"] = "mean",
    max_tokens: int = 128,
    batch_size: int = 64,
) -> EncoderLoader:
    """A pretrained transformer exported to ONNX, with its ``tokenizer.json``.

    Both files are sent to the executors, which need ``onnxruntime`` and ``tokenizers``; two
    models must not share a file name. A sentence longer than ``max_tokens`` is encoded in several
    windows whose vectors are averaged by length, so none of it is lost.
    """
    if pooling not in ("mean", "cls"):
        raise ValueError(f"pooling must be 'mean' or 'cls', not {pooling!r}")
    for path in (model_path, tokenizer_path):
        spark.sparkContext.addFile(path)
    model_file = PurePosixPath(model_path).name
    tokenizer_file = PurePosixPath(tokenizer_path).name

    def load() -> EncodeFn:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(SparkFiles.get(model_file), options)
        tokenizer = Tokenizer.from_file(SparkFiles.get(tokenizer_file))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        window_tokens = max_tokens - tokenizer.num_special_tokens_to_add(False)

        def windows_of(sentence: str) -> list[list[int]]:
            first = tokenizer.encode(sentence, add_special_tokens=False)
            first.truncate(window_tokens)
            first = tokenizer.post_process(first)
            return [window.ids for window in (first, *first.overflowing)]

        def embed(windows: list[list[int]]) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            ids = np.zeros(mask.shape, dtype=np.int64)
            ids[mask] = np.concatenate(windows)
            feed = {
                "input_ids": ids,
                "attention_mask": mask * 1,
                "token_type_ids": ids * 0,
            }
            states = session.run(
                None, {i.name: feed[i.name] for i in session.get_inputs()}
            )[0]
            if pooling == "cls":
                return states[:, 0] * lengths[:, None]
            return (states * mask[:, :, None]).sum(axis=1)

        def encode_all(sentences: list[str]) -> np.ndarray:
            owned = [
                (i, w)
                for i, sentence in enumerate(sentences)
                for w in windows_of(sentence)
            ]
            # Windows of like length go together, which keeps padding low.
            owners, windows = map(
                list, zip(*sorted(owned, key=lambda o: len(o[1])), strict=True)
            )
            starts = range(0, len(windows), batch_size)
            weighted = np.concatenate(
                [embed(windows[at : at + batch_size]) for at in starts]
            )
            sums = np.zeros((len(sentences), weighted.shape[1]))
            np.add.at(sums, owners, weighted)
            n_tokens = np.bincount(owners, [len(window) for window in windows])
            return sums / np.maximum(n_tokens, 1)[:, None]

        return encode_all

    load.__name__ = f"onnx:{model_file}:{pooling}:{max_tokens}"
    return load
