"""Command-line interface for running a single job on a data directory."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from inkprint.ml.classifiers import FAMILIES
from inkprint.ml.settings import Training
from inkprint.operators.encoding import onnx_encoder
from inkprint.operators.similarity import CONTEXTUAL, SEMANTIC
from inkprint.operators.splits import Shares
from inkprint.plans import (
    acquisition,
    datasets,
    detection,
    evaluation,
    exploration,
    features,
    preprocessing,
    streams,
    training,
    vocabulary,
)
from inkprint.schema import SPLITS
from inkprint.session import build_session
from inkprint.streaming.runner import StreamSettings

MODULES = (
    acquisition,
    preprocessing,
    vocabulary,
    exploration,
    features,
    datasets,
    training,
    detection,
    streams,
    evaluation,
)

_FAMILY_BY_NAME = {family.folder: family for family in FAMILIES}
_ENCODER_OPTIONS = {
    "semantic_encoder": (SEMANTIC, "mean"),
    "contextual_encoder": (CONTEXTUAL, "cls"),
}


def _is_job_function(name: str, member: Any) -> bool:
    if not inspect.isfunction(member) or name.startswith(("_", "read_")):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if _is_job_function(name, job)
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="inkprint", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--output", default=None, help="a new Parquet folder for the result"
        )
        subparser.add_argument(
            "--master", default=None, help="the Spark master, if not yet set"
        )
        _add_job_options(subparser, inspect.signature(job).parameters)
    return parser


def _add_job_options(
    subparser: argparse.ArgumentParser, parameters: Sequence[str]
) -> None:
    flag_kwargs = {"action": "store_true"}
    encoder_kwargs = {"nargs": 2, "metavar": ("MODEL.onnx", "TOKENIZER.json")}
    options = {
        "work_dir": {"help": "where to store outputs; give it again to resume"},
        "force": {"help": "rebuild stored stages and models", **flag_kwargs},
        "fast": {"help": "set the two embedding features to 0", **flag_kwargs},
        "match": {
            "help": "which analyses of a word count",
            "choices": ["first", "any"],
        },
        "family": {"help": "the kind of classifier", "choices": list(_FAMILY_BY_NAME)},
        "fraction": {"help": "the share of rows to sample", "type": float},
        "per_class": {"help": "how many texts to show of each class", "type": int},
        "shares": {
            "help": "the train and validation shares",
            "type": float,
            "nargs": 2,
        },
        "csv_paths": {"help": "the train, validation and test CSV files", "nargs": 3},
        "folders": {"help": "the stored micro-batches to read", "nargs": "*"},
        "detector_dir": {"help": "a saved detector to use instead of fitting one"},
        "json_dir": {"help": "a folder of one-record JSON files to watch"},
        "semantic_encoder": {
            "help": "the mean-pooled sentence encoder",
            **encoder_kwargs,
        },
        "contextual_encoder": {
            "help": "the encoder whose first token is used",
            **encoder_kwargs,
        },
        "max_train_rows": {
            "help": "the most rows that a classifier learns from",
            "type": int,
        },
        "n_folds": {"help": "the folds of cross-validation (3)", "type": int},
        "n_buckets": {"help": "the width of TF-IDF (20000)", "type": int},
        "min_df": {
            "help": "the fewest texts that a weighted term is in (2)",
            "type": int,
        },
        "dimensions": {"help": "the width of the vectors", "type": int},
        "min_count": {
            "help": "the fewest occurrences of a word with a vector (2)",
            "type": int,
        },
        "n_partitions": {
            "help": "the parts in which word vectors are learnt (8)",
            "type": int,
        },
    }
    groups = {
        "encoders": list(_ENCODER_OPTIONS),
        "training": [f.name for f in fields(Training)],
    }
    names = [
        name for parameter in parameters for name in groups.get(parameter, [parameter])
    ]
    for name in filter(options.__contains__, names):
        subparser.add_argument("--" + name.replace("_", "-"), **options[name])
    if "settings" in parameters:
        subparser.add_argument(
            "--follow", help="keep watching for new files", **flag_kwargs
        )
        subparser.add_argument(
            "--trigger-seconds", type=float, help="how often to look (5)"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="files in a micro-batch (10)"
        )
        subparser.add_argument(
            "--time-limit-s", type=float, help="stop after so many seconds"
        )


def _resolve_job_arguments(
    spark: SparkSession, given: dict[str, Any]
) -> dict[str, Any]:
    for option, (feature, pooling) in _ENCODER_OPTIONS.items():
        if option in given:
            encoder = onnx_encoder(spark, *given.pop(option), pooling)
            given.setdefault("encoders", {})[feature] = encoder
    if settings := {
        f.name: given.pop(f.name) for f in fields(StreamSettings) if f.name in given
    }:
        given["settings"] = StreamSettings(**settings)
    if "family" in given:
        given["family"] = _FAMILY_BY_NAME[given["family"]]
    if "shares" in given:
        given["shares"] = Shares(*given["shares"])
    if "csv_paths" in given:
        given["csv_paths"] = dict(zip(SPLITS, given["csv_paths"], strict=True))
    return given


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its first rows, or write the full result to ``--output``."""
    args = vars(_build_parser().parse_args(argv))
    name = args.pop("job")
    output = args.pop("output")
    master = args.pop("master")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("inkprint").setLevel(logging.INFO)

    spark = build_session(f"inkprint {name}", master)
    result_df = JOBS[name](spark, **_resolve_job_arguments(spark, args))
    if output:
        result_df.write.parquet(output, mode="errorifexists")
    else:
        result_df.show(truncate=40)
