"""The command line of corpus preparation: run one job on a data folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from inkprint.llm.jobs import JOBS
from inkprint.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to a new Parquet directory."""
    parser = argparse.ArgumentParser(prog="inkprint.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("output", help="a new Parquet folder for the result")
    parser.add_argument("--master", help="the Spark master, if not yet set")
    args = parser.parse_args(argv)
    spark = build_session(f"inkprint {args.job}", args.master)
    JOBS[args.job](spark, args.data_dir).write.parquet(
        args.output, mode="errorifexists"
    )


if __name__ == "__main__":
    main()
