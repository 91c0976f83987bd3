"""Command-line interface shared by the corpus queries and the pipeline."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import get_session


def run_command(
    description: str, jobs: Mapping[str, Callable[[SparkSession, str], DataFrame]]
) -> None:
    """Run the job named on the command line, or the only available job, and write its result as Parquet."""
    parser = argparse.ArgumentParser(description=description)
    parser.set_defaults(job=next(iter(jobs)))
    if len(jobs) > 1:
        parser.add_argument("job", choices=list(jobs))
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet or embeddings.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    jobs[args.job](get_session(f"tillstream {args.job}"), args.data).write.parquet(
        args.output
    )
