"""Command-line interface for the corpus jobs: `python -m tillwatch.llm --help`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwatch.llm import jobs
from tillwatch.session import build_session

JOBS = (
    jobs.html_extraction,
    jobs.language_id,
    jobs.line_dedup,
    jobs.substring_dedup,
    jobs.near_dedup,
    jobs.benchmark_overlap,
    jobs.bpe_round_trip,
    jobs.balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = ArgumentParser(
        prog="python -m tillwatch.llm",
        description="Prepare text for training language models.",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(required=True)
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__.partition("\n")[0], description=job.__doc__
        )
        command.add_argument("input", help="folder of the input tables")
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    args.job(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
