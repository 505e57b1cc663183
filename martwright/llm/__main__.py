"""Run one corpus job on a data folder and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martwright.llm import jobs
from martwright.session import build_session

JOBS = (
    "bpe_round_trip",
    "exact_duplicates",
    "line_dedup",
    "main_texts",
    "near_duplicates",
    "nearest_neighbours",
    "source_mix",
    "token_counts",
    "toxicity_scores",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="martwright.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data", help="folder with the input tables")
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.job)
    getattr(jobs, args.job)(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
