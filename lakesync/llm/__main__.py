"""Run a corpus job and write its result: ``python -m lakesync.llm JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from lakesync.llm import jobs
from lakesync.session import build_session

JOBS = (
    jobs.secret_scan,
    jobs.quality_classifier,
    jobs.quality_rules,
    jobs.jaccard_join,
    jobs.line_dedup,
    jobs.token_counts,
    jobs.substring_dedup,
    jobs.source_mixing,
    jobs.top_k_search,
    jobs.sequence_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = ArgumentParser(
        "python -m lakesync.llm",
        description="Run a corpus job and write its result as Parquet.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(args.job.__name__), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
