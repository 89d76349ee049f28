"""Parse CLI arguments, run the selected command, and display or write its result."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from lakesync.cli.jobs import add_job_commands
from lakesync.cli.tables import add_table_commands
from lakesync.errors import LakesyncError
from lakesync.session import build_session

log = logging.getLogger("lakesync")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command specified in ``argv`` and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = command(build_session(f"lakesync {command.__name__}"), **options)
    except LakesyncError as error:
        log.error("%s was refused: %s", command.__name__, error)
        return 1
    if output_path:
        result_df.write.parquet(output_path, mode="errorifexists")
    else:
        result_df.show(truncate=120)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed namespace contains the ``command`` handler and its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="lakesync", description="Keep keyed tables in step with their sources."
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    add_table_commands(subparsers.add_parser)
    job_parser = subparsers.add_parser("job", help="Run one of the ready-made jobs.")
    add_job_commands(
        job_parser.add_subparsers(title="jobs", metavar="JOB", required=True).add_parser
    )
    return parser
