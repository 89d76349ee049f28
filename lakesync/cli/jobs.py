"""Expose each built-in job as a subcommand, with its parameters as CLI options."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from datetime import datetime

from lakesync.cli.parsers import AddParser, add_command
from lakesync.functions.times import utc_now
from lakesync.jobs.registry import discover_jobs


def add_job_commands(add_parser: AddParser) -> None:
    """Register a subcommand for each discovered job."""
    for name, job in sorted(discover_jobs().items()):
        parser = add_command(add_parser, name, job)
        parser.add_argument(
            "data_dir", help="the folder that holds the inputs as <table>.parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(parser, parameter)


def _add_option(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.name == "work_dir":
        parser.add_argument(
            flag,
            help="the folder of the job's tables; name it again to continue from them",
        )
    elif parameter.name == "run_time":
        parser.add_argument(
            flag,
            type=datetime.fromisoformat,
            default=utc_now(),
            help="default: now, in UTC",
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", default=default, help=f"default: {' '.join(default)}"
        )
    else:
        converter = (
            datetime.fromisoformat if isinstance(default, datetime) else type(default)
        )
        parser.add_argument(
            flag, type=converter, default=default, help=f"default: {default}"
        )
