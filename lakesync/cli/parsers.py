"""Build subcommands whose help text comes from their handlers' docstrings."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame

AddParser = Callable[..., ArgumentParser]


def add_command(
    add_parser: AddParser, name: str, handler: Callable[..., DataFrame]
) -> ArgumentParser:
    """Register a subcommand that calls ``handler`` with a SparkSession and the parsed arguments."""
    docstring = inspect.getdoc(handler)
    parser = add_parser(name, help=docstring.splitlines()[0], description=docstring)
    parser.set_defaults(command=handler)
    return parser
