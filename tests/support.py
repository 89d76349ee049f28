"""Shared test helpers for setting up test data and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
from pyspark.sql import DataFrame

from lakesync.sources.table import Table
from lakesync.sources.versions import Version


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset, treating NaNs as equal and rounding floats to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(_hashable(row) for row in rows)


def _hashable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9f}")
    if isinstance(value, Mapping):
        return frozenset((key, _hashable(entry)) for key, entry in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_hashable, value))
    return value


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Report sample mismatches."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    message = f"{len(extra)} surplus, e.g. {extra[:3]}; {len(missing)} missing, e.g. {missing[:3]}"
    assert not extra and not missing, message


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual_df`` has the same columns and rows as the result of a DuckDB query."""
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df, expected_rows)


def files_on_disk(table: Table) -> set[Path]:
    """Return all Parquet files under the table location, including those no version references."""
    return set(Path(urlparse(table.location).path).rglob("*.parquet"))


def find_connected_groups(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of the undirected graph defined by ``edges``."""
    components: dict[object, set] = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    return set(map(frozenset, components.values()))


def executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffles(rows: DataFrame) -> int:
    """Count the shuffle exchanges in the executed plan of ``rows``."""
    return executed_plan(rows).count("- Exchange ")


class Outage(Exception):
    """A failure injected by a test."""


@contextmanager
def outage_at_commit(number: int) -> Iterator[list[str]]:
    """Fail commit ``number`` (zero-based, across all tables). Yield the table locations of attempted commits."""
    original_commit = Table.commit
    attempted_locations = []

    def commit_or_fail(table: Table, version: Version) -> Version:
        attempted_locations.append(table.location)
        if len(attempted_locations) == number + 1:
            raise Outage(table.location)
        return original_commit(table, version)

    Table.commit = commit_or_fail
    try:
        yield attempted_locations
    finally:
        Table.commit = original_commit
