"""Runs that write multiple tables and can be restarted at any point.

There are no multi-table transactions, so a run writes in a fixed order: it records its run time,
appends to its side tables (deleted rows, quarantine, archive), and commits its target last. Until
that commit the run is unfinished, and the next attempt at the same operation resumes it, reusing
the recorded run time and replacing anything the previous attempt appended to the side tables.
The result is the same as that of a single uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from lakesync.errors import InputRefused
from lakesync.functions.schema import select_and_cast
from lakesync.functions.times import session_now
from lakesync.sources.storage import Journal
from lakesync.sources.table import Table
from lakesync.sources.versions import Version

log = logging.getLogger(__name__)

# Key in a side table's ``marks`` that tracks each writer's latest run and the paths it appended.
_ADDITIONS = "additions"


@dataclass(frozen=True)
class Run:
    """An attempt to produce the next version of a target from its ``base`` version.

    ``number`` is the run's sequence number for this target and ``operation``. It advances only when a run finishes.
    """

    target: Table
    operation: str
    number: int
    base: Version
    time: datetime

    def record(self, table: Table, df: DataFrame, is_empty: bool = False) -> None:
        """Idempotently append ``df`` to a side table for this run, creating the table if it does not exist.

        Columns are matched by name. With ``is_empty``, ``df`` is not evaluated and an existing
        table is left unchanged unless a previous attempt must be rolled back.
        """
        head = table.head()
        additions = head.marks.get(_ADDITIONS, {})
        writer_id = f"{self.operation} of {self.target.location}"
        last_append = additions.get(writer_id, {})
        superseded_paths = (
            last_append["paths"] if last_append.get("run") == self.number else []
        )
        if is_empty and head.exists and not superseded_paths:
            return
        schema = head.schema if head.exists else df.schema
        added_paths = (
            []
            if is_empty
            else table.write_files(select_and_cast(df, schema), head.layout)
        )
        paths = [
            path for path in head.paths if path not in superseded_paths
        ] + added_paths
        marks = {
            _ADDITIONS: {
                **additions,
                writer_id: {"run": self.number, "paths": added_paths},
            }
        }
        table.commit(head.successor("append", marks, schema=schema, paths=paths))

    def finish(self, content: Version, **fields) -> Version:
        """Finish the run by committing ``content`` (``base`` with updated files) and any extra version ``fields``."""
        finished_runs = {**self.base.finished_runs, self.operation: self.number}
        return self.target.commit(
            content.successor(self.operation, finished_runs=finished_runs, **fields)
        )


def get_latest_added_paths(version: Version) -> set[str]:
    """Return the side-table paths that a restarted run may still need to replace."""
    return {
        path
        for addition in version.marks.get(_ADDITIONS, {}).values()
        for path in addition["paths"]
    }


@contextmanager
def restartable_run(
    target: Table, operation: str, time: datetime | None = None, resume: bool = True
) -> Iterator[Run]:
    """Start a run at ``time`` (default: now), or resume an unfinished run of the same operation.

    With ``resume=False``, an unfinished run's time is discarded, but its side-table rows are still replaced.
    Exceptions are logged and re-raised. On :class:`InputRefused` the run time is also discarded, because
    the next attempt will use different data.
    """
    base = target.head()
    run_number = base.finished_runs.get(operation, 0) + 1
    journal = Journal(target.spark, f"{target.location}/_runs/{operation}")
    entry_count = len(journal)
    last_entry = journal.read(entry_count - 1) if entry_count else {}
    if resume and last_entry.get("run") == run_number and "time" in last_entry:
        time = datetime.fromisoformat(last_entry["time"])
        log.warning(
            "Continuing the unfinished %s of %s from %s", operation, target, time
        )
    else:
        time = time or session_now(target.spark)
        journal.add(entry_count, {"run": run_number, "time": time.isoformat()})
    try:
        yield Run(target, operation, run_number, base, time)
    except Exception as error:
        log.error("The %s of %s failed: %s", operation, target, error)
        if isinstance(error, InputRefused):
            journal.add(len(journal), {"run": run_number, "refused": str(error)})
        raise
