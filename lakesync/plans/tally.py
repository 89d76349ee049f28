"""Counting what a load does while it is being written, and refusing it if the counts are alarming."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakesync.errors import KeyViolation, MassDeletion
from lakesync.operators.keys import CONFLICTING_KEY, NULL_KEY, ROW_COUNT
from lakesync.operators.merge import ACTION, DELETE, INSERT, KEPT, UNCHANGED, UPDATE
from lakesync.operators.soft_delete import IS_DELETED
from lakesync.sources.storage import observe_metrics


@dataclass(frozen=True)
class LoadReport:
    """What a load did. ``null_key_rows`` counts source rows; the other numbers count keys."""

    run_time: datetime
    null_key_rows: int
    conflicting: int
    inserted: int
    updated: int
    deleted: int
    unchanged: int

    @property
    def has_bad_keys(self) -> bool:
        """Whether some source rows could not be loaded."""
        return bool(self.null_key_rows or self.conflicting)

    @property
    def has_changes(self) -> bool:
        """Whether the target is different afterwards."""
        return bool(self.inserted or self.updated or self.deleted)

    def counts(self) -> dict[str, int]:
        """The numbers by name, as they are also stored with the target's version."""
        return {name: value for name, value in vars(self).items() if name != "run_time"}


class ObservedOutcome:
    """The ``outcome`` of a sync with counters attached, which the first action on it fills in."""

    def __init__(self, outcome: DataFrame, is_deletion: str, is_live: str):
        counters = {
            "null_key_rows": f"coalesce(sum(if({ACTION} = '{NULL_KEY}', {ROW_COUNT}, 0)), 0)",
            "conflicting": f"count_if({ACTION} = '{CONFLICTING_KEY}')",
            "inserted": f"count_if({ACTION} = '{INSERT}')",
            "updated": f"count_if({ACTION} = '{UPDATE}' AND NOT ({is_deletion}))",
            "deleted": f"count_if({is_deletion})",
            "unchanged": f"count_if({ACTION} = '{UNCHANGED}')",
            "live_after": f"count_if({is_live})",
        }
        self.outcome, self._observation = observe_metrics(
            outcome, {name: expr(sql) for name, sql in counters.items()}
        )

    @classmethod
    def of_hard_sync(cls, outcome: DataFrame) -> ObservedOutcome:
        """For an outcome in which deleted rows leave the table."""
        return cls(outcome, f"{ACTION} = '{DELETE}'", KEPT)

    @classmethod
    def of_soft_sync(cls, outcome: DataFrame) -> ObservedOutcome:
        """For an outcome in which deleted rows become tombstones."""
        return cls(
            outcome,
            f"{ACTION} = '{UPDATE}' AND {IS_DELETED}",
            f"{KEPT} AND NOT {IS_DELETED}",
        )

    def report(
        self, run_time: datetime, max_deleted_share: float, allow_bad_keys: bool = False
    ) -> LoadReport:
        """The counts, once the outcome is written. Raises :class:`KeyViolation` or :class:`MassDeletion`."""
        counts = dict(self._observation.get)
        live_before = counts.pop("live_after") - counts["inserted"] + counts["deleted"]
        report = LoadReport(run_time, **counts)
        if report.has_bad_keys and not allow_bad_keys:
            raise KeyViolation(
                f"the source has {report.null_key_rows} rows with a null key"
                f" and {report.conflicting} keys with differing rows"
            )
        if report.deleted and report.deleted / live_before > max_deleted_share:
            raise MassDeletion(
                f"the load would delete {report.deleted} of {live_before} rows"
            )
        return report
