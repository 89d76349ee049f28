"""Sync keyed tables with changing sources using Spark and plain Parquet.

This module exports the most commonly used APIs. The rest live in the subpackages: ``operators``
(DataFrame transformations), ``plans`` (restartable operations on stored tables), ``streaming``,
``sources``, ``functions`` and the built-in ``jobs``.
"""

from lakesync.errors import (
    ConcurrentWrite,
    InputRefused,
    KeyViolation,
    LakesyncError,
    MassDeletion,
    SchemaError,
    UnknownTable,
    UnknownVersion,
)
from lakesync.functions.schema import cast_like
from lakesync.operators.diff import change_feed, changed_rows, snapshot_diff
from lakesync.operators.dml import delete_where, insert_rows, update_where
from lakesync.operators.hard_delete import (
    hard_change_sets,
    hard_delete_sync,
    hard_upsert,
    init_stage,
)
from lakesync.operators.keys import dedup_by_key, key_quality, latest_by_key
from lakesync.operators.merge import (
    merge,
    when_matched,
    when_not_matched,
    when_not_matched_by_source,
)
from lakesync.operators.soft_delete import (
    ChangeRule,
    changes_since,
    init_soft_target,
    soft_change_sets,
    soft_delete_sync,
)
from lakesync.plans.catalog_merges import hard_delete_merge, soft_delete_merge
from lakesync.plans.changes import table_changes
from lakesync.plans.edits import delete_rows, merge_batch_into, merge_into, update_rows
from lakesync.plans.loads import hard_delete_load, soft_delete_load
from lakesync.plans.named_loads import load_soft_target, load_stage
from lakesync.plans.tally import LoadReport
from lakesync.session import build_session
from lakesync.sources.catalog import Namespace
from lakesync.sources.layout import Layout
from lakesync.sources.table import Table

__all__ = [
    "ChangeRule",
    "ConcurrentWrite",
    "InputRefused",
    "KeyViolation",
    "LakesyncError",
    "Layout",
    "LoadReport",
    "MassDeletion",
    "Namespace",
    "SchemaError",
    "Table",
    "UnknownTable",
    "UnknownVersion",
    "build_session",
    "cast_like",
    "change_feed",
    "changed_rows",
    "changes_since",
    "dedup_by_key",
    "delete_rows",
    "delete_where",
    "hard_change_sets",
    "hard_delete_load",
    "hard_delete_merge",
    "hard_delete_sync",
    "hard_upsert",
    "init_soft_target",
    "init_stage",
    "insert_rows",
    "key_quality",
    "latest_by_key",
    "load_soft_target",
    "load_stage",
    "merge",
    "merge_batch_into",
    "merge_into",
    "snapshot_diff",
    "soft_change_sets",
    "soft_delete_load",
    "soft_delete_merge",
    "soft_delete_sync",
    "table_changes",
    "update_rows",
    "update_where",
    "when_matched",
    "when_not_matched",
    "when_not_matched_by_source",
]
