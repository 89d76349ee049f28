"""Erase data from stored tables by key, for example to handle right-to-be-forgotten requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakesync.functions.columns import (
    Key,
    any_of,
    column,
    parse_key_columns,
    quote_identifiers,
)
from lakesync.operators.dml import delete_where, update_where
from lakesync.operators.skew import find_hot_keys, join_lookup, add_exists_flag
from lakesync.sources.table import FILE, Table
from lakesync.sources.versions import Version


def erase(
    table: Table, keys_df: DataFrame, key: Key, columns: Sequence[str] = ()
) -> Version:
    """Delete the rows matching ``keys_df`` or, if ``columns`` is given, set those columns to null instead.

    Audit columns are unchanged. Only folders that still contain data to erase are rewritten, and all earlier versions
    become unreadable. Their files remain until you delete the folders listed by ``maintenance.find_unused_folders``.
    """
    base = table.version()
    target_df = table.scan_with_files(base)
    if columns:
        target_df = target_df.filter(
            any_of(column(name).isNotNull() for name in columns)
        )
    target_df = target_df.select(*quote_identifiers(parse_key_columns(key)), FILE)
    hot_keys = find_hot_keys(target_df, key)
    affected_files = table.files_holding(
        base,
        join_lookup(
            target_df,
            keys_df.select(*quote_identifiers(hot_keys.key)),
            hot_keys,
            "left_semi",
        ),
    )
    # Cleanup only deletes entire folders, so no folder containing erased values may remain referenced.
    affected_files = base.whole_folders_of(affected_files)
    if not affected_files:
        return table.forget_history()
    flagged_df = add_exists_flag(
        table.scan_files(base, affected_files), keys_df, hot_keys, "_erased"
    )
    null_assignments = dict.fromkeys(columns, lit(None))
    redacted_df = (
        update_where(flagged_df, "_erased", null_assignments)
        if columns
        else delete_where(flagged_df, "_erased")
    )
    rewritten_version = table.rewrite_files(
        base, affected_files, base.layout.gather(redacted_df.drop("_erased"))
    )
    return table.commit(
        rewritten_version.successor("erase", first_readable=base.number + 1)
    )
