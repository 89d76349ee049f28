"""Full loads specified by table names and a key, so that many can be driven from one list."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakesync.errors import UnknownTable
from lakesync.functions.columns import (
    Key,
    parse_key_columns,
    quote_identifiers,
    require_columns,
    common_columns,
)
from lakesync.plans.loads import (
    DELETED_ROWS,
    QUARANTINE,
    hard_delete_load,
    require_unique_key,
    soft_delete_load,
)
from lakesync.plans.tally import LoadReport
from lakesync.sources.catalog import NamedTable, Namespace


def load_stage(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    key: Key,
    run_time: datetime | None = None,
    *,
    curated: DataFrame | None = None,
    take_over: bool = False,
    **options,
) -> LoadReport:
    """Run :func:`~lakesync.plans.loads.hard_delete_load` by table name, forwarding ``options``.

    The source can be any catalog table or view; the target must exist. Deleted rows go to
    ``<target>_deleted_rows`` and rows with invalid keys to ``<target>_quarantine``. If ``curated``
    is given, it is loaded instead and the source table is used only to detect deletes.

    With ``take_over``, any of the three tables created by another tool is migrated to lakesync, keeping its
    name and rows (see ``Namespace.take_over``). If the target's key is invalid, no table is modified.
    """
    full_source = spark.table(source_table)
    stage = _resolve_target(
        full_source, target_table, key, take_over, [DELETED_ROWS, QUARANTINE]
    )
    source, source_keys = (
        (full_source, None) if curated is None else (curated, full_source)
    )
    quarantine = stage.companion(QUARANTINE)
    return hard_delete_load(
        source,
        stage,
        key,
        run_time,
        source_keys=source_keys,
        quarantine=quarantine,
        **options,
    )


def load_soft_target(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    key: Key,
    run_time: datetime | None = None,
    *,
    take_over: bool = False,
    **options,
) -> LoadReport:
    """Run :func:`~lakesync.plans.loads.soft_delete_load` by table name, on the columns common to both tables.

    See :func:`load_stage` for table naming, quarantine and ``take_over``.
    """
    full_source = spark.table(source_table)
    target = _resolve_target(full_source, target_table, key, take_over, [QUARANTINE])
    source = full_source.select(
        *quote_identifiers(common_columns(full_source, target.read()))
    )
    return soft_delete_load(
        source,
        target,
        key,
        run_time,
        quarantine=target.companion(QUARANTINE),
        **options,
    )


def _resolve_target(
    source: DataFrame,
    full_name: str,
    key: Key,
    take_over: bool,
    side_table_suffixes: list[str],
) -> NamedTable:
    spark = source.sparkSession
    require_columns(source, parse_key_columns(key), "source")
    namespace, name = Namespace.of(spark, full_name)
    if take_over:
        if namespace.is_foreign(name):
            require_unique_key(spark.table(namespace.qualified(name)), key)
        for suffix in side_table_suffixes:
            namespace.take_over(f"{name}_{suffix}")
    target = namespace.take_over(name) if take_over else namespace.table(name)
    if not target.exists():
        raise UnknownTable(f"there is no table {full_name} to load")
    require_columns(target.read(), parse_key_columns(key), "target")
    return target
