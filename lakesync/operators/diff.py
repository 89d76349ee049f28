"""Compare two snapshots of a table by row, key, column or nested field."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from lakesync.errors import SchemaError
from lakesync.functions.columns import (
    Key,
    column,
    get_fields,
    parse_key_columns,
    quote_identifiers,
    common_columns,
)
from lakesync.functions.comparison import to_orderable, rows_differ, values_differ
from lakesync.functions.schema import is_lossless_cast, select_and_cast
from lakesync.operators.feed import CHANGE_TYPE, DELETE, INSERT, POSTIMAGE, PREIMAGE
from lakesync.operators.joins import (
    SOURCE,
    TARGET,
    explode_labels,
    in_source,
    in_target,
    join_by_key,
    coalesce_join_key,
)
from lakesync.operators.keys import CONFLICT, group_by_columns, drop_null_keys
from lakesync.operators.merge import prepare_source

FILLED = "filled"
CLEARED = "cleared"
REPLACED = "replaced"
REORDERED = "reordered"


def changed_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct source rows that match no target row on the shared columns. No key is needed.

    Equivalent to SQL EXCEPT. Grouping the union of both sides takes one shuffle, versus three for Spark's
    anti join and distinct, and duplicates are combined map-side. Columns whose types differ are compared
    and returned as the wider type.
    """
    shared_columns = common_columns(source, target)
    if not shared_columns:
        raise SchemaError("source and target share no column")
    field_pairs = zip(
        get_fields(target, shared_columns), get_fields(source, shared_columns)
    )
    fields = [
        tgt if is_lossless_cast(tgt.dataType, src.dataType) else src
        for tgt, src in field_pairs
    ]
    combined = select_and_cast(source, fields).withColumn("_known", lit(False))
    combined = combined.unionByName(
        target.select(*quote_identifiers(shared_columns), lit(True).alias("_known")),
        allowMissingColumns=True,
    )
    return (
        group_by_columns(combined, shared_columns, _known=F.max("_known"))
        .filter("NOT _known")
        .drop("_known")
    )


def join_on_key(
    source: DataFrame, target: DataFrame, key: Key, how: str = "full"
) -> DataFrame:
    """Deduplicate a raw source, drop its null keys and join it to the target with :func:`join_by_key`."""
    projected_source = source.select(*quote_identifiers(common_columns(source, target)))
    return join_by_key(
        drop_null_keys(prepare_source(projected_source, target, key), key),
        target,
        key,
        how,
    )


def snapshot_diff(
    source: DataFrame, target: DataFrame, key: Key, tombstone: str | None = None
) -> DataFrame:
    """Return the action a sync would take and the changed columns for each key on either side.

    ``sync_action`` is 'conflict', 'insert', 'delete', 'update' or 'unchanged'. If ``tombstone``
    names the target's soft-delete flag, flagged rows get 'already_deleted' or 'revive' instead.
    ``changed_columns`` is a comma-separated list, or null for unmatched or conflicting keys.
    """
    compared_fields = get_fields(
        target, common_columns(source, target, [*parse_key_columns(key), tombstone])
    )
    is_tombstone = column(tombstone, TARGET) if tombstone else lit(False)
    changed_names = [
        when(rows_differ([field], SOURCE, TARGET), field.name)
        for field in compared_fields
    ]
    changed_columns = when(
        in_source() & in_target() & ~col(CONFLICT), concat_ws(",", *changed_names)
    )
    action = (
        when(col(CONFLICT), "conflict")
        .when(~in_target(), "insert")
        .when(~in_source(), when(is_tombstone, "already_deleted").otherwise("delete"))
        .when(is_tombstone, "revive")
        .when(rows_differ(compared_fields, SOURCE, TARGET), "update")
        .otherwise("unchanged")
    )
    joined = join_on_key(source, target, key)
    return joined.select(
        *coalesce_join_key(key),
        action.alias("sync_action"),
        changed_columns.alias("changed_columns"),
    )


def change_feed(old: DataFrame, new: DataFrame, key: Key) -> DataFrame:
    """Return the change feed from ``old`` to ``new``, with ``change_type`` and the shared columns.

    An update emits a preimage and a postimage. Duplicate rows in ``new`` count once; its null keys
    and keys with conflicting rows emit no change.
    """
    shared_columns = common_columns(new, old)
    is_matched = in_source() & in_target()
    is_change = rows_differ(get_fields(old, shared_columns), SOURCE, TARGET) & ~col(
        CONFLICT
    ).eqNullSafe(True)
    change_conditions = {
        INSERT: ~in_target(),
        PREIMAGE: is_matched,
        POSTIMAGE: is_matched,
        DELETE: ~in_source(),
    }
    changes = explode_labels(
        join_on_key(new, old, key).filter(is_change), CHANGE_TYPE, change_conditions
    )
    is_new_image = col(CHANGE_TYPE).isin(INSERT, POSTIMAGE)
    image = when(
        is_new_image, struct(*quote_identifiers(shared_columns, SOURCE))
    ).otherwise(struct(*quote_identifiers(shared_columns, TARGET)))
    return changes.select(CHANGE_TYPE, image.alias("_row")).select(
        CHANGE_TYPE, "_row.*"
    )


def column_change_counts(source: DataFrame, target: DataFrame, key: Key) -> DataFrame:
    """Count, per shared column, the matched keys whose value the source fills, clears or replaces.

    ``only_change`` counts the keys for which no other column differs, i.e. the updates avoided
    by excluding the column from the comparison.
    """
    fields = get_fields(target, common_columns(source, target, parse_key_columns(key)))
    if not fields:
        raise SchemaError("source and target share no column beside the key")
    change_kinds = [
        _classify_change(
            column(field.name, SOURCE), column(field.name, TARGET), field.dataType
        )
        for field in fields
    ]
    aliases = [f"_{index}" for index in range(len(fields))]
    changes = (
        _matched_rows(source, target, key)
        .select(*change_kinds)
        .toDF(*aliases)
        .selectExpr(
            "*",
            " + ".join(f"int({alias} IS NOT NULL)" for alias in aliases)
            + " AS _changes",
        )
    )
    count_exprs = [
        f"""struct(count(*) AS matched_keys,
                   count_if({alias} = '{FILLED}') AS filled,
                   count_if({alias} = '{CLEARED}') AS cleared,
                   count_if({alias} IN ('{REPLACED}', '{REORDERED}')) AS replaced,
                   count_if({alias} IS NOT NULL AND _changes = 1) AS only_change)"""
        for alias in aliases
    ]
    counts_by_column = map_from_arrays(
        lit([field.name for field in fields]), array(*map(expr, count_exprs))
    )
    summary = changes.agg(counts_by_column.alias("_all")).select(
        explode("_all").alias("column_name", "_counts")
    )
    return summary.select("column_name", "_counts.*")


def field_differences(source: DataFrame, target: DataFrame, key: Key) -> DataFrame:
    """Return one row per matched key and changed ``field_path``, recursing into nested structs.

    ``change_kind`` is 'filled', 'cleared', 'reordered' (same array elements in a different order)
    or 'replaced'. A struct that is null on one side is reported as a single change.
    """
    fields = get_fields(target, common_columns(source, target, parse_key_columns(key)))
    if not fields:
        raise SchemaError("source and target share no column beside the key")
    field_changes = [
        struct(lit(path).alias("field_path"), kind.alias("change_kind"))
        for field in fields
        for path, kind in _iter_field_changes(
            field.name,
            column(field.name, SOURCE),
            column(field.name, TARGET),
            field.dataType,
        )
    ]
    updated_rows = _matched_rows(source, target, key).filter(
        rows_differ(fields, SOURCE, TARGET)
    )
    return updated_rows.select(
        *coalesce_join_key(key), inline(array(*field_changes))
    ).filter("change_kind IS NOT NULL")


def _matched_rows(source: DataFrame, target: DataFrame, key: Key) -> DataFrame:
    return join_on_key(source, target, key, "inner").filter(f"NOT {CONFLICT}")


def _classify_change(new: Column, old: Column, data_type: DataType) -> Column:
    kind = when(old.isNull(), FILLED).when(new.isNull(), CLEARED)
    if isinstance(data_type, ArrayType):
        new_sorted, old_sorted = (
            sort_array(to_orderable(side, data_type)) for side in (new, old)
        )
        kind = kind.when(new_sorted == old_sorted, REORDERED)
    return when(values_differ(new, old, data_type), kind.otherwise(REPLACED))


def _iter_field_changes(
    path: str, new: Column, old: Column, data_type: DataType
) -> Iterator[tuple[str, Column]]:
    if not isinstance(data_type, StructType):
        yield path, _classify_change(new, old, data_type)
        return
    both_non_null = new.isNotNull() & old.isNotNull()
    yield path, when(~both_non_null, _classify_change(new, old, data_type))
    for field in data_type:
        nested_changes = _iter_field_changes(
            f"{path}.{field.name}", new[field.name], old[field.name], field.dataType
        )
        for nested_path, kind in nested_changes:
            yield nested_path, when(both_non_null, kind)
