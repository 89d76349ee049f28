"""SQL MERGE for DataFrames, implemented as a single join regardless of the number of clauses.

Conditions and values reference columns as ``source.<name>`` and ``target.<name>``::

    merge(stock, deliveries, "item_id", [
        when_matched("source.quantity = 0").delete(),
        when_matched().update({"quantity": "target.quantity + source.quantity"}),
        when_not_matched().insert_all(),
    ])

For each key, the first clause whose condition is true is applied. Source rows are deduplicated.
Each side is shuffled once; the source is first pre-aggregated to one row per key within each task.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    raise_error,
    struct,
    when,
)

from lakesync.functions.columns import (
    Key,
    any_null,
    column,
    parse_key_columns,
    quote_identifier,
    quote_identifiers,
    require_columns,
    common_columns,
)
from lakesync.functions.schema import cast_like, require_lossless_cast
from lakesync.operators.joins import SOURCE, TARGET, in_source, in_target, join_by_key
from lakesync.operators.keys import (
    CONFLICT,
    CONFLICTING_KEY,
    NULL_KEY,
    ROW_COUNT,
    deduplicate_by_key,
)

# Merge outcome metadata columns: the action taken, whether the row is in the merged table, and its pre-image.
ACTION = "_action"
KEPT = "_kept"
BEFORE = "_before"

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "unchanged"

Expression = Column | str
Assignments = Mapping[str, Expression]


@dataclass(frozen=True)
class MergeClause:
    """A single WHEN ... THEN ... clause of a merge.

    ``copy_source`` copies all common columns from the source by name before ``values`` are applied.
    ``needs_whole_target`` marks a WHEN NOT MATCHED BY SOURCE clause.
    """

    applies: Column
    action: str
    values: Assignments = field(default_factory=dict)
    copy_source: bool = False
    needs_whole_target: bool = False


@dataclass(frozen=True)
class TargetRows:
    """Clause builder for existing target rows."""

    applies: Column
    unmatched: bool = False

    def update(self, values: Assignments) -> MergeClause:
        """Update the given columns, leaving the others unchanged."""
        return MergeClause(
            self.applies, UPDATE, values, needs_whole_target=self.unmatched
        )

    def delete(self) -> MergeClause:
        """Delete the target row."""
        return MergeClause(self.applies, DELETE, needs_whole_target=self.unmatched)


class MatchedRows(TargetRows):
    """Clause builder for target rows that match a source row."""

    def update_all(self, overrides: Assignments | None = None) -> MergeClause:
        """Update all common columns from the source, then apply ``overrides``."""
        return MergeClause(self.applies, UPDATE, overrides or {}, copy_source=True)


@dataclass(frozen=True)
class NewRows:
    """Clause builder for source rows with no matching target row."""

    applies: Column

    def insert(self, values: Assignments) -> MergeClause:
        """Insert a row with the source key and the given values; all other columns are null."""
        return MergeClause(self.applies, INSERT, values)

    def insert_all(self, overrides: Assignments | None = None) -> MergeClause:
        """Insert a row with all common columns from the source, then apply ``overrides``."""
        return MergeClause(self.applies, INSERT, overrides or {}, copy_source=True)


class ChangeSets(NamedTuple):
    """The rows a sync would write, split by change type, with their new audit values."""

    inserts: DataFrame
    updates: DataFrame
    deletes: DataFrame


def when_matched(condition: Expression | None = None) -> MatchedRows:
    """Start a clause for keys present in both the source and the target."""
    return MatchedRows(_and_condition(in_source() & in_target(), condition))


def when_not_matched(condition: Expression | None = None) -> NewRows:
    """Start a clause for keys present only in the source."""
    return NewRows(_and_condition(~in_target(), condition))


def when_not_matched_by_source(condition: Expression | None = None) -> TargetRows:
    """Start a clause for keys present only in the target."""
    return TargetRows(_and_condition(~in_source(), condition), unmatched=True)


def merge(
    target: DataFrame, source: DataFrame, key: Key, clauses: Sequence[MergeClause]
) -> DataFrame:
    """Merge ``source`` into ``target`` and return the result with the target's columns and types.

    Fails at execution time if a source key contains a null or has conflicting rows.
    """
    outcome = compute_merge_outcome(
        target, prepare_source(source, target, key), key, clauses
    )
    return get_merged_rows(fail_on_invalid_keys(outcome, key))


def prepare_source(
    source: DataFrame,
    target: DataFrame,
    key: Key,
    ignore_columns: Collection[str] = (),
    listed: DataFrame | None = None,
) -> DataFrame:
    """Cast ``source`` to the target's types and deduplicate it by key for :func:`compute_merge_outcome`.

    Raises :class:`SchemaError` if a cast could lose data; to allow rounding, pass
    ``cast_like(source, target)``. ``ignore_columns`` and ``listed`` are passed to :func:`deduplicate_by_key`.
    """
    require_columns(source, parse_key_columns(key), "source")
    require_columns(target, parse_key_columns(key), "target")
    require_lossless_cast(target.schema, source.schema)
    return deduplicate_by_key(cast_like(source, target), key, ignore_columns, listed)


def compute_merge_outcome(
    target: DataFrame,
    prepared_source: DataFrame,
    key: Key,
    clauses: Sequence[MergeClause],
) -> DataFrame:
    """Return one row per source or target key, with the merged target columns and merge metadata.

    ``ACTION`` is the action of the applied clause, or ``UNCHANGED`` if none applied. Invalid keys get
    ``NULL_KEY`` or ``CONFLICTING_KEY`` and leave any target row unchanged. ``KEPT`` indicates whether
    the row belongs in the merged table, ``BEFORE`` is the previous target row, if any, and ``ROW_COUNT``
    is the number of source rows for the key.
    """
    key = parse_key_columns(key)
    invalid_key_clauses = [
        MergeClause(in_source() & any_null(key, SOURCE), NULL_KEY),
        MergeClause(col(CONFLICT), CONFLICTING_KEY),
    ]
    clauses = [*invalid_key_clauses, *clauses]
    clause_index = _case_when(
        [(clause.applies, index) for index, clause in enumerate(clauses)], -1
    )
    clause_conditions = [expr(f"_clause = {index}") for index in range(len(clauses))]

    source_values = {
        name: column(name, SOURCE)
        for name in common_columns(prepared_source, target, key)
    }
    assignments = [
        {
            **(source_values if clause.copy_source else {}),
            **cast_assignments(clause.values, target),
        }
        for clause in clauses
    ]

    def build_merged_column(name: str) -> Column:
        cases = [
            (condition, values[name])
            for condition, values in zip(clause_conditions, assignments)
            if name in values
        ]
        default = (
            coalesce(quote_identifier(name, TARGET), quote_identifier(name, SOURCE))
            if name in key
            else column(name, TARGET)
        )
        return _case_when(cases, default).alias(name)

    action_cases = " ".join(
        f"WHEN {index} THEN '{clause.action}'" for index, clause in enumerate(clauses)
    )
    action = expr(f"CASE _clause {action_cases} ELSE '{UNCHANGED}' END")
    is_kept = when(in_target(), action != DELETE).otherwise(action == INSERT)
    preimage = when(
        in_target(),
        expr(f"struct({', '.join(quote_identifiers(target.columns, TARGET))})"),
    ).alias(BEFORE)
    # Use explode to evaluate the clause index once; Spark would inline a plain column into every downstream filter.
    return (
        join_by_key(prepared_source, target, key)
        .withColumn("_clause", explode(array(clause_index)))
        .select(
            *map(build_merged_column, target.columns),
            action.alias(ACTION),
            is_kept.alias(KEPT),
            preimage,
            ROW_COUNT,
        )
    )


def fail_on_invalid_keys(outcome: DataFrame, key: Key) -> DataFrame:
    """Add a lazy check that fails on null or conflicting keys, without triggering a separate Spark job."""
    key_text = struct(*quote_identifiers(parse_key_columns(key))).cast("string")
    message = concat_ws(" ", lit("The source cannot be merged:"), ACTION, key_text)
    is_invalid = col(ACTION).isin(NULL_KEY, CONFLICTING_KEY)
    raise_if_invalid = when(is_invalid, raise_error(message))
    return outcome.withColumns(
        {name: raise_if_invalid.otherwise(col(name)) for name in (ACTION, KEPT)}
    )


def get_merged_rows(outcome: DataFrame) -> DataFrame:
    """Extract the merged table from a merge outcome."""
    return drop_merge_metadata(outcome.filter(KEPT))


def drop_merge_metadata(outcome: DataFrame) -> DataFrame:
    """Drop the merge metadata columns, leaving only the target's columns."""
    return outcome.drop(ACTION, KEPT, BEFORE, ROW_COUNT)


def cast_assignments(values: Assignments, target: DataFrame) -> dict[str, Column]:
    """Cast each assignment to its target column's type. Raises an error for unknown columns."""
    require_columns(target, values, "target")
    schema = target.schema.toNullable()
    return {
        name: _as_column(value).cast(schema[name].dataType)
        for name, value in values.items()
    }


def _as_column(expression: Expression) -> Column:
    return expr(expression) if isinstance(expression, str) else expression


def _and_condition(match_condition: Column, condition: Expression | None) -> Column:
    return (
        match_condition
        if condition is None
        else match_condition & _as_column(condition)
    )


def _case_when(
    cases: Sequence[tuple[Column, Column | int]], default: Column | int
) -> Column:
    if not cases:
        return default
    result = when(*cases[0])
    for case in cases[1:]:
        result = result.when(*case)
    return result.otherwise(default)
