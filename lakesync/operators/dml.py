"""SQL-style UPDATE, DELETE and INSERT for DataFrames. None of them requires a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from lakesync.functions.columns import column, is_true
from lakesync.functions.schema import align_columns
from lakesync.operators.merge import Assignments, Expression, cast_assignments


def update_where(
    df: DataFrame, condition: Expression, assignments: Assignments
) -> DataFrame:
    """Update rows where ``condition`` is true. All assignments are evaluated against the original row."""
    should_update = is_true(condition)
    return df.withColumns(
        {
            name: when(should_update, value).otherwise(column(name))
            for name, value in cast_assignments(assignments, df).items()
        }
    )


def delete_where(df: DataFrame, condition: Expression) -> DataFrame:
    """Delete rows where ``condition`` is true. Rows where it evaluates to null are kept."""
    return df.filter(~is_true(condition))


def insert_rows(df: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append rows by column name. Missing columns are set to null; unknown columns are rejected."""
    return df.unionByName(align_columns(new_rows, df.schema))
