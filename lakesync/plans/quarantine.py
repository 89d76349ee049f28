"""Write valid rows to one table, and invalid rows with their validation result to a quarantine table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lakesync.functions.columns import column, quote_identifier, quote_identifiers
from lakesync.operators.validation import OK, VERDICT
from lakesync.sources.layout import PLAIN_LAYOUT
from lakesync.sources.storage import read_parquet
from lakesync.sources.table import Table


def write_accepted_and_quarantined(
    validated_df: DataFrame,
    accepted: Table,
    accepted_columns: Sequence[str],
    quarantine: Table,
    quarantine_columns: Sequence[str],
) -> None:
    """Overwrite both tables. The input is computed once, and the operation is idempotent."""
    is_invalid = col(VERDICT) != OK
    projection = [
        (
            quote_identifier(name)
            if name in accepted_columns
            else when(is_invalid, column(name)).alias(name)
        )
        for name in dict.fromkeys([*accepted_columns, *quarantine_columns, VERDICT])
    ]
    valid_paths, invalid_paths = accepted.write_apart(
        validated_df.select(*projection), is_invalid
    )
    quarantine.replace(
        read_parquet(
            accepted.spark,
            invalid_paths,
            validated_df.select(*quote_identifiers(quarantine_columns)).schema,
        )
    )
    schema = validated_df.select(*quote_identifiers(accepted_columns)).schema
    accepted.commit(
        accepted.head().successor(
            "replace", schema=schema, layout=PLAIN_LAYOUT, paths=valid_paths
        )
    )
