"""Reconcile a loaded table against its source and maintain aggregate totals incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from lakesync.functions.columns import (
    Key,
    column,
    get_fields,
    parse_key_columns,
    quote_identifier,
    quote_identifiers,
    common_columns,
)
from lakesync.functions.comparison import row_hash
from lakesync.functions.schema import select_and_cast
from lakesync.functions.times import month_label
from lakesync.operators.feed import CHANGE_TYPE, INSERT, POSTIMAGE
from lakesync.operators.joins import union_all

TOTAL = "total"


def reconcile_by_month(
    source: DataFrame, stage: DataFrame, key: Key, date_column: str, amount_column: str
) -> DataFrame:
    """Compare source and stage row counts, amounts and missing keys per ``month``, with a grand total.

    Duplicate rows are counted once. Each row is counted in its own month, and is missing only if its
    key is absent from the other side across all months. Only the key, date and amount columns are
    read, and they are shuffled once.
    """
    key = quote_identifiers(parse_key_columns(key))
    inputs = {"source": source, "stage": stage}
    combined_df = union_all(
        df.selectExpr(
            *key,
            f"1 AS {name}",
            f"{quote_identifier(date_column)} AS {name}_date",
            f"{quote_identifier(amount_column)} AS {name}_amount",
        )
        for name, df in inputs.items()
    )
    per_key_df = combined_df.groupBy(*key).agg(
        *(F.max(name).alias(name) for name in combined_df.columns[len(key) :])
    )
    unpivoted_df = per_key_df.selectExpr(
        """stack(2, true, source, source_date, source_amount, stage IS NULL,
                    false, stage, stage_date, stage_amount, source IS NULL)
           AS (is_source, present, day, amount, missing)"""
    ).filter("present = 1")
    daily_totals = unpivoted_df.groupBy("is_source", "day").agg(
        count("*").alias("entries"),
        F.sum("amount").alias("amount"),
        count_if("missing").alias("missing"),
    )
    labelled_df = daily_totals.withColumn(
        "month", explode(array(month_label(col("day")), lit(TOTAL)))
    )
    total_placeholder = source.sparkSession.sql(f"SELECT '{TOTAL}' AS month")
    sum_type = _widen_decimal(daily_totals.schema["amount"].dataType).simpleString()

    def build_sum_expr(
        value: str, condition: str, alias: str, data_type: str = "bigint"
    ) -> str:
        return f"CAST(coalesce(sum({value}) FILTER (WHERE {condition}), 0) AS {data_type}) AS {alias}"

    agg_exprs = [
        build_sum_expr("entries", "is_source", "source_rows"),
        build_sum_expr("entries", "NOT is_source", "stage_rows"),
        build_sum_expr("amount", "is_source", "source_amount", sum_type),
        build_sum_expr("amount", "NOT is_source", "stage_amount", sum_type),
        build_sum_expr("missing", "is_source", "missing_in_stage"),
        build_sum_expr("missing", "NOT is_source", "missing_in_source"),
    ]
    monthly_totals = (
        union_all([labelled_df, total_placeholder])
        .groupBy("month")
        .agg(*map(expr, agg_exprs))
    )
    return monthly_totals.selectExpr(
        "*",
        """source_rows = stage_rows AND source_amount = stage_amount
           AND missing_in_stage = 0 AND missing_in_source = 0 AS balanced""",
    )


def compute_range_checksums(df: DataFrame, key: str, width: int) -> DataFrame:
    """Compute the count and 128-bit ``checksum`` of distinct rows per ``range_no`` of an integer key.

    Each side of a comparison can compute this where its data is stored. Only hashes are shuffled.
    """
    quoted_key = quote_identifier(key)
    hashes = df.select(
        expr(f"{quoted_key} div {width} - int({quoted_key} % {width} < 0) AS range_no"),
        row_hash(df.schema.fields, seed=1).alias("high"),
        row_hash(df.schema.fields, seed=2).alias("low"),
    )
    checksum = expr(
        "lpad(hex(bit_xor(high)), 16, '0') || lpad(hex(bit_xor(low)), 16, '0')"
    )
    return (
        hashes.distinct()
        .groupBy("range_no")
        .agg(count("*").alias("rows"), checksum.alias("checksum"))
    )


def compare_key_ranges(
    source: DataFrame, stage: DataFrame, key: str, width: int
) -> DataFrame:
    """Run :func:`compute_range_checksums` on both sides' common columns and flag mismatches in ``differs``."""
    fields = get_fields(stage, common_columns(source, stage))
    left, right = (
        compute_range_checksums(select_and_cast(df, fields), key, width)
        for df in (source, stage)
    )
    return (
        left.alias("source")
        .join(right.alias("stage"), "range_no", "full")
        .selectExpr(
            "range_no",
            "coalesce(source.rows, 0) AS source_rows",
            "coalesce(stage.rows, 0) AS stage_rows",
            "source.checksum AS source_checksum",
            "stage.checksum AS stage_checksum",
            "source.checksum IS DISTINCT FROM stage.checksum AS differs",
        )
    )


def detect_schema_drift(source: DataFrame, target: DataFrame) -> DataFrame:
    """Report the ``presence`` of each column of either table, with its position and non-null count on each side."""

    def compute_column_stats(df: DataFrame, side: str) -> DataFrame:
        non_null_counts = expr(
            f"array({', '.join(f'count({name})' for name in quote_identifiers(df.columns))})"
        )
        return (
            df.agg(non_null_counts.alias("counts"))
            .select(posexplode("counts"))
            .select(
                get(lit(df.columns), "pos").alias("column_name"),
                expr(f"pos + 1 AS {side}_position"),
                expr(f"col AS {side}_filled"),
            )
        )

    stat_columns = (
        "source_position",
        "target_position",
        "source_filled",
        "target_filled",
    )
    stats_df = union_all(
        [compute_column_stats(source, "source"), compute_column_stats(target, "target")]
    )
    return (
        stats_df.groupBy("column_name")
        .agg(*(F.max(name).alias(name) for name in stat_columns))
        .selectExpr(
            "column_name",
            """CASE WHEN target_position IS NULL THEN 'source_only'
                WHEN source_position IS NULL THEN 'target_only' ELSE 'both' END AS presence""",
            *stat_columns,
        )
    )


def compute_group_totals(
    df: DataFrame, group_column: str, amount_column: str
) -> DataFrame:
    """Compute ``row_count`` and ``amount_total`` for each non-null value of ``group_column``."""
    return _signed_totals(
        df.withColumn("_sign", lit(1)),
        group_column,
        amount_column,
        "row_count",
        "amount_total",
    )


def apply_changes_to_totals(
    totals: DataFrame, changes: DataFrame, group_column: str, amount_column: str
) -> DataFrame:
    """Apply a change feed to :func:`compute_group_totals` output, adding ``count_change`` and ``amount_change``.

    Pre-images and deletes are subtracted, and post-images and inserts are added, so a row can move
    between groups. A group that becomes empty is retained with zero totals.
    """
    sign = when(col(CHANGE_TYPE).isin(INSERT, POSTIMAGE), 1).otherwise(-1)
    deltas = _signed_totals(
        changes.withColumn("_sign", sign),
        group_column,
        amount_column,
        "count_change",
        "amount_change",
    )
    combined_df = union_all(
        [
            totals.selectExpr(
                quote_identifier(group_column),
                "row_count",
                "amount_total",
                "0 AS count_change",
                "0 AS amount_change",
            ),
            deltas.selectExpr(
                "*", "count_change AS row_count", "amount_change AS amount_total"
            ),
        ]
    )
    return combined_df.groupBy(quote_identifier(group_column)).agg(
        *(F.sum(name).alias(name) for name in combined_df.columns[1:])
    )


def _signed_totals(
    df: DataFrame,
    group_column: str,
    amount_column: str,
    count_alias: str,
    sum_alias: str,
) -> DataFrame:
    signed_sum = expr(
        f"coalesce(sum(if(_sign < 0, -{quote_identifier(amount_column)}, {quote_identifier(amount_column)})), 0)"
    )
    grouped = df.filter(column(group_column).isNotNull()).groupBy(
        quote_identifier(group_column)
    )
    totals = grouped.agg(F.sum("_sign").alias(count_alias), signed_sum.alias(sum_alias))
    return totals.withColumn(
        sum_alias,
        col(sum_alias).cast(_widen_decimal(totals.schema[sum_alias].dataType)),
    )


def _widen_decimal(data_type: DataType) -> DataType:
    return (
        DecimalType(38, data_type.scale)
        if isinstance(data_type, DecimalType)
        else data_type
    )
