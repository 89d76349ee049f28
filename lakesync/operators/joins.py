"""Join and reshaping helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    isnotnull,
    octet_length,
    struct,
    when,
)

from lakesync.functions.columns import (
    Key,
    parse_key_columns,
    quote_identifier,
    quote_identifiers,
)

SOURCE = "source"
TARGET = "target"

# Broadcast keys only if their size, measured with estimate_broadcast_size, is at most this threshold.
BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_ENTRY = 32
_PRESENT = "_present"


def join_by_key(
    source: DataFrame, target: DataFrame, key: Key, how: str = "full"
) -> DataFrame:
    """Join two tables that each have one row per key, under the aliases ``source`` and ``target``."""
    join_condition = " AND ".join(
        f"{quote_identifier(c, SOURCE)} = {quote_identifier(c, TARGET)}"
        for c in parse_key_columns(key)
    )
    left = source.selectExpr("*", f"true AS {_PRESENT}").alias(SOURCE)
    right = target.selectExpr("*", f"true AS {_PRESENT}").alias(TARGET)
    return left.join(right, expr(join_condition), how)


def in_source() -> Column:
    """Return a predicate that is true for :func:`join_by_key` rows present in the source."""
    return isnotnull(f"{SOURCE}.{_PRESENT}")


def in_target() -> Column:
    """Return a predicate that is true for :func:`join_by_key` rows present in the target."""
    return isnotnull(f"{TARGET}.{_PRESENT}")


def coalesce_join_key(key: Key) -> list[Column]:
    """Coalesce the target and source key columns of a :func:`join_by_key` result."""
    return [
        coalesce(quote_identifier(c, TARGET), quote_identifier(c, SOURCE)).alias(c)
        for c in parse_key_columns(key)
    ]


def estimate_broadcast_size(key: Key) -> Column:
    """Return an aggregate estimating the key columns' hash table size in bytes; null for empty input."""
    return F.sum(
        octet_length(struct(*quote_identifiers(parse_key_columns(key))).cast("string"))
        + _BYTES_PER_ENTRY
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_labels(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per input row and label whose condition is true, with the label in ``label_col``."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return df.withColumn(label_col, explode(labels)).filter(
        isnotnull(quote_identifier(label_col))
    )
