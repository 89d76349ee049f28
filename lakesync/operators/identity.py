"""Deterministic entity resolution: find keys that refer to the same entity by exact value matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, posexplode, struct

from lakesync.functions.columns import quote_identifier
from lakesync.operators.graph import connected_components, edges_by_shared_value
from lakesync.operators.joins import union_all
from lakesync.operators.keys import drop_null_keys
from lakesync.operators.skew import join_many_to_many, join_lookup
from lakesync.operators.soft_delete import get_active_rows
from lakesync.sources.scratch import materialize


def cluster_by_identifiers(
    df: DataFrame, key: str, identifiers: Sequence[Column]
) -> DataFrame:
    """Cluster integer keys that share an identifier value, directly or transitively.

    Returns one row per non-null key, with the smallest key in its cluster as ``cluster_id`` and the
    number of keys as ``cluster_size``. Null identifiers never match.
    """
    df = drop_null_keys(df, [key])
    id_strings = array(*(identifier.cast("string") for identifier in identifiers))
    id_values = df.select(
        quote_identifier(key), posexplode(id_strings).alias("_kind", "_value")
    ).filter("_value IS NOT NULL")
    components = connected_components(edges_by_shared_value(id_values, key))
    cluster_stats = components.groupBy("group").agg(
        F.min("node").alias("_least"), count("*").alias("_size")
    )
    clustered = join_lookup(components, cluster_stats, "group").selectExpr(
        f"node AS {quote_identifier(key)}", "_least", "_size"
    )
    return (
        df.select(quote_identifier(key))
        .distinct()
        .join(clustered, key, "left")
        .selectExpr(
            quote_identifier(key),
            f"coalesce(_least, {quote_identifier(key)}) AS cluster_id",
            "coalesce(_size, 1) AS cluster_size",
        )
    )


def find_rekeyed_rows(
    source: DataFrame, target: DataFrame, key: str, identity_exprs: Sequence[Column]
) -> DataFrame:
    """Pair keys that a soft-delete sync would delete with keys it would insert for the same entity.

    Rows match when all ``identity_exprs`` are equal and non-null. Returns ``old_key``, ``new_key``
    and ``unambiguous``, which is true if neither key appears in another pair. Both sides are
    deduplicated before the join, so it produces only rows that belong in the result.
    """
    identity_cols = [f"_{i}" for i in range(len(identity_exprs))]

    def get_unmatched_identities(
        df: DataFrame, other: DataFrame, key_alias: str
    ) -> DataFrame:
        unmatched = join_lookup(
            df, other.select(quote_identifier(key)).distinct(), [key], "left_anti"
        )
        # Explode to stop the null filter and its expensive expressions from being pushed below the anti join.
        identities = unmatched.select(
            quote_identifier(key), inline(array(struct(*identity_exprs)))
        )
        return drop_null_keys(
            identities.toDF(key_alias, *identity_cols), [key_alias, *identity_cols]
        )

    sides = (
        get_unmatched_identities(get_active_rows(target), source, "old_key"),
        get_unmatched_identities(source, target, "new_key").distinct(),
    )
    candidates = materialize(union_all(sides))
    deletes, inserts = (
        drop_null_keys(candidates, key_col).select(key_col, *identity_cols)
        for key_col in ("old_key", "new_key")
    )
    pairs = materialize(
        join_many_to_many(deletes, inserts, identity_cols).select("old_key", "new_key")
    )

    def get_single_matches(key_col: str, match_col: str) -> DataFrame:
        match_counts = pairs.groupBy(key_col).agg(
            F.min(match_col).alias(match_col), count("*").alias("_pairs")
        )
        return match_counts.filter("_pairs = 1").drop("_pairs")

    one_to_one = get_single_matches("old_key", "new_key").join(
        get_single_matches("new_key", "old_key"), pairs.columns
    )
    flagged = pairs.join(
        one_to_one.withColumn("_sole", lit(True)), pairs.columns, "left"
    )
    return flagged.selectExpr("old_key", "new_key", "_sole IS NOT NULL AS unambiguous")
