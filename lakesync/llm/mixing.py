"""Interleave sources so that every prefix of the mix is within one block of the target weights.

Each source's rows are shuffled and split into blocks, which :mod:`lakesync.llm.pfair` assigns to slots.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    greatest,
    isnull,
    least,
    lit,
    rint,
    struct,
    when,
    xxhash64,
)

from lakesync.functions.columns import require_columns
from lakesync.llm.documents import private_name, with_running_total
from lakesync.llm.pfair import FRAME_SLOTS, schedule_sources, to_integer_shares
from lakesync.operators.skew import join_lookup
from lakesync.sources.inline import create_inline_dataframe
from lakesync.sources.scratch import materialize

Weights = DataFrame | Mapping[str | None, float]

# Quotas are broadcast for up to this many sources; above that, a shuffle join is used.
_MAX_BROADCAST_SOURCES = 100_000

# Key prefix for named sources, and the sentinel key for a null source, which sorts after them.
_NAMED, _UNNAMED = "=", "?"


def tempered_weights(
    docs: DataFrame, exponent: float = 0.5, size: Column | int = 1
) -> DataFrame:
    """Compute a ``weight`` per ``source`` from its size, damping sizes above the mean by the power ``exponent``.

    A weight never exceeds the source's size. Null is treated as a regular source. Sources of size 0 get zero weight
    and are excluded from the mean.
    """
    require_columns(docs, ["source"], "table of documents")
    sizes = materialize(
        docs.groupBy(col("source").cast("string")).agg(
            F.sum(_amount(size)).alias("size")
        )
    )
    total_size, num_sources = sizes.selectExpr(
        "sum(size)", "count_if(size > 0)"
    ).first()
    mean = total_size / num_sources if num_sources else 1.0
    damped = rint(mean * F.pow(col("size") / mean, exponent))
    return sizes.select("source", least("size", damped).cast("long").alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 1,
    size: Column | int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add ``weight``, ``block`` and ``selected`` to each row, plus ``release``, ``deadline`` and ``slot`` if selected.

    Each source's rows are shuffled by a hash of their id and split into blocks of ``block_size``, measured in rows
    or in the unit of ``size``, such as tokens. A row belongs to the block in which it starts. The mix is ordered by
    slot and ends at the first slot whose source is exhausted. Later blocks and zero-weight sources are not selected
    and get nulls. Weights are applied exactly, regardless of how small they are or how long the mix is, and deadline
    ties are broken by source name. If the caller reads none of ``release``, ``deadline`` and ``slot``, one shuffle
    of the rows is avoided.

    ``weights`` is a mapping, or a DataFrame with one ``weight`` per ``source``, which is never collected. A None key
    or null ``source`` groups all unlisted sources, including null. Duplicate rows are placed separately, and a null
    or negative size counts as 0. The text is used only to shuffle rows with a null id. Empty input gives empty
    output, and existing columns with the same names as the output columns are overwritten.
    """
    require_columns(docs, ["doc_id", "text", "source"], "table of documents")
    label_col, stream_col, block_col, weight_col, quota_col, schedule_col = map(
        private_name, ("label", "stream", "block", "weight", "used", "turn")
    )

    shares = _compute_shares(docs.sparkSession, weights)
    sizes = docs.groupBy(_source_key().alias("label")).agg(
        F.sum(_amount(size)).alias("size")
    )
    sizes = sizes.join(shares.select("source"), col("label") == col("source"), "left")
    sizes = materialize(sizes.fillna({"source": _UNNAMED}))
    block_counts = sizes.groupBy("source").agg(
        ceil(F.sum("size") / block_size).alias("blocks")
    )
    schedule = _schedule_until_exhausted(
        shares.filter("share != '0'")
        .join(block_counts, "source", "left")
        .fillna({"blocks": 0})
    )
    quotas = sizes.join(
        shares.join(schedule.groupBy("source").count(), "source", "left"), "source"
    )
    quotas = materialize(
        quotas.select("label", "source", "weight", "count").toDF(
            label_col, stream_col, weight_col, quota_col
        )
    )

    df = docs.withColumn(label_col, _source_key())
    can_broadcast = quotas.count() <= _MAX_BROADCAST_SOURCES
    df = (
        df.join(broadcast(quotas), label_col, "left")
        if can_broadcast
        else _nested_lookup(df, quotas, label_col)
    )
    df = df.withColumn(stream_col, coalesce(stream_col, lit(_UNNAMED)))
    sort_key = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), col("text")))
    df = with_running_total(df, block_col, col(stream_col), sort_key, _amount(size))
    df = df.withColumn(block_col, expr(f"{block_col} div {block_size}"))
    # The aggregation tells the optimizer that the join key is unique, so it eliminates the join if its columns
    # are unused. The schedule grows with the corpus, so use a sort-merge join rather than a broadcast.
    schedule = schedule.groupBy("source", "block").agg(
        F.max(struct("release", "deadline", "slot"))
    )
    df = df.join(
        schedule.toDF(stream_col, block_col, schedule_col).hint("merge"),
        [stream_col, block_col],
        "left",
    )
    output_columns = {
        "weight": coalesce(weight_col, lit(0.0)),
        "block": col(block_col),
        **{name: col(schedule_col)[name] for name in ("release", "deadline", "slot")},
        "selected": col(block_col) < coalesce(quota_col, lit(0)),
    }
    return df.withColumns(output_columns).drop(
        label_col, stream_col, block_col, weight_col, quota_col, schedule_col
    )


def _compute_shares(spark: SparkSession, weights: Weights) -> DataFrame:
    """Return each ``source`` key with its exact ``share`` as a numeric string and its normalized ``weight``."""
    if isinstance(weights, Mapping):
        shares = to_integer_shares(list(weights.values()))
        period = sum(shares) or 1
        rows = (
            (name, str(share), share / period) for name, share in zip(weights, shares)
        )
        shares_df = create_inline_dataframe(
            spark, rows, "source string, share string, weight double"
        )
        return shares_df.withColumn("source", _source_key())
    require_columns(weights, ["source", "weight"], "table of weights")
    weights, weight = weights.select(_source_key().alias("source"), "weight"), col(
        "weight"
    )
    num_valid_sources = count_distinct(
        when((weight >= 0) & (weight < math.inf), col("source"))
    )
    total, is_valid = weights.agg(
        F.sum(weight).cast("double"), num_valid_sources == count("*")
    ).first()
    if not is_valid:
        raise ValueError(
            "each source must have one weight, which is finite and not negative"
        )
    share = when(weight > 0, weight.cast("string")).otherwise("0")
    return weights.select(
        "source", share.alias("share"), (weight / (total or 1.0)).alias("weight")
    )


def _schedule_until_exhausted(sources: DataFrame) -> DataFrame:
    """Return the schedule, truncated before the first slot whose source has no ``blocks`` left."""
    sources = materialize(sources)
    num_sources, min_deadline = sources.selectExpr(
        "count(*)", "min(try_divide(blocks + 1, weight))"
    ).first()
    # The first unfillable slot precedes this deadline. The margin covers weight rounding; the schedule is exact.
    horizon = math.ceil(min_deadline * (1 + 1e-6)) if num_sources else 0
    # Sources are replicated per frame. At least one slot per source keeps the replicas from outgrowing the schedule.
    schedule = materialize(
        schedule_sources(sources, horizon, max(FRAME_SLOTS, num_sources))
    )
    unfilled_slots = schedule.join(
        sources.selectExpr("source", "blocks AS block"), ["source", "block"]
    )
    return schedule.filter(
        col("slot") < (unfilled_slots.agg(F.min("slot")).first()[0] or 0)
    )


def _nested_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Run :func:`join_lookup` with the columns of ``df`` nested in a struct to avoid name collisions."""
    struct_col = private_name("own")
    joined = join_lookup(
        df.select(join_key, struct("*").alias(struct_col)), lookup_df, join_key
    )
    return joined.select(f"{struct_col}.*", *lookup_df.drop(join_key).columns)


def _source_key() -> Column:
    """Encode the ``source`` column as a non-null join key."""
    return coalesce(concat(lit(_NAMED), col("source").cast("string")), lit(_UNNAMED))


def _amount(size: Column | int) -> Column:
    return greatest(lit(size).cast("long"), lit(0))
