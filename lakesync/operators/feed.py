"""Operators for a row-level change feed (CDC) whose rows may arrive late, duplicated or out of order.

A feed has its table's columns plus ``change_id``, which is unique except for redelivered
duplicates; ``change_type``; ``commit_version``; ``commit_time``; and ``arrived_time``. Inserts and
postimages carry the new row; preimages and deletes carry the old row. Rows are ordered by
``commit_version``, then ``change_id``, regardless of delivery order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from lakesync.functions.columns import (
    Key,
    column,
    get_fields,
    parse_key_columns,
    columns_except,
    quote_identifiers,
)
from lakesync.functions.comparison import (
    row_hash,
    comparable_struct,
    rows_differ,
    values_differ,
)
from lakesync.functions.times import timestamp
from lakesync.operators.joins import explode_labels, union_all
from lakesync.operators.keys import (
    distinct_rows,
    earliest_by_key,
    latest_by_key,
    drop_null_keys,
)
from lakesync.operators.skew import join_many_to_many
from lakesync.operators.timeline import FOLLOWING, PREVIOUS, Timeline

CHANGE_ID = "change_id"
CHANGE_TYPE = "change_type"
COMMIT_VERSION = "commit_version"
COMMIT_TIME = "commit_time"
ARRIVED_TIME = "arrived_time"
FEED_COLUMNS = (CHANGE_ID, CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIME, ARRIVED_TIME)
FEED_ORDER = (COMMIT_VERSION, CHANGE_ID)

INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"


def filter_change_types(feed: DataFrame, *change_types: str) -> DataFrame:
    """Filter the feed to the given change types."""
    return feed.filter(col(CHANGE_TYPE).isin(*change_types))


def keyed_changes(feed: DataFrame, key: Key) -> DataFrame:
    """Return the inserts, postimages and deletes that have a non-null key."""
    return drop_null_keys(filter_change_types(feed, INSERT, POSTIMAGE, DELETE), key)


def net_changes(feed: DataFrame, key: Key) -> DataFrame:
    """Compact the feed to one net change per key, ready for a single merge.

    ``net_change`` is 'insert', 'update' or 'delete'; keys that start with an insert and end with a delete are
    dropped. Values and ``last_change_id`` come from the latest change; ``change_count`` counts distinct changes.
    """
    key = parse_key_columns(key)
    data_columns = columns_except(feed, FEED_COLUMNS)
    changes = keyed_changes(feed, key).select(
        *quote_identifiers(data_columns), *FEED_ORDER, CHANGE_TYPE
    )
    latest = latest_by_key(
        changes, key, FEED_ORDER, _first=min_by(CHANGE_TYPE, struct(*FEED_ORDER))
    )
    # Aggregate separately so that only ids go through the extra shuffle of a distinct count.
    counts = changes.groupBy(*quote_identifiers(key)).agg(
        count_distinct(CHANGE_ID).alias("change_count")
    )
    return (
        latest.join(counts, key)
        .filter(f"_first != '{INSERT}' OR {CHANGE_TYPE} != '{DELETE}'")
        .selectExpr(
            *quote_identifiers(data_columns),
            f"""CASE WHEN _first = '{INSERT}' THEN 'insert'
                 WHEN {CHANGE_TYPE} = '{DELETE}' THEN 'delete' ELSE 'update' END AS net_change""",
            f"{CHANGE_ID} AS last_change_id",
            "change_count",
        )
    )


def apply_change_feed(df: DataFrame, feed: DataFrame, key: Key) -> DataFrame:
    """Apply the feed to ``df``, upserting or deleting each key according to its latest change."""
    changes = keyed_changes(feed, key).select(
        *quote_identifiers(df.columns), *FEED_ORDER, CHANGE_TYPE
    )
    latest = latest_by_key(union_all([changes, df]), key, FEED_ORDER)
    return latest.filter(f"{CHANGE_TYPE} IS DISTINCT FROM '{DELETE}'").select(
        *quote_identifiers(df.columns)
    )


def roll_back(df: DataFrame, feed: DataFrame, key: Key, cutoff: datetime) -> DataFrame:
    """Restore ``df`` to its state just before ``cutoff``, using each key's earliest old image since then."""
    changes_to_undo = filter_change_types(feed, INSERT, PREIMAGE, DELETE).filter(
        col(COMMIT_TIME) >= timestamp(cutoff)
    )
    images = drop_null_keys(changes_to_undo, key).select(
        *quote_identifiers(df.columns), *FEED_ORDER, CHANGE_TYPE
    )
    candidates = union_all([images, df]).withColumn("_is_current", isnull(CHANGE_TYPE))
    earliest = earliest_by_key(candidates, key, ["_is_current", *FEED_ORDER])
    return earliest.filter(f"{CHANGE_TYPE} IS DISTINCT FROM '{INSERT}'").select(
        *quote_identifiers(df.columns)
    )


def find_continuity_violations(feed: DataFrame, key: Key) -> DataFrame:
    """Find feed rows that are inconsistent with the key's adjacent changes, which indicates lost rows.

    Returns one row per ``change_id`` and ``problem``: 'missing_postimage', 'missing_preimage',
    'insert_of_live_key', 'change_after_delete', or 'image_mismatch' for an old image that differs
    from the preceding new image.
    """
    key = parse_key_columns(key)
    image = comparable_struct(
        get_fields(feed, columns_except(feed, [*key, *FEED_COLUMNS]))
    )
    valid_changes = drop_null_keys(
        filter_change_types(feed, INSERT, PREIMAGE, POSTIMAGE, DELETE), key
    )
    change_struct = struct(CHANGE_TYPE, *FEED_ORDER, image.alias("image"))
    df = valid_changes.select(
        *quote_identifiers(key), *FEED_ORDER, CHANGE_TYPE, change_struct.alias("_row")
    )
    timeline = Timeline(df, key, FEED_ORDER)
    df = timeline.with_neighbours(
        timeline.without_mass_repeats(df),
        previous=col("_row"),
        following=struct(CHANGE_TYPE, *FEED_ORDER),
    )

    def is_unpaired(change_type: str, neighbour: str, expected_type: str) -> str:
        return f"""{CHANGE_TYPE} = '{change_type}' AND NOT ({neighbour}.{CHANGE_TYPE} <=> '{expected_type}'
                   AND {neighbour}.{COMMIT_VERSION} <=> {COMMIT_VERSION})"""

    # Redelivered duplicates are adjacent. Check the first against the previous row and the last against the next.
    is_first, is_last = (
        f"NOT {neighbour}.{CHANGE_ID} <=> {CHANGE_ID}"
        for neighbour in (PREVIOUS, FOLLOWING)
    )
    was_live = f"{is_first} AND {PREVIOUS}.{CHANGE_TYPE} IN ('{INSERT}', '{POSTIMAGE}')"
    was_deleted = f"{is_first} AND {PREVIOUS}.{CHANGE_TYPE} = '{DELETE}'"
    is_old_image = f"{CHANGE_TYPE} IN ('{PREIMAGE}', '{DELETE}')"
    checks = {
        "missing_postimage": f"{is_last} AND {is_unpaired(PREIMAGE, FOLLOWING, POSTIMAGE)}",
        "missing_preimage": f"{is_first} AND {is_unpaired(POSTIMAGE, PREVIOUS, PREIMAGE)}",
        "insert_of_live_key": f"{CHANGE_TYPE} = '{INSERT}' AND {was_live}",
        "change_after_delete": f"{CHANGE_TYPE} != '{INSERT}' AND {was_deleted}",
        "image_mismatch": f"{is_old_image} AND {was_live} AND {PREVIOUS}.image != _row.image",
    }
    violations = explode_labels(
        df, "problem", {name: expr(condition) for name, condition in checks.items()}
    )
    return violations.select(CHANGE_ID, *quote_identifiers(key), "problem")


def join_as_of(
    events: DataFrame,
    feed: DataFrame,
    key: Key,
    time_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Join each distinct event to its key's ``value_columns`` as of the event's ``time_column``.

    Adds the matched ``change_id`` and a ``state``: 'live', 'deleted' (the values are null), or
    'unknown' if no change was committed by then. Events and changes are sorted into one timeline,
    which avoids joining each event to every change for its key.
    """
    key = parse_key_columns(key)
    order_by = ["_time", "_is_event", "_tiebreak"]
    live_values = when(
        col(CHANGE_TYPE) != DELETE, struct(*quote_identifiers(value_columns))
    )
    changes = keyed_changes(feed, key).select(
        *quote_identifiers(key),
        col(COMMIT_TIME).alias("_time"),
        lit(False).alias("_is_event"),
        col(CHANGE_ID).alias("_tiebreak"),
        struct(CHANGE_ID, live_values.alias("live")).alias("_change"),
    )

    def add_sort_columns(df: DataFrame) -> DataFrame:
        sort_columns = {
            "_time": column(time_column),
            "_is_event": lit(True),
            "_tiebreak": row_hash(df.schema.fields),
        }
        return drop_null_keys(df, [*key, time_column]).withColumns(sort_columns)

    timeline = Timeline(union_all([changes, add_sort_columns(events)]), key, order_by)
    combined = union_all(
        [
            timeline.without_mass_repeats(changes),
            add_sort_columns(distinct_rows(events)),
        ]
    )
    enriched_events = timeline.with_latest(combined, "_change").filter("_is_event")
    unjoinable_events = distinct_rows(events).filter(
        " OR ".join(
            f"{name} IS NULL" for name in quote_identifiers([*key, time_column])
        )
    )
    return union_all([enriched_events, unjoinable_events]).selectExpr(
        *quote_identifiers(events.columns),
        f"_change.{CHANGE_ID}",
        "CASE WHEN _change IS NULL THEN 'unknown' WHEN _change.live IS NULL THEN 'deleted' ELSE 'live' END AS state",
        *quote_identifiers(value_columns, "_change.live"),
    )


def validity_periods(
    changes: DataFrame, key: Key, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key and period in which ``tracked_columns`` were unchanged (SCD Type 2).

    ``changes`` must be deduplicated :func:`keyed_changes`. Each period has the ``change_id``,
    ``commit_version`` and ``valid_from`` of the change that opened it, and the ``valid_to`` and
    ``end_version`` of the change or delete that closed it, which are null for open periods.
    """
    key = parse_key_columns(key)
    timeline = Timeline(changes, key, FEED_ORDER)
    state = struct(
        (col(CHANGE_TYPE) == DELETE).alias("gone"),
        struct(*quote_identifiers(tracked_columns)).alias("image"),
    )
    states = changes.select(
        *quote_identifiers(key), *FEED_ORDER, COMMIT_TIME, state.alias("_state")
    )
    is_transition = values_differ(
        col(PREVIOUS), col("_state"), states.schema["_state"].dataType
    )
    transitions = timeline.with_neighbours(states, previous=col("_state")).filter(
        is_transition
    )
    periods = timeline.with_neighbours(
        transitions, following=struct(COMMIT_TIME, COMMIT_VERSION)
    )
    return periods.filter("NOT _state.gone").selectExpr(
        CHANGE_ID,
        *quote_identifiers(key),
        *quote_identifiers(tracked_columns, "_state.image"),
        f"{COMMIT_TIME} AS valid_from",
        f"{FOLLOWING}.{COMMIT_TIME} AS valid_to",
        COMMIT_VERSION,
        f"{FOLLOWING}.{COMMIT_VERSION} AS end_version",
    )


def column_changes(
    preimages: DataFrame,
    postimages: DataFrame,
    key: Key,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return one row per update and changed column in ``tracked_columns``, with old and new values as strings.

    An update is a preimage and a postimage with the same key and commit version. Other rows are ignored.
    """
    key = parse_key_columns(key)
    fields = get_fields(preimages, tracked_columns)

    def select_images(df: DataFrame, change_type: str, alias: str) -> DataFrame:
        image = struct(CHANGE_ID, COMMIT_TIME, *quote_identifiers(tracked_columns))
        return filter_change_types(df, change_type).select(
            *quote_identifiers(key), COMMIT_VERSION, image.alias(alias)
        )

    change_structs = [
        when(
            rows_differ([field], "old", "new"),
            struct(
                lit(field.name).alias("column_name"),
                column(field.name, "old").cast("string").alias("old_value"),
                column(field.name, "new").cast("string").alias("new_value"),
            ),
        )
        for field in fields
    ]
    old = select_images(preimages, PREIMAGE, "old")
    new = select_images(postimages, POSTIMAGE, "new")
    updates = join_many_to_many(old, new, [*key, COMMIT_VERSION]).filter(
        rows_differ(fields, "old", "new")
    )
    return updates.select(
        col(f"old.{CHANGE_ID}").alias("pre_change_id"),
        col(f"new.{CHANGE_ID}").alias("post_change_id"),
        *quote_identifiers(key),
        f"new.{COMMIT_TIME}",
        inline(array(*change_structs)),
    ).filter("column_name IS NOT NULL")
