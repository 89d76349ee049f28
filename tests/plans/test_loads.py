"""Tests for full loads across table layouts, including retries after a failure."""

from datetime import datetime

import pytest

from lakesync import (
    KeyViolation,
    Layout,
    LoadReport,
    MassDeletion,
    SchemaError,
    UnknownTable,
    hard_delete_load,
    init_soft_target,
    load_soft_target,
    load_stage,
    soft_delete_load,
    table_changes,
)
from lakesync.operators.hard_delete import init_stage
from lakesync.plans.maintenance import compact
from lakesync.plans.removals import delete_keys
from lakesync.session import session_settings
from tests.support import Outage, assert_same_rows, files_on_disk, outage_at_commit

THEN = datetime(2024, 1, 1)
NOW = datetime(2024, 1, 2)
LATER = datetime(2024, 1, 3)
SCHEMA = "id int, name string"
TARGET_ROWS = [(1, "same"), (2, "old"), (3, "gone"), (4, "disputed")]
VALID_ROWS = [(1, "same"), (1, "same"), (2, "edited"), (5, "new")]
INVALID_ROWS = [
    (4, "x"),
    (4, "y"),
    (4, "y"),
    (6, "x"),
    (6, None),
    (None, "z"),
    (None, "z"),
]

EXPECTED_REPORT = LoadReport(
    NOW, null_key_rows=2, conflicting=2, inserted=1, updated=1, deleted=1, unchanged=1
)
QUARANTINED_ROWS = [
    (*row, "conflicting_key" if row[0] else "null_key", NOW)
    for row in set(INVALID_ROWS)
]
LAYOUTS = {
    "plain": Layout(),
    "partitioned": Layout.partitioned("name"),
    "bucketed": Layout.bucketed("id", 2),
    "both": Layout.bucketed("id", 2, partition_by="name"),
}


def assert_hard_load_is_done(table):
    existing_rows = [
        (1, "same", 0, THEN, THEN),
        (2, "edited", 0, THEN, NOW),
        (4, "disputed", 0, THEN, THEN),
    ]
    assert_same_rows(table("stage").read(), [*existing_rows, (5, "new", 0, NOW, NOW)])
    assert_same_rows(table("stage_deleted_rows").read(), [(3, "gone", 1, THEN, NOW)])
    assert_same_rows(table("bad").read(), QUARANTINED_ROWS)


def assert_soft_load_is_done(table):
    unchanged_rows = [
        (key, name, THEN, THEN, "inserted", False)
        for key, name in [(1, "same"), (4, "disputed")]
    ]
    changed_rows = [
        (2, "edited", THEN, NOW, "updated", False),
        (3, "gone", THEN, NOW, "deleted", True),
    ]
    assert_same_rows(
        table("target").read(),
        [*unchanged_rows, *changed_rows, (5, "new", NOW, NOW, "inserted", False)],
    )
    assert_same_rows(table("bad").read(), QUARANTINED_ROWS)


@pytest.fixture
def source(frame):
    return frame(SCHEMA, *VALID_ROWS, *INVALID_ROWS)


@pytest.fixture
def stage(frame, table):
    table("stage").replace(init_stage(frame(SCHEMA, *TARGET_ROWS), THEN))
    return table("stage")


@pytest.fixture
def target(frame, table):
    table("target").replace(init_soft_target(frame(SCHEMA, *TARGET_ROWS), THEN))
    return table("target")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_hard_delete_load_writes_stage_deleted_rows_and_quarantine(
    source, stage, table, layout
):
    stage.replace(stage.read(), LAYOUTS[layout])
    assert (
        hard_delete_load(source, stage, "id", NOW, quarantine=table("bad"))
        == EXPECTED_REPORT
    )
    assert_hard_load_is_done(table)
    assert table("stage").version().counts == EXPECTED_REPORT.counts()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_soft_delete_load_writes_target_and_quarantine(source, target, table, layout):
    target.replace(target.read(), LAYOUTS[layout])
    assert (
        soft_delete_load(source, target, "id", NOW, quarantine=table("bad"))
        == EXPECTED_REPORT
    )
    assert_soft_load_is_done(table)


@pytest.mark.parametrize("layout", ["partitioned", "both"])
def test_applies_changes_above_broadcast_threshold(spark, table, monkeypatch, layout):
    monkeypatch.setattr("lakesync.plans.rewrites.BROADCAST_BYTES", 0)
    initial_df = spark.range(60).selectExpr("id", "string(id div 20) AS name")
    source = spark.range(5, 70).selectExpr(
        "id", "string(if(id = 7, 3, id div 20)) AS name"
    )
    stage = table("a stage")
    before = stage.replace(init_stage(initial_df, THEN), LAYOUTS[layout]).partitions()
    hard_delete_load(source, stage, "id", NOW)
    assert_same_rows(stage.read().select("id", "name"), source)
    assert {
        name
        for name, paths in stage.version().partitions().items()
        if paths != before.get(name)
    } == {"0", "3"}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_curated_row_missing_from_source_is_written_only_to_deleted_rows(
    frame, stage, table, layout
):
    stage.replace(stage.read(), LAYOUTS[layout])
    hard_delete_load(
        frame(SCHEMA, (9, "stray")),
        stage,
        "id",
        NOW,
        source_keys=frame(SCHEMA, *TARGET_ROWS),
    )
    assert_same_rows(stage.read().select("id", "name"), TARGET_ROWS)
    assert_same_rows(table("stage_deleted_rows").read(), [(9, "stray", 1, NOW, NOW)])
    assert table_changes(stage, "id", after=1).isEmpty()


@pytest.mark.parametrize("commit", range(3))
def test_hard_delete_load_resumes_after_failure_at_any_commit(
    source, stage, table, commit
):
    with outage_at_commit(commit), pytest.raises(Outage):
        hard_delete_load(source, stage, "id", NOW, quarantine=table("bad"))
    assert_same_rows(stage.read().select("id", "name"), TARGET_ROWS)
    assert (
        hard_delete_load(source, table("stage"), "id", LATER, quarantine=table("bad"))
        == EXPECTED_REPORT
    )
    assert_hard_load_is_done(table)


@pytest.mark.parametrize("commit", range(2))
def test_soft_delete_load_resumes_after_failure_at_any_commit(
    source, target, table, commit
):
    with outage_at_commit(commit), pytest.raises(Outage):
        soft_delete_load(source, target, "id", NOW, quarantine=table("bad"))
    assert (
        soft_delete_load(source, table("target"), "id", LATER, quarantine=table("bad"))
        == EXPECTED_REPORT
    )
    assert_soft_load_is_done(table)


def test_retry_rolls_back_deletions_when_keys_reappear_in_source(frame, stage, table):
    with outage_at_commit(1), pytest.raises(Outage):
        hard_delete_load(frame(SCHEMA), stage, "id", NOW)
    assert table("stage_deleted_rows").read().count() == len(TARGET_ROWS)
    hard_delete_load(frame(SCHEMA, *TARGET_ROWS), stage, "id", NOW)
    assert table("stage_deleted_rows").read().isEmpty()


def test_retry_after_intervening_delete_does_not_duplicate_deletions(
    frame, stage, table
):
    source = frame(SCHEMA, *TARGET_ROWS[1:])
    with outage_at_commit(1), pytest.raises(Outage):
        hard_delete_load(source, stage, "id", NOW)
    delete_keys(stage, frame("id int", (1,)), "id", LATER)
    hard_delete_load(source, stage, "id")
    assert_same_rows(table("stage_deleted_rows").read(), [(1, "same", 1, THEN, LATER)])


def test_retry_after_compaction_does_not_duplicate_deletions(frame, stage, table):
    history = table("stage_deleted_rows").create(
        stage.read().schema, Layout.partitioned("name")
    )
    with outage_at_commit(1), pytest.raises(Outage):
        hard_delete_load(frame(SCHEMA), stage, "id", NOW)
    compact(history)
    hard_delete_load(frame(SCHEMA), stage, "id")
    assert_same_rows(history.read().select("id", "name"), TARGET_ROWS)


def test_run_time_defaults_to_now_for_timezone_aware_columns(spark, frame, table):
    stage = table("stage").create(
        f"{SCHEMA}, is_deleted int, row_inserted_time timestamp, row_updated_time timestamp"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        hard_delete_load(frame(SCHEMA, *TARGET_ROWS), stage, "id")
    [(age_minutes,)] = (
        stage.read()
        .selectExpr("timestampdiff(MINUTE, row_updated_time, now())")
        .distinct()
        .collect()
    )
    assert age_minutes == 0


def test_reinserted_key_is_retained_by_later_loads(frame, stage, table):
    for day, rows in enumerate(
        [TARGET_ROWS[1:], TARGET_ROWS, TARGET_ROWS[:-1]], start=2
    ):
        hard_delete_load(frame(SCHEMA, *rows), stage, "id", datetime(2024, 1, day))
    assert_same_rows(stage.read().select("id", "name"), TARGET_ROWS[:-1])
    assert_same_rows(table("stage_deleted_rows").read().select("id"), [(1,), (4,)])


@pytest.mark.parametrize("layout", ["plain", "bucketed"])
def test_noop_or_rejected_load_leaves_no_new_files(frame, source, stage, table, layout):
    stage.replace(stage.read(), LAYOUTS[layout])
    hard_delete_load(frame(SCHEMA, *VALID_ROWS), stage, "id", NOW)
    files = files_on_disk(stage)
    history = table("stage_deleted_rows").history()
    assert (
        hard_delete_load(frame(SCHEMA, *VALID_ROWS), stage, "id", LATER).unchanged == 3
    )
    with pytest.raises(KeyViolation):
        hard_delete_load(source, stage, "id", LATER)
    with pytest.raises(MassDeletion):
        hard_delete_load(frame(SCHEMA), stage, "id", LATER, max_deleted_share=0.5)
    assert (files_on_disk(stage), table("stage_deleted_rows").history()) == (
        files,
        history,
    )


def test_single_row_update_rewrites_one_file_and_change_feed_avoids_table_scan(
    spark, table
):
    stage = table("stage")
    df = spark.range(0, 80, 1, 8).selectExpr("id", "'old' AS name")
    stage.replace(init_stage(df, THEN))
    files_before = files_on_disk(stage)
    hard_delete_load(
        df.selectExpr("id", "if(id = 5, 'new', name) AS name"), stage, "id", NOW
    )
    written_df = spark.read.parquet(*map(str, files_on_disk(stage) - files_before))
    assert_same_rows(written_df.select("id"), [(5,), *((n,) for n in range(10))])
    assert stage.read().count() == 80

    changes = table_changes(stage, "id", after=0).drop("commit_version", "commit_time")
    assert_same_rows(
        changes,
        [
            ("update_preimage", 5, "old", 0, THEN, THEN),
            ("update_postimage", 5, "new", 0, THEN, NOW),
        ],
    )
    assert len(changes.inputFiles()) == 1


def test_load_without_resume_ignores_run_time_of_failed_load(frame, stage, table):
    with outage_at_commit(1), pytest.raises(Outage):
        hard_delete_load(frame(SCHEMA), stage, "id", NOW)
    assert (
        hard_delete_load(
            frame(SCHEMA, *TARGET_ROWS[1:]), stage, "id", LATER, resume=False
        ).run_time
        == LATER
    )
    assert_same_rows(table("stage_deleted_rows").read(), [(1, "same", 1, THEN, LATER)])


@pytest.mark.parametrize(
    ("layout", "stray"), [("plain", (2, "twin")), ("partitioned", (None, "keyless"))]
)
def test_rejects_duplicate_or_null_target_key(frame, stage, layout, stray):
    stage.replace(stage.read(), LAYOUTS[layout])
    hard_delete_load(frame(SCHEMA, *TARGET_ROWS), stage, "id", NOW)
    appended_version = stage.append(init_stage(frame(SCHEMA, stray), NOW))
    with pytest.raises(KeyViolation, match="target's key"):
        hard_delete_load(frame(SCHEMA, *VALID_ROWS), stage, "id", LATER)
    assert stage.version() == appended_version


def test_deleted_rows_are_written_by_column_name(frame, stage, table):
    history = table("history").create(
        "row_updated_time timestamp_ntz, name string, id bigint"
    )
    hard_delete_load(
        frame(SCHEMA, *TARGET_ROWS[1:]), stage, "id", NOW, deleted_rows=history
    )
    assert_same_rows(history.read(), [(NOW, "same", 1)])


def test_invalid_keys_without_quarantine_fail_load_and_discard_run_time(
    frame, source, stage, table, caplog
):
    with pytest.raises(KeyViolation):
        hard_delete_load(source, stage, "id", NOW)
    assert "2 rows with a null key and 2 keys with differing rows" in caplog.text
    assert stage.version().number == 0 and not table("stage_deleted_rows").exists()
    assert (
        hard_delete_load(frame(SCHEMA, *VALID_ROWS), stage, "id", LATER).run_time
        == LATER
    )


@pytest.mark.parametrize("load", [hard_delete_load, soft_delete_load])
def test_rejects_extract_exceeding_delete_threshold(frame, table, load):
    target_table = table("loaded")
    assert (
        load(
            frame(SCHEMA, *TARGET_ROWS), target_table, "id", THEN, max_deleted_share=0
        ).inserted
        == 4
    )
    with pytest.raises(MassDeletion, match="2 of 4"):
        load(
            frame(SCHEMA, *VALID_ROWS), target_table, "id", NOW, max_deleted_share=0.25
        )
    assert target_table.version().number == 0
    assert (
        load(
            frame(SCHEMA, *TARGET_ROWS[1:]),
            target_table,
            "id",
            NOW,
            max_deleted_share=0.25,
        ).deleted
        == 1
    )


def test_load_stage_resolves_table_names_and_uses_curated_view(spark, frame, namespace):
    namespace.table("stage").replace(init_stage(frame(SCHEMA, *TARGET_ROWS), THEN))
    frame(SCHEMA, *VALID_ROWS).write.saveAsTable(f"{namespace.name}.source")
    curated = frame(SCHEMA, (2, "EDITED"))
    load_stage(
        spark,
        f"{namespace.name}.source",
        f"spark_catalog.{namespace.name}.stage",
        "id",
        curated=curated,
    )
    assert_same_rows(
        spark.sql(f"SELECT id, name FROM {namespace.name}.stage"),
        [(1, "same"), (2, "EDITED")],
    )
    assert_same_rows(
        spark.sql(f"SELECT id FROM {namespace.name}.stage_deleted_rows"), [(3,), (4,)]
    )


def test_load_stage_rejects_unknown_target_or_key_column(spark, frame, namespace):
    namespace.table("stage").replace(init_stage(frame(SCHEMA), THEN))
    stage = f"{namespace.name}.stage"
    with pytest.raises(UnknownTable):
        load_stage(spark, stage, f"{namespace.name}.misspelt", "id")
    with pytest.raises(SchemaError):
        load_stage(spark, stage, stage, "id,misspelt")


@pytest.mark.parametrize(
    ("load", "init"), [(load_stage, init_stage), (load_soft_target, init_soft_target)]
)
def test_loading_non_lakesync_table_requires_take_over(
    spark, frame, namespace, load, init
):
    source = f"{namespace.name}.source"
    target = f"{namespace.name}.target"
    frame(SCHEMA, *VALID_ROWS).selectExpr("*", "0 AS only_here").write.saveAsTable(
        source
    )
    init(frame(SCHEMA, *TARGET_ROWS), THEN).write.saveAsTable(target)
    with pytest.raises(UnknownTable, match="taken over"):
        load(spark, source, target, "id", NOW)
    assert load(spark, source, target, "id", NOW, take_over=True).deleted == 2
    assert not load(spark, source, target, "id", LATER).has_changes
    assert_same_rows(
        spark.sql(f"SELECT id, name FROM {target} WHERE NOT boolean(is_deleted)"),
        set(VALID_ROWS),
    )
    assert_same_rows(
        spark.sql(f"SELECT id, name FROM {target}_before_lakesync"), TARGET_ROWS
    )


def test_take_over_preserves_deletion_history_and_rejects_duplicate_keys(
    spark, frame, namespace
):
    tables = {
        "good": TARGET_ROWS,
        "good_deleted_rows": [(9, "earlier")],
        "faulty": TARGET_ROWS * 2,
        "source": TARGET_ROWS[1:],
    }
    for name, rows in tables.items():
        init_stage(frame(SCHEMA, *rows), THEN).write.saveAsTable(
            f"{namespace.name}.{name}"
        )
    load_stage(
        spark,
        f"{namespace.name}.source",
        f"{namespace.name}.good",
        "id",
        take_over=True,
    )
    assert_same_rows(
        spark.sql(f"SELECT id FROM {namespace.name}.good_deleted_rows"), [(9,), (1,)]
    )
    with pytest.raises(KeyViolation):
        load_stage(
            spark,
            f"{namespace.name}.source",
            f"{namespace.name}.faulty",
            "id",
            take_over=True,
        )
    assert namespace.is_foreign("faulty")
