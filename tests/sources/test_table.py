"""Tests for versioned tables: writes, time travel and concurrent write conflicts."""

import json
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from lakesync import (
    ConcurrentWrite,
    SchemaError,
    UnknownTable,
    UnknownVersion,
    delete_rows,
    update_rows,
)
from tests.support import assert_same_rows

SCHEMA = "id int, name string"


def test_each_write_creates_version_and_preserves_history(frame, table):
    people = table("people").create(SCHEMA)
    people.append(frame(SCHEMA, (1, "a")))
    people.append(frame("name string, id int", ("b", 2)))
    people.overwrite(frame("id int", (3,)))

    reopened = table("people")
    assert [version.operation for version in reopened.history()] == [
        "create",
        "append",
        "append",
        "overwrite",
    ]
    for version_number, rows in enumerate(
        [[], [(1, "a")], [(1, "a"), (2, "b")], [(3, None)]]
    ):
        assert_same_rows(reopened.read(version_number), rows)


def test_create_leaves_existing_table_unchanged(frame, table):
    table("people").replace(frame(SCHEMA, (1, "a")))
    assert_same_rows(table("people").create("other date").read(), [(1, "a")])


def test_overwrite_can_read_from_same_table(frame, table):
    people = table("people")
    people.replace(frame(SCHEMA, (1, "a"), (2, "b")))
    original_df = people.read()
    people.overwrite(original_df.filter("id = 2"))
    assert_same_rows(people.read(), [(2, "b")])
    assert original_df.count() == 2


def test_restore_creates_version_with_original_paths_and_marks(frame, table):
    people = table("people")
    first = people.append(frame(SCHEMA, (1, "a")), marks={"progress": 1})
    people.append(frame(SCHEMA, (2, "b")), marks={"progress": 2, "other": 1})
    restored = people.restore(0)
    assert (restored.number, restored.paths, restored.marks) == (
        2,
        first.paths,
        {"progress": 1},
    )
    assert people.read(1).count() == 2


def test_time_travel_by_timestamp(frame, table):
    people = table("people")
    first, second = (people.replace(frame(SCHEMA, (n, "a"))) for n in range(2))
    assert people.version(as_of=second.commit_time).number == 1
    assert (
        people.version(as_of=second.commit_time - timedelta(microseconds=1)).number == 0
    )
    with pytest.raises(UnknownVersion):
        people.version(as_of=first.commit_time - timedelta(microseconds=1))


@pytest.mark.parametrize("number", [-1, 1])
def test_restore_rejects_unknown_version(table, number):
    with pytest.raises(UnknownVersion):
        table("people").create(SCHEMA).restore(number)


def test_read_raises_for_missing_table(table):
    with pytest.raises(UnknownTable):
        table("people").read()


def test_head_finds_latest_version_in_long_history(table):
    people = table("people").create(SCHEMA)
    for version_number in range(1, 20):
        people.restore(0)
        assert table("people").head().number == version_number


def test_schema_collation_is_preserved_across_repeated_reads(table):
    people = table("people").create("name string COLLATE UTF8_LCASE")
    assert [people.version().schema["name"].dataType.collation for _ in range(2)] == [
        "UTF8_LCASE"
    ] * 2


def test_append_rejects_unknown_column(frame, table):
    with pytest.raises(SchemaError):
        table("people").create(SCHEMA).append(frame("id int, age int", (1, 2)))


def test_failed_write_leaves_table_unchanged(frame, table):
    people = table("people")
    people.replace(frame(SCHEMA, (1, "a")))
    with pytest.raises(PySparkException, match="made-up failure"):
        people.overwrite(
            people.read().selectExpr(
                "id", "string(raise_error('made-up failure')) AS name"
            )
        )
    assert_same_rows(table("people").read(), [(1, "a")])


def test_concurrent_write_from_stale_version_fails(frame, table):
    stale_writer = table("people").create(SCHEMA)
    base_version = stale_writer.version()
    table("people").append(frame(SCHEMA, (1, "fast")))
    with pytest.raises(ConcurrentWrite):
        stale_writer.publish(base_version, "overwrite", frame(SCHEMA, (2, "slow")))
    assert_same_rows(stale_writer.read(), [(1, "fast")])


def test_adopt_snapshots_existing_files_without_copying(frame, table, tmp_path):
    export_dir = str(tmp_path / "export")
    people = table("people")
    frame(SCHEMA, (1, "a")).write.parquet(export_dir)
    people.adopt(export_dir)
    frame(SCHEMA, (2, "b")).write.parquet(export_dir, mode="append")
    assert people.data_folders() == []
    assert_same_rows(people.read(), [(1, "a")])


def test_adopt_preserves_partition_column(frame, table, tmp_path):
    export_dir = str(tmp_path / "export")
    people = table("people")
    frame(SCHEMA, (1, "a"), (2, "b")).write.parquet(export_dir, partitionBy="name")
    people.adopt(export_dir)
    assert_same_rows(people.read(), [(1, "a"), (2, "b")])


def test_location_can_contain_glob_characters(frame, table):
    people = table("odd [name] {a,b} 100%")
    people.replace(frame(SCHEMA, (1, "a")))
    assert_same_rows(people.read(), [(1, "a")])


def test_large_file_sets_are_tracked_by_directory(
    spark, namespace, tmp_path, monkeypatch
):
    export_dir = tmp_path / "an export"
    people = namespace.table("people")
    export_dir.mkdir()
    for row_id in range(200):
        pq.write_table(
            pa.table({"id": [row_id], "name": ["old"]}),
            export_dir / f"{row_id}.parquet",
        )

    for version in (
        people.adopt(str(export_dir)),
        update_rows(people, "id = 7", {"name": "'new'"}),
    ):
        assert (
            len(json.dumps(version.to_record())) < 2_000
            and len(people.describe()["data"]) < 2_000
        )
    assert len(delete_rows(people, "id >= 160").removed) == 41
    expected = [(row_id, "new" if row_id == 7 else "old") for row_id in range(160)]
    assert_same_rows(spark.table(people.sql_name), expected)

    monkeypatch.setattr("lakesync.sources.table.MAX_SINGLE_FILES", 41)
    assert delete_rows(people, "id = 0").removed == []
    assert_same_rows(people.read(), expected[1:])


def test_forget_history_expires_previous_versions(frame, table):
    people = table("people")
    for name in "ab":
        people.replace(frame(SCHEMA, (1, name)))
    assert [people.forget_history()] == [people.forget_history()] == people.history()
    with pytest.raises(UnknownVersion):
        people.restore(0)
    assert_same_rows(people.read(), [(1, "b")])
