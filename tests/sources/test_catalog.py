"""Tests for namespaces and tables registered in the Spark catalog."""

import pytest

from lakesync import LakesyncError, Namespace, UnknownTable
from lakesync.sources.catalog import NamedTable
from lakesync.sources.storage import Folder
from tests.support import assert_same_rows


def test_sql_always_reads_current_version(spark, frame, namespace):
    people = namespace.table("people").create("id int")
    query = f"SELECT * FROM {namespace.name}.people"
    assert_same_rows(spark.sql(query), [])
    people.append(frame("id int", (1,)))
    people.append(frame("id int", (2,)))
    assert_same_rows(spark.sql(query), [(1,), (2,)])
    people.replace(frame("id int, name string", (3, "c")))
    assert_same_rows(spark.sql(query), [(3, "c")])
    people.restore(1)
    assert_same_rows(spark.sql(query), [(1,)])


def test_resolves_catalog_qualified_name(spark, namespace):
    people = namespace.table("people").create("id int")
    assert (
        NamedTable.resolve(spark, f"spark_catalog.{namespace.name}.People").location
        == people.location
    )
    assert namespace.table_names() == ["people"]
    assert people.describe()["type"] == "EXTERNAL"


def test_unregistered_table_keeps_data_and_can_be_reregistered(spark, frame, namespace):
    people = namespace.table("people")
    people.replace(frame("id int", (1,)))
    people.unregister()
    assert namespace.table_names() == []
    people.register()
    assert_same_rows(spark.table(people.sql_name), [(1,)])


def test_replace_rejects_non_lakesync_table(spark, frame, namespace):
    frame("id int", (1,)).write.saveAsTable(f"{namespace.name}.theirs")
    with pytest.raises(UnknownTable):
        namespace.table("theirs").replace(frame("id int", (2,)))
    assert Folder(spark, f"{namespace.location}/theirs").subfolders() == []
    assert_same_rows(spark.table(f"{namespace.name}.theirs"), [(1,)])


def test_namespace_create_is_idempotent_and_rejects_location_change(spark, namespace):
    assert (
        Namespace.create(spark, namespace.name, namespace.location).location
        == namespace.location
    )
    with pytest.raises(LakesyncError, match="already exists"):
        Namespace.create(spark, namespace.name, f"{namespace.location}_elsewhere")


def test_rejects_unknown_namespace(spark):
    with pytest.raises(UnknownTable):
        NamedTable.resolve(spark, "nowhere.people")


def test_named_table_supports_custom_location(spark, frame, namespace, tmp_path):
    location = str(tmp_path / "else where" / "people")
    namespace.table("people", location).replace(frame("id int", (1,)))
    people = NamedTable.resolve(spark, f"{namespace.name}.people")
    assert (
        people.location.endswith(location)
        and people.companion("log").location == f"{people.location}_log"
    )
    with pytest.raises(LakesyncError, match="already exists"):
        namespace.table("people", f"{location}_moved")
    people.unregister()
    assert_same_rows(
        spark.table(namespace.register("renamed", location).sql_name), [(1,)]
    )


def test_take_over_resumes_when_interrupted_after_rename(spark, frame, namespace):
    frame("id int", (1,)).write.saveAsTable(f"{namespace.name}.theirs")
    namespace.take_over("theirs").unregister()
    assert_same_rows(spark.table(namespace.take_over("theirs").sql_name), [(1,)])


def test_falls_back_to_view_when_location_exceeds_max_length(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr("lakesync.sources.catalog.MAX_LOCATION_LENGTH", 250)
    numbers = namespace.table("numbers")
    for start in range(6):
        numbers.append(spark.range(start, start + 1, 1, 1))
    assert numbers.describe()["type"] == "VIEW"
    assert_same_rows(spark.table(numbers.sql_name), spark.range(6))
