"""Tests that loads using Spark's native MERGE match loads into lakesync tables."""

import shutil
import subprocess
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyspark
import pytest

from lakesync import (
    KeyViolation,
    MassDeletion,
    hard_delete_load,
    hard_delete_merge,
    init_soft_target,
    soft_delete_load,
    soft_delete_merge,
)
from lakesync.operators.hard_delete import init_stage
from lakesync.session import session_settings
from tests.support import Outage, assert_same_rows

THEN = datetime(2024, 1, 1)
NOW = datetime(2024, 1, 2)
LATER = datetime(2024, 1, 3)
SCHEMA = "id int, line int, `full name` string"
KEY = "id,line"
TARGET_ROWS = [(1, 1, "same"), (1, 2, "old"), (2, 1, "gone")]
EXTRACTS = {
    NOW: [(1, 1, "same"), (1, 1, "same"), (1, 2, None), (3, 1, "new")],
    LATER: [(1, 2, None), (2, 1, "back"), (3, 1, "new")],
}


@pytest.fixture(scope="module")
def catalog(spark, class_folder):
    if not shutil.which("javac"):
        pytest.skip("the stand-in table format needs a Java compiler")
    jars_dir = Path(pyspark.__file__).parent / "jars"
    java_file = Path(__file__).parent / "resources" / "MergeableCatalog.java"
    subprocess.run(
        ["javac", "-proc:none", "-cp", f"{jars_dir}/*", "-d", class_folder, java_file],
        check=True,
    )
    with session_settings(spark, {"spark.sql.catalog.mergeable": "MergeableCatalog"}):
        yield "mergeable"


@pytest.fixture
def stored(catalog, frame, table):
    """Return a factory that seeds a catalog table and 'twin' identically and returns the catalog table's name."""

    def create_tables(init_fn):
        table_name = f"{catalog}.lake.table_{uuid4().hex}"
        df = init_fn(frame(SCHEMA, *TARGET_ROWS), THEN)
        df.write.saveAsTable(table_name)
        table("twin").replace(df)
        return table_name

    return create_tables


def test_hard_delete_merge_matches_load(spark, frame, table, stored):
    stage = stored(init_stage)
    for run_time, rows in EXTRACTS.items():
        source = frame(SCHEMA, *rows)
        assert hard_delete_merge(source, stage, KEY, run_time) == hard_delete_load(
            source, table("twin"), KEY, run_time
        )
        assert_same_rows(spark.table(stage), table("twin").read())
        assert_same_rows(
            spark.table(f"{stage}_deleted_rows"), table("twin_deleted_rows").read()
        )


def test_soft_delete_merge_matches_load(spark, frame, table, stored):
    target = stored(init_soft_target)
    for run_time, rows in EXTRACTS.items():
        source = frame(SCHEMA, *rows)
        assert soft_delete_merge(source, target, KEY, run_time) == soft_delete_load(
            source, table("twin"), KEY, run_time
        )
        assert_same_rows(spark.table(target), table("twin").read())


def test_retry_after_failed_merge_does_not_duplicate_deletions(
    spark, frame, stored, monkeypatch
):
    def fail_merge(writer):
        raise Outage

    stage = stored(init_stage)
    source = frame(SCHEMA, *EXTRACTS[NOW])
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr("pyspark.sql.merge.MergeIntoWriter.merge", fail_merge)
        hard_delete_merge(source, stage, KEY, NOW)
    hard_delete_merge(source, stage, KEY, LATER)
    assert_same_rows(
        spark.table(f"{stage}_deleted_rows"), [(2, 1, "gone", 1, THEN, NOW)]
    )
    assert spark.table(stage).filter("id = 2").isEmpty()


def test_rejected_extract_leaves_tables_unchanged(spark, frame, table, stored):
    stage = stored(init_stage)
    with pytest.raises(KeyViolation):
        hard_delete_merge(frame(SCHEMA, (1, None, "keyless")), stage, KEY)
    with pytest.raises(MassDeletion):
        hard_delete_merge(frame(SCHEMA), stage, KEY, max_deleted_share=0.5)
    assert_same_rows(spark.table(stage), table("twin").read())
    assert not spark.catalog.tableExists(f"{stage}_deleted_rows")
