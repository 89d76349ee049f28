"""Tests for the CLI, run in the shared test Spark session."""

from datetime import datetime, timedelta

import pytest

from lakesync import Layout
from lakesync.cli.main import build_parser, main
from lakesync.functions.times import utc_now
from lakesync.jobs.registry import discover_jobs
from tests.support import assert_same_rows, sample_dir


@pytest.fixture
def extract(frame, tmp_path):
    def write_extract(name, *rows):
        frame("id int, name string", *rows).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_extract


def test_sync_inspect_clone_and_restore_table(spark, extract, table, tmp_path, capsys):
    stage, clone = table("stage"), table("copy")
    assert (
        main(
            [
                "hard-sync",
                extract("monday", (1, "a"), (2, "b")),
                stage.location,
                "--key",
                "id",
            ]
        )
        == 0
    )
    assert (
        main(["hard-sync", extract("tuesday", (1, "z")), stage.location, "--key", "id"])
        == 0
    )
    assert "updated -> 1, deleted -> 1" in capsys.readouterr().out

    output_path = str(tmp_path / "changes")
    assert (
        main(
            [
                "--output",
                output_path,
                "changes",
                stage.location,
                "--key",
                "id",
                "--after",
                "0",
            ]
        )
        == 0
    )
    expected = [("update_preimage", "a"), ("update_postimage", "z"), ("delete", "b")]
    assert_same_rows(
        spark.read.parquet(output_path).select("change_type", "name"), expected
    )

    assert main(["clone", stage.location, clone.location, "--shallow"]) == 0
    assert main(["restore", stage.location, "0"]) == 0
    assert_same_rows(stage.read().select("name"), [("a",), ("b",)])
    assert_same_rows(clone.read().select("name"), [("z",)])

    capsys.readouterr()
    assert main(["history", stage.location]) == 0
    assert main(["show", stage.location, "--version", "1"]) == 0
    stdout = capsys.readouterr().out
    assert stdout.index("restore") < stdout.index("load") < stdout.index("z|")


def test_soft_sync_applies_ignore_and_run_time_options(extract, table):
    source, target = table("source"), table("target")
    sync_args = [
        "soft-sync",
        source.location,
        target.location,
        "--key",
        "id",
        "--ignore",
        "name",
        "--run-time",
    ]
    main(["adopt", extract("monday", (1, "a"), (2, "b")), source.location])
    main([*sync_args, "2024-01-01"])
    main(["adopt", extract("tuesday", (1, "z")), source.location])
    main([*sync_args, "2024-01-02"])
    expected = [
        ("a", "inserted", datetime(2024, 1, 1)),
        ("b", "deleted", datetime(2024, 1, 2)),
    ]
    assert_same_rows(
        target.read().select("name", "operation", "updated_time"), expected
    )


def test_compact_and_rearrange_preserve_all_rows(frame, table):
    rows = [(1, "a"), (2, "b"), (3, "b")]
    log = table("log")
    for row in rows:
        log.append(frame("id int, name string", row))
    assert main(["compact", log.location]) == 0
    assert len(log.version().paths) == 2
    assert (
        main(
            [
                "rearrange",
                log.location,
                "--bucket-by",
                "id",
                "--buckets",
                "2",
                "--partition-by",
                "name",
            ]
        )
        == 0
    )
    assert log.version().layout == Layout.bucketed("id", 2, partition_by="name")
    assert_same_rows(log.read(), rows)


def test_duplicate_keys_exit_nonzero_unless_quarantined(extract, table):
    sync_args = [
        "hard-sync",
        extract("conflicting", (1, "a"), (1, "b")),
        table("stage").location,
        "--key",
        "id",
    ]
    assert main(sync_args) == 1
    assert main([*sync_args, "--quarantine"]) == 0
    assert table("stage_quarantine").read().count() == 2


def test_job_accepts_parameters_as_cli_options(spark, table, tmp_path):
    job_args = [
        "job",
        "update_where",
        sample_dir("sf0.001"),
        "--work-dir",
        str(tmp_path),
        "--new-name",
        "Xy",
    ]
    assert main(job_args) == 0
    assert not table("customers").read().filter("last_name = 'Xy'").isEmpty()


def test_every_job_has_subcommand_with_run_time_defaulting_to_now():
    parser = build_parser()
    for name, job in discover_jobs().items():
        options = parser.parse_args(["job", name, "inputs"])
        assert options.command is job
        assert utc_now() - getattr(options, "run_time", utc_now()) < timedelta(
            minutes=1
        )
