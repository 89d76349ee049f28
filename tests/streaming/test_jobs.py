"""Batching, the order of arrival and restarts make no difference to any streaming job."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lakesync import Table
from lakesync.jobs.registry import discover_jobs, load_reference_sql
from lakesync.streaming.base import TableStream
from tests.support import Outage, assert_matches_sql, outage_at_commit

# Each job's input, how many tables one of its batches commits, and the table that it keeps.
STREAMS = {
    "stream_upsert": ("customer_feed", 2, "customers_current"),
    "stream_soft_delete_sync": ("customer_feed", 2, "customers_streamed"),
    "stream_deleted_rows_history": ("customer_feed", 1, "customer_deletions"),
    "stream_change_counts": ("customer_feed", 2, "change_counts"),
    "stream_validity_history": ("customer_feed", 2, "customer_periods"),
    "stream_column_audit": ("customer_feed", 2, "column_audit"),
    "stream_landing_ingest": ("customer_landing", 2, "landed_files"),
}
FILES = 4


class FileArrivalSimulator:
    """The awkward tables, of which one arrives file by file. Its rows are in random order."""

    def __init__(self, awkward_dir: str, folder: Path, name: str, order_by: str | None):
        self.data_dir = str(
            shutil.copytree(
                awkward_dir, folder, ignore=shutil.ignore_patterns(f"{name}.parquet")
            )
        )
        self._folder = folder / f"{name}.parquet"
        self._folder.mkdir()
        rows = pq.read_table(f"{awkward_dir}/{name}.parquet")
        self._rows = rows.sort_by(order_by) if order_by else rows

    def deliver(self, number: int) -> None:
        size = len(self._rows) // FILES + 1
        pq.write_table(
            self._rows.slice(number * size, size), self._folder / f"{number}.parquet"
        )


@pytest.mark.parametrize("name", STREAMS)
def test_late_rows_and_stops_within_and_after_a_batch(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job, (source, commits, kept) = discover_jobs()[name], STREAMS[name]
    deliveries = FileArrivalSimulator(
        awkward_dir, tmp_path / "inputs", source, order_by=None
    )

    def run():
        return job(spark, deliveries.data_dir, str(tmp_path / "work"))

    def assert_stored_table_is_current():
        stored = Table(spark, str(tmp_path / "work" / kept)).read()
        if name == "stream_validity_history":
            stored = stored.drop("commit_version", "end_version")
        assert_matches_sql(stored, deliveries.data_dir, load_reference_sql(job))

    run()
    deliveries.deliver(0)
    run()
    assert_stored_table_is_current()

    deliveries.deliver(1)
    with outage_at_commit(commits - 1), pytest.raises(
        StreamingQueryException, match=Outage.__name__
    ):
        run()

    deliveries.deliver(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match=Outage.__name__
    ):
        for kind in TableStream.__subclasses__():
            patch.setattr(kind, "apply", fail_after_batch(kind.apply, batch=2))
        run()
    assert_stored_table_is_current()

    deliveries.deliver(3)
    assert_matches_sql(run(), awkward_dir, load_reference_sql(job))
    assert_stored_table_is_current()


@pytest.mark.parametrize("name", ["stream_validity_history", "stream_column_audit"])
def test_batches_in_order_of_commit_build_on_what_is_settled(
    spark, awkward_dir, tmp_path, name
):
    job = discover_jobs()[name]
    deliveries = FileArrivalSimulator(
        awkward_dir, tmp_path / "inputs", "customer_feed", "commit_version"
    )
    for number in range(FILES):
        deliveries.deliver(number)
        result = job(spark, deliveries.data_dir, str(tmp_path / "work"))
        assert_matches_sql(result, deliveries.data_dir, load_reference_sql(job))


def fail_after_batch(apply, batch):
    """``apply``, made to fail once all tables hold a batch but Spark has not noted that yet."""

    def stopping(stream, rows, batch_id):
        apply(stream, rows, batch_id)
        if batch_id == batch:
            raise Outage(batch_id)

    return stopping
