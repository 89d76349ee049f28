"""Test the tables that jobs persist in their work directory and how the jobs behave on rerun."""

from pathlib import Path

import pytest

from lakesync.jobs.customers.custody import ERASED_TABLES
from lakesync.jobs.registry import discover_jobs, load_reference_sql
from tests.support import (
    Outage,
    assert_matches_sql,
    assert_same_rows,
    outage_at_commit,
    run_sql,
)

JOBS = discover_jobs()

# Each entry is (job name, side table it writes, reference SQL for a subset of that table's columns).
SIDE_TABLES = [
    (
        "soft_delete_sync",
        "customers_target_quarantine",
        """SELECT *, if(customer_id IS NULL, 'null_key', 'conflicting_key') AS quarantine_reason
           FROM (SELECT DISTINCT * FROM customers)
           QUALIFY customer_id IS NULL OR count(*) OVER (PARTITION BY customer_id) > 1""",
    ),
    (
        "composite_key_sync",
        "claim_classes_stage_deleted_rows",
        """SELECT claim_id, class_seq, flags, 1 AS is_deleted, TIMESTAMP '2024-06-01' AS row_updated_time
           FROM claim_classes_stage ANTI JOIN claim_classes USING (claim_id, class_seq)""",
    ),
    *(
        (
            job,
            "claims_stage_deleted_rows",
            """SELECT claim_id, notes FROM claims_stage_deleted_rows
               UNION ALL SELECT claim_id, notes FROM claims_stage ANTI JOIN claims USING (claim_id)""",
        )
        for job in ("curated_stage_load", "partition_scoped_sync")
    ),
    (
        "stream_landing_ingest",
        "landed_lines",
        """SELECT raw_line, min(line_id) AS line_id, arg_min(file_name, line_id) AS file_name
           FROM customer_landing WHERE raw_line <> '' GROUP BY raw_line""",
    ),
]

IDEMPOTENT_JOBS = [
    "composite_key_sync",
    "customer_table_load",
    "deleted_rows_history",
    "external_table_handover",
    "incremental_joined_table",
    "insert_rows_by_name",
    "landing_csv_load",
    "landing_json_upsert",
    "soft_delete_migration",
    "soft_sync_ignoring_source_time",
    "soft_target_bootstrap",
    "upsert_with_schema_evolution",
    "watermark_incremental_load",
]


@pytest.mark.parametrize(
    ("job", "name", "sql"), SIDE_TABLES, ids=[entry[0] for entry in SIDE_TABLES]
)
def test_side_table_matches_reference_sql(
    spark, awkward_dir, table, tmp_path, job, name, sql
):
    JOBS[job](spark, awkward_dir, str(tmp_path))
    columns, _ = run_sql(awkward_dir, sql)
    assert_matches_sql(table(name).read().select(*columns), awkward_dir, sql)


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run_rows = JOBS[job](spark, awkward_dir, str(tmp_path)).collect()
    assert_same_rows(JOBS[job](spark, awkward_dir, str(tmp_path)), first_run_rows)


def test_partition_scoped_sync_rewrites_no_partitions_on_rerun(
    spark, awkward_dir, tmp_path
):
    assert (
        not JOBS["partition_scoped_sync"](spark, awkward_dir, str(tmp_path))
        .filter("rewritten")
        .isEmpty()
    )
    assert (
        JOBS["partition_scoped_sync"](spark, awkward_dir, str(tmp_path))
        .filter("rewritten")
        .isEmpty()
    )


def test_generated_customer_count_matches_source_row_count(spark, data_dir):
    expected_ids_sql = "SELECT row_number() OVER () - 1 AS customer_id FROM customers"
    assert_matches_sql(
        JOBS["customer_datagen"](spark, data_dir).select("customer_id"),
        data_dir,
        expected_ids_sql,
    )


@pytest.mark.parametrize(
    "job", ["cascade_delete", "fuzzy_customer_matching", "rekeyed_customers"]
)
def test_job_cleans_up_scratch_directories(spark, awkward_dir, tmp_path, job):
    JOBS[job](
        spark,
        awkward_dir,
        **({"work_dir": str(tmp_path)} if job == "cascade_delete" else {})
    ).collect()
    assert (
        list(Path(spark.conf.get("spark.checkpoint.dir")).glob("lakesync-scratch-*"))
        == []
    )


def test_erasure_resumes_after_failure_and_purges_old_versions(
    spark, awkward_dir, table, tmp_path
):
    def run_erasure():
        return JOBS["customer_erasure"](spark, awkward_dir, str(tmp_path))

    # The first four commits initialize the target from existing data, store the IDs and erase their tombstones.
    with outage_at_commit(4), pytest.raises(Outage):
        run_erasure()
    assert_matches_sql(
        run_erasure(), awkward_dir, load_reference_sql(JOBS["customer_erasure"])
    )
    histories = [table(name).history() for name in ERASED_TABLES]
    assert [len(history) for history in histories] == [1] * len(ERASED_TABLES)
    run_erasure()
    assert [table(name).history() for name in ERASED_TABLES] == histories
