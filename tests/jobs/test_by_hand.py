"""Job tests with one or two hand-written rows per business rule. All data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lakesync.jobs.registry import discover_jobs
from tests.awkward import write_tables
from tests.support import assert_same_rows

MON, TUE, WED, THU = (datetime(2024, 5, day) for day in (20, 21, 22, 23))
RUN = datetime(2024, 6, 1)
AFTER_RUN = datetime(2024, 6, 1, 0, 0, 1)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, *work_dir, **tables):
        (tmp_path / "inputs").mkdir()
        return discover_jobs()[name](
            spark, write_tables(tmp_path / "inputs", **tables), *map(str, work_dir)
        )

    return run_job


def test_reconciliation_requires_matching_counts_sums_and_keys(run):
    jan = date(2024, 1, 9)
    feb = date(2024, 2, 9)
    mar = date(2024, 3, 9)
    one = Decimal(1)
    two = Decimal(2)
    columns = "claim_id loss_date paid_amount"
    claims = rows(
        columns,
        (1, jan, one),
        (1, jan, one),
        (2, feb, one),
        (3, None, None),
        (5, mar, one),
    )
    stage = rows(columns, (1, jan, one), (2, feb, two), (4, None, None), (5, feb, one))
    expected = [
        ("2024-01", 1, 1, 1, 1, 0, 0, True),
        ("2024-02", 1, 2, 1, 3, 0, 0, False),
        ("2024-03", 1, 0, 1, 0, 0, 0, False),
        ("unknown", 1, 1, 0, 0, 1, 1, False),
        ("total", 4, 4, 3, 4, 1, 1, False),
    ]
    assert_same_rows(
        run("load_reconciliation", claims=claims, claims_stage=stage), expected
    )


def test_schema_drift_reports_column_positions_and_non_null_counts(run):
    claims = rows(
        "claim_id claim_status intake_channel",
        (1, "", "web"),
        (1, "", "web"),
        (2, None, None),
    )
    classes = rows(
        "weight flags review",
        (float("nan"), [], {"team": None, "grade": None}),
        (None, None, None),
    )
    report_df = run(
        "schema_drift_report",
        claims=claims,
        claims_stage=rows("claim_id", (1,)),
        claim_classes=classes,
    )
    expected = [
        ("claims_stage", "claim_status", "both", 5, 2, 2, 0),
        ("claims_stage", "intake_channel", "source_only", 10, None, 2, None),
        ("claims_stage", "review_queue", "target_only", None, 10, None, 0),
        ("claim_classes_stage", "weight", "both", 4, 4, 1, 0),
        ("claim_classes_stage", "flags", "both", 5, 5, 1, 0),
        ("claim_classes_stage", "review", "both", 6, 6, 1, 0),
    ]
    assert_same_rows(
        report_df.filter(report_df.column_name.isin([row[1] for row in expected])),
        expected,
    )


def test_stage_size_counts_earliest_deletion_unless_row_is_still_staged(run):
    columns = "claim_id row_inserted_time row_updated_time"
    stage = rows(columns, (1, MON, MON), (2, THU, THU))
    deleted = rows(columns, (1, MON, WED), (2, MON, TUE), (2, MON, TUE), (2, MON, WED))
    expected = [(MON.date(), 2, 0, 2), (TUE.date(), 0, 1, 1), (THU.date(), 1, 0, 2)]
    assert_same_rows(
        run("stage_size_by_day", claims_stage=stage, claims_stage_deleted_rows=deleted),
        expected,
    )


def test_audit_check_detects_each_violation_type(run):
    target = rows(
        "customer_id inserted_time updated_time operation is_deleted",
        (0, MON, RUN, "deleted", True),
        (1, TUE, MON, "updated", False),
        (2, MON, AFTER_RUN, "updated", False),
        (3, MON, TUE, "Deleted", True),
        (4, MON, TUE, "deleted", False),
        (5, MON, TUE, "inserted", False),
    )
    expected = [
        (1, "time_order"),
        (2, "future_time"),
        (3, "unknown_operation"),
        (3, "flag_mismatch"),
    ]
    expected += [(4, "flag_mismatch"), (5, "touched_insert")]
    assert_same_rows(run("audit_column_check", customers_target=target), expected)


def test_orphan_detection_uses_deletion_flag_not_operation(run):
    claims = rows(
        "claim_id customer_id paid_amount",
        (1, None, None),
        (2, 9, None),
        *[(3, 8, 5)] * 2,
        (4, 7, None),
    )
    target = rows(
        "customer_id updated_time operation is_deleted",
        (7, MON, "deleted", False),
        (8, TUE, "x", True),
    )
    expected = [
        (1, None, None, "no_customer", None),
        (2, 9, None, "unknown_customer", None),
    ]
    expected += [(3, 8, 5, "deleted_customer", TUE)]
    assert_same_rows(
        run("orphan_claims", claims=claims, customers_target=target), expected
    )


def test_class_validation_reports_first_failing_rule(run, table, tmp_path):
    codes = rows(
        "class_code class_group is_active", ("A", "fire", True), ("R", "flood", False)
    )
    expected = [
        (1, 1, "A", "fire", "ok"),
        (9, None, "A", "fire", "null_key"),
        (9, 1, "A", "fire", "conflicting_key"),
        (9, 1, None, None, "conflicting_key"),
        (9, 2, "a", None, "unknown_claim"),
        (1, 2, "a", None, "unknown_code"),
        (1, 3, "R", "flood", "retired_code"),
    ]
    classes = rows(
        "claim_id class_seq class_code weight",
        *((*row[:3], 0.0) for row in expected),
        (1, 1, "A", -0.0),
    )
    tables = {
        "claim_classes": classes,
        "claims": rows("claim_id", (1,), (1,)),
        "class_codes": codes,
    }
    assert_same_rows(run("validated_class_load", tmp_path, **tables), expected)
    assert [
        table(f"claim_classes_{name}").read().count()
        for name in ("curated", "quarantine")
    ] == [1, 6]


def test_classifies_changes_missed_by_watermark_load(run):
    columns = "claim_id modified_time notes"
    stage = rows(
        columns,
        (0, WED, "a"),
        (1, MON, "a"),
        (4, MON, "a"),
        (5, None, "a"),
        (6, TUE, "a"),
        (7, MON, "a"),
    )
    changes = [(2, None), (3, WED), (4, TUE), (5, MON), (6, TUE), (7, THU)]
    claims = rows(columns, (0, WED, "a"), *((*change, "b") for change in changes))
    expected = [
        (1, "deleted", None, MON),
        (2, "no_time", None, None),
        (3, "late_insert", WED, None),
    ]
    expected += [
        (4, "late_update", TUE, MON),
        (5, "late_update", MON, None),
        (6, "silent_update", TUE, TUE),
    ]
    assert_same_rows(
        run("watermark_missed_changes", claims=claims, claims_stage=stage), expected
    )


def test_rekey_detection_matches_only_active_customers_missing_from_source(run):
    columns = "customer_id first_name last_name address"
    existing = [
        (1, "Ab", False),
        (2, "Cd", False),
        (3, "Ef", True),
        (4, "", False),
        (5, "Gh", False),
    ]
    target = rows(
        f"{columns} is_deleted",
        *((key, name, "X", "Row", is_deleted) for key, name, is_deleted in existing),
    )
    incoming = [
        (11, " ab "),
        (11, "AB"),
        (12, "Cd"),
        (22, "Cd"),
        (13, "Ef"),
        (14, ""),
        (5, "Gh"),
        (15, "Gh"),
    ]
    source = rows(
        columns,
        *((key, name, "x", "ROW ") for key, name in incoming),
        (None, "Ab", "X", "Row"),
    )
    expected = [(1, 11, True), (2, 12, False), (2, 22, False)]
    assert_same_rows(
        run("rekeyed_customers", customers=source, customers_target=target), expected
    )


def test_counts_filled_cleared_and_replaced_values_per_column(run):
    columns = "claim_id notes claim_status"
    stage = rows(
        columns,
        (1, None, "open"),
        (2, "a", "open"),
        (3, "a", "open"),
        (4, "a", "open"),
        (5, "a", None),
    )
    claims = rows(
        columns,
        *[(1, "", "open")] * 2,
        (2, None, "Open"),
        (3, "a ", "open"),
        (4, "a", "open"),
        (6, "a", ""),
    )
    counts = {
        row[0]: row[1:]
        for row in run(
            "column_change_counts", claims=claims, claims_stage=stage
        ).collect()
    }
    assert (counts.pop("notes"), counts.pop("claim_status")) == (
        (4, 1, 1, 1, 2),
        (4, 0, 0, 1, 0),
    )
    assert list(counts.values()) == [(4, 0, 0, 0, 0)] * 6


# Customer 1 changes source_time, then name. Customer 2 starts with a duplicate key, then is absent for a day.
SNAPSHOTS = rows(
    "snapshot_time customer_id first_name source_time",
    *[(MON, 1, "a", None), (TUE, 1, "a", TUE), (WED, 1, "b", TUE), (THU, 1, "b", TUE)],
    *[
        (MON, 2, "z", None),
        (MON, 2, "c", MON),
        (WED, 2, "c", MON),
        (THU, 2, "c", MON),
        (TUE, None, "x", None),
    ],
)


def test_derives_change_feed_from_snapshot_diffs(run):
    feed_df = run("change_feed_from_versions", customer_snapshots=SNAPSHOTS)
    expected = [
        (0, MON, "insert", 1, "a", None),
        (0, MON, "insert", 2, "c", MON),
        (1, TUE, "update_preimage", 1, "a", None),
        (1, TUE, "update_postimage", 1, "a", TUE),
        (1, TUE, "delete", 2, "c", MON),
        (2, WED, "update_preimage", 1, "a", TUE),
        (2, WED, "update_postimage", 1, "b", TUE),
        (2, WED, "insert", 2, "c", MON),
    ]
    assert_same_rows(
        feed_df.drop("last_name", "email", "phone_number", "address"), expected
    )


def test_validity_period_closes_on_attribute_change_or_delete_but_not_timestamp_change(
    run,
):
    history_df = run("validity_history_from_snapshots", customer_snapshots=SNAPSHOTS)
    expected = [(1, "a", MON, WED, "changed"), (1, "b", WED, None, None)]
    expected += [(2, "c", MON, TUE, "deleted"), (2, "c", WED, None, None)]
    assert_same_rows(
        history_df.drop("last_name", "email", "phone_number", "address"), expected
    )


@pytest.mark.parametrize(
    ("job", "kind", "good", "bad"),
    [
        (
            "landing_csv_load",
            "csv",
            "1,a,b,,,,",
            {'1,"a,b,,,,': "bad_shape", "x,a,b,,,,": "bad_id"},
        ),
        (
            "landing_json_upsert",
            "json",
            '{"customer_id": 1, "source_time": "2024-05-20 00:00:00", "tier": 1, "tier": 2}',
            {
                '{"customer_id": 1': "bad_json",
                '{"customer_id": 1, "source_time": "never"}': "bad_time",
            },
        ),
    ],
)
def test_quarantines_invalid_lines_with_file_name_and_raw_text(
    run, table, tmp_path, job, kind, good, bad
):
    lines = [
        (line_id, f"branch{line_id}.{kind}", line)
        for line_id, line in enumerate([good, *bad])
    ]
    run(job, tmp_path, customer_landing=rows("line_id file_name raw_line", *lines))
    quarantine_df = (
        table(f"landed_{kind}_quarantine")
        .read()
        .select("line_id", "file_name", "raw_line", "verdict")
    )
    assert_same_rows(quarantine_df, [(*line, bad[line[2]]) for line in lines[1:]])
