"""Small warehouse tables covering edge cases. All data is synthetic.

Values are drawn from small domains so that nulls, ties, duplicates, conflicts and cycles are common. The
tables satisfy only the constraints a real source guarantees, such as unique keys in the targets.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import sample_dir

TABLES = (
    "customers",
    "customers_target",
    "customer_snapshots",
    "customer_feed",
    "customer_landing",
    "claims",
    "claims_stage",
    "claims_stage_deleted_rows",
    "claim_classes",
    "claim_classes_stage",
    "class_codes",
)

ONE_MICROSECOND = timedelta(microseconds=1)

# Cutoff times used by the jobs, plus a time in New York's daylight saving gap.
TIME_BOUNDARIES = [
    datetime(2024, 3, 3),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 5, 15),
    datetime(2024, 5, 18, 14),
    datetime(2024, 5, 22),
    datetime(2024, 5, 25),
    datetime(2024, 5, 31),
    datetime(2024, 6, 1),
]
TIMES = [
    boundary + offset * ONE_MICROSECOND
    for boundary in TIME_BOUNDARIES
    for offset in (-1, 0, 1)
]

CUSTOMER_IDS = [-(2**63), -1, *range(40), 2**53 + 1]
CLAIM_IDS = [-(2**63), -101, -100, -1, *range(70, 130), 2**63 - 1]

CUSTOMER_VALUES = {
    "first_name": [None, "", "Ab", " ab ", "Ab", "Zoë", "Zoë", "￮", "\U0001f600"],
    "last_name": [None, "Quorvane", "quorvane ", "Quorvane", "Threlmock", "Vrandisk"],
    "email": [
        None,
        "",
        " ",
        *(f"{local_part}@x.example" for local_part in "aAbcdefghijklmnopqrstuvw"),
    ],
    "phone_number": [None, "", "+1-000-000-0000", "a@x.example", *map(str, range(90))],
    "address": [None, "", "1 Row, Town", "1 ROW, TOWN ", "1 Row, Town", '2 "Way"\n\t'],
    "source_time": [None, None, *TIMES[-5:]],
}
CLAIM_VALUES = {
    "customer_id": [None, 7, 7, 7, 999, *CUSTOMER_IDS[:12]],
    "parent_claim_id": [None, 5, *CLAIM_IDS],
    "claimant_name": [
        None,
        "",
        " ",
        "Ab",
        "Ab Cd",
        "Ab  Cd",
        " Ab",
        "A B C",
        "İÇ ÉÑ",
        "A B",
    ],
    "claim_status": [
        None,
        "",
        "open",
        "denied",
        "Denied",
        "draft",
        " DRAFT ",
        "draft\t",
    ],
    "loss_date": [
        None,
        date(1999, 12, 31),
        *(date(2023, month, 1) for month in range(1, 13)),
    ],
    "paid_amount": [
        None,
        Decimal("0.00"),
        Decimal("-0.01"),
        Decimal("999999999999.99"),
    ],
    "notes": [None, "", " ", "ñ'\"" * 12_000],
    "modified_time": [None, *TIMES],
}
CLASS_VALUES = {
    "class_code": [None, "", "A1", "A1", "a1", "B2", "ZZ"],
    "weight": [None, 0.0, -0.0, 0.5, float("nan"), float("inf")],
    "flags": [
        None,
        [],
        [None],
        ["a", "b"],
        ["b", "a"],
        ["a", None],
        [None, "a"],
        ["a", "a", "b"],
    ],
    "review": [
        None,
        *(
            {"team": team, "grade": grade}
            for team in (None, "t")
            for grade in (None, 1)
        ),
    ],
}

# Deliberately malformed and borderline lines.
CSV_LINES = [
    "",
    " ",
    "customer_id,first_name",
    "customer_id",
    "1,,,,,,",
    "1,,,,,",
    "1,,,,,,,",
    '"1","","a""b","c,d"," e ",f"g,"2024-02-29 23:59:59"',
    '1,"open,b,c,d,e,',
    '1,"a"b,b,c,d,e,',
    '1,"a" ,b,c,d,e,',
    '1, "a,b",c,d,e,',
    '1,"""",a"",""",""",d,"line\nbreak",""',
    '1,a,b,c,d,e,"',
    '1,a,b,c,d,e,,"x',
    "1,a\\,b,c,d,e,2024-03-10 02:30:00",
    '1,a,b,c,d,"' + 'x""' * 30_000 + '",',
    *(
        f"{invalid_id},a,b,c,d,e,"
        for invalid_id in ("", "-1", "+1", " 1", "1.0", "١", "1\n", "9" * 19)
    ),
    *(f"{valid_id},a,b,c,d,e," for valid_id in ("007", "9" * 18)),
]
BAD_TIMES = [
    "2023-02-29 00:00:00",
    "2024-05-01 24:00:00",
    "2024-05-01 23:59:60",
    "2024-5-01 00:00:00",
    "2024-05-01T00:00:00",
    "2024-05-01 00:00:00 ",
    "2024-05-01 00:00:00\n",
    "2024-05-01 00:00:00.5",
    "0000-01-01 00:00:00",
    "2024-05-01",
]
JSON_LINES = [
    "",
    "null",
    "[{ID, TIME}]",
    "{ID, TIME} x",
    "{ID, TIME}{ID, TIME}",
    "{ID, TIME},{ID, TIME}",
    "{ID, TIME}]",
    "{ID, TIME},1]",
    "{ID, TIME",
    "{ID}",
    "{TIME}",
    " {TIME, ID}\t",
    '{ID, "source_time": null}',
    '{ID, TIME, "email": 5}',
    '{ID, TIME, "email": true}',
    '{ID, TIME, "email": ["a"]}',
    '{ID, TIME, "email": {}}',
    "{ID, TIME, 'email': 'a'}",
    '{ID, TIME, "email": "", "address": null, "first_name": "\\u00e9\\ud83d\\ude00\\n"}',
    '{ID, TIME, "EMAIL": 5, "extra": {"customer_id": "x", "list": [1e400, 2]}}',
    *(
        f'{{"customer_id": {value}, TIME}}'
        for value in ('"501"', "502.0", "5e2", "true", "null", 2**63, 2**63 - 1, -503)
    ),
]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write all edge-case tables to ``output_dir`` and return its path."""
    return _write(output_dir, _EdgeCaseGenerator(seed).tables())


def write_empty_tables(output_dir: Path) -> str:
    """Write an empty version of every table to ``output_dir`` and return its path."""
    return _write(output_dir, dict.fromkeys(TABLES, []))


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write the given rows, filling missing columns with null. All other tables are written empty."""
    return _write(output_dir, {name: tables.get(name, []) for name in TABLES})


def _write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = pq.read_schema(f"{sample_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        customers = [self.row(CUSTOMER_VALUES, customer_id=key) for key in CUSTOMER_IDS]
        claims = [self.row(CLAIM_VALUES, claim_id=key) for key in CLAIM_IDS]
        classes = [
            self.row(CLASS_VALUES, claim_id=key, class_seq=seq)
            for key in CLAIM_IDS
            for seq in (0, 1)
        ]
        source_claims = [
            {**row, "intake_channel": self.choice([None, "web"])} for row in claims
        ]
        stage_domains = {**CLAIM_VALUES, "modified_time": [None, *TIMES[:-6]]}
        staged_claims = [
            (
                row
                if row["modified_time"] in stage_domains["modified_time"]
                else self.row(stage_domains, claim_id=row["claim_id"])
            )
            for row in self.some(claims, CLAIM_VALUES)
        ]
        soft_delete_audit = {
            "inserted_time": TIMES,
            "updated_time": TIMES,
            "operation": ["inserted", "updated", "deleted", "Deleted", ""],
            "is_deleted": [False, False, True],
        }
        hard_delete_audit = {
            "review_queue": [None, "q"],
            "is_deleted": [0, 0, 0, 1, 2],
            "row_inserted_time": TIMES[:6],
            "row_updated_time": TIMES,
        }
        deleted_claims = self.choices(claims, k=90) + [claims[5]] * 30
        codes = [("A1", "first", True), ("B2", "second", False)]
        return {
            "customers": self.extract(customers, CUSTOMER_VALUES, ["customer_id"]),
            "customers_target": [
                self.row(soft_delete_audit, **row)
                for row in self.some(customers, CUSTOMER_VALUES)
            ],
            "customer_snapshots": self.snapshots(customers),
            "customer_feed": self.feed(customers),
            "customer_landing": self.landing(),
            "claims": self.repeated(self.some(source_claims, CLAIM_VALUES)),
            "claims_stage": [
                self.row(hard_delete_audit, **row) for row in staged_claims
            ],
            "claims_stage_deleted_rows": self.repeated(
                [
                    self.row(hard_delete_audit, **row)
                    for row in self.some(deleted_claims, CLAIM_VALUES)
                ]
            ),
            "claim_classes": self.extract(
                classes, CLASS_VALUES, ["claim_id", "class_seq"]
            ),
            "claim_classes_stage": [
                self.row(hard_delete_audit, **row)
                for row in self.some(classes, CLASS_VALUES)
            ],
            "class_codes": [
                dict(zip(("class_code", "class_group", "is_active"), code))
                for code in codes
            ],
        }

    def row(self, domains: dict[str, list], **overrides) -> dict:
        return {
            **{name: self.choice(values) for name, values in domains.items()},
            **overrides,
        }

    def edited(self, row: dict, domains: dict[str, list], chance: float = 0.3) -> dict:
        column_name = self.choice(list(domains))
        return (
            {**row, column_name: self.choice(domains[column_name])}
            if self.random() < chance
            else row
        )

    def some(
        self, rows: list[dict], domains: dict[str, list], fraction: float = 0.8
    ) -> list[dict]:
        return [self.edited(row, domains) for row in rows if self.random() < fraction]

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 12
        return self.sample(rows, len(rows))

    def extract(
        self, rows: list[dict], domains: dict, key: list[str], fraction: float = 0.7
    ) -> list[dict]:
        sampled_rows = self.some(rows, domains, fraction)
        conflicting_rows = [
            self.edited(row, domains, chance=1)
            for row in self.choices(sampled_rows, k=len(sampled_rows) // 4)
        ]
        null_key_rows = [
            {**row, self.choice(key): None} for row in self.sample(rows, 4)
        ]
        return self.repeated(sampled_rows + conflicting_rows + null_key_rows)

    def snapshots(self, customers: list[dict]) -> list[dict]:
        rows = [
            {
                **customers[0],
                "customer_id": None,
                "snapshot_time": datetime(2024, 5, self.randint(20, 30), 6),
            }
        ]
        for day in range(22, 30):
            snapshot = self.extract(
                customers,
                CUSTOMER_VALUES,
                ["customer_id"],
                self.choice([0.5, 0.85, 0.95]),
            )
            rows += [
                {**row, "snapshot_time": datetime(2024, 5, day, 12)} for row in snapshot
            ]
        return self.sample(rows, len(rows))

    def feed(self, customers: list[dict]) -> list[dict]:
        change_types = ["insert", "delete", "Delete", ""] + [
            "update_preimage",
            "update_postimage",
        ] * 3
        lags = [
            timedelta(hours=1),
            timedelta(hours=1) + ONE_MICROSECOND,
            -ONE_MICROSECOND,
            1500 * ONE_MICROSECOND,
            timedelta(days=400),
        ]
        skewed_customers = (
            customers
            + [customers[9]] * 25
            + [{**customers[0], "customer_id": None}] * 3
        )
        rows = []
        for change_id in self.sample(range(-50, 900), 600):
            metadata_domains = {
                "change_type": change_types,
                "commit_version": range(30),
                "commit_time": TIMES,
            }
            row = self.row(
                metadata_domains,
                change_id=change_id,
                **self.edited(self.choice(skewed_customers), CUSTOMER_VALUES),
            )
            rows.append({**row, "arrived_time": row["commit_time"] + self.choice(lags)})
        return self.repeated(rows)

    def landing(self) -> list[dict]:
        lines = [
            ("a.csv", line)
            for line in CSV_LINES + [f"1,a,b,c,d,e,{time}" for time in BAD_TIMES]
        ]
        for key, line in enumerate(JSON_LINES, start=100):
            line = line.replace("ID", f'"customer_id": {key}')
            lines.append(
                ("b.json", line.replace("TIME", '"source_time": "2024-06-02 00:00:00"'))
            )
        for time in BAD_TIMES + ["2024-05-31 00:00:00", "2024-06-01 00:00:00"] * 30:
            record = self.row(
                CUSTOMER_VALUES, customer_id=self.choice(CUSTOMER_IDS), source_time=time
            )
            lines.append(("c.json", json.dumps(record)))
        lines += [
            (name, line)
            for name in ("a.CSV", "b.json.bak", "")
            for _, line in self.sample(lines, 3)
        ]
        lines = self.repeated(lines) + [("again.csv", line) for line in CSV_LINES]
        rows = [
            {
                "line_id": index - 5,
                "file_name": name,
                "landed_time": self.choice(TIMES),
                "raw_line": line,
            }
            for index, (name, line) in enumerate(lines)
        ]
        return self.sample(rows, len(rows))
