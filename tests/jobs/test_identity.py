"""Test identity resolution against brute-force results and synthetic data with known ground truth."""

import random
from collections import defaultdict
from itertools import combinations
from math import exp, log

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakesync.jobs.customers.identity import (
    HOUSEHOLD_FIELDS,
    customer_match_normalizers,
    customer_identity_clusters,
    fuzzy_customer_matching,
)
from lakesync.jobs.tables import CUSTOMER_ATTRIBUTES, PLACEHOLDER_PHONE
from lakesync.jobs.workspace import Workspace
from lakesync.operators.matching import (
    prepare_match_records,
    fit_match_model,
    resolve_people,
)
from tests.support import assert_same_rows, find_connected_groups, run_sql, sample_dir

RECORD_COLUMNS = ", ".join(["customer_id", *CUSTOMER_ATTRIBUTES])
RETURNING, HOUSEMATE = 10_000, 20_000


def test_clusters_match_connected_components_of_shared_contacts(spark, data_dir):
    sql = "SELECT customer_id, lower(trim(email, ' ')), phone_number FROM customers WHERE customer_id IS NOT NULL"
    edges = []
    for key, email, phone in run_sql(data_dir, sql)[1]:
        edges.append((key, ("email", email) if email else key))
        edges.append(
            (key, ("phone", phone) if phone and phone != PLACEHOLDER_PHONE else key)
        )
    clusters = [
        [node for node in component if isinstance(node, int)]
        for component in find_connected_groups(edges)
    ]
    expected = [
        (key, min(cluster), len(cluster)) for cluster in clusters for key in cluster
    ]
    assert_same_rows(customer_identity_clusters(spark, data_dir), expected)


def test_matching_returns_each_distinct_record_once(spark, data_dir):
    expected = run_sql(
        data_dir,
        f"SELECT {RECORD_COLUMNS} FROM customers UNION SELECT {RECORD_COLUMNS} FROM customers_target",
    )[1]
    assert_same_rows(
        fuzzy_customer_matching(spark, data_dir).select(*RECORD_COLUMNS.split(", ")),
        expected,
    )


def test_matching_produces_same_clusters_as_all_pairs_scoring(spark):
    workspace = Workspace(spark, sample_dir("sf0.001"))
    normalizers = customer_match_normalizers()
    source_df = workspace.input("customers")
    target_df = workspace.input("customers_target")
    records_df = prepare_match_records(source_df, target_df, "customer_id", normalizers)
    model = fit_match_model(records_df, "customer_id", normalizers, HOUSEHOLD_FIELDS)
    rows = {row[:6]: row for row in records_df.collect()}

    def log_odds(left, right):
        def matches_by_level(field):
            columns = (f"_form{level}_{field}" for level in range(2))
            return [
                *(
                    rows[left][col] is not None and rows[left][col] == rows[right][col]
                    for col in columns
                ),
                True,
            ]

        return model.log_odds(
            [matches_by_level(field).index(True) for field in normalizers]
        )

    matches = [pair for pair in combinations(rows, 2) if log_odds(*pair) >= log(9)]
    clusters = defaultdict(dict)
    for row in resolve_people(records_df, "customer_id", model, 0.9).collect():
        clusters[row.person_id][row[:6]] = row.match_probability
    assert matches
    assert set(map(frozenset, clusters.values())) == find_connected_groups(
        [*matches, *zip(rows, rows)]
    )
    for probabilities in clusters.values():
        [canonical_record] = [
            record
            for record, probability in probabilities.items()
            if probability is None
        ]
        for record in probabilities.keys() - {canonical_record}:
            assert probabilities[record] == pytest.approx(
                1 / (1 + exp(-log_odds(record, canonical_record)))
            )


def test_strict_normalization_match_implies_loose_match(frame):
    df = frame("customer_id int, address string", (1, "1 Row, Town"), (2, "1 Row Town"))
    records_df = prepare_match_records(
        df,
        df.limit(0),
        "customer_id",
        {"address": customer_match_normalizers()["address"]},
    )
    assert [
        records_df.select(f"_form{level}_address").distinct().count()
        for level in range(2)
    ] == [2, 2]


def test_matches_rekeyed_customers_without_merging_housemates(spark, tmp_path):
    # All customer data is synthetic. The model never sees the ground-truth ID mapping.
    rng = random.Random(5)
    names = ["".join(rng.choices("bdgklmnprstvaeiou", k=7)).title() for _ in range(120)]

    def generate_customer(key):
        first, last = rng.sample(names, 2)
        email = f"{first}.{last}{rng.randrange(100)}@x.example"
        phone = f"+1-100-{rng.randrange(10**7):07d}"
        address = f"{rng.randrange(9999)} {rng.choice(names)} Row, Orvanby"
        return dict(
            zip(RECORD_COLUMNS.split(", "), (key, first, last, email, phone, address))
        )

    def perturb_record(row):
        field = rng.choice(CUSTOMER_ATTRIBUTES)
        return {
            **row,
            field: rng.choice(
                [
                    row[field].upper(),
                    row[field] + "e",
                    None,
                    generate_customer(0)[field],
                ]
            ),
        }

    target = [generate_customer(key) for key in range(2000)]
    retained = [
        perturb_record(row) if rng.random() < 0.3 else row for row in target[200:]
    ]
    rekeyed = [
        {**perturb_record(row), "customer_id": RETURNING + row["customer_id"]}
        for row in target[:200]
    ]
    housemates = [
        {
            **generate_customer(HOUSEMATE + row["customer_id"]),
            "email": row["email"],
            "address": row["address"],
        }
        for row in target[200:400]
    ]
    pq.write_table(pa.Table.from_pylist(target), tmp_path / "customers_target.parquet")
    pq.write_table(
        pa.Table.from_pylist(retained + rekeyed + housemates),
        tmp_path / "customers.parquet",
    )

    matches = (
        fuzzy_customer_matching(spark, str(tmp_path))
        .filter("customer_id != main_customer_id")
        .collect()
    )
    true_positives = [
        row for row in matches if row.customer_id == RETURNING + row.main_customer_id
    ]
    assert len(true_positives) >= 0.95 * len(rekeyed)
    assert len(true_positives) >= 0.95 * len(matches)
