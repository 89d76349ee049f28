"""Tests for the synthetic customer data generator."""

import re
from collections import Counter
from datetime import datetime

from lakesync.sources.generator import CITIES, STREETS, ZIP_CODES, generate_customers
from tests.support import assert_same_rows, to_multiset

TIME = datetime(2024, 1, 1)


def test_generated_values_match_expected_formats(spark):
    customers = generate_customers(spark, 500, TIME).collect()
    assert sorted(row.customer_id for row in customers) == list(range(500))
    for row in customers:
        assert (
            row.email == f"{row.first_name}.{row.last_name}@{row.last_name}.com".lower()
        )
        assert re.fullmatch(r"\+1-[1-9]\d\d-[1-9]\d\d-[1-9]\d{3}", row.phone_number)
        street, city, zip_code = re.fullmatch(
            r"[1-9]\d{2,3} (.+), (.+), (\d{5})", row.address
        ).groups()
        assert street in STREETS and city in CITIES and zip_code in ZIP_CODES
        assert row.source_time == TIME


def test_names_are_sampled_uniformly_and_independently(spark):
    name_counts = Counter(
        generate_customers(spark, 20_000, TIME)
        .select("first_name", "last_name")
        .collect()
    )
    assert len(name_counts) == 100
    assert all(140 < count < 260 for count in name_counts.values())


def test_output_depends_on_seed_but_not_partition_count(spark):
    df = generate_customers(spark, 100, TIME, seed=1, partitions=1)
    assert_same_rows(generate_customers(spark, 100, TIME, seed=1, partitions=7), df)
    assert to_multiset(generate_customers(spark, 100, TIME, seed=2)) != to_multiset(df)
