"""Tests for name parsing and contact normalization. All data is synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from lakesync.functions.contacts import (
    address_forms,
    email_forms,
    email_from_names,
    name_forms,
    name_part,
    phone_forms,
)
from tests.support import assert_same_rows


def test_splits_names_on_single_spaces_and_builds_email(frame):
    expected = [
        ("Ab Cd", "Ab", "Cd", "ab.cd@cd.com"),
        ("Ab Cd Ef", "Ab", "Cd", "ab.cd@cd.com"),
        ("Ab", "Ab", None, "ab@com"),
        ("Ab  Cd", "Ab", "", "ab.@.com"),
        ("", "", None, "@com"),
        (None, None, None, "@com"),
    ]
    names_df = frame("name string", *[row[:1] for row in expected])
    first_name = name_part(col("name"), 0)
    last_name = name_part(col("name"), 1)
    assert_same_rows(
        names_df.select(
            "name", first_name, last_name, email_from_names(first_name, last_name)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("forms", "one", "other", "expected"),
    [
        (name_forms, "Zoë", " ZOË", [True, True]),
        (name_forms, "Dorvin", "Dorven", [False, True]),
        (name_forms, "Dorvin", "Caskia", [False, False]),
        (email_forms, "A.B@x.example ", "a.b@x.example", [True, True]),
        (email_forms, "a.b+shop@x.example", "ab@y.example", [False, True]),
        (phone_forms, "+1-100-555-0100", "1 (100) 555 0100", [True, True]),
        (phone_forms, "+1-100-555-0100", "555-0100", [False, True]),
        (
            address_forms,
            "1 Eskwith Row, Orvanby",
            "1 eskwith row,orvanby",
            [True, True],
        ),
        (address_forms, "1 Eskwith Row, Orvanby", "1 Eskwith Row", [False, True]),
    ],
)
def test_strict_and_loose_normalization(spark, forms, one, other, expected):
    matches = [left == right for left, right in zip(forms(lit(one)), forms(lit(other)))]
    assert list(spark.range(1).select(*matches).first()) == expected
