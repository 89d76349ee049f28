"""Entity resolution jobs that match the same customer across different IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakesync.functions.contacts import (
    address_forms,
    blank_to_null,
    email_forms,
    normalize_case,
    name_forms,
    phone_forms,
)
from lakesync.jobs.tables import CUSTOMER_KEY, PLACEHOLDER_PHONE
from lakesync.jobs.workspace import Workspace
from lakesync.operators.identity import cluster_by_identifiers, find_rekeyed_rows
from lakesync.operators.matching import (
    Forms,
    prepare_match_records,
    fit_match_model,
    resolve_people,
)
from lakesync.sources.inline import create_inline_dataframe

# Fields that members of the same household may share.
HOUSEHOLD_FIELDS = ("email", "phone_number", "address")


def rekeyed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match customers missing from the source to new IDs with the same name and address."""
    workspace = Workspace(spark, data_dir)
    match_cols = [
        blank_to_null(normalize_case(col(name)))
        for name in ("first_name", "last_name", "address")
    ]
    pairs = find_rekeyed_rows(
        workspace.input("customers"),
        workspace.input("customers_target"),
        CUSTOMER_KEY,
        match_cols,
    )
    return pairs.toDF("old_customer_id", "new_customer_id", "unambiguous")


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs into connected components linked by shared email addresses or phone numbers."""
    contacts = [
        blank_to_null(normalize_case(col("email"))),
        blank_to_null(col("phone_number"), PLACEHOLDER_PHONE),
    ]
    return cluster_by_identifiers(
        Workspace(spark, data_dir).input("customers"), CUSTOMER_KEY, contacts
    )


def fuzzy_customer_matching(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    probability: float = 0.9,
) -> DataFrame:
    """Resolve each distinct source and target record to a person, regardless of its ID.

    A source record whose ``main_customer_id`` differs from its own ID should be merged into that
    customer instead of inserted. The learned weights are written to the ``match_weights`` table.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    normalizers = customer_match_normalizers()
    records = prepare_match_records(
        workspace.input("customers"),
        workspace.input("customers_target"),
        CUSTOMER_KEY,
        normalizers,
    )
    model = fit_match_model(records, CUSTOMER_KEY, normalizers, HOUSEHOLD_FIELDS)
    weights = [
        (model.prior, field, *level_weights)
        for field, level_weights in model.weights.items()
    ]
    schema = (
        "prior double, field string, equal double, similar double, different double"
    )
    workspace.table("match_weights").replace(
        create_inline_dataframe(spark, weights, schema)
    )
    return resolve_people(records, CUSTOMER_KEY, model, probability).withColumnRenamed(
        "main_key", "main_customer_id"
    )


def customer_match_normalizers() -> Forms:
    """Return each customer field's normalization expressions for exact and fuzzy matching."""
    return {
        "first_name": name_forms(col("first_name")),
        "last_name": name_forms(col("last_name")),
        "email": email_forms(col("email")),
        "phone_number": phone_forms(
            blank_to_null(col("phone_number"), PLACEHOLDER_PHONE)
        ),
        "address": address_forms(col("address")),
    }
