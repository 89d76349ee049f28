"""Generate synthetic customer data at any scale for testing loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get, lit, pmod, xxhash64

from lakesync.functions.contacts import email_from_names
from lakesync.functions.times import timestamp

# Fictional names and places; none refers to a real person or address.
FIRST_NAMES = (
    "Adrevo",
    "Bilneth",
    "Caskia",
    "Dorvin",
    "Elzuna",
    "Fenrik",
    "Gavelle",
    "Hosmir",
    "Ilvara",
    "Jorleth",
)
LAST_NAMES = (
    "Kelmorath",
    "Lundrevik",
    "Marzovane",
    "Norquessa",
    "Ostrelkin",
    "Pellovar",
    "Quindaroth",
    "Ruskavell",
    "Solmerick",
    "Tavrenosk",
)
STREETS = (
    "Ambrel Walk",
    "Brisdow Lane",
    "Corveth Road",
    "Dunmarl Way",
    "Eskwith Row",
    "Farlix Close",
    "Gorsem Rise",
    "Hathrel Court",
    "Inverro Drive",
    "Jessop Quay",
)
CITIES = (
    "Kestavale",
    "Lormouth",
    "Mirrowick",
    "Nethersko",
    "Orvanby",
    "Pendrisk",
    "Quarlton",
    "Rethmoor",
    "Sulvaport",
    "Tarnwexe",
)
ZIP_CODES = (
    "00110",
    "00121",
    "00132",
    "00143",
    "00154",
    "00165",
    "00176",
    "00187",
    "00198",
    "00209",
)

ROWS_PER_TASK = 2_000_000


def generate_customers(
    spark: SparkSession,
    num_rows: int,
    source_time: datetime,
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``num_rows`` customers with sequential IDs starting at 0.

    Generated values are derived from a hash of the seed, ID and field name, so the output is
    deterministic regardless of partitioning or task retries.
    """

    def seeded_int(field: str, min_value: int, max_value: int) -> Column:
        return (
            pmod(xxhash64(lit(f"{seed}:{field}"), "id"), max_value - min_value + 1)
            + min_value
        )

    def seeded_choice(field: str, values: Sequence[str]) -> Column:
        return get(lit(list(values)), seeded_int(field, 0, len(values) - 1).cast("int"))

    first_name = seeded_choice("first", FIRST_NAMES)
    last_name = seeded_choice("last", LAST_NAMES)
    phone_parts = (
        seeded_int("area", 100, 999),
        seeded_int("office", 100, 999),
        seeded_int("line", 1000, 9999),
    )
    street = concat_ws(
        " ", seeded_int("house", 100, 9999), seeded_choice("street", STREETS)
    )
    partitions = partitions or max(
        spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_TASK
    )
    return spark.range(0, num_rows, 1, partitions).select(
        col("id").alias("customer_id"),
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        email_from_names(first_name, last_name).alias("email"),
        concat_ws("-", lit("+1"), *phone_parts).alias("phone_number"),
        concat_ws(
            ", ", street, seeded_choice("city", CITIES), seeded_choice("zip", ZIP_CODES)
        ).alias("address"),
        timestamp(source_time).alias("source_time"),
    )
