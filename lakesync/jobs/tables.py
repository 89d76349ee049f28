"""Keys and declared schemas of the warehouse tables."""

from datetime import datetime

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Default timestamp of the nightly run.
RUN_TIME = datetime(2024, 6, 1)

CUSTOMER_KEY = "customer_id"
CLAIM_KEY = "claim_id"
CLASS_KEY = "claim_id,class_seq"

CUSTOMER_ATTRIBUTES = ("first_name", "last_name", "email", "phone_number", "address")

# Source system timestamp on a customer row. It can change even when no attribute does.
SOURCE_TIME = "source_time"

# Placeholder that branch offices enter when a customer provides no phone number.
PLACEHOLDER_PHONE = "+1-000-000-0000"

CUSTOMER_SCHEMA = StructType(
    [
        StructField(CUSTOMER_KEY, LongType()),
        *(StructField(name, StringType()) for name in CUSTOMER_ATTRIBUTES),
        StructField(SOURCE_TIME, TimestampNTZType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        *CUSTOMER_SCHEMA,
        StructField("change_type", StringType()),
        StructField("commit_version", LongType()),
        StructField("commit_time", TimestampNTZType()),
        StructField("arrived_time", TimestampNTZType()),
    ]
)

LANDING_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("landed_time", TimestampNTZType()),
        StructField("raw_line", StringType()),
    ]
)

# Inputs with a fixed schema. Other input schemas may drift and are inferred from their files.
DECLARED_SCHEMAS = {"customer_feed": FEED_SCHEMA, "customer_landing": LANDING_SCHEMA}
