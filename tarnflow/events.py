"""Event data model: raw schemas, nested JSON fields and categorical values."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EVENT_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("user_id", StringType()),
        StructField("event_type", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("payload", StringType()),
        StructField("metadata", StringType()),
        StructField("user_attributes", StringType()),
    ]
)
EVENT_COLUMNS = EVENT_SCHEMA.fieldNames()

CORRECTION_SCHEMA = StructType(
    [
        StructField("correction_id", LongType()),
        StructField("corrected_at", TimestampNTZType()),
        *EVENT_SCHEMA,
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("user_id", StringType()),
        StructField("k", IntegerType()),
        StructField("requested_at", TimestampNTZType()),
    ]
)

ANSWER_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("user_id", StringType()),
        StructField("neighbor_rank", IntegerType()),
        StructField("neighbor_user", StringType()),
        StructField("distance", DoubleType()),
    ]
)

# Raw columns passed through to gold, with their required target types.
CORE_TYPES = {
    "id": "bigint",
    "user_id": "string",
    "event_type": "string",
    "ts": "timestamp_ntz",
}

# Top-level keys extracted from each JSON column. Gold columns are named <json_column>_<key>.
JSON_FIELDS = {
    "payload": {
        "page": "string",
        "duration_ms": "int",
        "value": "decimal(10,2)",
        "device_type": "string",
        "referrer": "string",
        "session_number": "int",
        "previous_purchase_count": "int",
    },
    "metadata": {
        "source": "string",
        "country": "string",
        "session_id": "string",
        "ab_variant": "string",
        "user_tier": "string",
        "days_since_signup": "int",
    },
    "user_attributes": {
        "tier": "string",
        "signup_days_ago": "int",
        "country": "string",
        "mrr_value": "decimal(10,2)",
    },
}

# Categorical values that are one-hot encoded as features.
TIERS = ("free", "starter", "pro", "enterprise")
COUNTRIES = ("AU", "BR", "CA", "DE", "FR", "GB", "JP", "US")
VARIANTS = ("A", "B")
DEVICES = ("mobile_android", "mobile_ios", "tablet", "web")
SOURCES = ("api", "email", "mobile", "push", "web")

# Account-age cohorts in ascending order, with inclusive upper bounds. The last cohort is unbounded.
COHORT_LABELS = ("0-7 days", "8-30 days", "31-90 days", "90+ days")
COHORT_UPPER_BOUND_DAYS = (7, 30, 90)
