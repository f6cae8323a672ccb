"""Source table schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Short names for the columns of `subscriptions` that most jobs use.
SUBSCRIPTION_KEY = "dim_subscription_key"
RECURRING_ID = "recurly_subscription_id"
PLATFORM = "subscription_platform"
ON_TRIAL = "subscription_started_on_trial"
START = "subscription_start_date"
TERMINATION = "termination_date"
FIRST_PAYMENT = "first_successful_payment_date_aet"
NON_TRIVIAL_PAYMENT = "first_successful_non_trivial_payment_date_aet"
# The plan, sales channel and geography dimensions of a subscription record.
DIMENSION_COLUMNS = ("initial_plan", "dim_channel_key", "dim_geo_network_key")

# The three levels of the marketing attribution hierarchy, from coarse to fine.
CHANNEL_LABELS = ("channel", "sub_channel", "channel_detail")

# Session payload columns. Rows that match on all of them are duplicate deliveries.
SESSION_CONTENT_COLUMNS = (
    "sessionid",
    "fullvisitorid",
    "geonetwork_country",
    "date_aest",
    "date_key",
)

# Tables that are read together.
SESSION_TABLES = ("web_sessions", "session_channels")
TRAFFIC_TABLES = (*SESSION_TABLES, "signups")
BILLING_TABLES = ("subscriptions", "subscription_transactions", "coupons")
LOADED_TABLES = (*TRAFFIC_TABLES, "subscription_transactions")
DIMENSION_TABLES = ("channels", "geo_networks")
REPORT_TABLES = (*TRAFFIC_TABLES, *BILLING_TABLES, *DIMENSION_TABLES)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Timestamps are in the business's local time, with no time zone.
SCHEMAS: dict[str, StructType] = {
    "web_sessions": _schema(
        sessionid=StringType(),
        fullvisitorid=StringType(),
        geonetwork_country=StringType(),
        date_aest=DateType(),
        date_key=IntegerType(),
        loaded_at=TimestampNTZType(),
    ),
    "session_channels": _schema(
        sessionid=StringType(),
        channel=StringType(),
        sub_channel=StringType(),
        channel_detail=StringType(),
        loaded_at=TimestampNTZType(),
    ),
    "signups": _schema(
        user_id=LongType(),
        sessionid=StringType(),
        signup_date=TimestampNTZType(),
        loaded_at=TimestampNTZType(),
    ),
    "subscriptions": _schema(
        dim_subscription_key=LongType(),
        dim_channel_key=LongType(),
        dim_geo_network_key=LongType(),
        recurly_subscription_id=StringType(),
        subscription_platform=StringType(),
        subscription_start_date=TimestampNTZType(),
        termination_date=TimestampNTZType(),
        first_successful_payment_date_aet=TimestampNTZType(),
        first_successful_non_trivial_payment_date_aet=TimestampNTZType(),
        subscription_started_on_trial=BooleanType(),
        is_first_subscription=BooleanType(),
        plan_change=BooleanType(),
        initial_plan=StringType(),
    ),
    "subscription_transactions": _schema(
        dim_subscription_key=LongType(),
        dim_coupon_key=LongType(),
        dim_date_key=IntegerType(),
        loaded_at=TimestampNTZType(),
    ),
    "channels": _schema(
        dim_channel_key=LongType(),
        channel=StringType(),
        sub_channel=StringType(),
        channel_detail=StringType(),
    ),
    "geo_networks": _schema(dim_geo_network_key=LongType(), country=StringType()),
    "coupons": _schema(
        dim_coupon_key=LongType(),
        coupon_name=StringType(),
        discount_percent=IntegerType(),
    ),
    "subscription_owners": _schema(dim_subscription_key=LongType(), user_id=LongType()),
    "invoices": _schema(
        version_id=LongType(),
        invoice_id=LongType(),
        dim_subscription_key=LongType(),
        service_start=DateType(),
        service_end=DateType(),
        amount_cents=LongType(),
        discount_cents=LongType(),
        status=StringType(),
        loaded_at=TimestampNTZType(),
    ),
}


class SourceSchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Validate a source table's schema and select its declared columns in order, dropping extras.

    Reading Parquet with an explicit schema would fill a missing column with nulls and silently
    zero a measure, so the actual schema is validated first and all mismatches are reported at once.
    """
    expected_schema = SCHEMAS[table]
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if errors:
        raise SourceSchemaError(f"source table {table}: {'; '.join(errors)}")
    return (
        df if df.columns == expected_schema.names else df.select(*expected_schema.names)
    )
