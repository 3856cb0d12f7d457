"""Column names and schemas of the payment event feed and its side tables."""

from pyspark.sql import types as T

USER = "user_id"
INSTALL_DATE = "install_date"
EVENT_DATE = "event_date"
PAYMENT_TYPE = "payment_type"
REFUND = "refund"
COUNTRY = "country"
TRANSACTION = "transaction_id"
RECEIVED_AT = "received_at"

# The twelve descriptive columns every event carries, in audit order.
EVENT_COLUMNS = [
    "user_id",
    "install_date",
    "subscription_name",
    "payment_type",
    "event_date",
    "country",
    "device_family",
    "device_type",
    "os_version",
    "language",
    "system_theme",
    "refund",
]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("install_date", T.DateType()),
        T.StructField("subscription_name", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("device_family", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("os_version", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("system_theme", T.StringType()),
        T.StructField("refund", T.BooleanType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Events parsed from CSV exports keep the time of day of both dates.
EXPORT_EVENT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [
        T.StructField(f.name, T.TimestampNTZType() if f.name in ("install_date", "event_date") else f.dataType)
        for f in EVENT_SCHEMA.fields
        if f.name in EVENT_COLUMNS
    ]
)

# Output names of the six funnel stages (trial, then payments one to five).
STAGE_COLUMNS = [
    "trials",
    "first_purchase",
    "second_purchase",
    "third_purchase",
    "fourth_purchase",
    "fifth_purchase",
]
