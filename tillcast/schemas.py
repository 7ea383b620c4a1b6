"""Explicit schemas of the raw inputs and of the landed bills table."""

from pyspark.sql import types as T

BILLS = T.StructType(
    [
        T.StructField("client_id", T.StringType(), False),
        T.StructField("bill_id", T.LongType()),
        T.StructField("business_day", T.DateType()),
        T.StructField("bill_created_by", T.StringType()),
        T.StructField("bill_total", T.DoubleType()),
        T.StructField("bill_open_date_time", T.StringType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType(), False),
    ]
)

BILL_UPDATES = T.StructType(
    [
        T.StructField("client_id", T.StringType(), False),
        T.StructField("bill_id", T.LongType(), False),
        T.StructField("change_type", T.StringType(), False),
        T.StructField("changed_at", T.TimestampNTZType(), False),
        T.StructField("business_day", T.DateType()),
        T.StructField("bill_created_by", T.StringType()),
        T.StructField("bill_total", T.DoubleType()),
        T.StructField("bill_open_date_time", T.StringType()),
        T.StructField("date_key", T.IntegerType()),
    ]
)

TENANT_CONFIGS = T.StructType(
    [
        T.StructField("doc_id", T.StringType(), False),
        T.StructField("client_id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField(
            "settings",
            T.StructType(
                [
                    T.StructField("currency", T.StringType()),
                    T.StructField("pos_system", T.StringType()),
                    T.StructField("max_staff", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("updated_at", T.TimestampNTZType(), False),
    ]
)

# Columns the bill versions carry, in table order, apart from the key.
BILL_VALUE_COLUMNS = [
    "business_day",
    "bill_created_by",
    "bill_total",
    "bill_open_date_time",
    "date_key",
]
