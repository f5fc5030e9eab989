"""Schemas of the four banking source tables, with their data lake types and database constraints."""

from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from changeflow.schema import ColumnDefault, Field, SourceTable

CUSTOMERS = SourceTable(
    "customers",
    (
        Field("id", LongType()),
        Field("full_name", StringType(), required=True, max_length=100),
        Field("address", StringType(), required=True, max_length=255),
        Field("phone", StringType(), required=True, max_length=100),
        Field("email", StringType(), required=True, unique=True, max_length=100),
        Field("registration_datetime", TimestampNTZType(), required=True),
    ),
)

BANK_ACCOUNTS = SourceTable(
    "bank_accounts",
    (
        Field("id", LongType()),
        Field("account_number", StringType(), unique=True, max_length=50),
        Field(
            "balance",
            DoubleType(),
            required=True,
            money=True,
            default=ColumnDefault.ZERO,
        ),
        Field("customer_id", LongType(), parent=("customers", "id")),
    ),
    bucket_by="customer_id",
)

TRANSACTIONS = SourceTable(
    "transactions",
    (
        Field("id", LongType()),
        Field(
            "account_number",
            StringType(),
            max_length=50,
            parent=("bank_accounts", "account_number"),
        ),
        Field("txn_date", TimestampNTZType(), required=True, default=ColumnDefault.NOW),
        Field("txn_type", StringType(), required=True, max_length=255),
        Field("amount", DoubleType(), required=True, money=True),
        Field("description", StringType(), max_length=255),
    ),
)

ACTIVITY_LOG = SourceTable(
    "activity_log",
    (
        Field("id", LongType()),
        Field(
            "account_number",
            StringType(),
            max_length=50,
            parent=("bank_accounts", "account_number"),
        ),
        Field("customer_id", LongType(), parent=("customers", "id")),
        Field("activity_type", StringType(), required=True, max_length=100),
        Field(
            "activity_timestamp",
            TimestampNTZType(),
            required=True,
            default=ColumnDefault.NOW,
        ),
        Field("description", StringType(), max_length=255),
    ),
)

# The activity log is captured but not merged into a silver table.
MERGED_TABLES = (CUSTOMERS, BANK_ACCOUNTS, TRANSACTIONS)
CAPTURED_TABLES = (*MERGED_TABLES, ACTIVITY_LOG)
