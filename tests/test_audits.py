"""Edge-case tests for the audits and reports, with hand-written expected rows. All values are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal

from changeflow.banking import BANK_ACCOUNTS, CUSTOMERS, TRANSACTIONS
from changeflow.operators import audits, ledger, listing
from changeflow.sources.lake import consolidated_schema
from tests.helpers import assert_same_rows, create_df

START_TIME = datetime(2024, 3, 1)
ACCOUNT_SCHEMA = (
    "id long, account_number string, balance double, customer_id long, file_name string"
)


def make_change_log(spark, source, *changes: dict):
    """Build a change log with one change per minute. Each change defaults to an insert from a CDC file."""
    schema, rows = consolidated_schema(source), []
    for seq, change in enumerate(changes):
        timestamp = START_TIME + timedelta(minutes=seq)
        defaults = dict(
            seq=seq,
            file_name="2a.parquet",
            cdc_operation="INSERT",
            cdc_timestamp=timestamp,
            dms_timestamp=timestamp,
        )
        rows.append(tuple(map((defaults | change).get, schema.names)))
    return create_df(spark, schema, *rows)


def test_not_null_audit_flags_only_nulls_and_reports_each_duplicate(spark):
    rows = [
        (1, None, float("nan"), None, "f"),
        (None, "", None, 1, "f"),
        *[(2, "a", None, 1, "f")] * 2,
    ]
    violations_df = audits.not_null_violations(
        create_df(spark, ACCOUNT_SCHEMA, *rows), BANK_ACCOUNTS
    )
    assert_same_rows(violations_df, [(None, "balance"), (2, "balance"), (2, "balance")])


def test_domain_limits_apply_to_code_points_and_rounded_cents(spark):
    rows = [
        (1, "🙂" * 50, 9999999999999.99, 1, "f"),
        (2, "a" * 50 + " ", -9999999999999.996, 1, "f"),
        (3, None, float("-inf"), 1, "f"),
    ]
    assert_same_rows(
        audits.domain_violations(
            create_df(spark, ACCOUNT_SCHEMA, *rows), BANK_ACCOUNTS
        ),
        [
            (2, "account_number", "too_long", 51),
            (2, "balance", "out_of_range", None),
            (3, "balance", "not_finite", None),
        ],
    )


def test_primary_key_audit_distinguishes_conflicts_and_null_keys_from_exact_duplicates(
    spark,
):
    rows = [
        (1, "a", None, 1, "f"),
        (1, "a", None, 1, "g"),
        (2, "b", 1.0, 1, "f"),
        (2, "B", 1.0, 1, "f"),
    ]
    accounts_df = create_df(
        spark, ACCOUNT_SCHEMA, *rows, (3, "c", 1.0, 1, "f"), (None, "d", 1.0, 1, "f")
    )
    expected = [
        (1, "duplicate_key", 2, 1, 2),
        (2, "duplicate_key", 2, 2, 1),
        (None, "null_key", 1, 1, 1),
    ]
    assert_same_rows(
        audits.primary_key_violations(accounts_df, BANK_ACCOUNTS), expected
    )


def test_unique_violation_requires_distinct_ids_and_exact_text_match(spark):
    rows = [
        (1, ""),
        (1, ""),
        (5, ""),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (3, "A"),
        (4, "a "),
        (6, None),
        (7, None),
    ]
    accounts_df = create_df(
        spark, ACCOUNT_SCHEMA, *((*row, 0.0, 1, "f") for row in rows)
    )
    assert_same_rows(
        audits.find_unique_violations(accounts_df, BANK_ACCOUNTS),
        [("account_number", "", 2, 1, 5, 3)],
    )


def test_foreign_key_audit_distinguishes_deleted_from_never_seen_parents(spark):
    customers = [
        {"id": 1},
        {"id": 2},
        {"id": 2, "cdc_operation": "DELETE"},
        {"id": 3, "cdc_operation": "insert"},
    ]
    accounts = [
        {"id": 10 + customer_id, "customer_id": customer_id}
        for customer_id in (1, 2, 3, 4)
    ]
    accounts += [{"id": 14, "cdc_operation": "DELETE"}, {"id": 15}]
    change_logs = {
        CUSTOMERS: make_change_log(spark, CUSTOMERS, *customers),
        BANK_ACCOUNTS: make_change_log(spark, BANK_ACCOUNTS, *accounts),
    }
    violations_df = audits.find_foreign_key_violations(change_logs).select(
        "id", "column_name", "missing_value", "parent_seen"
    )
    assert_same_rows(
        violations_df, [(12, "customer_id", "2", True), (13, "customer_id", "3", False)]
    )


def test_capture_gap_must_exceed_one_hour_and_twice_the_mean_interval(spark):
    offsets_by_folder = {
        "long": [0, 1, 2, 3603],
        "an_hour": [0, 1, 2, 3602.9],
        "twice_the_mean": [0, 1000, 2000, 6000],
    }
    rows = [
        (folder, f"2{offset}", START_TIME + timedelta(seconds=offset))
        for folder, offsets in offsets_by_folder.items()
        for offset in offsets
    ]
    gaps_df = listing.capture_gaps(
        create_df(
            spark, "folder string, file_name string, last_modified timestamp_ntz", *rows
        )
    )
    assert_same_rows(
        gaps_df,
        [
            (
                "long",
                START_TIME + timedelta(seconds=2),
                START_TIME + timedelta(seconds=3603),
                3601,
            )
        ],
    )


def test_reconciles_balance_against_transactions_since_full_load(spark):
    full_load = {"file_name": "LOAD1.parquet"}
    account = {"id": 1, "account_number": "a"}
    balances = [
        account | full_load | {"balance": 10.0},
        account | {"balance": 21.005, "cdc_operation": "UPDATE"},
    ]
    transactions = [
        account | full_load | {"txn_type": "deposit", "amount": 4.0},
        account | {"cdc_operation": "DELETE"},
        account | {"id": 2, "txn_type": "deposit", "amount": 20.0},
        account | {"id": 3, "txn_type": "withdrawal", "amount": 5.0},
        account | {"id": 4, "txn_type": "Deposit", "amount": 100.0},
    ]
    change_logs = make_change_log(spark, BANK_ACCOUNTS, *balances), make_change_log(
        spark, TRANSACTIONS, *transactions
    )
    assert_same_rows(
        ledger.reconcile_balances(*change_logs),
        [(1, "a", Decimal("11.01"), Decimal("11.00"), Decimal("0.01"))],
    )
