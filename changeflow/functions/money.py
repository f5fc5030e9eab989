"""Exact decimal arithmetic for monetary amounts. The source stores decimal(15,2), but CDC delivers doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(15, 2)
MONEY_TOTAL_TYPE = DecimalType(38, 2)

_SAFE_AMOUNT_LIMIT = 10 ** (MONEY_TYPE.precision - MONEY_TYPE.scale) - 1


def to_money(amount: Column) -> Column:
    """Round a double's shortest decimal representation to cents, half away from zero. Returns null on overflow."""
    return amount.try_cast(MONEY_TYPE)


def is_finite(amount: Column) -> Column:
    """Check whether `amount` is finite. Also false for NaN, which Spark sorts above infinity."""
    return F.abs(amount) < float("inf")


def is_invalid_amount(amount: Column) -> Column:
    """Check whether a non-null amount is out of range for `MONEY_TYPE`. Only large amounts need to be cast."""
    return (
        amount.isNotNull()
        & (F.abs(amount) >= _SAFE_AMOUNT_LIMIT)
        & to_money(amount).isNull()
    )


def signed_amount(txn_type: Column, amount: Column) -> Column:
    """Return the balance change from a deposit or withdrawal, or 0 for other types and missing amounts."""
    decimal_amount = to_money(amount)
    balance_delta = F.when(txn_type == "deposit", decimal_amount).when(
        txn_type == "withdrawal", -decimal_amount
    )
    return F.coalesce(balance_delta, F.lit(0).cast(MONEY_TYPE))


def sum_money(amount: Column) -> Column:
    """Aggregate `amount` into an exact sum, or 0 if there are no non-null values."""
    return F.coalesce(
        F.sum(amount.cast(MONEY_TOTAL_TYPE)), F.lit(0).cast(MONEY_TOTAL_TYPE)
    )
