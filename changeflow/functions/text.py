"""String and column-name helpers."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of `columns` are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lower_case(text: Column) -> Column:
    """Lowercase Unicode text. ASCII text bypasses the case mapping tables, which take seconds to load in each JVM."""
    return F.when(F.octet_length(text) == F.length(text), lower_ascii(text)).otherwise(
        F.lower(text)
    )


def mask_all_but_last(text: Column, num_visible: int) -> Column:
    """Replace all but the last `num_visible` code points with asterisks."""
    return F.concat(
        F.repeat(F.lit("*"), F.length(text) - num_visible),
        F.right(text, F.lit(num_visible)),
    )


def normalize_email(email: Column) -> Column:
    """Trim surrounding spaces from an email and lowercase A-Z. Returns null if it has no @."""
    return F.when(email.contains("@"), lower_ascii(F.trim(email)))


def normalize_phone(phone: Column, min_digits: int = 7) -> Column:
    """Strip non-digits from a phone number. Returns null if too few digits remain to identify anyone."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= min_digits, digits)
