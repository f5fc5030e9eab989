"""Helpers for building predicates and reshaping rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR (false if empty), using a balanced tree to limit expression depth."""
    conditions = list(conditions) or [F.lit(False)]
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:]) if mid else conditions[0]


def explode_structs(
    df: DataFrame, keep_columns: Sequence[str], structs: Iterable[Column]
) -> DataFrame:
    """Return one row per non-null struct, with `keep_columns` and its fields, so multiple checks share one scan."""
    exploded_df = df.select(*keep_columns, F.explode(F.array(*structs)).alias("_entry"))
    return exploded_df.filter("_entry IS NOT NULL").select(*keep_columns, "_entry.*")


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so the optimizer can't inline it into every filter that uses the result."""
    return F.explode(F.array(value))
