"""Control record defaults and parsing, and the table selection rule for CDC."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeflow.functions.times import CONTROL_TIME_PATTERN, parse_time, time_literal

# Defaults for a new control record: no keys, and watermarks that precede every full load and change file.
UNSET = "null"
NEVER_LOADED_TIME = datetime(1900, 1, 1)
INITIAL_FILE_WATERMARK = "0.parquet"


def parse_column_list(setting: str | None) -> tuple[str, ...]:
    """Parse a comma-separated setting into column names. Returns an empty tuple if it is unset."""
    names = [] if setting in (None, UNSET) else setting.split(",")
    return tuple(name.strip() for name in names if name.strip())


def last_full_load_time() -> Column:
    """Parse a record's `last_full_load_date`. If it is missing or malformed, any full load is treated as new."""
    return F.coalesce(
        parse_time(F.col("last_full_load_date"), CONTROL_TIME_PATTERN),
        time_literal(NEVER_LOADED_TIME),
    )


def last_file_watermark() -> Column:
    """Return the base name of a control record's last processed change file."""
    return F.coalesce(
        F.substring_index("last_incremental_file", "/", -1),
        F.lit(INITIAL_FILE_WATERMARK),
    )


@dataclass(frozen=True)
class SelectionRule:
    """SQL LIKE patterns for the schemas and tables to include."""

    schema_pattern: str = "%"
    table_pattern: str = "%"

    def selects(self, schema: Column, table: Column) -> Column:
        return schema.like(self.schema_pattern) & table.like(self.table_pattern)
