"""Source table definitions: columns and database constraints."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from enum import Enum
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from changeflow.session import union_all


class ColumnDefault(Enum):
    """The default value the database uses when a statement omits a column."""

    ZERO = "zero"
    NOW = "now"


@dataclass(frozen=True)
class Field:
    """A source column. `money` marks decimal(15,2); `parent` is the (table, column) referenced by a foreign key."""

    name: str
    data_type: DataType
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    money: bool = False
    default: ColumnDefault | None = None
    parent: tuple[str, str] | None = None

    @classmethod
    def from_declaration(cls, name: str, declaration: str | Mapping[str, Any]) -> Field:
        """Build a field from a Spark SQL type name, or from a mapping with `type` and optional constraints."""
        options = (
            {"type": declaration} if isinstance(declaration, str) else dict(declaration)
        )
        if "default" in options:
            options["default"] = ColumnDefault(options["default"])
        if "parent" in options:
            table, column = options["parent"].rsplit(".", 1)
            options["parent"] = (table, column)
        return cls(name, DataType.fromDDL(options.pop("type")), **options)


@dataclass(frozen=True)
class SourceTable:
    """A CDC source table. `bucket_by` is the column used to hash-bucket the merged table."""

    name: str
    fields: tuple[Field, ...]
    keys: tuple[str, ...] = ("id",)
    bucket_by: str = "id"
    database_schema: str = "public"

    def __post_init__(self) -> None:
        if unknown_columns := sorted(
            {*self.keys, self.bucket_by}.difference(self.columns)
        ):
            raise ValueError(
                f"table {self.name} has no column {', '.join(unknown_columns)}"
            )

    @classmethod
    def from_declaration(cls, name: str, declaration: Mapping[str, Any]) -> SourceTable:
        """Build a table from a mapping with `columns` by name and optional `keys`, `bucket_by`, `database_schema`."""
        options = dict(declaration)
        fields = tuple(
            Field.from_declaration(*column) for column in options.pop("columns").items()
        )
        keys = tuple(options.pop("keys", cls.keys))
        return cls(name, fields, keys, **{"bucket_by": keys[0], **options})

    @property
    def bronze_folder(self) -> str:
        return f"bronze/{self.database_schema}/{self.name}"

    @property
    def silver_folder(self) -> str:
        return f"silver/{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.keys]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def capture_schema(self) -> StructType:
        """The schema of this table's CDC files."""
        return StructType(
            [
                StructField("op", StringType()),
                *self.schema,
                StructField("cdc_timestamp", TimestampNTZType()),
                StructField("cdc_operation", StringType()),
                StructField("dms_timestamp", TimestampNTZType()),
            ]
        )


def union_per_table(
    sources: Iterable[SourceTable], build_df: Callable[[SourceTable], DataFrame]
) -> DataFrame:
    """Call `build_df` for each source and union the results, adding a `table_name` column."""
    return union_all(
        build_df(source).select(F.lit(source.name).alias("table_name"), "*")
        for source in sources
    )
