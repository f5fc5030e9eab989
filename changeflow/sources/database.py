"""Read source tables over JDBC for a full load. Requires the database's JDBC driver on Spark's classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from changeflow.functions.changes import DEFAULT_KEYS


def _quote_identifier(*parts: str) -> str:
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)


def build_range_options(
    key: str, low: int | None, high: int | None, connections: int
) -> dict[str, str]:
    """Build JDBC options that partition the key range across `connections`. Return no options for an empty table."""
    if low is None or high is None:
        return {}
    return {
        "partitionColumn": key,
        "lowerBound": str(low),
        "upperBound": str(high),
        "numPartitions": str(max(1, min(connections, high - low))),
    }


def build_range_predicates(key: str, boundaries: Sequence) -> list[str]:
    """Build partition predicates from the ascending `boundaries` of a key of any type. Each row matches exactly one.

    Boundaries containing a backslash are skipped because escaping rules differ between databases.
    """
    unique_boundaries = dict.fromkeys(
        str(boundary) for boundary in boundaries if "\\" not in str(boundary)
    )
    literals = [
        "'" + boundary.replace("'", "''") + "'" for boundary in unique_boundaries
    ]
    if not literals:
        return []
    bounded_predicates = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(literals)
    ]
    return [
        f"{key} < {literals[0]} OR {key} IS NULL",
        *bounded_predicates,
        f"{key} >= {literals[-1]}",
    ]


@dataclass(frozen=True)
class Database:
    """A source database. `options`, such as the user and password, are passed to Spark's JDBC reader.

    `keys` maps table names to key columns. Unlisted tables default to `id` if that column exists.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    keys: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def _read(self, predicates: Sequence[str] = (), **options: str) -> DataFrame:
        settings = {"fetchsize": "10000", **self.options, **options}
        if predicates:
            return self.spark.read.jdbc(
                self.url,
                settings.pop("dbtable"),
                predicates=predicates,
                properties=settings,
            )
        return self.spark.read.load(format="jdbc", **{"url": self.url, **settings})

    def tables(self) -> DataFrame:
        """Return the `schema_name` and `table_name` of each user table."""
        query = """SELECT table_schema, table_name FROM information_schema.tables
                   WHERE table_type = 'BASE TABLE' AND table_schema NOT IN ('information_schema', 'pg_catalog')"""
        return self._read(query=query).toDF("schema_name", "table_name")

    def read(self, schema: str, table: str) -> DataFrame:
        """Read a full table, range-partitioned by its first key column, or over one connection if it has no key.

        Integer keys are split into equal ranges; other keys at quantiles computed in the database's own sort order.
        Each range is read in a separate transaction. CDC must start before the read so that merging its changes
        reconciles anything committed between those transactions.
        """
        qualified_name = _quote_identifier(schema, table)
        table_df = self._read(dbtable=qualified_name)
        keys = self.keys.get(
            table, [key for key in DEFAULT_KEYS if key in table_df.columns]
        )
        if not keys:
            return table_df
        key = _quote_identifier(keys[0])
        if isinstance(table_df.schema[keys[0]].dataType, IntegralType):
            low, high = self._read(
                query=f"SELECT min({key}) AS low, max({key}) AS high FROM {qualified_name}"
            ).first()
            return self._read(
                dbtable=qualified_name,
                **build_range_options(key, low, high, self.connections),
            )
        ntile_expr = f"ntile({self.connections}) OVER (ORDER BY {key})"
        ntile_query = f"SELECT {key} AS cut, {ntile_expr} AS tile FROM {qualified_name} WHERE {key} IS NOT NULL"
        bound_expr = "first_value(cut) OVER (PARTITION BY tile ORDER BY cut)"
        bounds = self._read(
            query=f"SELECT DISTINCT tile, {bound_expr} AS cut FROM ({ntile_query}) tiled"
        ).collect()
        return self._read(
            build_range_predicates(key, [bound for _, bound in sorted(bounds)[1:]]),
            dbtable=qualified_name,
        )
