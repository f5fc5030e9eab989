"""A delta-encoded index of the integer keys in each data file, with one entry per file.

An entry holds the file's minimum and maximum key and the deltas between its sorted keys. Parquet bit-packs the deltas,
using almost no space for sequential keys and about a byte each for hash-bucketed keys. Bloom filters would be larger,
and each would have to be probed with every key. Deltas can be decoded back into keys for an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.text import quoted

# Deltas and their sums wrap around at 64 bits, since the difference between two keys can overflow BIGINT.
_WRAP_TO_BIGINT_SQL = "CAST(pmod({} + 9223372036854775808, 18446744073709551616) - 9223372036854775808 AS BIGINT)"


def build_key_index(rows: DataFrame, key: str = "id") -> DataFrame:
    """Build the index of `rows` with columns `file_name`, `low`, `high` and `gaps` (deltas, starting with 0)."""
    sorted_keys = F.sort_array(F.collect_list("key")).alias("keys")
    wrapped = _WRAP_TO_BIGINT_SQL.format("CAST(key AS DECIMAL(20)) - keys[place - 1]")
    deltas = f"transform(keys, (key, place) -> coalesce(try_subtract(key, keys[greatest(place - 1, 0)]), {wrapped}))"
    file_keys = (
        _select_distinct_keys(rows, key, "file_name")
        .groupBy("file_name")
        .agg(sorted_keys)
    )
    return file_keys.selectExpr(
        "file_name",
        "keys[0] AS low",
        "element_at(keys, -1) AS high",
        f"{deltas} AS gaps",
    )


def locate_keys(index: DataFrame, lookup_keys: DataFrame, key: str = "id") -> DataFrame:
    """Return the distinct (key, file) pairs for `lookup_keys`. Only the entries of candidate files are decoded."""
    distinct_keys = _select_distinct_keys(lookup_keys, key)
    cumulative_window = (
        Window.partitionBy("file_name")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        index.join(
            _find_candidate_files(index, distinct_keys), "file_name", "left_semi"
        )
        .select("file_name", "low", F.posexplode("gaps").alias("place", "gap"))
        .withColumn(
            "beyond", F.sum(F.col("gap").cast("decimal(20)")).over(cumulative_window)
        )
        .select(
            "file_name", F.expr(_WRAP_TO_BIGINT_SQL.format("low + beyond")).alias("key")
        )
        .join(distinct_keys, "key", "left_semi")
        .select(F.col("key").alias(key), "file_name")
    )


def _select_distinct_keys(rows: DataFrame, key: str, *group_cols: str) -> DataFrame:
    return (
        rows.selectExpr(*group_cols, f"CAST({quoted(key)} AS BIGINT) AS key")
        .filter("key IS NOT NULL")
        .distinct()
    )


def _find_candidate_files(index: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the files whose key range may contain one of `lookup_keys`.

    Ranges are binned into one of 16 grids, with cell sizes of 1, 16, 256 and so on. Each range overlaps at most 17
    cells of the grid chosen for its length, so the range join can run as an equi-join on cells.
    """
    grid_sql = "CAST(least(floor(log(16, CAST(high AS DECIMAL(20)) - low + 1)), 15) * 4 AS INT) AS grid"
    ranges = index.selectExpr("file_name", "low", "high", grid_sql)
    file_cells = ranges.withColumn(
        "cell",
        F.expr("explode(sequence(shiftright(low, grid), shiftright(high, grid)))"),
    )
    grids = F.lit(
        [grid for (grid,) in ranges.select("grid").distinct().collect()]
    ).cast("array<int>")
    key_cells = (
        lookup_keys.withColumn("grid", F.explode(grids))
        .selectExpr("grid", "shiftright(key, grid) AS cell")
        .distinct()
    )
    return file_cells.join(key_cells, ["grid", "cell"], "left_semi").select("file_name")
