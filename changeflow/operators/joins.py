"""Skew-aware joins that keep tasks balanced when a join key is hot."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from changeflow.functions.text import quoted
from changeflow.operators.skew import HotKeys, find_hot_keys, fits_one_task
from changeflow.session import union_all
from changeflow.sizes import is_broadcastable, has_small_input, should_broadcast_batch

# The `split_by_keys` bitmap has about a million 64-bit words. A prime size also spreads keys with a fixed stride.
_BITMAP_BITS = 67_108_859


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join on columns of the same name, preserving the column order of `left`."""
    aliases = {name: f"_entry_{name}" for name in on}
    operator = "<=>" if match_nulls else "="
    condition = F.expr(
        " AND ".join(
            f"{quoted(name)} {operator} {quoted(alias)}"
            for name, alias in aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left, inner, semi or anti join potentially skewed `rows` to a `lookup` table with few rows per key.

    A lookup table within Spark's broadcast threshold needs no skew handling. Otherwise, each hot key is salted
    across several tasks, and only its lookup rows are replicated to each. The salt is the row's input partition id:
    unlike a hash it separates identical rows, and unlike a random number it is stable across task retries. If
    `rows` is expensive to compute, pass a cheaper DataFrame with a similar key distribution as `like` to sample.
    """
    sample_source = rows if like is None else like
    skew = (
        None
        if fits_one_task(sample_source) or is_broadcastable(lookup)
        else find_hot_keys(sample_source, on)
    )
    if not skew:
        return join_on(rows, lookup, on, how, match_nulls)

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            join_on(df, skew.keys, on, match_nulls=True)
            .withColumn("_salt", F.expr(salt_sql))
            .drop("_pieces")
        )

    salted_rows = add_salt(rows, "spark_partition_id() % coalesce(_pieces, 1)")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_pieces, 1) - 1))"
    )
    return join_on(
        salted_rows, replicated_lookup, [*on, "_salt"], how, match_nulls
    ).drop("_salt")


def outer_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    get_hot_keys: Callable[[], HotKeys | None] | None = None,
) -> DataFrame:
    """Full outer join potentially skewed `rows` to a `lookup` table with one row per key.

    Spark can neither broadcast a side of a full outer join nor split its hot keys. A small lookup table is therefore
    left joined, which avoids shuffling `rows`, and its unmatched rows are appended. The lookup rows for hot keys, at
    most one per key, are handled the same way. `get_hot_keys` supplies known hot keys; without it, `rows` is sampled.
    """
    if should_broadcast_batch(lookup, rows):
        matched_keys = prefilter_by_keys(
            rows.select(*on), lookup.select(*on)
        ).distinct()
        return union_all(
            [join_on(rows, lookup, on), join_on(lookup, matched_keys, on, "left_anti")]
        )
    skew = get_hot_keys() if get_hot_keys else find_hot_keys(rows, on)
    if not skew:
        return rows.join(lookup, list(on), "full")

    def filter_by_hot_keys(how: str) -> tuple[DataFrame, DataFrame]:
        return join_on(rows, skew.keys, on, how, match_nulls=True), join_on(
            lookup, skew.keys, on, how
        )

    (hot_rows, hot_lookup), (other_rows, other_lookup) = filter_by_hot_keys(
        "left_semi"
    ), filter_by_hot_keys("left_anti")
    other_joined = other_rows.join(other_lookup, list(on), "full")
    parts = [other_joined, join_on(hot_rows, F.broadcast(hot_lookup), on)]
    if get_hot_keys:
        # A previously detected hot key may no longer have any rows.
        parts.append(
            join_on(
                hot_lookup,
                F.broadcast(hot_rows.select(*on).distinct()),
                on,
                "left_anti",
            )
        )
    return union_all(parts)


def flag_matches(
    rows: DataFrame, keys: DataFrame, flag_col: str, like: DataFrame | None = None
) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether the row has a match in `keys`. Nulls never match."""
    joined = lookup_join(
        rows, keys.distinct().withColumn(flag_col, F.lit(True)), keys.columns, like=like
    )
    return joined.withColumn(flag_col, F.expr(f"{quoted(flag_col)} IS NOT NULL"))


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the `rows` with no match in `keys`, if `keys` is small enough to broadcast.

    This keeps a downstream join from shuffling a whole table for a small batch. That join must still drop
    unmatched rows itself.
    """
    should_filter = not has_small_input(rows) and should_broadcast_batch(keys, rows)
    return join_on(rows, keys, keys.columns, "left_semi") if should_filter else rows


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidate matches for `keys` and non-matches, without shuffling `rows`. Null counts as a key.

    Each key sets a bit in a broadcast bitmap of bounded size. Collisions cause false positives, which become more
    frequent as the number of keys grows, so the candidates still need an exact join.
    """
    key_types, row_types = (
        [field.dataType for field in df.schema]
        for df in (keys, rows.select(*keys.columns))
    )
    is_hash_safe = all(
        isinstance(dtype, (IntegralType, DateType)) or dtype == StringType()
        for dtype in key_types
    )
    if len(key_types) == 1 and all(
        isinstance(dtype, IntegralType) for dtype in (*key_types, *row_types)
    ):
        key_hash = F.zeroifnull(F.col(keys.columns[0]).cast("long"))
    elif key_types == row_types and is_hash_safe:
        key_hash = F.xxhash64(*keys.columns)
    else:
        # For other types, equal keys are not guaranteed to have equal hashes.
        return rows, rows.limit(0)
    bit = F.pmod(key_hash, F.lit(_BITMAP_BITS))
    word = F.shiftright(bit, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    bitmap = keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    joined = rows.join(F.broadcast(bitmap), word == F.col("_word"), "left")
    is_set = F.zeroifnull("_bits").bitwiseAND(mask) != 0
    return joined.filter(is_set).drop("_word", "_bits"), joined.filter(~is_set).drop(
        "_word", "_bits"
    )
