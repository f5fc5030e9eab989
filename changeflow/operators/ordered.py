"""Skew-aware running totals, lag/lead lookups and as-of joins over each key's ordered rows.

A window partitioned by key sends all rows of a key through one task. To avoid that, hot keys are first detected
by sampling. Their rows are range-partitioned into slices, each slice is windowed independently, and a small table
of partial aggregates supplies the contribution of the other slices. All other keys use a regular window. The
sample only affects load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from changeflow.functions.text import all_not_null
from changeflow.operators.joins import join_on
from changeflow.operators.skew import find_split_points, find_hot_keys
from changeflow.session import union_all


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the preceding, following or all rows with the same key. Nulls are ignored."""

    value: Column
    kind: Literal["sum", "max", "nearest"]
    side: Literal["before", "after", "all"]

    def over(
        self, value: Column, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        agg = (
            F.last(value, ignorenulls=True)
            if self.kind == "nearest"
            else getattr(F, self.kind)(value)
        )
        return agg.over(self._frame(partition_by, order))

    def of_slice(self, value: Column, order: Sequence[str]) -> Column:
        """Return the partial aggregate that a whole slice contributes to the rows of other slices."""
        if self.kind != "nearest":
            return getattr(F, self.kind)(value)
        agg_func = F.max_by if self.side == "before" else F.min_by
        return agg_func(value, F.when(value.isNotNull(), F.struct(*order)))

    def combine(self, in_slice: Column, cross_slice: Column) -> Column:
        if self.side == "all":
            return F.coalesce(cross_slice, in_slice)
        if self.kind == "sum":
            return F.coalesce(in_slice + cross_slice, in_slice, cross_slice)
        return (
            F.greatest(in_slice, cross_slice)
            if self.kind == "max"
            else F.coalesce(in_slice, cross_slice)
        )

    def _frame(self, partition_by: Sequence[str], order: Sequence[str]) -> WindowSpec:
        window = Window.partitionBy(*partition_by)
        if self.side == "all":
            return window
        direction = F.asc if self.side == "before" else F.desc
        return window.orderBy(*map(direction, order)).rowsBetween(
            Window.unboundedPreceding, -1
        )


def sum_preceding(value: Column) -> WindowAggregate:
    """Sum `value` over the key's preceding rows; null for its first row."""
    return WindowAggregate(value, "sum", "before")


def sum_over_key(value: Column) -> WindowAggregate:
    return WindowAggregate(value, "sum", "all")


def max_preceding(value: Column) -> WindowAggregate:
    return WindowAggregate(value, "max", "before")


def previous(value: Column) -> WindowAggregate:
    """Select the nearest preceding non-null value. Wrap a column in a struct to include its nulls."""
    return WindowAggregate(value, "nearest", "before")


def following(value: Column) -> WindowAggregate:
    """Select the nearest following non-null value."""
    return WindowAggregate(value, "nearest", "after")


def position(count_column: str) -> Column:
    """Return the 1-based row number, given the column that holds `sum_preceding(lit(1))`."""
    return F.zeroifnull(count_column) + 1


class SkewAwareWindow:
    """A window partitioned by `keys` and sorted by `order`, which must be unique within each key.

    `like` is sampled to find the hot keys and their split points. It needs only the key and order columns, so a
    cheap DataFrame with a similar distribution can serve as a proxy for the rows that are scanned later.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        self._like = like
        self._hot = find_hot_keys(like, keys)

    @cached_property
    def _cuts(self) -> DataFrame:
        return find_split_points(self._like, self._hot, self.order)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key, unless a key is hot, so that a grouping within keys shares its shuffle with `scan`."""
        return df if self._hot else df.repartition(*self.keys)

    def scan(
        self, df: DataFrame, has_values: Column | None = None, **aggs: WindowAggregate
    ) -> DataFrame:
        """Add a column for each aggregate. `has_values` optionally marks the rows that have values to aggregate."""
        partition_by = [*self.keys, "_slice"] if self._hot else self.keys
        in_slice = {
            name: agg.over(agg.value, partition_by, self.order)
            for name, agg in aggs.items()
        }
        if not self._hot:
            return df.withColumns(in_slice)
        sliced = self._with_slices(df, "left").withColumns(in_slice)
        cross_slice = self._across_slices(
            df if has_values is None else df.filter(has_values), aggs
        )
        return (
            join_on(sliced, cross_slice, partition_by, match_nulls=True)
            .withColumns(
                {
                    name: agg.combine(F.col(name), F.col("_across")[name])
                    for name, agg in aggs.items()
                }
            )
            .drop("_slice", "_across")
        )

    def _with_slices(self, df: DataFrame, how: Literal["left", "inner"]) -> DataFrame:
        """Add `_slice`, the number of split points at or before the row, by binary search. Only hot keys have any."""
        joined = join_on(df, self._cuts, self.keys, how, match_nulls=True)
        joined = joined.withColumns(
            {"_place": F.struct(*self.order), "_slice": F.lit(0)}
        )
        for bit in reversed(range(self._hot.pieces.bit_length())):
            probe = f"_slice + {2**bit}"
            joined = joined.withColumn(
                "_slice",
                F.expr(f"IF(get(_cuts, {probe} - 1) <= _place, {probe}, _slice)"),
            )
        return joined.drop("_cuts", "_place")

    def _across_slices(
        self, df: DataFrame, aggs: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Compute `_across` for each slice of a hot key: the contribution of its other slices to each aggregate."""
        slice_keys = [*self.keys, "_slice"]
        values = df.select(
            *self.keys,
            *self.order,
            *(agg.value.alias(name) for name, agg in aggs.items()),
        )
        sliced_values = self._with_slices(values, "inner")
        # A slice with no values to aggregate still needs a row.
        slices = self._cuts.select(
            *self.keys, F.expr("explode(sequence(0, size(_cuts))) AS _slice")
        )
        partial_aggs = [
            agg.of_slice(F.col(name), self.order).alias(name)
            for name, agg in aggs.items()
        ]
        per_slice = (
            union_all([slices, sliced_values]).groupBy(*slice_keys).agg(*partial_aggs)
        )
        cross_slice = [
            agg.over(F.col(name), self.keys, ["_slice"]).alias(name)
            for name, agg in aggs.items()
        ]
        # Safe to broadcast: there is one row per slice, and `operators.skew` bounds the number of slices.
        return F.broadcast(
            per_slice.select(*slice_keys, F.struct(*cross_slice).alias("_across"))
        )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    *,
    row_time: str,
    version_order: Sequence[str],
    columns: Sequence[str],
    forward: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `columns` from the last version at or before each row's time; with `forward`, the first at or after.

    `version_order` is the version's time column followed by tie-breakers. Null keys and times never match, and
    unmatched rows get nulls. Both sides are unioned and sorted, so the cost grows with the sum of their sizes, not
    the product. `like` is an optional sampling proxy for the keys and times of `df`, as in `SkewAwareWindow`.
    """
    version_time, *tie_breakers = version_order
    version_rows = versions.filter(all_not_null([*on, version_time])).select(
        *on,
        F.col(version_time).alias("_time"),
        F.lit(forward).alias("_side"),
        F.struct(version_time, *tie_breakers).alias("_tie"),
        F.struct(*columns).alias("_version"),
    )

    def build_timeline(left: DataFrame) -> DataFrame:
        # The hash acts as a salt, so that rows with the same key and time can be split across slices.
        sort_columns = {
            "_time": F.col(row_time),
            "_side": F.lit(not forward),
            "_spread": F.xxhash64(*left.columns),
        }
        return union_all([version_rows, left.withColumns(sort_columns)])

    nearest = following if forward else previous
    window = SkewAwareWindow(
        build_timeline(df if like is None else like),
        on,
        ["_time", "_side", "_tie", "_spread"],
    )
    version = F.col("_version")
    matched = window.scan(
        build_timeline(df), version.isNotNull(), _match=nearest(version)
    ).filter(version.isNull())
    return matched.withColumn(
        "_match", F.expr("IF(_time IS NULL, NULL, _match)")
    ).select(*df.columns, "_match.*")
