"""Build predicates from a batch's keys for partition pruning and row group skipping."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from changeflow.functions.rows import any_of
from changeflow.functions.text import quoted
from changeflow.storage.layout import BUCKET_COLUMN, Layout

_MAX_RANGES = 32
_BINS_PER_DOUBLING = 256


def build_key_predicate(keys: DataFrame, layout: Layout) -> Column:
    """Build a predicate on the first column of `keys` that matches a superset of the rows with those keys."""
    return build_key_predicates(keys, layout, F.lit(True))[True]


def build_key_predicates(
    keys: DataFrame, layout: Layout, batch_col: Column
) -> dict[object, Column]:
    """Compute `build_key_predicate` for each value of `batch_col` in a single pass.

    Keys are aggregated into a bounded number of bins: dates by day, strings by first character, and integers in steps
    of about 0.3% in magnitude. An old key among recent ones thus adds its own narrow range instead of widening theirs.
    """
    field = keys.schema[0]
    key = F.col(quoted(field.name))
    if isinstance(field.dataType, IntegralType):
        bin_id = F.signum(key) * F.ceil(
            F.log2(F.abs(key.cast("double")) + 1) * _BINS_PER_DOUBLING
        )
    elif isinstance(field.dataType, (DateType, StringType)):
        bin_id = (
            key
            if isinstance(field.dataType, DateType)
            else F.least(F.ascii(key), F.lit(128))
        )
    else:
        return defaultdict(lambda: F.lit(True))
    is_bucketed = layout.bucket_by == field.name
    buckets = F.collect_set(
        layout.folder_columns(keys.schema)[BUCKET_COLUMN] if is_bucketed else F.lit(0)
    )

    bins_by_batch = defaultdict(list)
    grouped = keys.filter(key.isNotNull()).groupBy(batch_col.alias("batch"), bin_id)
    for row in grouped.agg(
        F.min(key).alias("low"), F.max(key).alias("high"), buckets.alias("buckets")
    ).collect():
        bins_by_batch[row.batch].append(row)

    predicates = defaultdict(key.isNull)
    for batch_id, bins in bins_by_batch.items():
        in_range = (
            key.isin([row.low for row in bins])
            if isinstance(field.dataType, DateType)
            else _build_range_predicate(key, bins)
        )
        predicates[batch_id] = in_range | key.isNull()
        if is_bucketed:
            affected_buckets = sorted(
                {bucket for row in bins for bucket in row.buckets}
            )
            predicates[batch_id] &= (
                F.col(BUCKET_COLUMN).isin(affected_buckets)
                | F.col(BUCKET_COLUMN).isNull()
            )
    return predicates


def _build_range_predicate(key: Column, bins: Sequence[Row]) -> Column:
    """Build a predicate covering `bins` with at most `_MAX_RANGES` ranges.

    Integer bins are split at the widest gaps, and string bins are split evenly.
    """
    bins = sorted(bins, key=lambda row: row.low)
    splits = range(1, len(bins))
    if isinstance(bins[0].low, int):
        splits = sorted(
            sorted(splits, key=lambda i: bins[i - 1].high - bins[i].low)[
                : _MAX_RANGES - 1
            ]
        )
    else:
        splits = splits[:: len(bins) // _MAX_RANGES + 1]
    return any_of(
        key.between(bins[start].low, bins[end - 1].high)
        for start, end in pairwise([0, *splits, len(bins)])
    )
