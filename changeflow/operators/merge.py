"""Apply changes to stored rows.

The stored side may have duplicate or null keys. It therefore only passes through the joins in `operators.joins`,
which can split a hot key, and never through a window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import (
    DEFAULT_KEYS,
    commit_position,
    has_known_operation,
    is_delete,
    is_valid_change,
    value_columns,
)
from changeflow.functions.text import all_not_null, quoted
from changeflow.operators.joins import (
    join_on,
    lookup_join,
    prefilter_by_keys,
    outer_lookup_join,
)
from changeflow.operators.latest import last_per_key
from changeflow.operators.skew import HotKeys
from changeflow.session import union_all
from changeflow.storage.scratch import sized

UnknownDeletePolicy = Literal["ignore", "insert"]

# Metadata about each row's last change, stored so that stale changes can be detected.
VERSION_ORDER = ("changed_at", "change_seq")
VERSION_COLUMNS = (*VERSION_ORDER, "is_deleted")


def merge(
    stored: DataFrame,
    winners: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    unknown_deletes: UnknownDeletePolicy = "ignore",
    get_hot_keys: Callable[[], HotKeys | None] | None = None,
) -> DataFrame:
    """Merge `winners`, which has at most one change per key, into `stored` with SQL MERGE semantics.

    A delete removes all rows with its key; any other change updates each of them, and target-only columns keep
    their values. A change with an unmatched key is inserted. `unknown_deletes="insert"` also inserts unmatched
    deletes, like a MERGE with an unconditional WHEN NOT MATCHED clause.
    """
    aliases = {
        name: f"_new_{name}"
        for name in value_columns(winners, keys)
        if name in stored.columns
    }
    incoming = winners.select(
        *keys, *aliases, is_delete().alias("_deletes")
    ).withColumnsRenamed(aliases)
    joined = outer_lookup_join(
        stored.withColumn("_stored", F.lit(True)), incoming, keys, get_hot_keys
    )
    should_delete = (
        "_deletes" if unknown_deletes == "ignore" else "(_deletes AND _stored)"
    )
    values = {
        name: F.expr(f"IF(_deletes IS NULL, {quoted(name)}, {quoted(alias)})")
        for name, alias in aliases.items()
    }
    return (
        joined.filter(f"{should_delete} IS NOT TRUE")
        .withColumns(values)
        .selectExpr(*map(quoted, stored.columns))
    )


def merge_effects(
    stored: DataFrame,
    winners: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    unknown_deletes: UnknownDeletePolicy = "ignore",
    place: str | None = None,
) -> DataFrame:
    """Return one row of `merge` metrics: keys inserted, updated and deleted, and the net change in row count.

    If `place` names a stored column, `places` lists its distinct values among the affected rows.
    """
    extra_columns = [F.lit(1).alias("stored"), *([place] if place else [])]
    candidates = prefilter_by_keys(
        stored.select(*keys, *extra_columns), winners.select(*keys)
    )
    unioned = union_all(
        [candidates, winners.select(*keys, is_delete().alias("deletes"))]
    )
    places = [F.collect_set(place).alias("places")] if place else []
    per_key = unioned.groupBy(*keys).agg(
        F.expr("count(stored) AS stored"), F.expr("max(deletes) AS deletes"), *places
    )
    is_insert = "stored = 0 AND " + (
        "deletes IS NOT NULL" if unknown_deletes == "insert" else "NOT deletes"
    )
    return per_key.selectExpr(
        f"count_if({is_insert}) AS inserted",
        "count_if(stored > 0 AND NOT deletes) AS updated",
        "count_if(stored > 0 AND deletes) AS deleted",
        f"count_if({is_insert}) - coalesce(sum(stored) FILTER (WHERE deletes), 0) AS growth",
        *(
            [
                "array_distinct(flatten(collect_set(IF(deletes IS NULL, NULL, places)))) AS places"
            ]
            if place
            else []
        ),
    )


def classify_reload_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Label each key as added, removed, changed or kept, with its `after` values. Both snapshots need unique keys."""
    values = F.struct(*map(quoted, value_columns(after, keys)))
    old = before.select(*keys, values.alias("old"))
    new = after.select(*keys, values.alias("new"))
    effect = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                     WHEN old <=> new THEN 'kept' ELSE 'changed' END AS effect"""
    return old.join(new, list(keys), "full").select(*keys, F.expr(effect), "new.*")


def upsert(
    stored: DataFrame,
    winners: DataFrame,
    keys: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Replace all stored rows for each key in `winners` with the incoming row, or delete them if it fails `keep`.

    The result has the columns of both sides, matched by name.
    """
    unchanged = lookup_join(stored, winners.select(*keys), keys, "left_anti")
    return union_all([unchanged, winners if keep is None else winners.filter(keep)])


def to_versioned_rows(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Convert valid changes to rows of a versioned table: keys, values and `VERSION_COLUMNS`."""
    return changes.filter(is_valid_change(keys)).select(
        *keys,
        *value_columns(changes, keys),
        F.expr("cdc_timestamp AS changed_at"),
        F.expr("seq AS change_seq"),
        is_delete().alias("is_deleted"),
    )


def get_latest_versions(
    versions: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    return last_per_key(versions, keys, VERSION_ORDER)


def merge_if_newer(
    stored: DataFrame, versions: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Keep the newer of each key's stored and incoming version. `versions` must have at most one row per key.

    Stored rows without a version are treated as oldest. A delete is kept as a tombstone, so that a stale change
    can't reinsert its key. The merge is idempotent and independent of batch order.
    """
    version = F.struct(*VERSION_ORDER)
    other_version = F.col("_rival")
    incoming_versions = versions.select(*keys, version.alias("_rival"))
    candidates = prefilter_by_keys(
        stored.filter("changed_at IS NOT NULL"), versions.select(*keys)
    )
    stored_versions = candidates.select(*keys, version.alias("_rival"))
    retained = lookup_join(stored, incoming_versions, keys).filter(
        other_version.isNull() | (version >= other_version)
    )
    upserts = join_on(versions, stored_versions, keys).filter(
        other_version.isNull() | (version > other_version)
    )
    return union_all([retained, upserts]).drop("_rival")


def drop_tombstones(versioned: DataFrame) -> DataFrame:
    """Remove the tombstones from a versioned table."""
    return versioned.filter("is_deleted IS NOT TRUE").drop("is_deleted", "change_seq")


def apply_sparse_updates(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return the final rows of a change log whose updates leave unchanged columns null.

    Each column takes its value from the last change that set it. Inserts set every column, and deletes set every
    column to null. This takes a single aggregation, so the log isn't replayed in order.
    """
    position = commit_position()
    is_deleted = is_delete()
    sets_all = F.col("cdc_operation") != "UPDATE"
    values = [
        F.max_by(
            F.when(~is_deleted, F.col(name)),
            F.when(sets_all | F.col(name).isNotNull(), position),
        ).alias(name)
        for name in value_columns(changes, keys)
    ]
    return (
        changes.filter(is_valid_change(keys))
        .groupBy(*keys)
        .agg(
            *values,
            F.max("cdc_timestamp").alias("changed_at"),
            F.max_by(is_deleted, position).alias("_gone"),
        )
        .filter("NOT _gone")
        .drop("_gone")
    )


def apply_soft_deletes(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return one row for every key in the log. A deleted key is flagged and keeps its last known values."""
    position = commit_position()
    is_deleted = is_delete()
    return (
        changes.filter(is_valid_change(keys))
        .groupBy(*keys)
        .agg(
            F.max_by(
                F.struct(*value_columns(changes, keys)), F.struct(~is_deleted, position)
            ).alias("values"),
            F.max_by(is_deleted, position).alias("is_deleted"),
            F.min("cdc_timestamp").alias("first_seen"),
            F.max("cdc_timestamp").alias("changed_at"),
        )
        .select(*keys, "values.*", "is_deleted", "first_seen", "changed_at")
    )


def find_ambiguous_keys(
    changes: DataFrame, stored: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Find keys with multiple changes at their latest commit time, and report how a strict MERGE would handle them.

    Ties are detected from keys and timestamps alone; only the tied rows are compared in full.
    """
    timestamped = changes.filter(all_not_null([*keys, "cdc_timestamp"]))
    join_keys = [*keys, "cdc_timestamp"]
    latest_commits = (
        timestamped.groupBy(*join_keys)
        .agg(F.count_if(has_known_operation()).alias("candidates"))
        .groupBy(*keys)
        .agg(
            F.max("cdc_timestamp").alias("cdc_timestamp"),
            F.expr("max_by(candidates, cdc_timestamp) AS candidates"),
        )
    )
    ties = sized(latest_commits.filter("candidates > 1"))
    variant_counts = (
        lookup_join(timestamped.filter(has_known_operation()), ties, join_keys, "inner")
        .groupBy(*ties.columns)
        .agg(
            F.count_distinct(
                F.struct("cdc_operation", *value_columns(changes, keys))
            ).alias("variants")
        )
    )
    stored_counts = stored.groupBy(*keys).agg(F.count("*").alias("stored_rows"))
    return variant_counts.join(stored_counts, list(keys), "left").withColumns(
        {
            "stored_rows": F.zeroifnull("stored_rows"),
            "effect": F.expr(
                "IF(stored_rows IS NULL, 'inserts_duplicates', 'merge_fails')"
            ),
        }
    )
