"""Incrementally refresh tables derived from a change log by recomputing only the changed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from changeflow.functions.changes import DEFAULT_KEYS
from changeflow.jobs.arrivals import PendingChanges
from changeflow.operators.joins import lookup_join
from changeflow.storage.layout import Layout
from changeflow.storage.scratch import ScratchSpace
from changeflow.storage.warehouse import Warehouse

# A transform whose output for a key depends only on that key's changes, such as `version_history`.
PerKeyTransform = Callable[[DataFrame, Sequence[str]], DataFrame]


def refresh_changed_keys(
    changes: DataFrame,
    transform: PerKeyTransform,
    warehouse: Warehouse,
    table_name: str,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Refresh `table_name` to match `transform(changes, keys)` and return its rows.

    After the first run, only keys with new changes are recomputed. Each is recomputed from its full history, so
    late-arriving changes are applied in the correct order.
    """
    table = warehouse.table(table_name, Layout(cluster_by=tuple(keys)))
    pending = PendingChanges(changes, table)
    if not table.latest:
        table.overwrite(
            transform(changes, keys), pending.progress() if pending.days else None
        )
    elif pending.days:
        with ScratchSpace(warehouse.spark) as scratch:
            changed_keys = scratch.sized(pending.rows.select(*keys).distinct())
            key_histories = scratch.sized(
                lookup_join(changes, changed_keys, keys, "left_semi")
            )
            selection = table.part_to_rewrite(changed_keys)
            unchanged_rows = lookup_join(
                selection.rows, changed_keys, keys, "left_anti"
            )
            table.replace(
                selection,
                unchanged_rows.unionByName(transform(key_histories, keys)),
                pending.progress(),
            )
    return table.read()
