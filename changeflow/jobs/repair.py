"""Table repair jobs. Each leaves the previous table version readable."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import DEFAULT_KEYS
from changeflow.functions.text import all_not_null, quoted
from changeflow.operators.history import compute_batch_rollback
from changeflow.operators.joins import lookup_join
from changeflow.operators.merge import upsert
from changeflow.session import run_in_parallel
from changeflow.storage.scratch import ScratchSpace
from changeflow.storage.table import Table


def remove_duplicates(
    df: DataFrame,
    files_df: DataFrame,
    value_columns: Sequence[str],
    table: Table,
    dropped_table: Table,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> None:
    """Overwrite `table` with `df` deduplicated by key, after saving the removed rows to `dropped_table`.

    Each key keeps the row from its latest file, ordered by `last_modified` in `files_df` and then by `file_name`.
    Ties go to the highest `value_columns`. That row is also dropped if all its value columns are null, which indicates
    an unmatched delete. Rows with a null key are dropped. `rows_removed` counts the duplicates of each retained key.
    """
    with ScratchSpace(table.spark) as scratch:
        timestamped_df = lookup_join(
            df, files_df.select("file_name", "last_modified"), ["file_name"]
        )
        # Identical rows need a row id to distinguish them. The id is nondeterministic, so materialize it.
        staged_df = scratch.stage(
            timestamped_df.withColumn("_row", F.monotonically_increasing_id())
        )
        deduped_df = (
            staged_df.filter(all_not_null(keys))
            .groupBy(*keys)
            .agg(
                F.max(
                    F.struct("last_modified", "file_name", *value_columns, "_row")
                ).alias("best"),
                F.expr("count(*) - 1 AS rows_removed"),
            )
            .select(*keys, "best.*", "rows_removed")
            .filter(
                " OR ".join(f"{quoted(name)} IS NOT NULL" for name in value_columns)
            )
        )
        output_columns = [name for name in df.columns if name != "file_name"]
        repaired_version, _ = run_in_parallel(
            table.spark,
            lambda: table.prepare_overwrite(
                deduped_df.select(*output_columns, "rows_removed")
            ),
            lambda: dropped_table.overwrite(
                staged_df.join(deduped_df.select("_row"), "_row", "left_anti").select(
                    *df.columns
                )
            ),
        )
        table.commit(repaired_version)


def rollback_batch(
    changes: DataFrame,
    batch_date: date,
    table: Table,
    repairs_table: Table,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> None:
    """Roll back the `batch_date` batch in `table`, the current state of `changes`, preserving all later batches.

    The corrections are written to `repairs_table`, and only the affected part of `table` is rewritten.
    """
    repairs_df = repairs_table.overwrite(
        compute_batch_rollback(changes, batch_date, keys)
    ).read()
    selection = table.part_to_rewrite(repairs_df.select(*keys))
    rolled_back_df = upsert(
        selection.rows, repairs_df, keys, keep=F.col("repair") != "remove"
    ).drop("repair")
    table.replace(
        selection, rolled_back_df, {"withdrawn_batch": batch_date.isoformat()}
    )
