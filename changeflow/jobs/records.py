"""Batch jobs that parse landed stream records and backfill missing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import is_insert
from changeflow.functions.text import all_not_null
from changeflow.operators.latest import first_per_key
from changeflow.operators.records import encode, parse_records
from changeflow.schema import SourceTable
from changeflow.storage.table import Table


def store_parsed_records(
    records: DataFrame, source: SourceTable, parsed_table: Table, rejects_table: Table
) -> None:
    """Deduplicate `records`, parse them with the schema of `source`, and write them all to `parsed_table`.

    Only rejected records have a `reject_reason` and retain their payload. They are copied from `parsed_table` to
    `rejects_table`, which avoids parsing them twice.
    """
    is_rejected = F.col("reject_reason").isNotNull()
    parsed_table.overwrite(
        parse_records(records.distinct(), source).withColumn(
            "payload", F.when(is_rejected, F.col("payload"))
        )
    )
    rejects_table.overwrite(
        parsed_table.read()
        .filter(is_rejected)
        .select(*records.columns, "reject_reason")
    )


def backfill_records(
    records: DataFrame, changes: DataFrame, source: SourceTable
) -> DataFrame:
    """Return a backfill record for each key that has an insert in `changes` but is missing from `records`.

    Record ids are derived from the key, so a record that is sent twice can be deduplicated.
    """
    keys = list(source.keys)
    inserts = first_per_key(
        changes.filter(is_insert() & all_not_null(keys)), keys, ["seq"]
    )
    missing_inserts = inserts.join(
        parse_records(records, source).select(*keys).distinct(), keys, "left_anti"
    )
    return encode(missing_inserts, source, F.concat_ws("-", F.lit("backfill"), *keys))
