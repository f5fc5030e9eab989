"""Test the data that maintenance jobs persist in addition to their returned results."""

from datetime import datetime

from pyspark.sql import functions as F

from changeflow.banking import BANK_ACCOUNTS, CAPTURED_TABLES, TRANSACTIONS
from changeflow.functions.changes import batch_date
from changeflow.functions.control import SelectionRule
from changeflow.jobs.catalog import crawl, publish_tables
from changeflow.operators.latest import get_current_rows, get_latest_changes
from changeflow.plans import listings, loads, maintenance, merges
from changeflow.sources.files import list_lake
from changeflow.sources.lake import Lake
from changeflow.storage.layout import Layout
from tests.helpers import assert_same_rows, create_df
from tests.odd_lake import DAYS


def test_erasure_removes_exactly_the_logged_rows(spark, odd_lake, warehouse):
    erasure_log = maintenance.customer_erasure(
        spark, odd_lake, warehouse.location
    ).collect()
    for source in CAPTURED_TABLES:
        purged_seqs = {
            entry.seq for entry in erasure_log if entry.table_name == source.name
        }
        retained_rows = [
            row
            for row in Lake(spark, odd_lake).bronze(source).collect()
            if row.seq not in purged_seqs
        ]
        assert purged_seqs and retained_rows
        assert_same_rows(warehouse.table(f"bronze/{source.name}").read(), retained_rows)


def test_union_of_repaired_and_dropped_rows_equals_original_table(
    spark, odd_lake, warehouse
):
    repaired_df = maintenance.silver_duplicate_repair(
        spark, odd_lake, warehouse.location
    )
    dropped_df = warehouse.table("dropped/bank_accounts").read()
    combined_df = repaired_df.drop("rows_removed").unionByName(
        dropped_df.drop("file_name")
    )
    assert_same_rows(combined_df, Lake(spark, odd_lake).silver_rows(BANK_ACCOUNTS))


def test_batch_rollback_creates_new_version_and_preserves_previous(
    spark, odd_lake, warehouse, as_if_large
):
    changes_df = Lake(spark, odd_lake).bronze(TRANSACTIONS)
    repair_types = set()
    for day in map(datetime.date, DAYS):
        repairs_df = maintenance.withdraw_bad_batch(
            spark, odd_lake, warehouse.path(str(day)), day
        )
        repair_types.update(row.repair for row in repairs_df.collect())
        table = warehouse.table(f"{day}/current/transactions")
        remaining_df = changes_df.filter(batch_date() != day)
        assert_same_rows(
            table.read(version=1),
            get_current_rows(changes_df).select(*TRANSACTIONS.columns),
        )
        assert_same_rows(
            table.read(), get_current_rows(remaining_df).select(*TRANSACTIONS.columns)
        )
    assert repair_types == {"remove", "restore", "revert"}


def test_log_compaction_shrinks_log_and_keeps_latest_change_per_key(spark, odd_lake):
    log = Lake(spark, odd_lake).bronze(BANK_ACCOUNTS)
    compacted = maintenance.bronze_log_compaction(spark, odd_lake)
    assert compacted.count() < log.count()
    assert_same_rows(
        get_latest_changes(compacted), get_latest_changes(log.drop("file_name"))
    )


def test_change_feed_replay_reproduces_current_rows(spark, odd_lake):
    rows_by_id = {}
    for row in sorted(
        merges.merge_change_feed(spark, odd_lake).collect(),
        key=lambda row: row.batch_date,
    ):
        if row.image == "delete":
            del rows_by_id[row.id]
        elif row.image != "update_before":
            rows_by_id[row.id] = row[2:]
    current_df = get_current_rows(Lake(spark, odd_lake).bronze(TRANSACTIONS))
    assert_same_rows(current_df.select(*TRANSACTIONS.columns), rows_by_id.values())


def test_registration_applies_selection_rule_and_preserves_existing_entries(
    spark, sample_lake, warehouse
):
    control_df = Lake(spark, sample_lake).control()
    first_run_df = loads.register_source_folders(
        spark, sample_lake, warehouse.location, SelectionRule("public", "%log")
    )
    assert_same_rows(
        first_run_df.filter("is_new").select("folder"),
        [("bronze/public/activity_log",)],
    )
    assert_same_rows(first_run_df.filter("NOT is_new").drop("is_new"), control_df)
    second_run_df = loads.register_source_folders(
        spark, sample_lake, warehouse.location
    )
    assert_same_rows(
        second_run_df.filter("NOT is_new").drop("is_new"), first_run_df.drop("is_new")
    )


def test_catalog_crawl_is_idempotent(spark, odd_lake, warehouse):
    first_run_df = listings.silver_catalog_crawl(spark, odd_lake, warehouse.location)
    second_run_df = listings.silver_catalog_crawl(spark, odd_lake, warehouse.location)
    catalog = warehouse.table("catalog_columns")
    assert catalog.latest.number == 1
    assert {row.column_state for row in second_run_df.collect()} == {
        "unchanged",
        "deprecated",
    }
    assert_same_rows(
        catalog.read().select("folder", "column_name", "column_type", "deprecated"),
        first_run_df.select(
            "folder",
            "column_name",
            "column_type",
            F.col("column_state") == "deprecated",
        ),
    )


def test_crawled_folders_are_published_with_schema_evolution(
    spark, tmp_path, warehouse
):
    root = str(tmp_path / "lake")
    catalog = warehouse.table("catalog_columns")

    def write_and_publish(schema: str, row: tuple) -> list[str]:
        create_df(spark, schema, row).write.mode("overwrite").parquet(
            f"{root}/silver/Card-Holds"
        )
        crawl(list_lake(spark, root, "silver"), catalog)
        return publish_tables(catalog.read(), root, "crawled")

    assert write_and_publish("id int, fax string", (1, "none")) == []
    assert_same_rows(spark.sql("SELECT id, fax FROM crawled.card_holds"), [(1, "none")])
    assert write_and_publish("id int, tier string", (2, "gold")) == []
    assert_same_rows(
        spark.sql("SELECT id, fax, tier FROM crawled.card_holds"), [(2, None, "gold")]
    )
    assert (
        spark.table("crawled.card_holds").schema["fax"].metadata["comment"]
        == "deprecated"
    )
    assert write_and_publish("id string", ("3",)) == ["card_holds.id"]


def test_published_versioned_table_excludes_superseded_files(
    spark, warehouse, as_if_large
):
    table = warehouse.table("silver/holds", Layout(partition_by=("kind",)))
    catalog = warehouse.table("catalog_columns")

    def publish_and_read():
        crawl(list_lake(spark, warehouse.location, "silver"), catalog)
        publish_tables(catalog.read(), warehouse.location, "versioned")
        return spark.table("versioned.holds")

    table.overwrite(create_df(spark, "id int, kind string", (1, "a"), (2, "B")))
    assert_same_rows(publish_and_read(), [(1, "a"), (2, "B")])
    for key, remaining_rows in ((1, [(2, "B")]), (2, [])):
        affected_part = table.part_to_rewrite(create_df(spark, "id int", (key,)))
        table.replace(affected_part, affected_part.rows.limit(0))
        assert_same_rows(publish_and_read(), remaining_rows)


def test_crawl_registers_every_folder_in_spark_catalog(spark, sample_lake):
    report = listings.silver_catalog_crawl(
        spark, sample_lake, database="registered"
    ).collect()
    assert len(spark.catalog.listTables("registered")) == len(
        {row.folder for row in report}
    )
    customer_columns = {
        row.column_name for row in report if row.folder == "silver/customers"
    }
    assert set(spark.table("registered.customers").columns) == customer_columns


def test_crawl_deprecates_column_found_only_in_superseded_files(spark, warehouse):
    tables = warehouse.table("silver/merged"), warehouse.plain_folder(
        "silver/loaded", Layout(partition_by=("kind",))
    )
    for schema, row in (
        ("id int, kind string, fax string", (1, "a", "none")),
        ("id int, kind string", (2, "a")),
    ):
        for table in tables:
            table.overwrite(create_df(spark, schema, row))
        schema_diff_df = crawl(
            list_lake(spark, warehouse.location, "silver"),
            warehouse.table("catalog_columns"),
        )
    deprecated_df = schema_diff_df.filter("column_state = 'deprecated'").select(
        "folder", "column_name"
    )
    assert_same_rows(
        deprecated_df, [("silver/merged", "fax"), ("silver/loaded", "fax")]
    )
    publish_tables(warehouse.table("catalog_columns").read(), warehouse.location, "own")
    assert_same_rows(
        spark.sql("SELECT id, kind, fax FROM own.loaded"), [(2, "a", None)]
    )
