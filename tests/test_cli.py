import base64
import json
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from changeflow.cli import main
from changeflow.operators.merge import drop_tombstones
from changeflow.plans import discover_plans
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    write_account_file,
)

SOURCE_FOLDER = "bronze/public/bank_accounts"


@pytest.fixture
def places(tmp_path, warehouse) -> list[str]:
    write_account_file(
        tmp_path / SOURCE_FOLDER,
        "LOAD00000001.parquet",
        (None, 1, 1.0, 1, 0),
        (None, 2, 2.0, 1, 0),
    )
    write_account_file(
        tmp_path / SOURCE_FOLDER,
        "20240301.parquet",
        ("U", 1, 5.0, 1, 1),
        ("D", 2, None, None, 1),
    )
    return ["--root", str(tmp_path), "--warehouse", warehouse.location]


def test_configure_load_and_crawl(places, warehouse, tmp_path, capsys):
    main(
        [
            "configure",
            SOURCE_FOLDER,
            "--warehouse",
            warehouse.location,
            "--primary-key",
            "id",
        ]
    )
    main(["load", *places])
    report = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert report == {
        SOURCE_FOLDER: {
            "reloaded": True,
            "files_read": 1,
            "rows_read": 2,
            "new_mark": "20240301.parquet",
        }
    }
    assert_same_rows(
        warehouse.plain_folder("silver/bank_accounts").read().select("id", "balance"),
        [(1, 5.0)],
    )

    write_account_file(
        tmp_path / SOURCE_FOLDER, "20240302.parquet", ("U", 1, 6.0, 1, 2)
    )
    main(["load", *places])
    main(["superseded", "silver/bank_accounts", "--warehouse", warehouse.location])
    assert any(Path(capsys.readouterr().out.split()[-1]).glob("*.snappy.parquet"))
    main(["crawl", "--root", warehouse.location, "--warehouse", warehouse.location])
    assert "silver/bank_accounts|balance" in capsys.readouterr().out


def test_merge_and_stream_merge(places, warehouse, capsys):
    main(["merge", *places, "--sources", "bank_accounts", "--retry-delay", "0"])
    assert json.loads(capsys.readouterr().out) == {"rows": {"bank_accounts": 1}}
    main(["stream-merge", "bank_accounts", *places, "--files-per-batch", "1"])
    assert_same_rows(
        drop_tombstones(warehouse.table("guarded/bank_accounts").read()).select(
            "id", "balance"
        ),
        [(1, 5.0)],
    )


def test_plans_are_listed_and_run(spark, odd_lake, warehouse, capsys):
    with pytest.raises(SystemExit):
        main(["plan", "--help"])
    assert set(discover_plans()) <= set(capsys.readouterr().out.split())
    main(
        [
            "plan",
            "merge_soft_deletes",
            "--lake",
            odd_lake,
            "--out",
            warehouse.location,
            "--show",
            "1",
        ]
    )
    main(["plan", "capture_gaps", "--lake", odd_lake])
    stdout = capsys.readouterr().out
    assert "is_deleted" in stdout and "gap_seconds" in stdout
    assert warehouse.table("bank_accounts_with_deleted").latest


def test_declared_tables_are_merged_and_audited(spark, tmp_path, warehouse, capsys):
    columns = {
        "loan": "int",
        "date": "date",
        "type": {"type": "string", "required": True, "max_length": 3},
    }
    declarations_path = tmp_path / "tables.json"
    table_config = {
        "keys": ["loan", "date"],
        "database_schema": "x",
        "columns": columns,
    }
    declarations_path.write_text(json.dumps({"dues": table_config}))
    options = [
        "--warehouse",
        warehouse.location,
        "--declarations",
        str(declarations_path),
    ]
    day = datetime(2024, 3, 1)
    schema = "loan int, date date, type string, cdc_timestamp timestamp_ntz, cdc_operation string"

    def write_and_merge_changes(*changes: tuple) -> None:
        df = create_df(
            spark,
            schema,
            *(
                (loan, day.date(), due_type, day, operation)
                for loan, due_type, operation in changes
            ),
        )
        df.write.mode("append").parquet(str(tmp_path / "bronze/x/dues"))
        main(["merge", "--root", str(tmp_path), "--retry-delay", "0", *options])

    write_and_merge_changes((1, "fee", "INSERT"), (2, "interest", "INSERT"))
    with pytest.raises(SystemExit, match="broken constraints: 1"):
        main(["audit", *options])
    expected_violation = {
        "table_name": "dues",
        "rule": "max_length",
        "column_name": "type",
        "violations": 1,
    }
    assert json.loads(capsys.readouterr().out.splitlines()[-1]) == [expected_violation]

    write_and_merge_changes((2, None, "DELETE"))
    main(["audit", *options])
    assert_same_rows(warehouse.table("silver/dues").read(), [(1, day.date(), "fee")])
    with pytest.raises(SystemExit, match="no table loans; declared are dues"):
        main(["audit", *options, "--sources", "loans"])


def test_deliver_masks_json_records(spark, tmp_path, warehouse):
    # The card number is synthetic test data.
    payloads = {"good": base64.b64encode(b'{"card":"12345678"}').decode(), "bad": "?"}
    (tmp_path / "in").mkdir()
    for record_id, payload in payloads.items():
        (tmp_path / f"in/{record_id}.json").write_text(
            json.dumps({"record_id": record_id, "payload": payload})
        )
        options = [
            "--records",
            str(tmp_path / "in"),
            "--format",
            "json",
            "--mask",
            "card",
        ]
        main(["deliver", "cards", "--warehouse", warehouse.location, *options])
    bronze_df = spark.read.parquet(warehouse.path("bronze/cards")).select(
        "record_id", "outcome", "masked"
    )
    assert_same_rows(
        bronze_df, [("good", "Ok", "****5678"), ("bad", "ProcessingFailed", None)]
    )


def test_register_creates_bronze_tables_and_picks_up_new_files(spark, places, tmp_path):
    command = [
        "register",
        "--root",
        str(tmp_path),
        "--database",
        "captured",
        "--sources",
        "bank_accounts",
    ]
    main(command)
    assert spark.table("captured.bank_accounts_changes").count() == 4
    write_account_file(
        tmp_path / SOURCE_FOLDER,
        "20240302.parquet",
        ("U", 1, 6.0, 1, 2),
        undeclared="ignored",
    )
    main(command)
    updates_df = spark.sql(
        "SELECT balance FROM captured.bank_accounts_changes WHERE op = 'U'"
    )
    assert_same_rows(updates_df, [(5.0,), (6.0,)])


def test_compact_produces_one_file_and_preserves_rows(spark, warehouse):
    table = warehouse.table("t")
    for key in range(3):
        table.append(create_df(spark, "id long", (key,)))
    main(["compact", "t", "--warehouse", warehouse.location])
    assert len(table.latest.folders) == 1
    assert_same_rows(table.read(), zip(range(3)))


def test_plan_writes_full_result_to_parquet(spark, odd_lake, tmp_path):
    main(
        [
            "plan",
            "not_null_violations",
            "--lake",
            odd_lake,
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        discover_plans()["not_null_violations"](spark, odd_lake),
    )


@pytest.mark.parametrize(
    "command", [["load"], ["merge", "--sources", "bank_accounts", "--retry-delay", "0"]]
)
def test_adopts_existing_plain_parquet_table(spark, tmp_path, warehouse, command):
    table_name = "silver/bank_accounts"
    spark.range(100).selectExpr("id", "1.0D AS balance").write.parquet(
        warehouse.path(table_name)
    )
    write_account_file(
        tmp_path / SOURCE_FOLDER, "20240301.parquet", ("U", 7, 5.0, 1, 1)
    )
    (tmp_path / SOURCE_FOLDER / "notes.txt").write_text("a stray file")
    main(
        [
            "configure",
            SOURCE_FOLDER,
            "--warehouse",
            warehouse.location,
            "--primary-key",
            "id",
        ]
    )
    main([*command, "--root", str(tmp_path), "--warehouse", warehouse.location])
    silver_df = (
        warehouse.plain_folder(table_name)
        if command == ["load"]
        else warehouse.table(table_name)
    ).read()
    assert_same_rows(
        silver_df.select("id", "balance"),
        [(key, 5.0 if key == 7 else 1.0) for key in range(100)],
    )


def test_rewritten_full_load_is_merged_with_only_later_changes(
    places, tmp_path, warehouse
):
    command = ["merge", *places, "--sources", "bank_accounts", "--retry-delay", "0"]
    write_account_file(
        tmp_path / SOURCE_FOLDER, "20240302.parquet", ("U", 4, 4.5, 1, 30)
    )
    main(command)
    write_account_file(
        tmp_path / SOURCE_FOLDER,
        "LOAD00000001.parquet",
        (None, 2, 2.5, 1, 20),
        (None, 4, 4.0, 1, 20),
    )
    for _ in range(2):
        main(command)
        table = warehouse.table("silver/bank_accounts")
        assert_same_rows(table.read().select("id", "balance"), [(2, 2.5), (4, 4.5)])
        assert table.latest.number == 2


def test_merge_named_merges_registered_tables_incrementally(
    spark, places, tmp_path, warehouse
):
    options = ["--database", "named", "--sources", "bank_accounts"]
    command = [
        "merge-named",
        "--warehouse",
        warehouse.location,
        "--unknown-deletes",
        "insert",
        *options,
    ]
    main(["register", "--root", str(tmp_path), *options])
    main(command)
    write_account_file(
        tmp_path / SOURCE_FOLDER, "20240302.parquet", ("U", 1, 6.0, 7, 2)
    )
    main(command)
    # Merging the delete again would remove the row inserted by the first merge.
    assert_same_rows(
        spark.sql("SELECT id, balance FROM named.bank_accounts"), [(1, 6.0), (2, None)]
    )
    assert_same_rows(
        spark.sql("SELECT id FROM named.bank_accounts WHERE customer_id = 7"), [(1,)]
    )
    assert [
        col.name
        for col in spark.catalog.listColumns("named.bank_accounts")
        if col.isBucket
    ] == ["customer_id"]


def test_catalog_properties_are_passed_to_spark_session(places):
    with patch(
        "changeflow.cli.build_session", side_effect=SimulatedCrash
    ) as mock_build, pytest.raises(SimulatedCrash):
        main(
            [
                "merge",
                *places,
                "--catalog",
                "lake",
                "--catalog-property",
                "type=rest",
                "--catalog-property",
                "a=b=c",
            ]
        )
    _, settings = mock_build.call_args.args
    assert settings.items() >= {
        ("spark.sql.catalog.lake.type", "rest"),
        ("spark.sql.catalog.lake.a", "b=c"),
    }
