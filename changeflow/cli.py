"""Keep lake tables in step with the database tables they are captured from.

Every command can be run again after a stop, and exits with an error if any table failed, so any scheduler can
run it.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from changeflow.banking import MERGED_TABLES
from changeflow.functions.control import SelectionRule, parse_column_list
from changeflow.functions.text import quoted
from changeflow.jobs.catalog import crawl, publish_tables, register_bronze
from changeflow.jobs.catalog_merge import SPARK_CATALOG, CatalogDatabase
from changeflow.jobs.file_load import load_folders
from changeflow.jobs.merge import MergePolicy, guarded_table, merge_folder, silver_table
from changeflow.jobs.runner import run_tables
from changeflow.jobs.snapshot import capture_snapshot
from changeflow.operators.audits import summarize_constraints
from changeflow.operators.records import RECORD_SCHEMA
from changeflow.plans import discover_plans, stores_output
from changeflow.schema import SourceTable
from changeflow.session import build_session
from changeflow.sources.broker import stream_topics
from changeflow.sources.bronze import BronzeFolder
from changeflow.sources.database import Database
from changeflow.sources.files import list_lake, stream_files
from changeflow.sources.lake import FILES_PER_BATCH
from changeflow.storage.control import ControlRecord
from changeflow.storage.iceberg import build_catalog_settings
from changeflow.storage.table import SMALL_FOLDER_BYTES
from changeflow.storage.warehouse import Warehouse
from changeflow.streaming.broker import BRONZE_LAYOUT, ingest_topics
from changeflow.streaming.delivery import deliver, mask_json_field, unchanged
from changeflow.streaming.merges import merge_stream
from changeflow.streaming.routing import apply_change_messages, get_topic_table


def _resolve_sources(args: argparse.Namespace) -> list[SourceTable]:
    """The tables named by `--sources`, or all of them: those in the `--declarations` file, or else the bank's."""
    known = {source.name: source for source in MERGED_TABLES}
    if args.declarations:
        declared = json.loads(args.declarations.read_text(encoding="utf-8"))
        known = {
            name: SourceTable.from_declaration(name, table)
            for name, table in declared.items()
        }
    if unknown := [name for name in args.sources or () if name not in known]:
        raise SystemExit(
            f"no table {', '.join(unknown)}; declared are {', '.join(known)}"
        )
    return [known[name] for name in args.sources or known]


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _get_bronze_folder(
    spark: SparkSession, root: str, source: SourceTable
) -> BronzeFolder:
    return BronzeFolder(spark, f"{root}/{source.bronze_folder}", source.capture_schema)


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """export database tables as full loads into the bronze store"""
    options = (
        json.loads(args.options.read_text(encoding="utf-8")) if args.options else {}
    )
    keys = {table: parse_column_list(columns) for table, columns in args.key}
    rule = SelectionRule(args.schemas, args.tables)
    database = Database(spark, args.url, options, args.connections, keys)
    print(
        *capture_snapshot(
            database.tables(), database.read, args.root, rule, keys, args.name
        ),
        sep="\n",
    )


def _configure(spark: SparkSession, args: argparse.Namespace) -> None:
    """set the keys or the output folder in a bronze folder's control record"""
    control = Warehouse(spark, args.warehouse).control()
    given = {
        name: getattr(args, name)
        for name in ("primary_key", "partition_key", "out_folder")
    }
    record = control.get_or_create(ControlRecord.new(args.folder))
    print(
        json.dumps(
            asdict(
                control.put(
                    replace(
                        record,
                        **{name: value for name, value in given.items() if value},
                    )
                )
            )
        )
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """take each bronze folder's new full load and change files, in file order"""
    rule = SelectionRule(args.schemas, args.tables)
    reports = load_folders(
        args.root,
        Warehouse(spark, args.warehouse),
        rule,
        args.through,
        args.files_per_batch,
    )
    print(json.dumps({folder: asdict(report) for folder, report in reports.items()}))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge unseen bronze files into the bucketed silver tables, by commit time"""
    warehouse = Warehouse(spark, args.warehouse)
    policy = MergePolicy(args.unknown_deletes, args.ties, args.preview)

    def merge_table(source: SourceTable) -> int:
        return merge_folder(
            _get_bronze_folder(spark, args.root, source),
            source,
            warehouse,
            args.catalog,
            policy,
        ).count()

    jobs = {
        source.name: partial(merge_table, source) for source in _resolve_sources(args)
    }
    print(
        json.dumps(
            {"rows": run_tables(spark, jobs, retry_delay_seconds=args.retry_delay)}
        )
    )


def _merge_named(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge the tables that `register` has named into bucketed tables of the same database"""
    catalog = args.catalog or SPARK_CATALOG
    policy = MergePolicy(args.unknown_deletes)
    tables = CatalogDatabase(
        Warehouse(spark, args.warehouse),
        args.database,
        catalog,
        dict(args.catalog_property),
    )

    def merge_table(source: SourceTable, target: str) -> int:
        tables.merge(
            f"{quoted(args.database)}.{quoted(f'{source.name}_changes')}",
            target,
            source.keys,
            policy,
        )
        return spark.table(target).count()

    jobs = {
        own.name: partial(merge_table, own, tables.declare_output(own.name, own))
        for own in _resolve_sources(args)
    }
    print(json.dumps({"rows": run_tables(spark, jobs)}))


def _stream_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge one table's change files in bounded batches, guarding against late changes"""
    warehouse, (source,) = Warehouse(spark, args.warehouse), _resolve_sources(args)
    changes = _get_bronze_folder(spark, args.root, source).stream(args.files_per_batch)
    checkpoint = warehouse.checkpoint(f"guarded/{source.name}")
    merge_stream(
        changes, guarded_table(warehouse, source), checkpoint, source.keys, args.every
    )


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """check the stream records that arrive in a folder, and land them in the bronze store"""
    warehouse = Warehouse(spark, args.warehouse)
    hook = mask_json_field(args.mask, "masked") if args.mask else unchanged
    records = stream_files(
        spark, args.records, RECORD_SCHEMA, args.files_per_batch, args.format
    )
    deliver(
        records,
        warehouse.path(f"bronze/{args.stream}"),
        warehouse.checkpoint(args.stream),
        hook,
        args.every,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """land the messages of broker topics in the bronze store"""
    warehouse = Warehouse(spark, args.warehouse)
    table = warehouse.table("bronze/topics", BRONZE_LAYOUT)
    checkpoint = warehouse.checkpoint("topics")
    ingest_topics(
        stream_topics(spark, args.servers, args.topics),
        table,
        checkpoint,
        every=args.every,
    )


def _apply_topics(spark: SparkSession, args: argparse.Namespace) -> None:
    """apply the change messages of shared broker topics, each to the table that it names"""
    warehouse = Warehouse(spark, args.warehouse)
    tables = {
        source: get_topic_table(warehouse, source) for source in _resolve_sources(args)
    }
    apply_change_messages(
        stream_topics(spark, args.servers, args.topics), tables, warehouse, args.every
    )


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """make the bronze folders external tables of a database in Spark's catalog"""
    print(
        *register_bronze(spark, args.root, args.database, _resolve_sources(args)),
        sep="\n",
    )


def _crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    """update the catalog from the footers of the silver files, and show what changed"""
    catalog = Warehouse(spark, args.warehouse).table("catalog_columns")
    comparison = crawl(list_lake(spark, args.root, "silver"), catalog)
    comparison.filter("column_state <> 'unchanged'").orderBy(
        "folder", "column_name"
    ).show(args.show, truncate=False)
    for column in (
        publish_tables(catalog.read(), args.root, args.database)
        if args.database
        else []
    ):
        print(f"{column} has changed its type; define the table anew")


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """check the silver tables against their declared constraints, and fail if any is broken"""
    warehouse = Warehouse(spark, args.warehouse)
    summary = summarize_constraints(
        {
            source: silver_table(warehouse, source).read()
            for source in _resolve_sources(args)
        }
    )
    broken = sorted(summary.filter("violations > 0").collect())
    print(json.dumps([constraint.asDict() for constraint in broken]))
    if broken:
        raise SystemExit(f"broken constraints: {len(broken)}")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge a table's small files"""
    Warehouse(spark, args.warehouse).table(args.table).compact(args.below_bytes)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """list the folders whose files have left a table and are only kept"""
    warehouse = Warehouse(spark, args.warehouse)
    table = warehouse.table(args.table)
    print(
        *(
            table if table.latest else warehouse.plain_folder(args.table)
        ).superseded_folders(),
        sep="\n",
    )


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a ready-made job or report on a consolidated lake"""
    output = {"out_dir": args.out} if "out" in args else {}
    result = discover_plans()[args.name](spark, args.lake, **output)
    if args.result:
        result.write.parquet(args.result)
        result = spark.read.parquet(args.result)
    result.show(args.show)


def _parser() -> argparse.ArgumentParser:
    assignments = {"type": _assignment, "action": "append", "default": []}
    shared = {
        "--root": {
            "required": True,
            "help": "the location that holds the folders bronze/ and silver/",
        },
        "--warehouse": {
            "required": True,
            "help": "where tables, control records and checkpoints are kept",
        },
        "--schemas": {"default": "%", "help": "LIKE pattern of the schemas to take"},
        "--tables": {"default": "%", "help": "LIKE pattern of the tables to take"},
        "--declarations": {
            "type": Path,
            "help": "JSON file that declares the source tables; by default the bank's",
        },
        "--sources": {
            "nargs": "+",
            "help": "the declared tables to take; by default all",
        },
        "--files-per-batch": {
            "type": int,
            "default": FILES_PER_BATCH,
            "help": "the most files in one batch",
        },
        "table": {"help": "the table's folder within the warehouse"},
        "--every": {
            "help": 'keep running, with a batch at this interval, such as "1 minute"'
        },
        "--catalog": {
            "help": "merge into this Iceberg catalog, by default one kept in the warehouse"
        },
        "--catalog-property": {
            **assignments,
            "metavar": "NAME=VALUE",
            "help": "such as type, uri or io-impl",
        },
        "--unknown-deletes": {"choices": ("ignore", "insert"), "default": "ignore"},
        "--servers": {"nargs": "+", "required": True},
        "--topics": {"nargs": "+", "required": True},
        "--show": {"type": int, "default": 20, "help": "how many rows to print"},
    }
    parser = argparse.ArgumentParser("changeflow", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *options: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.strip("_").replace("_", "-"), help=action.__doc__
        )
        added.set_defaults(action=action)
        for option in options:
            added.add_argument(option, **shared[option])
        return added

    snapshot = command(_snapshot, "--root", "--schemas", "--tables")
    snapshot.add_argument("--url", required=True, help="JDBC URL of the database")
    snapshot.add_argument(
        "--options",
        type=Path,
        help="JSON file of JDBC reader options, such as user and password",
    )
    snapshot.add_argument(
        "--key",
        **assignments,
        metavar="TABLE=COLUMNS",
        help="a table's key, if not id or none",
    )
    snapshot.add_argument(
        "--name",
        help="names this snapshot; a run with the same name skips its finished tables",
    )
    snapshot.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="parallel reads per table",
    )

    configure = command(_configure, "--warehouse")
    configure.add_argument("folder", help="bronze/<schema>/<table>")
    configure.add_argument(
        "--primary-key", help='comma-separated columns; "null" appends inserts only'
    )
    configure.add_argument("--partition-key", help='comma-separated columns, or "null"')
    configure.add_argument(
        "--out-folder", help="the table's folder within the warehouse"
    )

    load = command(
        _load, "--root", "--warehouse", "--schemas", "--tables", "--files-per-batch"
    )
    load.add_argument(
        "--through",
        metavar="FILE",
        help="leave the change files named after this one for a later run",
    )

    merging = (
        "--warehouse",
        "--declarations",
        "--sources",
        "--catalog",
        "--catalog-property",
        "--unknown-deletes",
    )
    merge = command(_merge, "--root", *merging)
    merge.add_argument("--ties", choices=("break", "error"), default="break")
    merge.add_argument(
        "--preview", action="store_true", help="print the first changes to be merged"
    )
    merge.add_argument(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a failed table's second try",
    )

    command(_merge_named, *merging).add_argument("--database", required=True)

    stream_merge = command(
        _stream_merge,
        "--root",
        "--warehouse",
        "--declarations",
        "--files-per-batch",
        "--every",
    )
    stream_merge.add_argument(
        "sources", nargs=1, metavar="source", help="the declared table to merge"
    )

    delivery = command(_deliver, "--warehouse", "--files-per-batch", "--every")
    delivery.add_argument(
        "stream", help="the stream's name, which becomes its bronze folder"
    )
    delivery.add_argument(
        "--records", required=True, help="the folder in which files of records arrive"
    )
    delivery.add_argument("--format", choices=("parquet", "json"), default="parquet")
    delivery.add_argument(
        "--mask", metavar="MEMBER", help="mask this text member of each payload"
    )

    command(_ingest, "--warehouse", "--servers", "--topics", "--every")
    command(
        _apply_topics,
        "--warehouse",
        "--servers",
        "--topics",
        "--declarations",
        "--sources",
        "--every",
    )

    register = command(_register, "--root", "--declarations", "--sources")
    register.add_argument("--database", required=True)

    crawl_command = command(_crawl, "--root", "--warehouse", "--show")
    crawl_command.add_argument(
        "--database",
        help="also give the folders names in this database of Spark's catalog",
    )

    command(_audit, "--warehouse", "--declarations", "--sources")
    command(_compact, "table", "--warehouse").add_argument(
        "--below-bytes", type=int, default=SMALL_FOLDER_BYTES
    )
    command(_superseded, "table", "--warehouse")

    plans = command(_plan).add_subparsers(dest="name", required=True, metavar="name")
    for name, plan in sorted(discover_plans().items()):
        options = plans.add_parser(
            name,
            help=plan.__doc__.splitlines()[0].replace("%", "%%"),
            description=plan.__doc__,
        )
        options.add_argument(
            "--lake", required=True, help="the directory of the consolidated tables"
        )
        options.add_argument("--show", **shared["--show"])
        options.add_argument(
            "--result", help="write the whole result as Parquet to this new location"
        )
        if stores_output(plan):
            options.add_argument(
                "--out", help="where the plan keeps its tables between runs"
            )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("changeflow").setLevel(logging.INFO)
    catalog = getattr(args, "catalog", None)
    settings = (
        build_catalog_settings(catalog, args.warehouse, dict(args.catalog_property))
        if catalog
        else None
    )
    args.action(build_session(args.master, settings), args)
