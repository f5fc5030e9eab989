"""Generate a small lake of edge cases: ties, nulls, duplicates, hot keys, unusual text, invalid amounts and payloads.

All names, addresses and payloads are synthetic, and much of the text is deliberately malformed. Values are
sampled from low-cardinality pools to produce as many collisions as possible.
"""

from __future__ import annotations

import base64
import json
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from changeflow.banking import ACTIVITY_LOG, CAPTURED_TABLES, MERGED_TABLES
from changeflow.sources.lake import consolidated_schema
from changeflow.storage.control import CONTROL_SCHEMA

# 02:30 on 10 March 2024 falls in the DST gap in New York, the time zone the tests use to read this lake.
DAYS = [
    datetime(2024, 3, 3),
    datetime(2024, 3, 4),
    datetime(2024, 3, 8),
    datetime(2024, 3, 10),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(hours=2),
    timedelta(hours=2, minutes=10),
    timedelta(hours=2, minutes=10, microseconds=1),
    timedelta(hours=2, minutes=30),
    timedelta(hours=3, microseconds=1),
    timedelta(hours=12),
    timedelta(hours=23, minutes=59, seconds=59, microseconds=999999),
]
TEXT_VALUES = [
    "",
    " ",
    "null",
    "Ana",
    "ana",
    "Ana ",
    "é",
    "é",
    "two\nlines",
    "🙂" * 100,
    "🙂" * 101,
    "x" * 3000,
]
ACCOUNT_NUMBERS = ["hot"] * 8 + [
    "",
    "HOT",
    "hot ",
    "🙂🙂🙂🙂🙂é",
    "n" * 50,
    "n" * 51,
    *(f"acct-{n}" for n in range(12)),
]
AMOUNTS = [
    0.0,
    1.005,
    -1.005,
    2.675,
    0.1 + 0.2,
    0.004,
    10.0,
    250.5,
    -40.0,
    9999999999999.99,
    9999999999999.996,
    1e13,
]
TRANSACTION_TYPES = ["deposit", "withdrawal"] * 8 + [
    "",
    "Deposit",
    "a/b=c%20",
    "__HIVE_DEFAULT_PARTITION__",
    "é" * 300,
    "007",
]
ACTIVITY_TYPES = ["transfer_funds"] * 4 + ["login", "Login", ""]

MALFORMED_JSON = [
    *(
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"id":1}]',
        "true",
        "nope",
        "{}",
        ' \n{"id":2}\t',
        '﻿{"id":1}',
    ),
    *(
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1}]',
        '{"id":1,}',
        "{'id':1}",
        "{id:1}",
        '{"id":1',
    ),
    *(
        '{"id":NaN}',
        '{"id":-Infinity}',
        '{"id":01}',
        '{"id":+1}',
        '{"id":1.}',
        '{"id":1,"description":"a\tb"}',
    ),
    *(
        '{"id":1.0}',
        '{"id":1e2}',
        '{"id":"3"}',
        '{"id":true}',
        '{"id":null}',
        '{"ID":4}',
        '{"\\u0069d":5}',
    ),
    *(
        '{"id":9223372036854775807}',
        '{"id":9223372036854775808}',
        '{"id":-9223372036854775808}',
    ),
    *(
        '{"id":6,"id":7}',
        '{"id":8,"id":"x"}',
        '{"device":{"id":9,"id":10}}',
        '{"id":11,"account_number":12345678}',
    ),
    '{"id":12,"account_number":"first-secret","account_number":"last-secret"}',
    '{"id":13, "account\\u005Fnumber" : "a\\"b\\\\c\\ud83d\\ude42", "n":123456789012345678901234567890123456789012}',
    '{"nested":{"account_number":"stays-clear"},"list":["account_number","}"],"account_number":"to-be-hidden","id":14}',
    '{"id":16,"x\\"account_number":"stays-clear", "account_number":"ends-in-$1\\\\$"}',
    *(
        '{},{"end":1}',
        '1,{"end":1}]}',
        '{}],"objects":[{}',
        '{"id":17,"end":1}',
        '"{\\"end\\":1}"',
    ),
    '{"id":15,"description":"\\"account_number\\":\\"quoted\\" {[","account_number":"abcd","customer_id":1.5}',
]
MALFORMED_BASE64 = [
    *(None, "", "e30", "e30=\n", " e30=", "e3 0=", "e30==", "====", "e30=e30="),
    *("-_-_", "é30=", "/w==", "7aCA"),
]
PAYLOAD_TIMESTAMPS = [
    *(
        "2024-02-30T10:00:00Z",
        "2024-03-04T24:00:00Z",
        "2024-03-04T10:00:60Z",
        "2024-03-04 10:00:00Z",
    ),
    *(
        "2024-03-04T10:00:00",
        "2024-03-04T10:00:00.5Z",
        "2024-03-04T10:00:00Z\n",
        "2024-03-04T10:00:00+01:00",
        5,
    ),
]


class EdgeCaseLakeGenerator:
    """Generate the lake's tables from a random seed. `size` is the number of rows in each bronze table."""

    def __init__(self, seed: int, size: int = 400):
        self.random, self.size = random.Random(seed), size

    def pick(self, values, null_rate: float = 0.08):
        return None if self.random.random() < null_rate else self.random.choice(values)

    def key(self, null_rate: float = 0.05):
        """Return a skewed random key: about a third of all keys are 1."""
        other_keys = [*range(2, max(3, self.size // 6)), -7, 2**40, 2**63 - 1]
        return self.pick([1] if self.random.random() < 1 / 3 else other_keys, null_rate)

    def time(self, null_rate: float = 0.08):
        return self.pick(
            [day + offset for day in DAYS for offset in TIME_OFFSETS], null_rate
        )

    def value(self, column: str):
        if column in ("id", "customer_id"):
            return self.key()
        if column in ("registration_datetime", "txn_date", "activity_timestamp"):
            return self.time()
        number = self.random.randrange(self.size * 12)
        pools = {
            "account_number": ACCOUNT_NUMBERS,
            "balance": [*AMOUNTS, float("nan"), float("inf")],
            "amount": [*AMOUNTS, float("nan"), float("-inf")],
            "txn_type": TRANSACTION_TYPES,
            "activity_type": ACTIVITY_TYPES,
            "email": [
                f"u{number}@example.test",
                f" U{number}@Example.test ",
                f"É{number}@example.test",
                "none",
                "",
            ],
            "phone": [
                f"555{number:04d}",
                f"(555) {number:04d}",
                "12-34-56",
                "５５５１２３４",
            ],
        }
        return self.pick(pools.get(column, TEXT_VALUES))

    def rows(self, source, count: int) -> list[dict]:
        """Generate source rows, many of which duplicate an earlier row exactly or differ from it in one column."""
        rows = []
        for _ in range(count):
            row = {name: self.value(name) for name in source.columns}
            if rows and self.random.random() < 0.4:
                changed_columns = self.random.sample(
                    source.value_columns, self.random.randrange(2)
                )
                row = self.random.choice(rows) | {
                    name: row[name] for name in changed_columns
                }
            rows.append(row)
        return rows

    def bronze(self, source) -> list[dict]:
        files = [
            "LOAD00000001.parquet",
            "LOAD00000002.parquet",
            "LOAD3.tmp",
            "load4.parquet",
            "copy-2.parquet",
        ]
        files += [
            f"202403{day:02d}-{hour:02d}0000000.parquet"
            for day in (3, 4, 8)
            for hour in (1, 9, 17)
        ]
        changes = []
        for seq, row in zip(
            self.random.sample(range(10 * self.size), self.size),
            self.rows(source, self.size),
        ):
            change = row | {
                "op": self.pick([*"IIIUUUUDD", "d", "X"]),
                "cdc_timestamp": self.time(),
                "cdc_operation": self.pick(
                    ["INSERT"] * 5
                    + ["UPDATE"] * 5
                    + ["DELETE"] * 3
                    + ["update", "TRUNCATE"]
                ),
            }
            if change["cdc_operation"] == "DELETE" and self.random.random() < 0.6:
                change |= dict.fromkeys(source.value_columns)
            if changes and self.random.random() < 0.1:
                change = self.random.choice(changes)
            changes.append(
                change
                | {
                    "seq": seq,
                    "file_name": self.pick(files, 0),
                    "dms_timestamp": self.time(0),
                }
            )
        return changes

    def silver(self, source, changes: list[dict]) -> list[dict]:
        cdc_rows = [
            {name: row[name] for name in source.columns}
            for row in changes[: self.size // 10]
        ]
        key_only_rows = [{"id": self.key()} for _ in range(self.size // 40)]
        files = [f"part-{i}.parquet" for i in range(5)]
        silver_rows = [*cdc_rows, *key_only_rows, *self.rows(source, self.size // 8)]
        return [
            row
            | {"file_name": self.pick(files, 0), "branch_code": self.pick(TEXT_VALUES)}
            for row in silver_rows
        ]

    def records(self) -> list[dict]:
        texts = list(MALFORMED_JSON)
        for row in self.rows(ACTIVITY_LOG, self.size):
            timestamp = row["activity_timestamp"]
            row["activity_timestamp"] = (
                f"{timestamp.isoformat()}Z"
                if timestamp
                else self.pick(PAYLOAD_TIMESTAMPS)
            )
            texts.append(json.dumps(row, ensure_ascii=self.random.random() < 0.5))
        payloads = [
            *MALFORMED_BASE64,
            *(base64.b64encode(text.encode()).decode() for text in texts),
        ]
        records = [
            {
                "record_id": f"r{i}",
                "arrival_timestamp": self.time(0),
                "payload": payload,
            }
            for i, payload in enumerate(payloads)
        ]
        return records + self.random.sample(records, len(records) // 5)

    def listing(self, tables: dict[str, list[dict]]) -> list[dict]:
        row_counts = {}
        for table, rows in tables.items():
            folder = table.replace("bronze_", "bronze/public/").replace(
                "silver_", "silver/"
            )
            for row in rows:
                row_counts[folder, row["file_name"]] = (
                    row_counts.get((folder, row["file_name"]), 0) + 1
                )
        folders = (
            ["bronze/a/hot"] * 6
            + ["silver/hot"] * 6
            + ["silver/customers", "bronze/public/customers"]
        )
        folders += [
            "bronze/a/b",
            "bronze//c",
            "bronze/a/",
            "bronze/a/b/c",
            "Bronze/a/b",
            "bronze/x",
            "silver/A b",
        ]
        for i in range(self.size):
            name = self.pick(
                [f"2{i}.parquet"] * 6 + [f"LOAD{i}", f"2{i}.tmp", "_SUCCESS"], 0
            )
            row_counts[self.pick(folders, 0), name] = 0
        base_size = 2**28
        sizes = [
            0,
            1,
            1000,
            base_size // 3,
            base_size // 2,
            base_size // 2 + 1,
            base_size,
            base_size + 1,
            2 * base_size,
            2 * base_size + 1,
        ]
        return [
            {
                "folder": folder,
                "file_name": name,
                "size_bytes": self.pick(
                    [
                        *sizes,
                        *(self.random.randrange(base_size // 2) for _ in range(9)),
                    ],
                    0,
                ),
                "last_modified": self.time(0)
                + timedelta(seconds=self.random.choice([0, 0.5, 1, 3600, 3601])),
                "footer_rows": self.pick([count, count, count + 1]),
                "footer_columns": self.pick(
                    [self.footer(), [{"column_name": "id", "column_type": "int"}]]
                ),
            }
            for (folder, name), count in row_counts.items()
            if self.random.random() < 0.9
        ]

    def footer(self) -> list[dict | None]:
        names = ["id", "ID", "name", "Élan", "élan"]
        types = ["int", "bigint", "string", "INT"]
        return [
            self.pick(
                [{"column_name": self.pick(names), "column_type": self.pick(types)}]
            )
            for _ in range(self.random.randrange(5))
        ]

    def control(self) -> list[dict]:
        folders = [f"bronze/public/{source.name}" for source in CAPTURED_TABLES]
        folders += ["bronze/a/hot", "bronze/a/b", "gone"]
        dates = [
            "2024-03-04 02:10:00",
            "2030-01-01 00:00:00",
            "2030-1-1 00:00:00",
            "2030-02-30 00:00:00",
            "2030-01-01",
        ]
        watermarks = [
            "x/20240304-090000000.parquet",
            "20240303-170000000.parquet",
            "a/b/",
            "x/3",
            "x/0.parquet",
            "y/22",
        ]
        return [
            {
                "folder": folder,
                "primary_key": self.pick(["id", "id", "id", "null"]),
                "partition_key": self.pick(
                    ["null", "txn_type"]
                    if folder.endswith("transactions")
                    else ["null"]
                ),
                "last_full_load_date": self.pick(dates),
                "last_incremental_file": self.pick(watermarks),
                "out_folder": self.pick([f"silver/{folder.rsplit('/', 1)[-1]}"]),
            }
            for folder in self.random.sample(folders, len(folders) - 1)
        ]

    def message_value(self) -> str | None:
        source = self.random.choice(MERGED_TABLES)
        (row,), timestamp = self.rows(source, 1), self.time()
        data = {
            name: f"{value.isoformat()}Z" if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        data[self.pick([*source.columns, *["extra"] * 9], 0)] = self.pick(
            ["7", 7, 7.5, True, [1], {"id": 1}]
        )
        metadata = {
            "timestamp": (
                f"{timestamp.isoformat()}Z"
                if timestamp
                else self.pick(PAYLOAD_TIMESTAMPS)
            ),
            "operation": self.pick(
                [*["insert", "update"] * 6, *["delete"] * 4, "UPDATE", "load"], 0.03
            ),
            "schema-name": self.pick([*["public"] * 20, "Public"], 0.02),
            "table-name": self.pick([*[source.name] * 20, "loans"], 0.02),
        }
        text = json.dumps(
            {
                "data": self.pick([*[data] * 20, [data], json.dumps(data)], 0.02),
                "metadata": metadata,
            }
        )
        return self.pick(
            [
                *[text] * 20,
                text[:-1],
                f"[{text}]",
                "",
                text.replace('{"id"', '{"id": 3, "id"'),
            ],
            0.02,
        )

    def messages(self) -> list[dict]:
        start_offsets = {
            ("a", 0): 0,
            ("a", 1): 2**20 - 20,
            ("A", 0): 2**40,
            ("b", 2): 7,
        }
        messages = [
            {
                "topic": topic,
                "partition_no": partition,
                "offset_no": start + delta,
                "broker_timestamp": self.time(0),
            }
            | {
                "message_key": self.pick(TEXT_VALUES),
                "message_value": self.message_value(),
            }
            for (topic, partition), start in start_offsets.items()
            for delta in [
                *self.random.sample(range(self.size // 4), self.size // 5),
                2**33,
            ]
        ]
        return messages + self.random.choices(messages, k=len(messages))

    def tables(self) -> dict[str, pa.Table]:
        rows = {
            f"bronze_{source.name}": self.bronze(source) for source in CAPTURED_TABLES
        }
        schemas = {
            f"bronze_{source.name}": to_arrow_schema(consolidated_schema(source))
            for source in CAPTURED_TABLES
        }
        for source in MERGED_TABLES:
            extra_columns = (
                ["branch_code", "file_name"]
                if source.name == "customers"
                else ["file_name"]
            )
            rows[f"silver_{source.name}"] = self.silver(
                source, rows[f"bronze_{source.name}"]
            )
            schemas[f"silver_{source.name}"] = pa.schema(
                [*to_arrow_schema(source.schema), *_string_fields(*extra_columns)]
            )
        catalog_entries = [
            ("silver/hot", "id", "int"),
            ("silver/hot", "ID", "bigint"),
            ("silver/hot", "fax", "string"),
        ]
        catalog_entries += [
            ("silver/customers", "Name", "string"),
            ("elsewhere", "id", "int"),
        ]
        catalog_columns = ("folder", "column_name", "column_type")
        commits = [
            ("a", 0, 30),
            ("a", 1, 5),
            ("A", 0, 2**41),
            ("b", 2, None),
            ("c", 0, 1),
        ]
        rows |= {
            "lake_files": self.listing(rows),
            "activity_stream": self.records(),
            "load_control": self.control(),
            "catalog_columns": [
                dict(zip(catalog_columns, entry)) for entry in catalog_entries
            ],
            "broker_messages": self.messages(),
            "broker_commits": [
                dict(zip(("topic", "partition_no", "next_offset"), entry))
                for entry in commits
            ],
        }
        footer_type = pa.list_(pa.struct(_string_fields("column_name", "column_type")))
        file_fields = [
            ("size_bytes", pa.int64()),
            ("last_modified", pa.timestamp("us")),
            ("footer_rows", pa.int64()),
        ]
        partition_fields = [*_string_fields("topic"), ("partition_no", pa.int64())]
        delivery_fields = [
            ("offset_no", pa.int64()),
            ("broker_timestamp", pa.timestamp("us")),
        ]
        schemas |= {
            "broker_messages": pa.schema(
                [
                    *partition_fields,
                    *delivery_fields,
                    *_string_fields("message_key", "message_value"),
                ]
            ),
            "broker_commits": pa.schema(
                [*partition_fields, ("next_offset", pa.int64())]
            ),
            "lake_files": pa.schema(
                [
                    *_string_fields("folder", "file_name"),
                    *file_fields,
                    ("footer_columns", footer_type),
                ]
            ),
            "activity_stream": pa.schema(
                [
                    *_string_fields("record_id"),
                    ("arrival_timestamp", pa.timestamp("us")),
                    *_string_fields("payload"),
                ]
            ),
            "load_control": to_arrow_schema(CONTROL_SCHEMA),
            "catalog_columns": pa.schema(_string_fields(*catalog_columns)),
        }
        return {name: pa.Table.from_pylist(rows[name], schemas[name]) for name in rows}


def _string_fields(*names: str) -> list[tuple]:
    return [(name, pa.string()) for name in names]


def add_to_lake(directory: Path, tables: dict[str, pa.Table], part: int = 0) -> str:
    """Write one Parquet part file to each table's folder and return the lake directory."""
    for name, table in tables.items():
        folder = directory / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, folder / f"part-{part}.parquet")
    return str(directory)


def simulate_late_arriving_files(directory: Path, seed: int) -> Iterator[str]:
    """Yield the lake before and after adding late data: a middle day and one file tied for the latest arrival time."""
    tables = EdgeCaseLakeGenerator(seed).tables()
    change_logs = {
        name: table for name, table in tables.items() if name.startswith("bronze")
    }
    arrival_time = pc.field("dms_timestamp")
    is_late = ((arrival_time >= DAYS[1]) & (arrival_time < DAYS[2])) | (
        pc.field("file_name") == "20240309-late.parquet"
    )
    for name, table in change_logs.items():
        late_file = {
            "file_name": "20240309-late.parquet",
            "dms_timestamp": pc.max(table["dms_timestamp"]).as_py(),
        }
        late_rows = pa.Table.from_pylist(
            [row | late_file for row in table[:30].to_pylist()], table.schema
        )
        change_logs[name] = pa.concat_tables([late_rows, table[30:]])
    yield add_to_lake(
        directory,
        tables | {name: table.filter(~is_late) for name, table in change_logs.items()},
    )
    yield add_to_lake(
        directory,
        {name: table.filter(is_late) for name, table in change_logs.items()},
        part=1,
    )
