"""Synthetic source extracts that are far dirtier and more skewed than production data.

In each table, a third of the rows share one id and another third share one foreign key or email.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from cupel.shop.model import SOURCE_COLUMNS
from cupel.shop.tables import UPDATE_TABLES

ROWS = 6_000
EDGE_CASE_RATE = 0.06

BLANKS = [None, "", "   "]
EDGE_CASE_TEXTS = [
    *BLANKS,
    *[
        "\t",
        "\xa0x",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#tag",
    ],
    *[
        "null",
        "ÉCOLE",
        "e\u0301",
        "é",
        "支店",
        "😀",
        "～",
        "${env:HOME}",
        "it's",
        "nul\0,x",
        "long" * 9_000,
    ],
]
EDGE_CASE_TIMESTAMPS = [
    *BLANKS,
    *[
        "2024-03-10T02:30:00",
        "2024-11-03 01:30:00",
        "2024-02-29",
        " 2024-05-01T00:00:00\t",
        "2024-05-01T00:00:00Z",
    ],
    *[
        "2024-05-01T05:30:00+05:30",
        "2024-12-31T23:30:00-05:00",
        "2024-05-01T00:00:00.000001",
        "1969-12-31T23:59:59",
    ],
    *[
        "1500-06-15",
        "2023-02-29",
        "2024-13-01",
        "2024-01-01T25:00:00",
        "01.02.2024",
        "12:30:00",
        "now",
        "\t",
    ],
]
EDGE_CASE_NUMBERS = [
    *BLANKS,
    *[
        "0",
        "-0.004",
        "-0.005",
        "1.005",
        "2.9",
        "0.5",
        ".5",
        "5.",
        "+3",
        "-7.25",
        "\t4 ",
        "007",
        "9999999999.99",
    ],
    *[
        "9999999999.995",
        "2147483648",
        "0.99999999999999999999999",
        "1,5",
        "$5",
        "2 pcs",
        "NaN",
        "-",
        ".",
        "٣",
    ],
]
CATEGORICAL_VALUES = {
    "status": ["processing", "shipped", "cancelled", " Cancelled", "COMPLETED"],
    "payment_status": ["paid", "refunded", "PAID ", "pending"],
    "payment_method": ["card", "Card", "wallet"],
    "category": ["Books", "books", "Home"],
}
TIME_COLUMNS = {
    "signup_date",
    "created_at",
    "updated_at",
    "order_timestamp",
    "payment_timestamp",
    "paid_at",
}
MONEY_COLUMNS = {"price", "order_total", "unit_price", "line_total", "amount"}

EDGE_CASE_FILES = {
    "empty.csv": "",
    "blank.csv": "\r\n\n",
    "header.CSV": "\namount,customer_id,transaction_id\r\n",
    "repeated.csv": "amount,amount,transaction_id,customer_id,\n1,2,T1,C1,x\n \n3\n",
    "types.csv": "a,b,c,d,e,f\n1,2147483648,1e3,TRUE,2024-02-29,2024-01-01\n"
    "-2,1,.5,false,2024-03-01,2024-01-01 10:00:00",
    "empty.json": " \n",
    "nothing.json": "\n [ ]",
    "cut.json": '[{"transaction_id": "T1"}, {"transaction_id"',
    "trailing.json": '[{"transaction_id": "T1"}] and more',
    "mixed.json": '[1, null, "{\\"note\\": \\"inside a string\\"}", [{"note": "nested"}], {}, {"NOTE": "x"}]',
    "lines.json": '{"note": "a"} tail\n{"note": "b"}{"note": "c"}\n{\'note\': \'d\'}\n"text"\n \t\n'
    '{"amount": 12345678.905}',
    "table.csv.bak": "transaction_id\nT1\n",
    "json": "{}",
}


def write_hostile_shop(output_dir: Path, seed: int = 7) -> str:
    random = Random(seed)
    tables = {
        f"raw_{name}": _generate_extract(random, columns)
        for name, columns in SOURCE_COLUMNS.items()
    }
    for name, table in UPDATE_TABLES.items():
        batch_numbers = pa.array(
            [random.choice([1, 2, 10]) for _ in range(ROWS)], pa.int32()
        )
        tables[table] = _generate_extract(random, SOURCE_COLUMNS[name]).add_column(
            1, "batch_no", batch_numbers
        )
    tables |= {
        "upload_files": _generate_uploads(random),
        "run_history": _generate_run_history(random),
        "events": _generate_events(random),
        "lineitem": _generate_lineitem(random),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_shop(output_dir: Path, like: str) -> str:
    for file in Path(like).glob("*.parquet"):
        pq.write_table(pq.read_schema(file).empty_table(), output_dir / file.name)
    return str(output_dir)


def _generate_extract(random: Random, columns: tuple[str, ...]) -> pa.Table:
    def is_hot_key(row_index: int, column: str) -> bool:
        return row_index % 3 == (0 if column == columns[0] else 1)

    data = {
        name: [
            _value(random, name, is_hot_key(row_index, name))
            for row_index in range(ROWS)
        ]
        for name in columns
    }
    return pa.table({"row_id": random.sample(range(-50, 10**10), ROWS), **data})


def _value(random: Random, column: str, is_hot_key: bool = False) -> str | None:
    is_edge_case = random.random() < EDGE_CASE_RATE
    if column in TIME_COLUMNS:
        return (
            random.choice(EDGE_CASE_TIMESTAMPS)
            if is_edge_case
            else _random_timestamp(random, hours=9_000).isoformat()
        )
    if column in MONEY_COLUMNS:
        return random.choice(
            EDGE_CASE_NUMBERS
            if is_edge_case
            else ["5", "5.00", "10.00", "15.0", "20", "9.99"]
        )
    if column == "quantity":
        return random.choice(EDGE_CASE_NUMBERS if is_edge_case else ["1", "2", "3"])
    if column.endswith("_id") or column == "email":
        key_id = (
            0
            if is_hot_key
            else random.randrange(ROWS * (3 if column == "email" else 1))
        )
        clean_key = (
            f"Üser{key_id}@example.com"
            if column == "email"
            else f"{column[0].upper()}{key_id}"
        )
        return (
            random.choice(
                [
                    *BLANKS,
                    f" {clean_key} ",
                    clean_key.lower(),
                    f"{clean_key}\t",
                    "é",
                    "😀",
                ]
            )
            if is_edge_case
            else clean_key
        )
    return random.choice(
        EDGE_CASE_TEXTS
        if is_edge_case
        else CATEGORICAL_VALUES.get(column, ["one"] * 9 + ["other"])
    )


def _random_timestamp(random: Random, hours: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=random.randrange(hours))


def _generate_uploads(random: Random) -> pa.Table:
    files = [(name, name, text) for name, text in EDGE_CASE_FILES.items()]
    files += [("drifting", name, text) for name, text in EDGE_CASE_FILES.items()] * 2
    for i in range(ROWS // 2):
        dataset_name = "busy" if i % 2 else f"dataset {random.randrange(300)}"
        files.append(
            (dataset_name, *_generate_upload_file(random, as_csv=random.random() < 0.8))
        )
    files += random.sample(files, 100)
    return pa.table(
        {
            "file_id": random.sample(range(10**6), len(files)),
            "dataset_name": [file[0] for file in files],
            "file_name": [file[1] for file in files],
            "uploaded_at": [
                _random_timestamp(random, hours=50).replace(tzinfo=UTC) for _ in files
            ],
            "file_text": [file[2] for file in files],
        }
    )


def _generate_upload_file(random: Random, as_csv: bool) -> tuple[str, str]:
    columns = random.sample(
        ["transaction_id", "customer_id", "amount", "paid_at", "note"],
        random.choice([4, 5, 5]),
    )
    records = [
        {name: _value(random, name) for name in columns}
        for _ in range(random.randrange(5))
    ]
    records += records[:1]
    if as_csv:
        lines = [
            columns,
            *(
                [_format_csv_field(value) for value in record.values()]
                for record in records
            ),
        ]
        lines += [lines[-1][:-1], [*lines[-1], "extra"], []][: random.randrange(4)]
        return "export.csv", random.choice(["\n", "\r\n"]).join(map(",".join, lines))
    for record in records:
        record["device"] = random.choice(
            [None, {"kind": 'till "é"', "tags": ["a"]}, {"tags": []}]
        )
    if random.random() < 0.5:
        return "export.JSON", json.dumps(records, indent=2)
    return "export.json", "\n".join(
        json.dumps(record)[: random.choice([None] * 9 + [20])] for record in records
    )


def _format_csv_field(value: str | None) -> str:
    text = (value or "").replace("\n", " ").replace("\r", " ")
    return '"' + text.replace('"', '""') + '"' if '"' in text or "," in text else text


def _generate_run_history(random: Random) -> pa.Table:
    attempts = []
    for i in range(ROWS):
        started_at = _random_timestamp(random, hours=1_500).replace(tzinfo=UTC)
        attempts.append(
            {
                "run_id": "nightly" if i % 3 == 0 else f"run {random.randrange(1_000)}",
                "stage": random.choice(
                    ["bronze", "silver", "silver", "silver", "gold", "Gold"]
                ),
                "status": random.choice(
                    ["SUCCESS", "SUCCESS", "FAILED", "FAILED", "FAILED", "failed"]
                ),
                "started_at": started_at,
                "finished_at": started_at
                + timedelta(minutes=random.choice([0, 14, 15, 59])),
                "duration_seconds": random.choice(
                    [1.5, 1.5, math.nan, math.inf, -math.inf, random.uniform(-1, 99)]
                ),
            }
        )
    return pa.Table.from_pylist(
        attempts + random.sample(attempts, 300) + attempts[:1] * 2_000
    )


def _generate_events(random: Random) -> pa.Table:
    events = [
        {
            "event_id": random.randrange(3),
            "ts": _maybe_null(
                random, datetime(2024, 1, random.randint(1, 3), random.choice([0, 23]))
            ),
            "user_id": _maybe_null(random, 0 if i % 3 == 0 else random.randrange(500)),
            "event_type": _maybe_null(
                random, random.choice(["view", "View", "", "buy "])
            ),
            "value": random.choice([None, math.nan, 1.0, 2.0]),
            "props": random.choice([None, "a", "～", "😀"]),
        }
        for i in range(ROWS)
    ]
    return pa.Table.from_pylist([*events, {"event_id": 1, "ts": datetime(2024, 2, 1)}])


def _generate_lineitem(random: Random) -> pa.Table:
    line_items = [
        {
            "l_orderkey": 0 if i % 3 == 0 else random.randrange(700),
            "l_linenumber": _maybe_null(random, random.randint(1, 2)),
            "l_partkey": _maybe_null(random, random.randint(1, 2)),
            "l_suppkey": _maybe_null(random, 1),
            "l_quantity": random.choice([None, math.nan, 0.0, 1.0, 2.0]),
            "l_extendedprice": random.choice([None, math.nan, -1.0, 0.0, 9.5]),
            "l_shipdate": _maybe_null(random, _random_timestamp(random, hours=2)),
        }
        for i in range(ROWS)
    ]
    return pa.Table.from_pylist(line_items)


def _maybe_null(random: Random, value: object) -> object:
    return None if random.random() < EDGE_CASE_RATE else value
