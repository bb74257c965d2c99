"""Edge-case rows for the data mart tables. All values, including corrupt ones, are synthetic.

Each edge-case row copies the table's first row and overrides a few values, using a new ID where
the table requires unique IDs.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import data_dir

MIDNIGHT = datetime(2024, 11, 1)
DECEMBER = datetime(2024, 12, 1)
NOON = datetime(2024, 10, 5, 12)
EVENING = datetime(2024, 10, 5, 18)

NUMBERS_AS_TEXT = [
    *(
        "",
        " ",
        "+",
        "-",
        "-0",
        "+7",
        "007",
        "3.0",
        "1e3",
        "1 2",
        "0x1F",
        "１２",
        "12\n",
    ),
    *("\t12\x00", "\x7f12", " 12", "2147483647", "2147483648", "-2147483648"),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808"),
]
MONTHS_AS_TEXT = [
    *("", " 2024-01-31 ", "2024-1-31", "2023-02-29", "2024", "2024-01-31 10:00:00"),
    *("2024-01-31T", "1/2=3%41", "1'2\\3 ${x}"),
]


def _account_rows() -> list[dict]:
    rows = [
        {"inn": text, "acc_id": text, "avg_fl_age_group": text}
        for text in NUMBERS_AS_TEXT
    ]
    rows += [{"mon": text, "acc_id": "odd month"} for text in MONTHS_AS_TEXT]
    rows += [{"acc_num": "long " * 9_000, "avg_fl_age": -(2**31), "acc_id": "long"}]
    return rows + [{"acc_id": None, "mon": None}] * 2


EDGE_CASE_ROWS: dict[str, list[dict]] = {
    "postings": [
        {
            "op_id": -1,
            "loaded_at": MIDNIGHT,
            "op_date": date(2024, 10, 31),
            "inn": "\x00\x00",
        },
        {
            "op_id": 2**63 - 1,
            "acc_id": 2**63 - 1,
            "amount": Decimal("9999999999999999.99"),
        },
        {"op_id": -(2**63), "acc_id": -(2**63), "op_date": None, "amount": None},
        {"op_id": 4, "acc_id": None, "op_ts": None, "op_kind": -128, "purpose": None},
        {"op_id": 5, "revision": 3, "is_void": True, "loaded_at": NOON},
        {"op_id": 5, "revision": 2, "is_void": False, "loaded_at": MIDNIGHT},
        {"op_id": 5, "revision": 3, "is_void": None, "loaded_at": DECEMBER},
        {
            "op_id": 6,
            "revision": 1,
            "is_void": False,
            "loaded_at": NOON,
            "purpose": "first",
        },
        {
            "op_id": 6,
            "revision": 1,
            "is_void": False,
            "loaded_at": MIDNIGHT,
            "purpose": "again",
        },
        {"op_id": 6, "revision": 2, "is_void": True, "loaded_at": DECEMBER},
        {
            "op_id": 7,
            "op_ts": datetime(2024, 3, 10, 2, 30, 0, 500),
            "channel": "web/api ",
        },
        {
            "op_id": 8,
            "op_ts": datetime(1500, 2, 28),
            "op_date": date(1500, 2, 28),
            "currency": "",
        },
    ],
    "account_months": _account_rows()
    + [
        {
            "acc_date_op": datetime(1969, 12, 31, 23, 59, 59, 999_990),
            "acc_id": "before 1970",
        }
    ],
    "served_accounts": _account_rows()[::2] + [{"mon": "", "acc_id": "empty month"}],
    "company_features": [
        {
            "avg_balance": Decimal("1E-18"),
            "branch_cnt": Decimal(0),
            "credit_limit": Decimal(0),
        },
        {"avg_balance": Decimal("-" + "9" * 20 + "." + "9" * 18), "avg_fl_age": 5e-324},
        {"yr": None, "mon": 99},
        {"yr": 999, "mon": -1},
    ],
    "company_profiles": [
        {"seal": b"\xed\xa0\x80 \xf0\x9f\x98 \xc0\xaf \xe2\x82", "snapshot_at": ""},
        {
            "seal": b"",
            "former_inns": [None, "", "a, b"],
            "attrs": [("z", None), ("", "")],
        },
        {"former_inns": [""], "address": {}, "licences": [None, {}], "attrs": []},
        {"snapshot_at": "2024-12-01 03:00:00+03%3A00"},
    ],
    "company_signals": [{"s002": float("nan"), "s004": "\U0001f600", "s014": "￿"}],
    "source_tables": [{"table_id": n, "table_name": f"odd_{n}"} for n in range(1, 9)],
    "source_columns": [
        {"table_id": 1, "column_no": 1, "column_name": "ИМЯ", "data_type": "DECIMAL"},
        {"table_id": 1, "column_no": 2, "column_name": " padded", "data_type": " int"},
        {
            "table_id": 1,
            "column_no": 4,
            "column_name": "имя",
            "data_type": "numeric(12,2)",
        },
    ],
    "source_partitions": [
        {"partition_id": n, "table_id": table_id, "spec": spec, "created_at": MIDNIGHT}
        for n, (table_id, spec) in enumerate(
            [
                *(
                    (1, spec)
                    for spec in ("", "z", "z=1//", "a=%e9%2541%zz%4%27+", "a==b")
                ),
                *(
                    (2, spec)
                    for spec in ("n=9", "n=010", "n=10", "n=10/m=", "n=" + "9" * 18)
                ),
                *((3, spec) for spec in ("n=1" + "0" * 18, "n=2", "n=3\n")),
                (4, "n=__HIVE_DEFAULT_PARTITION__"),
                (99, "n=\U0001f600"),
                (99, "n=￿"),
            ]
        )
    ],
    "table_lineage": [
        {"table_id": table_id, "upstream_id": upstream_id}
        for table_id, upstream_id in [
            *((1, 1), (1, 99), (99, 2), (1, None)),
            *((3, 4), (4, 3), (5, 4), (5, 1), (6, 1), (6, 1), (7, 6), (7, 1)),
        ]
    ],
    "target_tables": [
        {
            "target_id": 1,
            "schema_name": "odd",
            "table_name": "t",
            "column_list": [None, {}, {}],
        },
        {
            "target_id": 2,
            "schema_name": "odd",
            "table_name": "tmp_backup_t",
            "column_list": [],
        },
        {"target_id": 3, "schema_name": "odd", "table_name": "backup_"},
        {"target_id": 4, "schema_name": "odd", "table_name": "TMP_t"},
    ],
    "export_runs": [
        {"run_id": n, "table_id": 1, "target_schema": "\x0bodd\t", "target_table": "t"}
        | {
            "started_at": NOON,
            "ended_at": EVENING,
            "outcome": "ok",
            "sample_data": None,
        }
        | overrides
        for n, overrides in enumerate(
            [
                {"type_overrides": "Имя: INT;; :x;y:; имя ;a:b:c; padded: date;\f"},
                {"type_overrides": "имя: date; ИМЯ : Text", "db_url": " eMpTy"},
                {
                    "type_overrides": "имя: int; ИМЯ: money; other: money",
                    "outcome": "failed",
                },
                {
                    "type_overrides": "\r\n",
                    "max_partition": " true",
                    "planned_rows": 2**62,
                },
                {
                    "type_overrides": None,
                    "target_table": "tmp_backup_t",
                    "outcome": None,
                },
                {"started_at": EVENING, "ended_at": DECEMBER, "target_table": "T"},
                {"started_at": EVENING, "ended_at": EVENING},
                {"started_at": DECEMBER, "table_id": None, "planned_rows": None},
                {
                    "type_overrides": "имя: date",
                    "target_table": "я" * 29,
                    "outcome": "failed",
                },
            ]
        )
    ],
}


def write_edge_case_tables(output_dir: Path) -> str:
    """Write the smallest-scale tables with edge-case rows appended, and return the directory."""
    for name, overrides in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
        [base_row] = table.slice(0, 1).to_pylist()
        edge_cases = pa.Table.from_pylist(
            [base_row | fields for fields in overrides], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
