"""Fuzzed copies of the data mart's tables. All corrupted values are synthetic test data.

Only the tables' declared constraints are preserved: NOT NULL columns and unique keys.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.odd_tables import DECEMBER, MIDNIGHT, EDGE_CASE_ROWS
from tests.support import data_dir

NOT_NULL_COLUMNS = {
    "postings": ["op_id", "revision", "loaded_at"],
    "source_tables": ["table_id", "schema_name", "table_name", "table_kind"],
    "source_columns": [
        "table_id",
        "column_no",
        "column_name",
        "data_type",
        "is_partition_key",
    ],
    "source_partitions": ["partition_id", "table_id", "spec", "created_at"],
    "table_lineage": ["table_id"],
    "target_tables": ["target_id", "schema_name", "table_name", "column_list"],
    "export_runs": ["run_id", "started_at"],
}
UNIQUE_KEYS = {
    "postings": [["op_id", "revision", "loaded_at"]],
    "source_tables": [["table_id"], ["schema_name", "table_name"]],
    "source_columns": [["table_id", "column_no"]],
    "source_partitions": [["partition_id"], ["table_id", "spec"]],
    "target_tables": [["target_id"], ["schema_name", "table_name"]],
    "export_runs": [["run_id"]],
}
FUZZ_FRAGMENTS = [
    *" \t\n\x01\x7f\xa0ÉЖ😀%/=:;'\"\\`{}*+.0",
    "",
    "%2f",
    "${x}",
    "empty",
    "tmp_",
    "backup_",
]


def write_fuzzed_tables(output_dir: Path, seed: int = 0) -> str:
    """Write a fuzzed copy of the smallest dataset and return its path."""
    rng = Random(seed)
    for table_name in EDGE_CASE_ROWS:
        table = pq.read_table(f"{data_dir('sf0.001')}/{table_name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            for field in table.schema:
                random_value = rng.random()
                if random_value < 0.02:
                    row[field.name] = _fuzz_value(rng, field.type, row[field.name])
                elif random_value < 0.08:
                    row[field.name] = rng.choice(rows)[field.name]
                elif random_value < 0.11 and field.name not in NOT_NULL_COLUMNS.get(
                    table_name, []
                ):
                    row[field.name] = None
        rows += rng.choices(rows, k=len(rows) // 10)
        for key_cols in UNIQUE_KEYS.get(table_name, []):
            rows = list({tuple(map(row.get, key_cols)): row for row in rows}.values())
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def _fuzz_value(rng: Random, data_type: pa.DataType, value: object) -> object:
    if pa.types.is_string(data_type):
        text = value or ""
        fragment = rng.choice(FUZZ_FRAGMENTS)
        offset = rng.choice([0, rng.randint(0, len(text)), len(text)])
        return rng.choice(
            [
                fragment,
                text[:offset],
                text[:offset] + fragment + text[offset:],
                text.upper(),
            ]
        )
    if pa.types.is_integer(data_type):
        limit = 2 ** (data_type.bit_width - 1)
        return rng.choice([-limit, -1, 0, limit - 1])
    if pa.types.is_floating(data_type):
        return rng.choice([math.nan, math.inf, -math.inf, -0.0])
    if pa.types.is_decimal(data_type):
        digits = rng.choice(["0", "-1", "1200", "9" * data_type.precision])
        return Decimal(f"{digits}E-{data_type.scale}")
    if pa.types.is_timestamp(data_type):
        timestamp = rng.choice(
            [MIDNIGHT, DECEMBER, datetime(1, 1, 2), datetime(9999, 12, 30)]
        )
        return timestamp + timedelta(microseconds=rng.choice([-1, 0, 1]))
    if pa.types.is_date(data_type):
        return rng.choice([date.min, date(1969, 12, 31), date.max])
    if pa.types.is_list(data_type):
        return rng.choice([[], [*(value or []), None]])
    return value
