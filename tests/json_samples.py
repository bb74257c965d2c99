"""Reference parser for inline JSON samples, built on Python's `json` module."""

from __future__ import annotations

import json


class JsonNumber(str):
    """A JSON number, preserved as its original text."""


def reference_table(text: str | None) -> tuple[list[str], list[list]]:
    """Parse a sample into column names and rows. Both are empty if the sample is malformed."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    options = {
        "parse_int": JsonNumber,
        "parse_float": JsonNumber,
        "parse_constant": reject_constant,
    }
    try:
        pairs = json.loads(text or "", object_pairs_hook=tuple, **options)
    except ValueError:
        return [], []
    if not isinstance(pairs, tuple):
        return [], []
    payload = dict(pairs)
    if {"columns", "data"} <= payload.keys():
        columns, rows = payload["columns"], payload["data"]
    else:
        columns, column_values = [key for key, _ in pairs], [
            values for _, values in pairs
        ]
        if any(
            not isinstance(values, list) or len(values) != len(column_values[0])
            for values in column_values
        ):
            return [], []
        rows = [list(row) for row in zip(*column_values)]
    if not isinstance(columns, list) or not isinstance(rows, list):
        return [], []
    if any(type(name) is not str for name in columns) or len(set(columns)) < len(
        columns
    ):
        return [], []
    if any(not isinstance(row, list) or len(row) != len(columns) for row in rows):
        return [], []
    if any(isinstance(cell, (list, tuple)) for row in rows for cell in row):
        return [], []
    return columns, rows


def reference_cells(run_id: int, text: str | None) -> list[tuple]:
    """Unpivot a sample into (run_id, row_no, column_name, cell_text) tuples."""
    columns, rows = reference_table(text)
    return [
        (run_id, row_no, name, json.dumps(cell) if isinstance(cell, bool) else cell)
        for row_no, row in enumerate(rows, 1)
        for name, cell in zip(columns, row)
    ]
