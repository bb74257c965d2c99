"""Publish a DataFrame as a full table: initial load, staged refresh, migration and restore."""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from enum import Enum
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from table_publish.errors import (
    AuditFailedError,
    BackupNotFoundError,
    SchemaMismatchError,
)
from table_publish.functions.column_types import (
    build_column_types_ddl,
    add_length_metadata,
    stored_type,
    widen_type,
)
from table_publish.functions.names import column, quote
from table_publish.operators.type_mapping import (
    TypeMappingLike,
    to_type_mapping,
    conversion_errors,
)
from table_publish.storage import checkpoint
from table_publish.targets.base import Role, Target
from table_publish.targets.database import DatabaseTarget

log = logging.getLogger(__name__)

Audit = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes the live and staged DataFrames and returns one row per check with a boolean `passed`."""


class Match(Enum):
    """How source columns are matched to an existing target's columns. Always case-insensitive."""

    NAME_AND_ORDER = "name_and_order"
    NAME = "name"
    POSITION = "position"


@dataclass(frozen=True)
class Published:
    """The result of a publish. `column_types` lists the target's non-text columns."""

    target: str
    outcome: Literal["created", "refreshed"]
    column_types: str
    seconds: float
    findings: DataFrame | None = None


def publish(
    source: DataFrame,
    target: Target,
    types: TypeMappingLike = None,
    *,
    match: Match = Match.NAME_AND_ORDER,
    keep_staging: bool = False,
    audit: Audit | None = None,
    balance: bool = True,
) -> Published:
    """Atomically replace the contents of `target` with the rows of `source`.

    All rows are converted and written to the staging table first. A new target is then created
    from it. An existing target is backed up and refreshed with the staged rows, keeping its column
    names and types. The source may be a query on the target itself. The call is safe to retry
    after a failure or interruption at any point.

    Args:
        keep_staging: keep the staging table after a refresh, for inspection.
        audit: a check that the staged rows must pass on refresh, or `AuditFailedError` is raised.
        balance: distribute rows evenly across the target's writers. Not needed for a plain scan.
    """
    start_time = time.monotonic()
    df = prepare_load(source, target, types, match)
    is_refresh, findings = target.exists(), None
    try:
        with target.refreshing(keep_staging) if is_refresh else nullcontext():
            with conversion_errors():
                target.stage(df, balance)
            if is_refresh and audit:
                findings = _run_audit(audit, target)
        if not is_refresh:
            target.publish_staging()
    finally:
        if not (is_refresh and keep_staging):
            target.drop_staging()
    return _report_outcome(
        target, "refreshed" if is_refresh else "created", df, start_time, findings
    )


def migrate(
    source: DataFrame, target: Target, types: TypeMappingLike = None
) -> Published:
    """Publish like `publish`, but evolve the target's schema to accommodate source changes.

    Columns are matched by name. The target keeps its column names and order, and new source
    columns are appended. Columns missing from the source are kept and filled with nulls. A column
    is widened if the source has a wider type of the same family. The backup retains the previous
    data and schema.
    """
    start_time = time.monotonic()
    type_mapping = to_type_mapping(types)
    target.recover()
    if not target.exists():
        return publish(source, target, type_mapping)
    if duplicates := _find_duplicate_names(source.columns):
        raise SchemaMismatchError(
            f"the source repeats the columns {', '.join(duplicates)}"
        )

    target_fields = {field.name.lower(): field for field in target.peek().schema}
    names = {key: field.name for key, field in target_fields.items()}
    dtypes = {key: stored_type(field) for key, field in target_fields.items()}
    exprs = {
        key: F.lit(None).cast(field.dataType) for key, field in target_fields.items()
    }
    for mapping in type_mapping.plan(source.schema):
        key = mapping.name.lower()
        new_type = (
            mapping.target_type if mapping.rule == "override" else mapping.source_type
        )
        names.setdefault(key, mapping.name)
        dtypes[key] = (
            widen_type(dtypes[key], new_type)
            if key in target_fields
            else mapping.target_type
        )
        exprs[key] = column(mapping.name)

    df = type_mapping.apply(
        source, {name: dtypes[name.lower()] for name in source.columns}
    )
    df = df.select([exprs[key].alias(name) for key, name in names.items()])
    df = add_length_metadata(df, {name: dtypes[key] for key, name in names.items()})
    try:
        with conversion_errors():
            target.migrate(df)
    finally:
        target.drop_staging()
    return _report_outcome(target, "refreshed", df, start_time)


def restore(target: Target) -> None:
    """Atomically restore the target's rows from its backup. The backup is retained."""
    target.recover()
    if not target.exists(Role.BACKUP):
        raise BackupNotFoundError(f"{target.name(Role.BACKUP)} does not exist")
    target.restore_backup()
    log.info("restored %s from its backup", target.name())


def overwrite_in_place(
    source: DataFrame,
    target: DatabaseTarget,
    types: TypeMappingLike = None,
    *,
    match: Match = Match.NAME_AND_ORDER,
) -> None:
    """Truncate and reload an existing database table, without staging or backup.

    This needs no storage for extra copies, but readers can see a partially loaded table. The
    schema and values are validated before any row is deleted.
    """
    df = prepare_load(source, target, types, match)
    with conversion_errors():
        target.overwrite(df)


def prepare_load(
    source: DataFrame,
    target: Target,
    types: TypeMappingLike = None,
    match: Match = Match.NAME_AND_ORDER,
) -> DataFrame:
    """Recover the target from any interrupted run and align `source` with the target's schema."""
    type_mapping = to_type_mapping(types)
    target.recover()
    if not target.exists():
        return type_mapping.apply(source)
    target_fields = match_columns(source.columns, target.peek().schema, match)
    df = type_mapping.apply(
        source, {name: stored_type(field) for name, field in target_fields.items()}
    )
    if df.columns == [field.name for field in target_fields.values()]:
        return df
    return df.selectExpr(
        *(
            f"{quote(name)} AS {quote(field.name)}"
            for name, field in target_fields.items()
        )
    )


def match_columns(
    columns: list[str], target: StructType, match: Match
) -> dict[str, StructField]:
    """Map each source column name to its target field, in the target's column order."""
    actual = [name.lower() for name in columns]
    expected = [name.lower() for name in target.names]
    mismatches = {"repeated": _find_duplicate_names(columns)}
    if match is Match.POSITION:
        mismatches["only in the source"] = actual[len(expected) :]
        mismatches["only in the target"] = expected[len(actual) :]
    else:
        mismatches["only in the source"] = [
            name for name in actual if name not in expected
        ]
        mismatches["only in the target"] = [
            name for name in expected if name not in actual
        ]
    if match is Match.NAME_AND_ORDER and not any(mismatches.values()):
        mismatches["out of order"] = [
            name for name, other in zip(actual, expected) if name != other
        ]
    if any(mismatches.values()):
        details = (
            f"{reason}: {', '.join(names)}"
            for reason, names in mismatches.items()
            if names
        )
        raise SchemaMismatchError(
            "the columns do not match the target's; " + "; ".join(details)
        )
    if match is Match.NAME:
        columns = [columns[actual.index(name)] for name in expected]
    return dict(zip(columns, target))


def _find_duplicate_names(names: list[str]) -> list[str]:
    return [name for name, count in Counter(map(str.lower, names)).items() if count > 1]


def _report_outcome(
    target: Target,
    outcome: str,
    df: DataFrame,
    start_time: float,
    findings: DataFrame | None = None,
) -> Published:
    seconds = time.monotonic() - start_time
    result = Published(
        target.name(), outcome, build_column_types_ddl(df.schema), seconds, findings
    )
    log.info(
        "%s %s in %.1f s; types: %s",
        outcome,
        result.target,
        seconds,
        result.column_types,
    )
    return result


def _run_audit(audit: Audit, target: Target) -> DataFrame:
    """Run the audit and raise on failure. Findings are checkpointed to outlive the staging table."""
    findings = checkpoint(audit(target.read(), target.read(Role.STAGING)))
    if failure := findings.filter("passed IS NOT TRUE").first():
        raise AuditFailedError(
            f"{target.name()} was not refreshed: {failure.asDict()}", findings
        )
    return findings
