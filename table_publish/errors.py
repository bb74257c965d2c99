"""Exceptions raised by the library."""

from __future__ import annotations

from pyspark.sql import DataFrame


class PublishError(Exception):
    """Base class for all exceptions in this module."""


class ConfigurationError(PublishError, ValueError):
    """An argument or a session setting is missing or invalid."""


class OverrideError(PublishError, ValueError):
    """A type override is malformed or specifies an unknown type."""


class SampleError(PublishError, ValueError):
    """An inline sample is not valid JSON in either supported format."""


class PartitionError(PublishError, ValueError):
    """The source has no partition matching the request."""


class SchemaMismatchError(PublishError):
    """The source's columns do not match those of the existing target."""


class ConversionError(PublishError):
    """A value cannot be converted to its target column's type."""


class AuditFailedError(PublishError):
    """The staged rows failed their audit; `findings` contains the audit report."""

    def __init__(self, message: str, findings: DataFrame):
        super().__init__(message)
        self.findings = findings


class BackupNotFoundError(PublishError):
    """A restore was requested, but the target has no backup."""


class UnsupportedTargetError(PublishError):
    """The existing target is of a type that cannot be replaced safely."""


class ConcurrentLoadError(PublishError):
    """Another load into the same target started before this one finished staging its rows."""


class TargetConnectionError(PublishError):
    """A connection to the target database could not be opened."""


class DatabaseError(PublishError):
    """The target database rejected a statement."""


class IncompleteWriteError(PublishError):
    """A database table's row count does not match the number of rows sent to it."""
