"""Exceptions raised by lakesync."""


class LakesyncError(Exception):
    """Base class for all lakesync exceptions."""


class InputRefused(LakesyncError):
    """The input is invalid, so retrying the job with the same data will fail again."""


class SchemaError(InputRefused):
    """A column is missing, is unknown, or has an incompatible type."""


class KeyViolation(InputRefused):
    """The source has null keys or conflicting rows for the same key, and no quarantine table was provided."""


class MassDeletion(InputRefused):
    """A load would exceed the deletion threshold for its target, for example because of a truncated extract."""


class UnknownTable(LakesyncError):
    """A name or path does not resolve to a lakesync table."""


class UnknownVersion(LakesyncError):
    """No table version matches the requested version number or timestamp."""


class ConcurrentWrite(LakesyncError):
    """Another writer modified the table first. Nothing was committed, so the job can be retried."""
