"""Errors that callers are expected to handle.

Bad data never raises an exception: it is recorded in the outcome of the affected run. These errors
indicate invalid declarations, a misconfigured deployment or incorrect use of stored tables.
"""


class ShredlineError(Exception):
    """Base class of every error raised by the library."""


class DeclarationError(ShredlineError, ValueError):
    """A field, model, endpoint or service declaration is invalid."""


class UnknownNameError(ShredlineError, LookupError):
    """No source, endpoint, model or table exists with the requested name."""


class SettingError(ShredlineError):
    """A required Spark session or environment setting is missing."""


class SchemaEvolutionError(ShredlineError):
    """A stored table's schema cannot be evolved to match its model by adding columns."""


class ConcurrentWriteError(ShredlineError):
    """Another writer modified a table before this write was committed."""


class AuditFailedError(ShredlineError):
    """A staging table in an external database failed its audit and was not merged."""
