"""Quoting for identifiers and literals interpolated into Spark SQL."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime


def quoted(name: str) -> str:
    """Quote a column or field name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def schema_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and their Spark SQL types."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


def literal(text: str | None) -> str:
    """Return an escaped string literal, or a string-typed null for ``None``."""
    if text is None:
        return "CAST(NULL AS string)"
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def timestamp_literal(timestamp: datetime) -> str:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    return f"TIMESTAMP_LTZ '{timestamp.replace(tzinfo=timestamp.tzinfo or UTC).isoformat()}'"
