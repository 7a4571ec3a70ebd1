"""SQL expressions that build request URLs from column values."""

from collections.abc import Sequence
from string import Formatter

from shredline.functions.sql_text import literal, quoted


def form_encode(text: str) -> str:
    """URL-encode a query value, preserving letters, digits and ``_.-~`` and encoding spaces as ``+``."""
    return f"replace(replace(url_encode({text}), '*', '%2A'), '%7E', '~')"


def build_path_url(template: str) -> str:
    """Replace each ``{column}`` placeholder in the template with the column's unencoded value."""
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(literal(text))
        if column:
            parts.append(f"string({quoted(column)})")
    return f"concat({', '.join(parts)})"


def build_query_url(url: str, columns: Sequence[str]) -> str:
    """Append one query parameter per column to the URL, using the column name as the key."""
    parts = [literal(url)]
    separator = "&" if "?" in url else "?"
    for column in columns:
        parts += [
            literal(f"{separator}{column}="),
            form_encode(f"string({quoted(column)})"),
        ]
        separator = "&"
    return f"concat({', '.join(parts)})"
