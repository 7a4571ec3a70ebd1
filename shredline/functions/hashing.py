"""Row hashes for change detection, used to distinguish updated records from unchanged, re-sent ones."""

from collections.abc import Iterable
from itertools import groupby

from shredline.functions.naming import ascii_lower
from shredline.functions.sql_text import column_list, quoted
from shredline.functions.value_text import value_text
from shredline.plans import Field, Model


def row_hash_input(model: Model) -> str:
    """Concatenate the model's columns, sorted by name and delimited by ``|``.

    Null is serialized as an empty string, so switching between null and "" does not count as a change.
    """
    sorted_columns = sorted(model.fields, key=lambda column: column.name)
    parts = []
    for is_str_or_int, group in groupby(
        sorted_columns, key=lambda column: column.type in ("str", "int")
    ):
        if is_str_or_int:
            parts += [
                f"coalesce({value_text(quoted(column.name), column.type)}, '')"
                for column in group
            ]
        else:
            parts.append(f"array_join({_serialize_columns(group)}, '|', '')")
    return f"concat_ws('|', {', '.join(parts)})"


def row_hash(model: Model) -> str:
    """Return the 16-byte MD5 digest of :func:`row_hash_input`."""
    return f"unhex(md5({row_hash_input(model)}))"


def to_hex(digest: str) -> str:
    """Encode a binary digest as lowercase hex."""
    return ascii_lower(f"hex({digest})")


def serialize_key(model: Model) -> str:
    """Serialize the key columns to a string that matches for two rows if and only if their keys are equal."""
    return f"to_json({_serialize_columns(column for column in model.fields if column.key)})"


def _serialize_columns(columns: Iterable[Field]) -> str:
    """Serialize columns to an array of strings; consecutive columns of the same type share one expression."""
    group_exprs = [
        f"transform(array({column_list(column.name for column in group)}), "
        f"_value -> {value_text('_value', column_type)})"
        for column_type, group in groupby(columns, key=lambda column: column.type)
    ]
    return f"concat({', '.join(group_exprs)})"
