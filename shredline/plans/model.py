"""Table models that map JSON paths to typed columns."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame

from shredline.errors import DeclarationError, UnknownNameError
from shredline.functions.naming import snake_case
from shredline.plans import paths
from shredline.plans.paths import WILDCARD, Steps

SPARK_TYPES = {
    "int": "bigint",
    "float": "double",
    "str": "string",
    "bool": "boolean",
    "time": "timestamp",
    "date": "date",
    "list": "string",
}

_DECIMAL = re.compile(r"decimal\(([1-9][0-9]?),([0-9]|[1-9][0-9])\)")
_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_RESERVED = re.compile(r"etl_.*|response_id|source_name|run_at", re.IGNORECASE)


def validate_identifier(name: str, kind: str) -> None:
    """Raise ``DeclarationError`` unless ``name`` is a valid column, table or directory name."""
    if not _IDENTIFIER.fullmatch(name):
        raise DeclarationError(
            f"{kind} name {name!r} must be a letter, then letters, digits or _"
        )


def parse_decimal_type(column_type: str) -> tuple[int, int] | None:
    """The precision and scale of a type like ``decimal(18,2)``, if Spark has such a type."""
    if match := _DECIMAL.fullmatch(column_type):
        precision, scale = map(int, match.groups())
        return (precision, scale) if scale <= precision <= 38 else None
    return None


@dataclass(frozen=True)
class Field:
    """A column definition in a model.

    Attributes:
        name: The column name.
        type: ``int``, ``float``, ``str``, ``bool``, ``time``, ``date``, ``decimal(18,2)`` with any
            precision and scale, or ``list`` for an array of scalars stored as a JSON string.
        path: The JSON path to the value within a record, such as ``root.items[*].sku``.
        key: Whether the column is part of the table's primary key.
        optional: Whether the value may be null or missing.
        max_length: The maximum length of a ``str`` or ``list``, in characters.
        rules: Named SQL predicates on the typed row. The row is invalid if any evaluates to false.
        blank: Whether to only validate a ``str`` or ``list``, reading it as "" when present.
    """

    name: str
    type: str
    path: str = ""
    key: bool = False
    optional: bool = False
    max_length: int | None = None
    rules: Mapping[str, str] = field(default_factory=dict)
    blank: bool = False

    def __post_init__(self) -> None:
        validate_identifier(self.name, "column")
        if _RESERVED.fullmatch(self.name):
            raise DeclarationError(
                f"column name {self.name!r} is taken by the load's own columns"
            )
        if self.type not in SPARK_TYPES and not parse_decimal_type(self.type):
            supported_types = ", ".join([*SPARK_TYPES, "decimal(precision,scale)"])
            raise DeclarationError(
                f"column {self.name} has type {self.type!r}; known: {supported_types}"
            )
        if not self.path or not self.steps:
            raise DeclarationError(
                f"column {self.name} needs a path to a value inside the record"
            )
        if self.steps[-1] is WILDCARD:
            raise DeclarationError(
                f"column {self.name} reads a whole array and must be a list"
            )
        if self.key and self.optional:
            raise DeclarationError(f"key column {self.name} cannot be optional")
        if self.max_length is not None and self.spark_type != "string":
            raise DeclarationError(
                f"column {self.name} is no text and cannot have a max_length"
            )
        if self.blank and not self.is_free_text:
            raise DeclarationError(
                f"column {self.name} cannot be blank: its value is needed"
            )

    @cached_property
    def steps(self) -> Steps:
        """The steps to the value. ``root.tags[*]`` and ``root.tags`` name the same list."""
        steps = paths.parse_record_path(self.path)
        return (
            steps[:-1] if self.type == "list" and steps[-1:] == (WILDCARD,) else steps
        )

    @property
    def spark_type(self) -> str:
        """The column's Spark SQL type."""
        return SPARK_TYPES.get(self.type, self.type)

    @property
    def is_free_text(self) -> bool:
        """Whether this is a non-key string column with no length limit."""
        return self.spark_type == "string" and not self.key and self.max_length is None


def fields(
    column_type: str,
    names: str,
    *,
    under: str = paths.ROOT,
    prefix: str = "",
    optional: bool = False,
) -> list[Field]:
    """Create a field of the given type for each space-separated key of the object at ``under``."""
    return [
        Field(
            prefix + snake_case(key), column_type, f"{under}.{key}", optional=optional
        )
        for key in names.split()
    ]


@dataclass(frozen=True)
class Model:
    """The schema of a table flattened from JSON records.

    Attributes:
        name: The table name. CamelCase is converted to snake_case.
        fields: The columns, in order.
        anchor: The path that sets the table's grain: one row per matching object. Inferred from
            the column paths if omitted.
        audit: An aggregate SQL query over one run's rows. ``{table}`` refers to this model's
            staging table, and ``stage_<model>`` to any staging table of the endpoint. Each result
            column is a named check, and a value of 0 or false rejects the run. For outer joins and
            subqueries, see :mod:`shredline.operators.audit_queries`.
        convert: A transformation applied after validation and hashing, before staging.
    """

    name: str
    fields: Sequence[Field]
    anchor: str | None = None
    audit: str | None = None
    convert: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self) -> None:
        validate_identifier(self.name, "model")
        object.__setattr__(self, "name", snake_case(self.name))
        object.__setattr__(self, "fields", tuple(self.fields))
        if not self.fields:
            raise DeclarationError(f"model {self.name} has no columns")
        if len({name.lower() for name in self.columns}) < len(self.fields):
            raise DeclarationError(f"model {self.name} has two columns of one name")
        anchor = self.anchor_steps
        for column in self.fields:
            if not paths.starts_with(anchor, paths.through_last_array(column.steps)):
                raise DeclarationError(
                    f"model {self.name} makes a row per {paths.format_path(anchor)}, so column "
                    f"{column.name} cannot read the unrelated array in {column.path}"
                )

    @property
    def columns(self) -> list[str]:
        """The names of all columns."""
        return [column.name for column in self.fields]

    @property
    def keys(self) -> list[str]:
        """The names of the key columns."""
        return [column.name for column in self.fields if column.key]

    @property
    def stage_name(self) -> str:
        """The name of the model's staging table."""
        return f"stage_{self.name}"

    @cached_property
    def anchor_steps(self) -> Steps:
        """The parsed anchor path, either explicit or inferred from the column paths."""
        if self.anchor is not None:
            return paths.parse_record_path(self.anchor)
        return paths.derive_anchor(column.steps for column in self.fields)

    def column(self, name: str) -> Field:
        """Return the field with the given name."""
        if name not in self.columns:
            raise UnknownNameError(f"model {self.name} has no column {name!r}")
        return self.fields[self.columns.index(name)]

    def only(self, *names: str) -> Model:
        """Return a model with the same grain that reads only the given columns."""
        anchor = paths.format_path(self.anchor_steps)
        return Model(self.name, [self.column(name) for name in names], anchor)

    def without_texts(self, but: Collection[str] = ()) -> Model:
        """Return a model with free-text columns blanked, except those listed in ``but``.

        The grain, keys and validation errors are unchanged. Strings dominate the per-row cost, and
        validation-only jobs do not need to materialize them. Nothing is blanked if the model has a
        rule, audit query or conversion, since these might reference the values.
        """
        if self.audit or self.convert or any(column.rules for column in self.fields):
            return self
        updated_fields = [
            (
                replace(column, blank=True)
                if column.is_free_text and column.name not in but
                else column
            )
            for column in self.fields
        ]
        return replace(self, fields=updated_fields)

    def with_rules(self, rules: Mapping[str, Mapping[str, str]]) -> Model:
        """Return a copy with additional validation rules, keyed by column name and then rule name."""
        updated_fields = {
            name: replace(
                self.column(name), rules={**self.column(name).rules, **new_rules}
            )
            for name, new_rules in rules.items()
        }
        return replace(
            self,
            fields=[updated_fields.get(column.name, column) for column in self.fields],
        )
