"""Parse JSON text into VARIANT and extract values by path."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from shredline.functions.oversized_json import (
    CHUNK_MARKER,
    is_well_formed,
    parse_oversized,
)
from shredline.functions.sql_text import literal, quoted
from shredline.plans.paths import WILDCARD, Step, Steps

# Path to the parsed JSON value within a document; see parse_json_strict.
DOCUMENT_ROOT: Steps = (0,)

# Casting an array to this type preserves its length while copying almost none of its content.
_LENGTH_PROBE_TYPE = "array<array<boolean>>"


def parse_json_strict(text: str) -> str:
    """Build a single-row generator of the parsed document, which is null unless the text is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed as
    the first element of a pair and accepted only if the second element is its checksum. Using a generator
    also ensures the text is parsed once: the optimizer cannot inline it into downstream filters.

    Well-formed JSON that exceeds the parser's limits is rewritten and parsed a second time;
    see :mod:`shredline.functions.oversized_json`.
    """
    checksum = f"xxhash64({text})"
    pair = f"concat('[', {text}, ',', {checksum}, ']')"
    parsed = f"coalesce(try_parse_json({pair}), IF({is_well_formed(text)}, {parse_oversized(pair)}, NULL))"
    return f"explode_outer(filter(array({parsed}), pair -> try_variant_get(pair, '$[1]', 'bigint') = {checksum}))"


def to_variant_path(steps: Steps) -> str:
    """Format keys and fixed indexes in the path syntax of Spark's VARIANT functions."""
    return "".join(
        (
            f"[{step}]"
            if isinstance(step, int)
            else f"['{step}']" if '"' in step else f'["{step}"]'
        )
        for step in steps
    )


def value_at(value: str, steps: Steps = (), as_type: str = "variant") -> str:
    """Extract the value at a path and cast it; return null if the path is missing or the cast fails."""
    for index, step in enumerate(steps):
        if isinstance(step, int) and step < 0:
            elements = value_at(value, steps[:index], "array<variant>")
            return value_at(
                f"try_element_at({elements}, {step})", steps[index + 1 :], as_type
            )
    return f"try_variant_get({value}, {literal('$' + to_variant_path(steps))}, {literal(as_type)})"


def is_present(value: str) -> str:
    """Check whether a value is neither missing nor a JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def is_object(value: str, steps: Steps = ()) -> str:
    """Check whether the value at a path is a JSON object."""
    return f"({value_at(value, steps, 'struct<>')} IS NOT NULL)"


def is_integer(value: str) -> str:
    """Check whether a value is a number written without a decimal point or an exponent."""
    return (
        rf"(schema_of_variant({value}) RLIKE r'^(BIGINT|DECIMAL\((19|[23][0-9]),0\))')"
    )


def array_length(value: str, steps: Steps = ()) -> str:
    """Return the length of the array at a path, or null if it is not an array."""
    return f"array_size({value_at(value, steps, _LENGTH_PROBE_TYPE)})"


def field_count(value: str) -> str:
    """Return the number of keys in an object, or null if it is not an object."""
    return f"array_size(map_keys({value_at(value, (), f'map<string, {_LENGTH_PROBE_TYPE}>')}))"


def json_type(value: str) -> str:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; SQL NULL if missing."""
    return f"""CASE
        WHEN {is_object(value)} THEN IF({value_at(value, (CHUNK_MARKER,))} IS NULL, 'object', 'string')
        WHEN {array_length(value)} IS NOT NULL THEN 'array'
        WHEN {value} IS NOT NULL THEN CASE schema_of_variant({value})
            WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
            ELSE 'number' END
    END"""


@dataclass(frozen=True)
class JsonProjection:
    """A JSON value pruned to the paths that will be read, as nested structs and arrays.

    A single cast to :attr:`spark_type` visits each object once, whereas per-column lookups would
    rescan it for every column. Leaves stay VARIANT to preserve their JSON types, as does any node
    whose access patterns no single Spark type supports.

    Attributes:
        paths: The paths to read, relative to the value.
        sql: A SQL expression for the value as :attr:`spark_type`.
    """

    paths: tuple[Steps, ...]
    sql: str = ""

    @classmethod
    def of(cls, value: str, paths: Iterable[Steps]) -> JsonProjection:
        """Project a VARIANT value onto the given paths."""
        paths = tuple(paths)
        return cls(paths, value_at(value, (), cls(paths).spark_type))

    @property
    def spark_type(self) -> str:
        """The Spark type that covers exactly the projected paths."""
        if self._is_array:
            return f"array<{JsonProjection(self._beneath(WILDCARD)).spark_type}>"
        if not self._struct_keys:
            return "variant"
        struct_fields = (
            f"{quoted(key)}: {JsonProjection(self._beneath(key)).spark_type}"
            for key in self._struct_keys
        )
        return f"struct<{', '.join(struct_fields)}>"

    @property
    def is_object(self) -> str:
        """A SQL predicate that is true if the value is a JSON object."""
        return f"({self.sql} IS NOT NULL)" if self._struct_keys else is_object(self.sql)

    def at(self, steps: Steps) -> JsonProjection:
        """Return the projection of the value at a path, which must not contain ``[*]``."""
        if not steps:
            return self
        step = steps[0]
        if self._struct_keys:
            sql = f"{self.sql}.{quoted(step)}"
        elif self._is_array:
            sql = f"try_element_at({self.sql}, {step if step < 0 else step + 1})"
        else:
            sql = value_at(
                self.sql, (step,), JsonProjection(self._beneath(step)).spark_type
            )
        return JsonProjection(self._beneath(step), sql).at(steps[1:])

    def elements(self, column_name: str) -> tuple[str, JsonProjection]:
        """Return the value as an array expression, and its element projection bound to ``column_name``."""
        element = JsonProjection(self._beneath(WILDCARD), column_name)
        if self._is_array:
            return self.sql, element
        return value_at(self.sql, (), f"array<{element.spark_type}>"), element

    @property
    def _is_array(self) -> bool:
        return bool(self.paths) and all(
            steps and not isinstance(steps[0], str) for steps in self.paths
        )

    @property
    def _struct_keys(self) -> list[str]:
        if not all(steps and isinstance(steps[0], str) for steps in self.paths):
            return []
        keys = list(dict.fromkeys(steps[0] for steps in self.paths))
        has_case_collision = len({key.lower() for key in keys}) < len(keys)
        return [] if has_case_collision else keys

    def _beneath(self, step: Step) -> tuple[Steps, ...]:
        """Return the subpaths under a key, or under any array element, since all elements share one type."""
        if isinstance(step, str):
            return tuple(steps[1:] for steps in self.paths if steps[:1] == (step,))
        return tuple(
            steps[1:] for steps in self.paths if steps and not isinstance(steps[0], str)
        )
