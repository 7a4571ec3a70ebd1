"""Discovery of the JSON paths in an endpoint's records, for defining and maintaining models.

Each record is traversed breadth-first in a single expression, until all objects and arrays are
expanded. Its values are counted before the shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shredline.functions.json_values import json_type, value_at
from shredline.functions.naming import snake_case_sql
from shredline.functions.oversized_json import MAX_DEPTH
from shredline.operators.answers import extract_records, parse_pages
from shredline.operators.frames import RUN_KEYS, aggregate, evaluate_once, select
from shredline.plans import Endpoint
from shredline.plans.paths import WILDCARD, ROOT, Step, Steps
from shredline.sinks.folders import ScratchDir

_IS_SCALAR = "json_type IN ('string', 'number', 'boolean')"


@dataclass(frozen=True)
class _PathFormat:
    """A path's root prefix, and SQL for the suffix added by a ``member`` or by element ``i`` of ``elements``."""

    root: str
    member: str
    element: str


_PATH_FORMAT = _PathFormat(ROOT, "'.' || member.key", "'[*]'")

# An encoded path (``trail``) is unambiguous: keys are hex-encoded and elements are indexed from both ends.
_ENCODED_PATH_FORMAT = _PathFormat(
    "", "'.' || hex(member.key)", "concat('[', i, ',', i - size(elements), ']')"
)
_ENCODED_PATH_KEYS = (
    r"transform(regexp_extract_all(trail, r'\.([0-9A-F]*)'), key -> string(unhex(key)))"
)
_DECODED_PATH = rf"""'{ROOT}' || array_join(transform(
    regexp_extract_all(trail, r'\.[0-9A-F]*|\[', 0),
    step -> IF(step = '[', '[*]', '.' || string(unhex(substr(step, 2))))
), '')"""


def profile_paths(responses_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the ``value_count`` and ``record_count`` for each ``path`` and ``json_type`` in the records.

    A key containing a dot produces the same path as a nested key; a record with both counts once.
    """
    paths_df = evaluate_once(
        _parse_records(responses_df, endpoint), found=_typed_paths_expr(_PATH_FORMAT)
    )
    exploded_df = paths_df.selectExpr(
        "size(found) AS values",
        "posexplode(found || array_distinct(found)) AS (i, value)",
    )
    counts_df = aggregate(
        exploded_df,
        ["value"],
        value_count="count_if(i < values)",
        record_count="count_if(i >= values)",
    )
    return _split_type_and_path(counts_df, "path").select(
        "path", "json_type", "value_count", "record_count"
    )


def find_unmapped_paths(responses_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return scalar paths that none of the endpoint's models map, with counts and first and last run times."""
    mapped_paths = [
        column.steps for model in endpoint.models for column in model.fields
    ]
    paths_df = select(
        _parse_records(responses_df, endpoint),
        *RUN_KEYS,
        value=f"explode({_typed_paths_expr(_ENCODED_PATH_FORMAT, _encoded_path_pattern(mapped_paths))})",
    )
    scalars_df = _split_type_and_path(paths_df, "trail").where(
        f"{_IS_SCALAR} AND startswith(trail, '.')"
    )
    normalized_df = select(
        scalars_df, *RUN_KEYS, trail=r"regexp_replace(trail, r'\[[^]]*]', '[')"
    )
    per_run_df = aggregate(normalized_df, [*RUN_KEYS, "trail"], value_count="count(*)")
    return aggregate(
        select(per_run_df, "*", path=_DECODED_PATH),
        ["path"],
        value_count="sum(value_count)",
        source_count="count(DISTINCT source_name)",
        first_run_at="min(run_at)",
        last_run_at="max(run_at)",
    )


def suggest_columns(
    responses_df: DataFrame, endpoint: Endpoint, scratch: ScratchDir
) -> DataFrame:
    """Infer a draft model: a column name, most common type and nullability for each scalar outside arrays."""
    paths_df = select(
        _parse_records(responses_df, endpoint),
        value=f"explode({_typed_paths_expr(_ENCODED_PATH_FORMAT, ignored=']$')})",
    )
    per_type_df, metrics = scratch.save_measured(
        _split_type_and_path(
            aggregate(paths_df, ["value"], type_count="count(*)"), "trail"
        ),
        records="coalesce(sum(IF(trail = '' AND json_type = 'object', type_count, 0)), 0)",
    )
    return aggregate(
        select(
            per_type_df.where(f"{_IS_SCALAR} AND trail != ''"),
            "*",
            path=_DECODED_PATH,
            keys=_ENCODED_PATH_KEYS,
        ),
        ["path"],
        column_name=f"array_join(transform(min(keys), key -> {snake_case_sql('key')}), '_')",
        json_type="min(struct(-type_count, json_type)).json_type",
        optional=f"sum(type_count) < {metrics['records']}",
        value_count="sum(type_count)",
    )


def _parse_records(responses_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    return extract_records(
        parse_pages(responses_df, endpoint).select(
            *RUN_KEYS, "document", "record_count"
        ),
        endpoint,
    )


def _typed_paths_expr(path_format: _PathFormat, ignored: str | None = None) -> str:
    """Build SQL for an array of ``<JSON type>:<path>`` entries, one per value in a ``record``.

    Subtrees whose path matches ``ignored`` are pruned. SQL loops cannot exit early, so levels are
    processed in batches of increasing size, and a batch is skipped once no nodes are left to expand.
    """

    def build_node(path: str, value: str) -> str:
        return f"named_struct('place', {path}, 'value', {value}, 'type', {json_type(value)})"

    members = f"map_entries({value_at('open.value', (), 'map<string, variant>')})"
    element_nodes = f"transform(elements, (element, i) -> {build_node(f'open.place || {path_format.element}', 'element')})"
    children = f"""flatten(transform(walk.open, open -> IF(
        open.type = 'object',
        transform({members}, member -> {build_node(f"open.place || {path_format.member}", "member.value")}),
        transform(array({value_at("open.value", (), "array<variant>")}), elements -> {element_nodes})[0]
    )))"""
    if ignored:
        children = f"filter({children}, child -> NOT child.place RLIKE r'{ignored}')"

    def build_state(found_paths: str, level_nodes: str) -> str:
        return f"""transform(array({level_nodes}), level -> named_struct(
            'found', concat({found_paths}, transform(level, node -> concat(node.type, ':', node.place))),
            'open', filter(level, node -> node.type IN ('object', 'array'))
        ))[0]"""

    initial_state = build_state(
        "CAST(array() AS array<string>)",
        f"""array({build_node(f"'{path_format.root}'", "record")})""",
    )
    level_lambda = f"(walk, depth) -> IF(size(walk.open) = 0, walk, {build_state('walk.found', children)})"
    batch_lambda = f"(begun, levels) -> IF(size(begun.open) = 0, begun, aggregate(sequence(1, levels), begun, {level_lambda}))"
    return (
        f"aggregate(array(4, 32, {MAX_DEPTH}), {initial_state}, {batch_lambda}).found"
    )


def _split_type_and_path(df: DataFrame, path_column: str) -> DataFrame:
    split_exprs = {
        "json_type": "substring_index(value, ':', 1)",
        path_column: "substr(value, instr(value, ':') + 1)",
    }
    return select(df, "*", **split_exprs)


def _encoded_path_pattern(paths: Iterable[Steps]) -> str:
    """Build a regular expression that matches the encoded form of any of the given paths."""

    def step_to_regex(step: Step) -> str:
        if isinstance(step, str):
            return rf"\.{step.encode().hex().upper()}"
        return (
            r"\[[^]]*]"
            if step is WILDCARD
            else rf"\[\d+,{step}]" if step < 0 else rf"\[{step},-\d+]"
        )

    return f"^(?:{'|'.join(''.join(map(step_to_regex, steps)) for steps in paths)})$"
