"""Shred parsed JSON into typed, validated model rows."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shredline.functions.coercion import coerce
from shredline.functions.hashing import row_hash
from shredline.functions.json_values import (
    DOCUMENT_ROOT,
    JsonProjection,
    is_present,
    parse_json_strict,
    value_at,
)
from shredline.functions.oversized_json import to_json_text
from shredline.functions.sql_text import literal, quoted
from shredline.operators.answers import (
    transform_latest_responses,
    parse_pages,
    records_array,
)
from shredline.operators.frames import RUN_KEYS, aggregate, evaluate_once, select
from shredline.plans import Endpoint, Field, Model
from shredline.plans.paths import WILDCARD, Steps, starts_with, through_last_array

IS_VALID = "size(etl_errors) = 0"
# Error codes for individual values. Any other error code is the name of a failed validation rule.
VALUE_ERRORS = ("missing", "type", "too_long")


def shred(
    pages: DataFrame,
    endpoint: Endpoint,
    model: Model,
    keep: Sequence[str] = (),
    outer: bool = False,
) -> DataFrame:
    """Flatten the pages' records into one row per object at the model's anchor path.

    Each row has the run keys, ``response_id``, the page columns in ``keep`` and the model's
    columns, plus:

    * ``etl_position``: the record's index within the page.
    * ``etl_child_positions``: the index in each array between the record and the anchor.
    * ``etl_errors``: the ``column_name`` and ``error`` of each validation failure, sorted by
      column name. Field rules are checked only for rows with no value errors.

    Values that fail type coercion become null. JSON key order does not affect the result.
    With ``outer``, a page with no records or an anchor that is not an object also produces a row
    with null values.
    """
    passthrough_columns = [*RUN_KEYS, "response_id", *keep]
    records_expr = records_array(endpoint, _record_outline(model).spark_type)
    explode_func = "posexplode_outer" if outer else "posexplode"
    rows = pages.selectExpr(
        *passthrough_columns,
        f"{explode_func}({records_expr}) AS (etl_position, _record)",
    )
    return _shred_records(rows, model, [*passthrough_columns, "etl_position"], outer)


def shred_latest_responses(
    responses: DataFrame, endpoint: Endpoint, model: Model
) -> DataFrame:
    """Apply :func:`shred` to the latest responses in a Parquet landing table without shuffling bodies."""
    return transform_latest_responses(
        responses,
        lambda df: shred(parse_pages(df, endpoint), endpoint, model, ["etl_copy"]),
    )


def shred_column(
    df: DataFrame, column: str, model: Model, keep: Sequence[str] = ()
) -> DataFrame:
    """Shred a string column that holds one JSON record per row.

    Behaves like :func:`shred` with ``outer``, so a model without ``[*]`` produces exactly one
    output row per input row. ``etl_malformed`` flags text that is not valid JSON.
    """
    parsed = select(df, *keep, _document=parse_json_strict(quoted(column)))
    records = select(
        parsed,
        *keep,
        etl_malformed="_document IS NULL",
        _record=value_at("_document", DOCUMENT_ROOT, _record_outline(model).spark_type),
    )
    return _shred_records(records, model, [*keep, "etl_malformed"], outer=True)


def valid_rows(pages: DataFrame, endpoint: Endpoint, model: Model) -> DataFrame:
    """Return the model's rows that pass validation."""
    return shred(pages, endpoint, model).where(IS_VALID)


def prepare_for_stage(
    rows: DataFrame, model: Model, keep_invalid: bool = True
) -> DataFrame:
    """Add ``etl_row_hash`` to shredded rows, then run the model's conversion on the valid ones."""
    hashed = select(rows, "*", etl_row_hash=row_hash(model))
    if model.convert is None:
        return hashed if keep_invalid else hashed.where(IS_VALID)
    converted = model.convert(hashed.where(IS_VALID))
    return (
        converted.unionByName(hashed.where(f"NOT {IS_VALID}"))
        if keep_invalid
        else converted
    )


def with_raw_json(
    rows: DataFrame, pages: DataFrame, endpoint: Endpoint, model: Model
) -> DataFrame:
    """Add each row's source JSON object as ``etl_raw_json``.

    Rows are grouped by page first, so each page's records are extracted only once.
    """
    rows_by_page = aggregate(rows, ["response_id"], _rows="collect_list(struct(*))")
    joined = rows_by_page.join(pages.select("response_id", "document"), "response_id")
    with_records = evaluate_once(joined, "_rows", _records=records_array(endpoint))
    raw_expr = "get(_records, _row.etl_position)"
    depth = 0
    for step in model.anchor_steps:
        if step is WILDCARD:
            raw_expr = f"get({value_at(raw_expr, (), 'array<variant>')}, _row.etl_child_positions[{depth}])"
            depth += 1
        else:
            raw_expr = value_at(raw_expr, (step,))
    rows_with_json_expr = f"transform(_rows, _row -> named_struct('_row', _row, 'etl_raw_json', {to_json_text(raw_expr)}))"
    return with_records.selectExpr(f"inline({rows_with_json_expr})").select(
        "_row.*", "etl_raw_json"
    )


def _record_outline(model: Model) -> JsonProjection:
    """Build the JSON projection of the model's fields, including the anchor even if no field is under it."""
    paths = tuple(field.steps for field in model.fields)
    anchor = model.anchor_steps
    includes_anchor = any(starts_with(steps, anchor) for steps in paths)
    return JsonProjection(paths if includes_anchor else (*paths, anchor), "_record")


def _shred_records(
    records: DataFrame, model: Model, passthrough_columns: Sequence[str], outer: bool
) -> DataFrame:
    anchor_rows, raw_exprs = _explode_to_anchor(records, model, passthrough_columns)
    if not outer:
        anchor_rows = anchor_rows.where("_is_object")
    typed_struct, typed_exprs = _typed_values(model, raw_exprs)
    sorted_fields = sorted(model.fields, key=lambda field: field.name)
    select_list = ", ".join(
        f"{typed_exprs[name]} AS {quoted(name)}" for name in model.columns
    )
    errors_expr = _error_array(
        [
            _value_error_expr(field, raw_exprs[field.name], typed_exprs[field.name])
            for field in sorted_fields
        ]
    )
    # Use a generator so the optimizer does not inline these expressions into every filter on etl_errors.
    row_expr = f"inline(transform(array({typed_struct}), _typed -> struct({select_list}, {errors_expr} AS etl_errors)))"
    passthrough_columns = [*passthrough_columns, "etl_child_positions"]
    rows = anchor_rows.selectExpr(*map(quoted, passthrough_columns), row_expr)
    rule_error_exprs = [
        f"IF(({condition}) <=> false, {_error_struct(field, rule)}, NULL)"
        for field in sorted_fields
        for rule, condition in field.rules.items()
    ]
    if not rule_error_exprs:
        return rows
    final_errors_expr = f"IF({IS_VALID}, {_error_array(rule_error_exprs)}, etl_errors)"
    return evaluate_once(
        rows, *passthrough_columns, *model.columns, etl_errors=final_errors_expr
    )


def _explode_to_anchor(
    rows: DataFrame, model: Model, passthrough_columns: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Explode records to one row per anchor, and return each column's raw JSON value expression."""
    projection = _record_outline(model)
    current_path: Steps = ()
    remaining_path = model.anchor_steps
    inherited_columns: dict[str, str] = {}
    position_columns: list[str] = []

    def get_current_level_exprs() -> dict[str, str]:
        return {
            field.name: projection.at(field.steps[len(current_path) :]).sql
            for field in model.fields
            if through_last_array(field.steps) == current_path
        }

    while WILDCARD in remaining_path:
        # Project parent fields before exploding to avoid copying the whole parent into each child row.
        parent_exprs = {
            f"_raw_{name}": sql for name, sql in get_current_level_exprs().items()
        }
        array_path = remaining_path[: remaining_path.index(WILDCARD)]
        children_expr, projection = projection.at(array_path).elements("_child")
        parents = select(
            rows,
            *passthrough_columns,
            *position_columns,
            *inherited_columns.values(),
            **parent_exprs,
            _children=children_expr,
        )
        position_columns.append(f"_position{len(position_columns)}")
        rows = parents.selectExpr(
            "*", f"posexplode(_children) AS ({position_columns[-1]}, _child)"
        )
        inherited_columns |= {name.removeprefix("_raw_"): name for name in parent_exprs}
        current_path, remaining_path = (
            *current_path,
            *array_path,
            WILDCARD,
        ), remaining_path[len(array_path) + 1 :]
    anchor_rows = select(
        rows,
        "*",
        etl_child_positions=f"CAST(array({', '.join(position_columns)}) AS array<int>)",
        _is_object=projection.at(remaining_path).is_object,
    )
    return anchor_rows, inherited_columns | get_current_level_exprs()


def _typed_values(
    model: Model, raw_exprs: Mapping[str, str]
) -> tuple[str, dict[str, str]]:
    """Build a struct of all typed values, and each column's accessor into it under the alias ``_typed``.

    Columns of the same type share one coercion expression. With one per column, the generated code
    for a wide model is too large for the JVM to compile, and runs slower.
    """
    names_by_type = defaultdict(list)
    for field in model.fields:
        names_by_type[field.type, field.blank].append(field.name)
    struct_fields, accessors = [], {}
    for type_index, (column_type, names) in enumerate(names_by_type.items()):
        raw_elements = ", ".join(raw_exprs[name] for name in names)
        struct_fields.append(
            f"'type{type_index}', transform(array({raw_elements}), raw -> {coerce('raw', *column_type)})"
        )
        accessors |= {
            name: f"_typed.type{type_index}[{position}]"
            for position, name in enumerate(names)
        }
    return f"named_struct({', '.join(struct_fields)})", accessors


def _value_error_expr(field: Field, raw_expr: str, typed_expr: str) -> str:
    missing_error = "NULL" if field.optional else _error_struct(field, "missing")
    length_error = "NULL"
    if field.max_length is not None:
        length_error = f"IF(char_length({typed_expr}) > {field.max_length}, {_error_struct(field, 'too_long')}, NULL)"
    return f"IF({typed_expr} IS NULL, IF({is_present(raw_expr)}, {_error_struct(field, 'type')}, {missing_error}), {length_error})"


def _error_struct(field: Field, error: str) -> str:
    return (
        f"named_struct('column_name', {literal(field.name)}, 'error', {literal(error)})"
    )


def _error_array(errors: Sequence[str]) -> str:
    return f"array_compact(array({', '.join(errors)}))"
