"""Tests for shredding JSON records into model rows."""

import hashlib
import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shredline import Field, Model, fields
from shredline.operators.shred import prepare_for_stage, shred, with_raw_json
from tests.building import ITEM, ResponsesBuilder, day, make_endpoint, items
from tests.comparing import assert_rows, collect_rows
from tests.odd_tables import EDGE_CASE_VALUES

ERROR_MESSAGES_EXPR = "transform(etl_errors, e -> e.column_name || ': ' || e.error)"


def shred_body(spark, model, body, entrypoint=None):
    endpoint = make_endpoint(entrypoint=entrypoint)
    return shred(ResponsesBuilder(endpoint).add(body).pages(spark), endpoint, model)


@pytest.mark.parametrize(
    ("entrypoint", "body", "ids"),
    [
        (None, items(1, 2), [1, 2]),
        (None, {"id": 1}, [1]),
        ("data.items", {"data": {"items": items(1, 2)}, "errors": ["ignored"]}, [1, 2]),
        ("data.items", {"data": {"items": {"id": 1}}}, [1]),
        ("data.items", {"data": None}, []),
        (None, [None, 5, "x", [{"id": 9}], {"id": 1}], [1]),
    ],
)
def test_objects_at_entrypoint_become_rows(spark, entrypoint, body, ids):
    assert_rows(shred_body(spark, ITEM, body, entrypoint).select("id"), zip(ids))


def test_nested_fields_array_elements_and_lists_become_columns(spark):
    model = Model(
        "m",
        [
            *fields("float", "width", under="root.size"),
            *fields("time", "createdAt", under="root.meta"),
            Field("first_kind", "str", "root.kinds[0].name"),
            Field("last_kind", "str", "root.kinds[-1].name"),
            Field("no_kind", "str", "root.kinds[5].name", optional=True),
            Field("tags", "list", "root.tags[*]"),
        ],
    )
    kinds = [{"name": "x"}, {"name": "y"}]
    record = {
        "size": {"width": 1.5},
        "meta": {"createdAt": "2025-01-02"},
        "kinds": kinds,
        "tags": ["a", "b"],
    }
    result_df = shred_body(spark, model, record).selectExpr(
        *model.columns, ERROR_MESSAGES_EXPR
    )
    assert_rows(result_df, [(1.5, day(2), "x", "y", None, '["a", "b"]', [])])


def test_child_rows_include_ancestor_fields_regardless_of_key_order(spark):
    paths = {
        "order_id": "root.id",
        "line_id": "root.lines[*].id",
        "paid": "root.lines[*].pay.parts[*].sum",
    }
    model = Model("m", [Field(name, "int", path) for name, path in paths.items()])
    lines = [
        {"pay": {"parts": [{"sum": 5}, None, {"sum": 6}]}, "id": 10},
        {"id": 11, "pay": {"parts": {}}},
    ]
    body = [{"lines": ["junk", *lines], "id": 1}, {"id": 2, "lines": None}, {"id": 3}]
    result_df = shred_body(spark, model, body).select(
        *model.columns, "etl_child_positions"
    )
    assert_rows(result_df, [(1, 10, 5, [1, 0]), (1, 10, 6, [1, 2])])


def test_nested_model_requires_its_object_unless_anchored_at_parent(spark):
    model = Model("m", fields("int", "n", under="root.card", optional=True))
    body = [{"card": {"n": 1}}, {"card": {}}, {"card": None}, {"card": [{"n": 2}]}, {}]
    assert_rows(
        shred_body(spark, model, body).select("etl_position", "n"), [(0, 1), (1, None)]
    )
    assert shred_body(spark, replace(model, anchor="root"), body).count() == 5


def test_overlapping_json_paths_resolve_independently(spark):
    paths = [
        "root.id",
        "root.ID",
        "root.a[0]",
        "root.a[-1].b",
        "root.o.k",
        "root.o[0]",
        "root.it's `",
    ]
    columns = [
        Field(f"c{n}", "int", path, optional=True) for n, path in enumerate(paths)
    ]
    model = Model("m", [*columns, Field("whole", "list", "root.a")])
    record = {"id": 1, "ID": 2, "a": [3, {"b": 4}], "o": {"k": 5}, "it's `": 6}
    result_df = shred_body(spark, model, record).select(*model.columns)
    assert_rows(result_df, [(1, 2, 3, 4, 5, None, 6, '[3, {"b": 4}]')])


def test_all_row_errors_are_reported_and_custom_rules_run_last(spark):
    model = Model(
        "m",
        [
            Field(
                "size",
                "int",
                "root.size",
                rules={"positive": "size > 0", "even": "size % 2 = 0"},
            ),
            Field(
                "code",
                "str",
                "root.code",
                optional=True,
                max_length=3,
                rules={"known": "code != 'x'"},
            ),
        ],
    )
    cases = [
        ({"size": 2, "code": "😀😀😀"}, []),
        ({"size": 2}, []),
        ({"size": None, "code": 7}, ["code: type", "size: missing"]),
        ({"size": -1, "code": "ABCD"}, ["code: too_long"]),
        ({"size": -1, "code": "x"}, ["code: known", "size: positive", "size: even"]),
    ]
    result_df = shred_body(spark, model, [record for record, _ in cases]).selectExpr(
        "etl_position", ERROR_MESSAGES_EXPR
    )
    assert_rows(result_df, enumerate(errors for _, errors in cases))


def test_blanking_text_columns_preserves_keys_and_errors(spark):
    model = Model(
        "m",
        [
            Field("id", "str", "root.id", key=True),
            *fields("str", "note"),
            *fields("list", "tags"),
        ],
    )
    body = [{"id": "a", "note": value, "tags": value} for value in EDGE_CASE_VALUES]
    full_df, blanked_df = (
        shred_body(spark, model_variant, body)
        for model_variant in (model, model.without_texts())
    )
    expected_exprs = [
        "etl_position",
        "id",
        "left(note, 0)",
        "left(tags, 0)",
        ERROR_MESSAGES_EXPR,
    ]
    assert_rows(
        blanked_df.selectExpr("etl_position", *model.columns, ERROR_MESSAGES_EXPR),
        collect_rows(full_df.selectExpr(*expected_exprs)),
    )
    model_with_rules = model.with_rules({"id": {"explained": "note != ''"}})
    assert model_with_rules.without_texts() == model_with_rules


def test_rows_are_hashed_before_conversion(spark):
    model = replace(ITEM, convert=lambda df: df.withColumn("name", F.lit("hidden")))
    body = [
        {"name": "é", "id": "1"},
        {"id": 2.0},
        {"id": 2, "name": ""},
        {"name": "invalid"},
    ]
    staged_df = prepare_for_stage(shred_body(spark, model, body), model).select(
        "name", "etl_row_hash"
    )
    names_and_hash_inputs = [
        ("hidden", "1|é"),
        ("hidden", "2|"),
        ("hidden", "2|"),
        ("invalid", "|invalid"),
    ]
    assert_rows(
        staged_df,
        [
            (name, hashlib.md5(hash_input.encode()).digest())
            for name, hash_input in names_and_hash_inputs
        ],
    )


def test_raw_json_holds_source_object_of_each_row(spark):
    model = Model("m", fields("int", "n", under="root.a.parts[*]"))
    parts = [{"n": 1, "other": [True]}, {"n": "two"}]
    pages_df = (
        ResponsesBuilder(make_endpoint())
        .add([{}, {"a": {"parts": parts}}])
        .pages(spark)
    )
    result_df = with_raw_json(
        shred(pages_df, make_endpoint(), model), pages_df, make_endpoint(), model
    )
    actual = {
        number: json.loads(raw_json)
        for number, raw_json in collect_rows(result_df.select("n", "etl_raw_json"))
    }
    assert actual == {1: parts[0], None: parts[1]}
