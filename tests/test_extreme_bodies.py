"""Tests with synthetic response bodies that exceed the limits of Spark's JSON parser."""

import hashlib
import json

import pytest

from shredline import load_backlog
from shredline.functions.json_values import json_type, value_at
from shredline.functions.oversized_json import to_json_text
from shredline.operators.answers import extract_records
from tests.building import ITEM, ResponsesBuilder, make_endpoint
from tests.comparing import assert_rows

LONG_TEXT = 'a "quoted" back\\slash, a line\nand 😀 ' * 700_000


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_25_million_character_string_is_loaded_unchanged(spark, warehouse):
    responses = ResponsesBuilder(make_endpoint()).add(
        [{"id": 1, "name": LONG_TEXT}, {"id": 2, "name": "short"}]
    )
    backlog = responses.backlog(spark)
    load_backlog(warehouse, backlog)
    assert len(LONG_TEXT) > 25_000_000
    assert_rows(
        warehouse.target(ITEM).read().selectExpr("id", "md5(name)"),
        [(1, md5(LONG_TEXT)), (2, md5("short"))],
    )

    record_df = extract_records(responses.pages(spark), responses.endpoint).where(
        "position = 0"
    )
    compact_json = json.dumps(
        {"id": 1, "name": LONG_TEXT}, ensure_ascii=False, separators=(",", ":")
    )
    actual_df = record_df.selectExpr(
        f"md5({to_json_text('record')})", json_type(value_at("record", ("name",)))
    )
    assert_rows(actual_df, [(md5(compact_json), "string")])


@pytest.mark.parametrize(
    ("unused", "fault"),
    [
        ("[" * 1500 + "]" * 1500, None),
        ("0." + "1" * 5000, None),
        ("[" * 50_000 + "]" * 50_000, None),
        (f'{{"{"k" * 60_000}": 1}}', "beyond_limits"),
        ("[" * 1500 + "]" * 1499, "malformed"),
        ('1}, "more": {', "malformed"),
    ],
    ids=[
        "deep",
        "long number",
        "very deep",
        "too long a key",
        "deep and cut off",
        "two values",
    ],
)
def test_only_invalid_json_is_flagged_as_malformed(spark, unused, fault):
    pages_df = (
        ResponsesBuilder(make_endpoint())
        .add_text(f'{{"id": 1, "unused": {unused}}}')
        .pages(spark)
    )
    assert_rows(pages_df.select("fault"), [(fault,)])


def test_deeply_nested_record_is_loaded_with_json_preserved(spark, warehouse):
    nested_json = '[{"]":' * 3000 + '"[\\"{é"' + "}]" * 3000
    record_json = f'{{"deep":[{nested_json},{nested_json}],"id":1,"name":"beside it"}}'
    responses = ResponsesBuilder(make_endpoint()).add_text(record_json)
    load_backlog(warehouse, responses.backlog(spark))
    assert_rows(warehouse.target(ITEM).read().select("id", "name"), [(1, "beside it")])
    extracted_df = extract_records(responses.pages(spark), responses.endpoint)
    assert_rows(extracted_df.selectExpr(to_json_text("record")), [(record_json,)])
