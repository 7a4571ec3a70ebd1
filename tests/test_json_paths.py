"""Tests for JSON path discovery at any depth and detection of unmapped paths."""

from shredline import Field, Model
from shredline.operators.json_paths import (
    profile_paths,
    suggest_columns,
    find_unmapped_paths,
)
from tests.building import ITEM, ResponsesBuilder, day, make_endpoint
from tests.comparing import assert_rows


def test_path_profiling_has_no_depth_limit(spark):
    record = 1
    for _ in range(150):
        record = {"a": [record]}
    paths_df = profile_paths(
        ResponsesBuilder(make_endpoint()).add(record).frame(spark), make_endpoint()
    )
    assert paths_df.count() == 301
    assert_rows(
        paths_df.where("json_type = 'number'"),
        [("root" + ".a[*]" * 150, "number", 1, 1)],
    )


def test_record_is_counted_once_per_path(spark):
    responses = ResponsesBuilder(make_endpoint()).add(
        [{"a.b": 1, "a": {"b": 2}, "c": [1, 2, None]}, {"c": [3]}]
    )
    paths_df = profile_paths(responses.frame(spark), make_endpoint()).where(
        "json_type IN ('number', 'null')"
    )
    assert_rows(
        paths_df,
        [
            ("root.a.b", "number", 2, 1),
            ("root.c[*]", "number", 3, 2),
            ("root.c[*]", "null", 1, 1),
        ],
    )


def test_field_maps_only_its_own_element_and_descendants(spark):
    mapped_fields = [
        Field("kind", "str", "root.kinds[0].name"),
        Field("tags", "list", "root.tags[*]"),
    ]
    responses = ResponsesBuilder(
        make_endpoint(Model("m", [*ITEM.fields, *mapped_fields]))
    )
    responses.add(
        {"id": 1, "ID": 2, "kinds": [{"name": "x"}], "tags": [["deep"]], "empty": None}
    )
    responses.add({"ID": 2, "kinds": [{"name": "x"}, {"name": "y"}]}, run=2, source="b")
    assert_rows(
        find_unmapped_paths(responses.frame(spark), responses.endpoint),
        [
            ("root.ID", 2, 2, day(1), day(2)),
            ("root.kinds[*].name", 1, 1, day(2), day(2)),
        ],
    )


def test_suggested_columns_use_most_common_type_of_each_scalar(spark, scratch):
    body = [
        {"itemID": 1, "meta": {"QRCode": "x"}, "tags": ["a"]},
        {"itemID": "2", "meta": None},
        "no object",
    ]
    assert_rows(
        suggest_columns(
            ResponsesBuilder(make_endpoint()).add(body).frame(spark),
            make_endpoint(),
            scratch,
        ),
        [
            ("root.itemID", "item_id", "number", False, 2),
            ("root.meta.QRCode", "meta_qr_code", "string", True, 1),
        ],
    )


def test_key_with_unpaired_surrogate_does_not_raise(spark, scratch):
    df = (
        ResponsesBuilder(make_endpoint())
        .add({"a\ud83d": 1, "": 2, ":": 3})
        .frame(spark)
    )
    endpoint = make_endpoint()
    suggestions_df = suggest_columns(df, endpoint, scratch)
    for actual_df in (
        profile_paths(df, endpoint),
        find_unmapped_paths(df, endpoint),
        suggestions_df,
    ):
        assert_rows(
            actual_df.where("path != 'root'").select("path"),
            [("root.a?",), ("root.",), ("root.:",)],
        )
