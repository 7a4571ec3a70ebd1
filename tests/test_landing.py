"""Tests for reading responses stored as JSON Lines or as one file per response body."""

from dataclasses import replace

from shredline import Landing, LandingZone, OffsetPaging
from shredline.jobs.responses import describe_body_files
from shredline.sources.landing import read_body_files
from tests.building import ITEM, ResponsesBuilder, make_endpoint
from tests.comparing import assert_rows, collect_rows


def test_responses_round_trip_through_json_lines(spark, tmp_path):
    endpoint = replace(
        make_endpoint(paging=OffsetPaging(5)),
        landing=Landing("pages", "offset", "listing"),
    )
    responses = (
        ResponsesBuilder(endpoint)
        .add_text('[\r\n"é😀 "]', 0)
        .add_text(None, 5, run=9, status=None)
    )
    zone = LandingZone(spark, str(tmp_path), format="json")
    assert zone.last_response_id(endpoint) == 0
    zone.land_responses(responses.add_text("", 2**62).frame(spark), endpoint)
    zone.land_responses(
        responses.frame(spark),
        replace(endpoint, landing=Landing("pages", "offset", "other")),
    )
    assert_rows(zone.responses(endpoint), collect_rows(responses.frame(spark)))
    assert (
        tmp_path / "pages.json" / "endpoint_name=listing" / "landed_day=2025-01-09"
    ).is_dir()
    assert zone.last_response_id(endpoint) == 3


def test_each_file_is_read_as_one_response_body(spark, tmp_path):
    # Synthetic data: the last three files are intentionally malformed.
    bodies = [
        b'[\n{"id": 1},\n{"id": "x"}\n]',
        '{"id": 1, "name": "é"}'.encode(),
        b'[{"id"',
        b"{}\n{}",
        b'"\xff"',
    ]
    for index, body in enumerate(bodies):
        (tmp_path / f"{index}.json").write_bytes(body)
    (tmp_path / "notes.txt").write_text("not a body")
    expected_stats = [(True, 2, 1), (True, 1, 1), *[(False, None, 0)] * 3]
    assert_rows(
        describe_body_files(
            read_body_files(spark, str(tmp_path)), make_endpoint(), ITEM
        ),
        [
            (index, len(body), *expected_stats[index])
            for index, body in enumerate(bodies)
        ],
    )
