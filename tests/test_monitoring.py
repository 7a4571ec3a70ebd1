"""Tests for the retry recovery and landing latency reports, with hand-computed expected rows."""

from datetime import timedelta

from shredline import OffsetPaging
from shredline.operators.monitoring import summarise_landing_latency, recovery_by_status
from tests.building import ResponsesBuilder, day, make_endpoint, items
from tests.comparing import assert_rows


def test_retry_recovers_only_with_readable_response_or_empty_page(spark):
    responses = ResponsesBuilder(make_endpoint(paging=OffsetPaging(1)))
    responses.add_text("busy", 0, status=503).add_text("busy", 0, status=503).add(
        items(1), 0
    )
    responses.add_text("busy", 1, status=503).add_text('[{"id"', 1)
    responses.add_text("busy", 2, status=503)
    responses.add_text(None, 3, status=None).add_text("no such page", 3, status=400)
    assert_rows(
        recovery_by_status(
            responses.frame(spark).union(responses.frame(spark)), responses.endpoint
        ),
        [(503, 4, 3, 2, 1), (200, 1, 1, 0, 0), (None, 1, 1, 1, 1)],
    )


def test_landing_latency_counts_are_cumulative_across_exponential_buckets(spark):
    responses = ResponsesBuilder(make_endpoint())
    for run, latency_hours in [(1, 0), (2, 1), (3, 0.5), (3, 1.5), (4, 9)]:
        responses.add([], run=run).rows[-1]["landed_at"] = day(run) + timedelta(
            hours=latency_hours
        )
    assert_rows(
        summarise_landing_latency(responses.frame(spark)),
        [(1, 2), (2, 3), (4, 3), (8, 3), (16, 4)],
    )
    assert summarise_landing_latency(responses.frame(spark).limit(0)).isEmpty()
