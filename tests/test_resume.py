"""Tests that resuming a backlog in one batch yields the same watermarks as processing its runs sequentially."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from shredline import Backlog, CursorPaging, NextUrlPaging, OffsetPaging
from shredline.loading.staging import stage_from_watermarks
from shredline.operators.watermarks import get_committed_watermarks
from tests.building import ITEM, make_endpoint, watermark_table
from tests.comparing import assert_rows
from tests.odd_tables import RandomRunGenerator
from tests.sequential.loader import LandedTables

pytestmark = pytest.mark.usefixtures("interpreted")

PAGING_STRATEGIES = {
    "offset": OffsetPaging(page_size=3, block_pages=2, start_offset=1),
    "cursor": CursorPaging(),
    "cursor skipping": CursorPaging(first="begin", resume="skip"),
    "next url": NextUrlPaging("/first"),
    "next url skipping": NextUrlPaging("/first", resume="skip"),
}


def check_random_backlog(
    spark, scratch, landing_dir, paging, sources, model=ITEM, audit=lambda rows: True
):
    endpoint = make_endpoint(model, paging=paging, entrypoint="data", incremental=True)
    rng = random.Random(3)
    generator = RandomRunGenerator(
        endpoint, lambda _: {"id": rng.choice([None, *range(60)])}, rng
    )
    pq.write_table(
        watermark_table(endpoint, generator.add_sources(sources)),
        landing_dir / "api_watermark.parquet",
    )
    landing_zone = generator.land(spark, landing_dir)
    watermarks_df = get_committed_watermarks(
        landing_zone.table("api_watermark"), endpoint.name
    )

    stage = stage_from_watermarks(
        Backlog.landed_in(landing_zone, endpoint), watermarks_df, scratch
    )

    expected_runs = LandedTables(str(landing_dir)).resumed_runs(endpoint, audit)
    assert (
        sum(run.mark_before != run.mark_after for run in expected_runs) >= sources // 2
    )
    assert_rows(
        stage.runs.select(
            "source_name",
            "run_at",
            "mark_before",
            "outcome",
            "rows_published",
            "mark_after",
        ),
        [
            (r.source, r.at, r.mark_before, r.outcome, r.rows_published, r.mark_after)
            for r in expected_runs
        ],
    )
    return stage


@pytest.mark.parametrize("kind", PAGING_STRATEGIES)
def test_random_backlog_watermarks_match_sequential_loader(
    spark, scratch, tmp_path, kind
):
    stage = check_random_backlog(
        spark, scratch, tmp_path, PAGING_STRATEGIES[kind], sources=80
    )
    assert all(
        stage.outcomes[outcome] for outcome in ("ok", "read", "invalid", "grain")
    )


@pytest.mark.parametrize("kind", ["offset", "cursor"])
def test_watermarks_when_sources_and_runs_exceed_single_task_limits(
    spark, scratch, tmp_path, tiny_group_limits, kind
):
    check_random_backlog(spark, scratch, tmp_path, PAGING_STRATEGIES[kind], sources=10)


def test_run_rejected_by_audit_query_does_not_advance_watermark(
    spark, scratch, tmp_path
):
    model = replace(
        ITEM, audit="SELECT min(id) > 9 AS ids_have_two_digits FROM {table}"
    )

    def passes_audit(rows):
        return all(row.values["id"] > 9 for row in rows["items"])

    assert check_random_backlog(
        spark, scratch, tmp_path, PAGING_STRATEGIES["cursor"], 8, model, passes_audit
    ).outcomes["audit"]
